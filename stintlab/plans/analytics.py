"""Jobs comparing setups, drivers, tracks and races across the whole store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.operators import analytics as A
from stintlab.operators import approx as Q
from stintlab.operators import audit as U
from stintlab.operators import driver_effects, new_tracks, strategy
from stintlab.operators import extend as X
from stintlab.operators import pits as P
from stintlab.operators import ranges as R
from stintlab.operators import reports as rep
from stintlab.schema import OFFERED_HOURS
from stintlab.session import chunk_rows, materialize
from stintlab.sources.tables import Tables, table_path


def _all_clean_laps(spark: SparkSession, t: Tables) -> DataFrame:
    return R.clean_laps(R.lap_ranges(t.race_samples), chunk_rows(spark))


def setup_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.setup_comparison(R.lap_ranges(t.race_samples), t.race_meta)


def setup_fuel_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per setup and offered race length, the refuelling stops and fuel that its practice stints project."""
    t = Tables(spark, folder)
    laps = X.extended_lap_ranges(t.stint_samples, OFFERED_HOURS).filter(~F.col("passthrough"))
    return A.setup_fuel_forecast(laps, t.race_meta)


def driver_best_laps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.driver_best_laps(_all_clean_laps(spark, t), t.race_meta)


def track_lap_leaderboard(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    return A.track_lap_leaderboard(_all_clean_laps(spark, t), t.race_meta, k)


def lap_time_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return A.lap_time_consistency(_all_clean_laps(spark, Tables(spark, folder)))


def lap_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.lap_time_trend(_all_clean_laps(spark, Tables(spark, folder)))


def fuel_stints(spark: SparkSession, folder: str) -> DataFrame:
    return A.fuel_stints(R.lap_ranges(Tables(spark, folder).race_samples), chunk_rows(spark))


def tyre_stint_wear(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored race and tyre stint: laps and each wheel's mean wear per lap."""
    return A.tyre_stint_wear(R.lap_ranges(Tables(spark, folder).race_samples), chunk_rows(spark))


def refuel_time_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Time each stored race loses on its refuelling laps against its mean clean lap."""
    t = Tables(spark, folder)
    ranges = R.lap_ranges(t.race_samples)
    return A.refuel_time_loss(ranges, R.clean_laps(ranges, chunk_rows(spark)))


def pit_stop_summary(spark: SparkSession, folder: str) -> DataFrame:
    samples = Tables(spark, folder).race_samples
    edges = P.tyre_pit_edges(samples, chunk_rows(spark), "fl")
    return A.pit_stop_summary(R.lap_ranges(samples), edges)


def default_baseline(spark: SparkSession, folder: str) -> str | None:
    """The baseline used when none is named: the smallest compared race id that has samples."""
    t = Tables(spark, folder)
    ids = t.comparison.select("race_id").distinct().join(t.race_samples.select("race_id").distinct(), "race_id")
    row = ids.agg(F.min("race_id")).first()
    return row[0] if row else None


def race_vs_baseline(spark: SparkSession, folder: str, baseline_id: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    if baseline_id is None:
        baseline_id = default_baseline(spark, folder)
    return A.race_vs_baseline(R.lap_ranges(t.race_samples), t.comparison, baseline_id or "", chunk_rows(spark))


def driver_adjusted_setups(spark: SparkSession, folder: str) -> DataFrame:
    """The lap time that each setup would give an average driver, whoever drove it."""
    t = Tables(spark, folder)
    return driver_effects.driver_adjusted_setups(driver_effects.driven_setups(_all_clean_laps(spark, t), t.race_meta))


def new_track_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel, tyre wear and laps per tank to expect from each setup on tracks where it has not raced."""
    t = Tables(spark, folder)
    use = new_tracks.race_use(R.lap_ranges(t.race_samples, most_fuel=F.max("fuel")))
    return new_tracks.new_track_forecast(use, rep.current_races(t.race_meta), t.track_lengths)


def pit_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """Per setup and offered race length, the number of pit stops that finishes soonest."""
    t = Tables(spark, folder)
    laps = materialize(spark, R.lap_ranges(t.race_samples, most_fuel=F.max("fuel")), "laps")
    return strategy.pit_strategy(strategy.setup_pace(laps, rep.current_races(t.race_meta), chunk_rows(spark)))


def stint_vs_stored_races(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    stint_figures = X.fuel_and_lap_time(X.extended_lap_ranges(t.stint_samples))
    stored = A.race_figures(R.lap_ranges(t.race_samples)).select("race_id", "avg_lap_time", "avg_fuel_per_lap")
    return A.stint_vs_stored_races(stint_figures, stored, t.race_meta)


def sessions_by_driver(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.sessions_by_driver(t.race_meta, rep.race_lengths(t.race_samples))


def approx_speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return Q.speed_percentiles(Tables(spark, folder).race_samples)


def approx_lap_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.lap_time_quantiles(_all_clean_laps(spark, t), t.race_meta)


def approx_distinct_laps_by_setup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.distinct_laps_by_setup(t.race_samples, t.race_meta)


def orphan_races(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return U.orphan_races(t.race_samples, t.race_meta, t.comparison, t.last_upload)


def reupload_groups(spark: SparkSession, folder: str) -> DataFrame:
    return U.reupload_groups(Tables(spark, folder).race_samples)


def duplicate_log_files(spark: SparkSession, folder: str) -> DataFrame:
    return U.duplicate_log_files(Tables(spark, folder).logger_lines)


def late_sample_audit(spark: SparkSession, folder: str) -> DataFrame:
    return U.late_sample_audit(Tables(spark, folder).race_samples)


def last_upload_samples(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rep.scope(t.race_samples, t.last_upload)


def race_meta_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and types of the stored metadata table, in table order, for the race finder's header."""
    stored = spark.read.parquet(table_path(folder, "race_meta"))
    return spark.createDataFrame(U.table_columns(stored), "position int, column_name string, data_type string")
