"""Dashboard and race-finder jobs over the stored race samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintlab.operators import ranges as R
from stintlab.operators import reports as rep
from stintlab.operators import sections as sec
from stintlab.session import chunk_rows
from stintlab.sources.tables import Tables


def _scoped_ranges(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.lap_ranges(rep.scope(t.race_samples, t.comparison))


def lap_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return R.lap_ranges(Tables(spark, folder).race_samples)


def lap_time_delta(spark: SparkSession, folder: str) -> DataFrame:
    ranges = R.lap_ranges(Tables(spark, folder).race_samples)
    return R.lap_time_delta(ranges, chunk_rows(spark)).select("race_id", "lap", "lap_span_s", "delta")


def race_totals(spark: SparkSession, folder: str, lap_km: float = rep.DEFAULT_LAP_KM) -> DataFrame:
    t = Tables(spark, folder)
    return rep.race_totals(rep.scope(t.race_samples, t.comparison), lap_km)


def max_tyre_wear(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rep.max_tyre_wear(rep.scope(t.race_samples, t.comparison))


def avg_fuel_per_lap(spark: SparkSession, folder: str, limit: float = 50.0) -> DataFrame:
    return rep.avg_fuel_per_lap(_scoped_ranges(spark, folder), limit)


def avg_lap_time(spark: SparkSession, folder: str) -> DataFrame:
    return rep.avg_lap_time(_scoped_ranges(spark, folder))


def avg_tyre_wear_per_lap(spark: SparkSession, folder: str, limit: float = 10.0) -> DataFrame:
    return rep.avg_tyre_wear_per_lap(_scoped_ranges(spark, folder), limit)


def fuel_pit_laps(spark: SparkSession, folder: str, limit: float = 50.0) -> DataFrame:
    return rep.fuel_pit_laps(_scoped_ranges(spark, folder), limit)


def clean_lap_times(spark: SparkSession, folder: str, fuel_limit: float = 5.0, delta_limit: float = 6.0) -> DataFrame:
    return rep.clean_lap_times(_scoped_ranges(spark, folder), chunk_rows(spark), fuel_limit, delta_limit)


def tyre_wear_by_lap(spark: SparkSession, folder: str, fuel_limit: float = 5.0) -> DataFrame:
    return rep.tyre_wear_by_lap(_scoped_ranges(spark, folder), fuel_limit)


def lap_section_times(spark: SparkSession, folder: str, sections: int = 10) -> DataFrame:
    """Each compared race's mean time per lap section beside the best on its track, over its whole clean laps."""
    t = Tables(spark, folder)
    samples = rep.scope(t.race_samples, t.comparison)
    laps = sec.whole_clean_laps(R.lap_ranges(samples), chunk_rows(spark))
    borders = sec.border_times(samples.join(laps, ["race_id", "lap"], "left_semi"), sections)
    return sec.lap_section_times(borders, rep.current_races(t.race_meta))


def lap_time_series(spark: SparkSession, folder: str) -> DataFrame:
    return rep.lap_time_series(clean_lap_times(spark, folder))


def tyre_wear_series(spark: SparkSession, folder: str) -> DataFrame:
    return rep.tyre_wear_series(tyre_wear_by_lap(spark, folder))


def comparison_metadata(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rep.comparison_metadata(rep.scope(t.race_meta, t.comparison))


def races_by_duration(spark: SparkSession, folder: str, hours: int = 3) -> DataFrame:
    t = Tables(spark, folder)
    return rep.races_by_duration(t.race_samples, t.race_meta, hours)


def duration_fit_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return rep.duration_fit_matrix(Tables(spark, folder).race_samples)
