"""Jobs over staged practice stints: laps, pit detection and extension to race length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.operators import extend as X
from stintlab.operators import laps as L
from stintlab.operators import pits as P
from stintlab.operators import standings as S
from stintlab.operators.reports import current_races
from stintlab.schema import OFFERED_HOURS
from stintlab.session import chunk_rows, new_work_dir
from stintlab.sources.store import TableStore
from stintlab.sources.tables import Tables


def stint_profile(spark: SparkSession, folder: str, hours: int = 3, cut: int = 70) -> DataFrame:
    return X.stint_profile(Tables(spark, folder).stint_samples, hours, cut)


def _stored(spark: SparkSession, store: TableStore | None, name: str, rows: DataFrame) -> DataFrame:
    """Replace table `name` of `store` (a new one by default) by `rows` and return it as stored."""
    store = store or TableStore(spark, new_work_dir(spark, name))
    store.overwrite(name, rows)
    return store.read(name)


def extend_race(
    spark: SparkSession, folder: str, hours: int = 3, cut: int = 70, store: TableStore | None = None
) -> DataFrame:
    """Extend every staged stint to `hours` and store the result as the extended_samples table."""
    return _stored(spark, store, "extended_samples", X.extend_race(Tables(spark, folder).stint_samples, hours, cut))


def extend_laps(spark: SparkSession, folder: str, hours: int = 3) -> DataFrame:
    n = chunk_rows(spark)
    return X.extend_laps(L.reduce_laps(Tables(spark, folder).stint_samples, n), hours, n)


def extend_race_gapless(spark: SparkSession, folder: str, hours: int = 3, anchor: str = "second_lap") -> DataFrame:
    return X.extend_race_gapless(Tables(spark, folder).stint_samples, hours, anchor)


def fuel_per_lap_3h(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel per lap of every setup over a three-hour race: extend each stint, then average per-lap fuel use."""
    figures = X.fuel_and_lap_time(X.extended_lap_ranges(Tables(spark, folder).stint_samples))
    return figures.filter(F.col("avg_fuel_per_lap").isNotNull()).select("race_id", "avg_fuel_per_lap")


def extend_all_lengths_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel per lap and mean lap time of every stint at every offered race length, in one pass."""
    return X.fuel_and_lap_time(
        X.extended_lap_ranges(Tables(spark, folder).stint_samples, OFFERED_HOURS), by=("race_id", "hours")
    )


def pit_stop_forecast(spark: SparkSession, folder: str, hours: int = 3) -> DataFrame:
    """Refuelling stops each stint implies over a race of `hours`: laps of the extension whose fuel range passes 50."""
    laps = X.extended_lap_ranges(Tables(spark, folder).stint_samples, [hours])
    return laps.groupBy("race_id", "hours").agg(
        F.count(F.when(F.col("fuel_range") > 50, 1)).alias("fuel_stops"), F.count("lap").alias("laps")
    )


def projected_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Who would win each offered race length if every practice stint were repeated for the whole race."""
    t = Tables(spark, folder)
    laps = S.whole_laps(L.reduce_laps(t.stint_samples, chunk_rows(spark)))
    return S.projected_standings(S.projected_finish(laps), current_races(t.race_meta))


def segment_lap_runs(spark: SparkSession, folder: str) -> DataFrame:
    runs = L.segment_lap_runs(Tables(spark, folder).stint_samples, chunk_rows(spark))
    return runs.select("race_id", "seq", "lap", "run")


def reduce_laps(spark: SparkSession, folder: str) -> DataFrame:
    return L.reduce_laps(Tables(spark, folder).stint_samples, chunk_rows(spark))


def reduce_laps_custom(spark: SparkSession, folder: str, rules=None) -> DataFrame:
    """Lap reduction with caller-chosen reducers; by default the last fuel reading and the first time of each run."""
    if rules is None:
        rules = {"fuel": "last", "time_s": "first", "ground_speed": "max", "tyre_fl": "last"}
    return L.reduce_laps(Tables(spark, folder).stint_samples, chunk_rows(spark), rules)


def lap_times(spark: SparkSession, folder: str) -> DataFrame:
    n = chunk_rows(spark)
    return L.lap_times(L.reduce_laps(Tables(spark, folder).stint_samples, n), n)


def fuel_pit_edges(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The fuel pit stops of all stored races, stored as the fuel_pits table."""
    return _stored(spark, store, "fuel_pits", P.fuel_pit_edges(Tables(spark, folder).race_samples, chunk_rows(spark)))


def refuel_edges(spark: SparkSession, folder: str) -> DataFrame:
    return P.refuel_edges(Tables(spark, folder).race_samples, chunk_rows(spark))


def tyre_pit_edges(spark: SparkSession, folder: str, wheel: str = "fl", store: TableStore | None = None) -> DataFrame:
    """The tyre changes of all stored races, stored as the tyre_pits table."""
    edges = P.tyre_pit_edges(Tables(spark, folder).race_samples, chunk_rows(spark), wheel)
    return _stored(spark, store, "tyre_pits", edges)
