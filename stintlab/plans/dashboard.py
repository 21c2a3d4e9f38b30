"""Whole-dashboard refreshes: every panel from one scoped read of the samples.

The scoped samples are de-duplicated once and reduced to one row per race and lap that
carries, besides the lap ranges, the sums the race-level panels need.  That small table
is written once to the shared folder and every panel is derived from it, so the sample
store is scanned once per refresh instead of once per panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.operators import ranges as R
from stintlab.operators import reports as rep
from stintlab.operators import scan
from stintlab.schema import TYRES
from stintlab.session import chunk_rows, materialize
from stintlab.sources.tables import Tables

PANEL_COLUMNS = ["panel", "race_id", "lap", "metric", "value", "text"]


def lap_table(samples: DataFrame) -> DataFrame:
    """Per race and lap: lap ranges plus sample count and ground-speed sum over distinct samples."""
    channels = samples.select("race_id", "seq", "lap", "time_s", "fuel", "ground_speed", *TYRES)
    distinct = scan.one_per_key(channels, "race_id", "seq")
    aggs = [
        F.max("time_s").alias("_t1"), F.min("time_s").alias("_t0"),
        F.max("fuel").alias("_f1"), F.min("fuel").alias("_f0"),
        F.count("*").alias("samples"), F.sum("ground_speed").alias("speed_sum"),
    ]
    for t in TYRES:
        aggs += [F.max(t).alias(f"{t}_max"), F.min(t).alias(f"_{t}_min")]
    g = distinct.groupBy("race_id", "lap").agg(*aggs)
    return g.select(
        "race_id", "lap",
        (F.col("_t1") - F.col("_t0")).alias("lap_span_s"),
        (F.col("_f1") - F.col("_f0")).alias("fuel_range"),
        *[(F.col(f"{t}_max") - F.col(f"_{t}_min")).alias(f"{t}_range") for t in TYRES],
        *[F.col(f"{t}_max") for t in TYRES],
        F.col("_t1").alias("end_time_s"), "samples", "speed_sum",
    )


def _long(df: DataFrame, panel: str, metrics: list[str], lap: bool) -> DataFrame:
    lap_col = F.col("lap").cast("int") if lap else F.lit(None).cast("int")
    parts = [
        df.select(F.lit(panel).alias("panel"), "race_id", lap_col.alias("lap"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in metrics
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def panels(laps: DataFrame, chunk: int, lap_km: float = rep.DEFAULT_LAP_KM) -> DataFrame:
    """All comparison panels, in long form (panel, race_id, lap, metric, value), from the per-lap table."""
    per_race = laps.groupBy("race_id").agg(
        (F.max("lap") - F.min("lap")).cast("int").alias("laps"),
        (F.sum("speed_sum") / F.sum("samples")).alias("speed"),
        F.max("end_time_s").alias("total_time_s"),
        F.greatest(*[F.max(f"{t}_max") for t in TYRES]).alias("max_tyre_wear"),
    ).withColumn("distance_km", F.col("laps") * F.lit(float(lap_km)))
    clean = rep.clean_lap_times(laps, chunk)
    wear = rep.tyre_wear_by_lap(laps)
    pits = rep.fuel_pit_laps(laps).withColumn("pit", F.lit(1.0))
    out = [
        _long(per_race, "race_totals", ["laps", "distance_km", "speed", "total_time_s"], False),
        _long(per_race, "max_tyre_wear", ["max_tyre_wear"], False),
        _long(rep.avg_fuel_per_lap(laps), "avg_fuel_per_lap", ["avg_fuel_per_lap"], False),
        _long(rep.avg_lap_time(laps), "avg_lap_time", ["avg_lap_time"], False),
        _long(rep.avg_tyre_wear_per_lap(laps), "avg_tyre_wear_per_lap", ["avg_tyre_wear_per_lap"], False),
        _long(pits, "fuel_pit_laps", ["pit"], True),
        _long(clean, "clean_lap_times", ["lap_span_s", "fuel_range", "delta"], True),
        _long(wear, "tyre_wear_by_lap", [f"{t}_max" for t in TYRES] + ["fuel_range"], True),
    ]
    result = out[0]
    for p in out[1:]:
        result = result.unionByName(p)
    return result


def refresh(spark: SparkSession, samples: DataFrame, selection: DataFrame, meta: DataFrame) -> DataFrame:
    """Scope once, build and write the per-lap table once, derive every panel and the metadata panel.

    The metadata panel has one row per race and fact (setup, track, vehicle, driver, date, time) in `text`.
    """
    laps = materialize(spark, lap_table(rep.scope(samples, selection)), "dashboard-laps")
    data = panels(laps, chunk_rows(spark))
    info = rep.comparison_metadata(rep.scope(meta, selection))
    facts = [c for c in info.columns if c != "race_id"]
    texts = F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("string").alias("text")) for c in facts]))
    info_long = info.select("race_id", texts.alias("fact")).select(
        F.lit("comparison_metadata").alias("panel"), "race_id", F.lit(None).cast("int").alias("lap"),
        "fact.metric", F.lit(None).cast("double").alias("value"), "fact.text",
    )
    return data.withColumn("text", F.lit(None).cast("string")).unionByName(info_long)


def comparison_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return refresh(spark, t.race_samples, t.comparison, t.race_meta)


def last_upload_report(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison panels for the race(s) of the most recent upload only."""
    t = Tables(spark, folder)
    return refresh(spark, t.race_samples, t.last_upload, t.race_meta)
