"""Approximate reports that stay cheap on the whole store: mergeable sketches and approximate percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab.operators import scan

# percentile_approx accuracy: the rank error is at most n / ACCURACY.
ACCURACY = 10000
# HyperLogLog sketch size (log2 of buckets): relative standard error about 1.04 / sqrt(2 ** 14), under 1%.
HLL_LG_K = 14


def speed_percentiles(samples: DataFrame) -> DataFrame:
    """Per race over distinct samples: the exact count and approximate 5th, 50th and 95th ground-speed percentiles."""
    distinct = scan.one_per_key(samples.select("race_id", "seq", "ground_speed"), "race_id", "seq")
    q = F.percentile_approx("ground_speed", [0.05, 0.5, 0.95], ACCURACY)
    out = distinct.groupBy("race_id").agg(F.count("*").alias("samples"), q.alias("_q"))
    return out.select("race_id", "samples", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p05", "p50", "p95"])])


def lap_time_quantiles(clean: DataFrame, meta: DataFrame) -> DataFrame:
    """Per track over its races' clean laps: exact count and approximate 10th, 50th and 90th lap-span percentiles."""
    tracks = meta.select("race_id", "track").distinct()
    joined = clean.select("race_id", "lap_span_s").join(tracks, "race_id", "inner")
    q = F.percentile_approx("lap_span_s", [0.1, 0.5, 0.9], ACCURACY)
    out = joined.groupBy("track").agg(F.count("*").alias("clean_laps"), q.alias("_q"))
    return out.select("track", "clean_laps", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10_s", "p50_s", "p90_s"])])


def distinct_laps_by_setup(samples: DataFrame, meta: DataFrame) -> DataFrame:
    """Approximate distinct (race, lap) count per setup, from one HyperLogLog sketch per race.

    The samples are reduced to one small sketch per race map-side; sketches of the races
    of a setup are then unioned, so the samples are read once and never shuffled whole.
    """
    lap_key = F.xxhash64(F.col("race_id"), F.col("lap"))
    sketches = samples.groupBy("race_id").agg(F.hll_sketch_agg(lap_key, HLL_LG_K).alias("_sketch"))
    setups = meta.select("race_id", "config_name").distinct()
    joined = sketches.join(setups, "race_id", "inner")
    out = joined.groupBy("config_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("laps_estimate"),
        F.countDistinct("race_id").alias("races"),
    )
    return out.select("config_name", F.col("laps_estimate").cast("long"), "races")
