"""Per-lap ranges of time, fuel and tyre wear, the base of the comparison reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlab.operators import scan
from stintlab.schema import TYRES


def lap_ranges(samples: DataFrame, **more: Column) -> DataFrame:
    """Group samples by race and lap number: range = max - min of time, fuel and each tyre, and each tyre's max.

    A lap number that comes back joins its earlier rows.  Only max and min are taken, so
    repeated rows change nothing and no de-duplication is needed; the aggregation combines
    map-side, so a race with very many samples still shuffles only one row per lap and task.
    `more` names further aggregates to add.
    """
    aggs = [
        F.max("time_s").alias("_t1"),
        F.min("time_s").alias("_t0"),
        F.max("fuel").alias("_f1"),
        F.min("fuel").alias("_f0"),
    ]
    for t in TYRES:
        aggs += [F.max(t).alias(f"{t}_max"), F.min(t).alias(f"_{t}_min")]
    grouped = samples.groupBy("race_id", "lap").agg(*aggs, *[c.alias(name) for name, c in more.items()])
    return grouped.select(
        "race_id",
        "lap",
        (F.col("_t1") - F.col("_t0")).alias("lap_span_s"),
        (F.col("_f1") - F.col("_f0")).alias("fuel_range"),
        *[(F.col(f"{t}_max") - F.col(f"_{t}_min")).alias(f"{t}_range") for t in TYRES],
        *[F.col(f"{t}_max") for t in TYRES],
        *more,
    )


def lap_time_delta(ranges: DataFrame, chunk_rows: int) -> DataFrame:
    """Add ``delta``: lap_span_s minus that of the race's next lower lap number present; 0 on the lowest lap.

    Computed within each race only, over all its laps.
    """
    x = scan.with_chunk(ranges, "race_id", "lap", chunk_rows)
    x = scan.previous_values(x, "race_id", "lap", ["lap_span_s"])
    delta = F.coalesce(F.col("lap_span_s") - F.col("prev_lap_span_s"), F.lit(0.0))
    return x.withColumn("delta", delta).drop("prev_lap_span_s", scan.CHUNK)


def is_clean(fuel_limit: float = 5.0, delta_limit: float = 6.0) -> Column:
    """Whether a row of lap_time_delta is a lap without refuelling and without a sudden slowdown."""
    return (F.col("fuel_range") < fuel_limit) & (F.col("delta") < delta_limit)


def clean_laps(ranges: DataFrame, chunk_rows: int, fuel_limit: float = 5.0, delta_limit: float = 6.0) -> DataFrame:
    """Laps without refuelling (fuel_range < fuel_limit) and without a sudden slowdown (delta < delta_limit).

    The delta is taken over all of a race's laps before filtering and is signed, so a much
    faster lap stays.
    """
    return lap_time_delta(ranges, chunk_rows).filter(is_clean(fuel_limit, delta_limit))
