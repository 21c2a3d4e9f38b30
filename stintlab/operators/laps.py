"""Lap runs, lap reduction with per-channel reducers, and lap times."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlab.operators import scan
from stintlab.schema import SAMPLE_COLUMNS

# Reducer applied to each channel when a lap run is reduced to one row.
DEFAULT_REDUCERS = {
    "time_s": "max",
    "lap": "first",
    "max_straight_speed": "max",
    "min_corner_speed": "min",
    "ground_speed": "avg",
    "tyre_fl": "max",
    "tyre_fr": "max",
    "tyre_rl": "max",
    "tyre_rr": "max",
    "fuel": "max",
}

Reducer = str | Callable[[str], Column]


def reducer_column(channel: str, reducer: Reducer, order: str = "seq") -> Column:
    """The aggregate for one channel.

    A reducer is a name (max, min, first, last, avg), a grouped-aggregate Pandas UDF, or a function
    from the channel's column name to an aggregate Column of built-in functions; "first"
    and "last" follow sample order.
    """
    if callable(reducer):
        return reducer(channel)
    c = F.col(channel)
    named = {
        "max": lambda: F.max(c),
        "min": lambda: F.min(c),
        "avg": lambda: F.avg(c),
        "first": lambda: F.min_by(c, F.col(order)),
        "last": lambda: F.max_by(c, F.col(order)),
    }
    if reducer not in named:
        raise ValueError(f"unknown reducer {reducer!r} for {channel}; use one of {sorted(named)} or a function")
    return named[reducer]()


def segment_lap_runs(samples: DataFrame, chunk_rows: int) -> DataFrame:
    """Number the runs of consecutive samples with the same lap, per race in seq order.

    run is 1 on a race's first sample and grows by one whenever the lap differs from the
    previous sample's lap, so a lap number that comes back starts a new run.  Rows
    repeating (race_id, seq) count once.  Keeps every input column and adds ``run``.
    """
    x = scan.with_chunk(samples, "race_id", "seq", chunk_rows)
    x = scan.drop_repeats(x, "race_id", "seq")
    x = scan.previous_values(x, "race_id", "seq", ["lap"])
    change = F.when(F.col("lap").eqNullSafe(F.col("prev_lap")), 0).otherwise(1)
    x = scan.running_sum(x, "race_id", "seq", change, "run")
    return x.withColumn("run", F.col("run").cast("int")).drop("prev_lap", scan.CHUNK)


def reduce_runs(runs: DataFrame, rules: Mapping[str, Reducer] | None = None) -> DataFrame:
    """Reduce samples tagged with ``run`` to one row per (race_id, run).

    Channels not named in `rules` keep the default reducer.  Grouped-aggregate Pandas
    UDFs given as reducers cannot share an aggregation with built-in aggregates, so they
    are computed in their own aggregation and joined back on (race_id, run).
    """
    rules = {**DEFAULT_REDUCERS, **(rules or {})}
    unknown = set(rules) - set(SAMPLE_COLUMNS)
    if unknown:
        raise ValueError(f"no such channels: {sorted(unknown)}")
    builtin, pandas_aggs = {}, {}
    for channel in SAMPLE_COLUMNS:
        col = reducer_column(channel, rules[channel])
        # Spark marks every UDF with its kind
        (pandas_aggs if hasattr(rules[channel], "evalType") else builtin)[channel] = col
    keys = ["race_id", "run"]
    out = runs.groupBy(*keys).agg(*[c.alias(n) for n, c in builtin.items()])
    for name, col in pandas_aggs.items():
        out = out.join(runs.groupBy(*keys).agg(col.alias(name)), keys, "inner")
    return out.select(*keys, *[F.col(c) for c in SAMPLE_COLUMNS])


def reduce_laps(samples: DataFrame, chunk_rows: int, rules: Mapping[str, Reducer] | None = None) -> DataFrame:
    """One row per race and lap run, the final partial lap included, with per-channel reducers."""
    reduced = reduce_runs(segment_lap_runs(samples, chunk_rows), rules)
    return reduced.withColumn("lap", F.col("lap").cast("int"))


def lap_times(laps: DataFrame, chunk_rows: int) -> DataFrame:
    """Each run's end time minus the previous run's end time, per race in run order; 0 before the first.

    `laps` is the output of reduce_laps.  Returns race_id, run, lap, lap_time_s.
    """
    x = scan.with_chunk(laps, "race_id", "run", chunk_rows)
    x = scan.previous_values(x, "race_id", "run", ["time_s"])
    return x.select(
        "race_id",
        "run",
        "lap",
        (F.col("time_s") - F.coalesce(F.col("prev_time_s"), F.lit(0.0))).alias("lap_time_s"),
    )


# Reference SQL (DuckDB dialect) over stint_samples, with plain windows over whole races.

_RUNS_CTE = """
WITH d AS (SELECT DISTINCT * FROM stint_samples),
flagged AS (
  SELECT *, CASE WHEN lap IS NOT DISTINCT FROM lag(lap) OVER (PARTITION BY race_id ORDER BY seq) THEN 0 ELSE 1 END AS f
  FROM d
),
runs AS (
  SELECT *, CAST(sum(f) OVER (PARTITION BY race_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS run
  FROM flagged
),
reduced AS (
  SELECT race_id, run, max(time_s) AS time_s, arg_min(lap, seq) AS lap,
         max(max_straight_speed) AS max_straight_speed, min(min_corner_speed) AS min_corner_speed,
         avg(ground_speed) AS ground_speed, max(tyre_fl) AS tyre_fl, max(tyre_fr) AS tyre_fr,
         max(tyre_rl) AS tyre_rl, max(tyre_rr) AS tyre_rr, max(fuel) AS fuel
  FROM runs GROUP BY race_id, run
)
"""

SEGMENT_LAP_RUNS_SQL = _RUNS_CTE + """
SELECT race_id, seq, lap, run FROM runs
"""

REDUCE_LAPS_SQL = _RUNS_CTE + """
SELECT * FROM reduced
"""

LAP_TIMES_SQL = _RUNS_CTE + """
SELECT race_id, run, lap, time_s - coalesce(lag(time_s) OVER (PARTITION BY race_id ORDER BY run), 0.0) AS lap_time_s
FROM reduced
"""
