"""Pit-stop detection from the direction changes of a channel in sample order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab.operators import scan


def direction_edges(samples: DataFrame, channel: str, direction: str, chunk_rows: int) -> DataFrame:
    """Samples where `channel` starts moving in `direction` after moving the other way.

    Per race in seq order, s = sign of the change from the previous sample; samples with
    no change keep the state.  With direction "falling" a sample is emitted when s < 0 and
    the last non-zero s before it was > 0, the start counting as > 0: on fuel this is the
    first burn after the start and the resumed burn after each refuel, on tyre wear a
    tyre change.  "rising" is the mirror image and finds the refuel itself.  Rows
    repeating (race_id, seq) count once.  Returns race_id, seq, lap.
    """
    if direction not in ("falling", "rising"):
        raise ValueError("direction must be 'falling' or 'rising'")
    want = -1 if direction == "falling" else 1
    x = scan.with_chunk(samples.select("race_id", "seq", "lap", channel), "race_id", "seq", chunk_rows)
    x = scan.drop_repeats(x, "race_id", "seq")
    x = scan.previous_values(x, "race_id", "seq", [channel])
    x = x.withColumn("_s", F.signum(F.col(channel) - F.col(f"prev_{channel}")).cast("int"))
    x = scan.last_non_null_before(x, "race_id", "seq", F.when(F.col("_s") != 0, F.col("_s")), "_state")
    emitted = (F.col("_s") == want) & (F.coalesce(F.col("_state"), F.lit(-want)) == -want)
    return x.filter(emitted).select("race_id", "seq", "lap")


def fuel_pit_edges(samples: DataFrame, chunk_rows: int, direction: str = "falling") -> DataFrame:
    """Fuel pit-stop detector; see direction_edges."""
    return direction_edges(samples, "fuel", direction, chunk_rows)


def refuel_edges(samples: DataFrame, chunk_rows: int) -> DataFrame:
    """The refuel itself: the first rise in fuel after the start and after every fall."""
    return direction_edges(samples, "fuel", "rising", chunk_rows)


def tyre_pit_edges(samples: DataFrame, chunk_rows: int, wheel: str = "fl") -> DataFrame:
    """Tyre changes on one wheel (fl, fr, rl or rr): a fall in its wear reading."""
    if wheel not in ("fl", "fr", "rl", "rr"):
        raise ValueError("wheel must be one of fl, fr, rl, rr")
    edges = direction_edges(samples, f"tyre_{wheel}", "falling", chunk_rows)
    return edges.withColumn("wheel", F.lit(wheel))


# Reference SQL (DuckDB dialect) over race_samples: the edge rule with plain windows.


def _edges_sql(channel: str, want: int, extra: str = "") -> str:
    return f"""
WITH d AS (SELECT DISTINCT race_id, seq, lap, {channel} AS v FROM race_samples),
s AS (SELECT *, sign(v - lag(v) OVER (PARTITION BY race_id ORDER BY seq)) AS s FROM d),
st AS (
  SELECT *, last_value(CASE WHEN s <> 0 THEN s END IGNORE NULLS)
            OVER (PARTITION BY race_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS state
  FROM s
)
SELECT race_id, seq, lap{extra} FROM st WHERE s = {want} AND coalesce(state, {-want}) = {-want}
"""


FUEL_PIT_EDGES_SQL = _edges_sql("fuel", -1)
REFUEL_EDGES_SQL = _edges_sql("fuel", 1)
TYRE_PIT_EDGES_SQL = _edges_sql("tyre_fl", -1, ", 'fl' AS wheel")
