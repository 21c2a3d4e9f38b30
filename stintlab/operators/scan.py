"""Order-dependent scans over long series without putting a whole series in one task.

A window partitioned only by race sends every sample of a race to one task, and one
race may hold a large share of all samples.  These helpers cut each series into chunks
of consecutive order values (``floor(order / size)``), do the order-dependent work with
a window partitioned by (key, chunk), and carry the state that crosses a chunk border
through a summary table with one row per chunk.  The summary is tiny next to the input,
so the only wide step on the samples is the shuffle on (key, chunk), which spreads a
long race over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
# How one_per_key deals rows out: about this many to a task, in blocks of this many order values.
ROWS_PER_TASK = 250_000
BLOCK = 1 << 14


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_chunk(df: DataFrame, key, order: str, size: int) -> DataFrame:
    """Add the chunk number of each row (consecutive blocks of `size` order values) and
    hash-partition the rows on (key, chunk).

    The explicit repartition matters: a window over (key, chunk) is also satisfied by
    input already partitioned on the key alone (say, after a join on it), which would
    put a whole series back into one task.  Every helper below then runs on this
    partitioning without another shuffle.
    """
    x = df.withColumn(CHUNK, F.floor(F.col(order) / F.lit(int(size))).cast("long"))
    return x.repartition(*_keys(key), CHUNK)


def chunk_window(key, order: str):
    return Window.partitionBy(*_keys(key), CHUNK).orderBy(order)


def drop_repeats(df: DataFrame, key, order: str) -> DataFrame:
    """Keep one row per (key, order); rows repeating it must be copies.  Needs CHUNK."""
    w = chunk_window(key, order)
    repeat = F.coalesce(F.lag(order).over(w) == F.col(order), F.lit(False))
    return df.withColumn("_repeat", repeat).filter(~F.col("_repeat")).drop("_repeat")


def one_per_key(df: DataFrame, key, order: str) -> DataFrame:
    """One row per (key, order), in any type and with nulls; rows repeating it must be copies.

    Rows are dealt out by key and block of order values before they are compared, so a task holds its
    share of them and not every distinct row of the files it reads.  They are counted first: more rows
    make more tasks, not larger ones.  Blocks are small, so that one long series spreads evenly, yet keep
    neighbouring rows together, so that grouping them afterwards combines within each task.
    """
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_TASK))
    dealt = df.withColumn(CHUNK, F.floor(F.col(order) / F.lit(BLOCK)).cast("long")).repartition(tasks, *_keys(key), CHUNK)
    return dealt.dropDuplicates([*_keys(key), CHUNK, order]).drop(CHUNK)


def previous_values(df: DataFrame, key, order: str, cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: the value of c on the row before, in order, within the key.

    Null on the first row of a key.  Needs CHUNK and distinct (key, order).
    """
    keys = _keys(key)
    w = chunk_window(keys, order)
    x = df.withColumn("_head", F.lag(order).over(w).isNull())
    x = x.withColumns({f"_lp_{c}": F.lag(c).over(w) for c in cols})
    tails = x.groupBy(*keys, CHUNK).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_tail"))
    carry = tails.withColumn("_carry", F.lag("_tail").over(Window.partitionBy(*keys).orderBy(CHUNK))).drop("_tail")
    x = x.join(carry, keys + [CHUNK], "left")
    out = x.withColumns(
        {f"{prefix}{c}": F.when(F.col("_head"), F.col("_carry").getField(c)).otherwise(F.col(f"_lp_{c}")) for c in cols}
    )
    return out.drop("_head", "_carry", *[f"_lp_{c}" for c in cols])


def running_sum(df: DataFrame, key, order: str, value: Column | str, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over the key's rows up to and including this row.  Needs CHUNK."""
    keys = _keys(key)
    value = F.col(value) if isinstance(value, str) else value
    w = chunk_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = df.withColumn("_v", value).withColumn("_local", F.sum("_v").over(w))
    totals = x.groupBy(*keys, CHUNK).agg(F.sum("_v").alias("_total"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    x = x.join(offsets, keys + [CHUNK], "left")
    return x.withColumn(name, F.col("_local") + F.col("_offset")).drop("_v", "_local", "_offset")


def last_non_null_before(df: DataFrame, key, order: str, value: Column | str, name: str) -> DataFrame:
    """Add `name`: the latest non-null `value` on an earlier row of the key (null if none).  Needs CHUNK."""
    keys = _keys(key)
    value = F.col(value) if isinstance(value, str) else value
    w = chunk_window(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    x = df.withColumn("_v", value).withColumn("_local", F.last("_v", ignorenulls=True).over(w))
    tails = x.groupBy(*keys, CHUNK).agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col(order))).alias("_tail")
    )
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.withColumn("_carry", F.last("_tail", ignorenulls=True).over(before)).drop("_tail")
    x = x.join(carry, keys + [CHUNK], "left")
    return x.withColumn(name, F.coalesce(F.col("_local"), F.col("_carry"))).drop("_v", "_local", "_carry")
