"""Ranks within groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintlab.session import checkpoint


def add_position(rows: DataFrame, by: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add `name`: a row's place, from 1, among the rows with the same `by` columns, in `order`.

    The rows are range-sorted over all tasks, which cuts a large group into even slices.  Each task
    numbers its own rows, and a table with one row for each task and group adds what lies before.
    `order` must tell a group's rows apart, or their places are arbitrary; nulls form groups, too.
    """
    placed = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    placed = checkpoint(placed.withColumn("_at", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_at", 33))
    slices = placed.groupBy(*by, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1
    slices = slices.select(*[F.col(c).alias(f"_by_{c}") for c in by], F.col("_part").alias("_slice"), before.alias("_shift"))
    here = F.col("_part") == F.col("_slice")
    for c in by:
        here = here & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    return placed.join(slices, here).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(name))
