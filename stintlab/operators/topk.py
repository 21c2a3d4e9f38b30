"""Exact top-k per group without sending a large group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, salt_of: Column, rank_name: str = "rank",
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Rows ranked 1..k within each group by `order`, ranks numbered without gaps.

    First every (group, salt) slice keeps its own top k, then the group ranks the at most
    k * salts survivors.  The order must be total (end it with a unique column) so the
    result is exact and stable; `salt_of` must be a deterministic column of the row.
    """
    group = list(group)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(salts)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    ranked = local.withColumn(rank_name, F.row_number().over(w2).cast("int")).filter(F.col(rank_name) <= k)
    return ranked.drop("_salt", "_r")
