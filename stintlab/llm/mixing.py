"""Mixing of sources to target weights by subset sums over exact document lengths.

Each source has a budget of words.  Whole passes over its documents use up most of it; the rest is
a subset-sum problem on the source's length counts: the same share of the documents of every length
comes close, a bounded knapsack over the lengths still free closes the gap, exactly where the
lengths allow it.  Which documents of a length are taken is decided by a seeded hash, so a rerun
takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintlab.session import materialize
from stintlab.sources.tables import table_path

WEIGHTS = (5.0, 2.0, 1.0)
#: No source, and no document, is repeated beyond this many times its size.
MOST_PASSES = 2
#: Words up to which the knapsack is solved; a greedy step brings the gap below it.
KNAPSACK_WORDS = 1 << 15
#: Documents of one source and length are ranked in so many parts by their hash.
_PARTS = 1 << 12


def word_count(text: str = "text"):
    """Runs of characters other than space and the control characters tab to carriage return; 0 for null."""
    spaces = " \t\n\x0b\f\r"
    marked = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.translate(marked, spaces, "")).cast("long")


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float) -> list[float]:
    """`total` shared by weight; what exceeds MOST_PASSES times a size is shared again among the others."""
    targets = np.zeros(len(sizes))
    caps, weights = MOST_PASSES * np.array(sizes, float), np.array(weights, float)
    free = caps > 0
    while free.any():
        left = total - caps[~free].sum()
        share = left * weights / weights[free].sum()
        over = free & (share > caps)
        if not over.any():
            targets[free] = share[free]
            break
        free &= ~over
    targets[~free] = caps[~free]
    return targets.tolist()


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near `budget` as possible from below.

    `lengths` are distinct and positive; at most `counts` of each are taken.
    """
    total = int(lengths @ counts)
    if total <= budget:
        return counts.copy()
    # What the knapsack can cover is left to it whole.
    taken = np.floor(counts * (max(0, budget - KNAPSACK_WORDS) / total)).astype(np.int64)
    gap = budget - int(lengths @ taken)
    for i in np.argsort(-lengths, kind="stable"):
        if gap <= KNAPSACK_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (gap - KNAPSACK_WORDS) // int(lengths[i]) + 1, gap // int(lengths[i]))
        taken[i] += more
        gap -= more * int(lengths[i])
    # Bit s of `reached` says that some choice of free documents has s words.  A sum remembers
    # the step that first reached it, and steps only build on earlier ones.
    gap = min(gap, KNAPSACK_WORDS)
    reached, within, step_of, steps = 1, (1 << gap + 1) - 1, {}, []
    for i in np.argsort(lengths, kind="stable"):
        length, free = int(lengths[i]), min(int(counts[i] - taken[i]), gap // int(lengths[i]))
        copies = 1
        while free > 0 and not reached >> gap & 1:
            copies = min(copies, free)
            new = reached << copies * length & within & ~reached
            reached |= new
            for s in np.flatnonzero(np.unpackbits(np.frombuffer(new.to_bytes(gap // 8 + 1, "little"), np.uint8), bitorder="little")):
                step_of[int(s)] = len(steps)
            steps.append((i, copies))
            free -= copies
            copies *= 2
    at = reached.bit_length() - 1
    while at:
        i, copies = steps[step_of[at]]
        taken[i] += copies
        at -= copies * int(lengths[i])
    return taken


def mix(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = WEIGHTS, seed: int = 13) -> DataFrame:
    """How often to take each document of `docs` (doc_id, text, source) so that the sources meet their weights.

    Sources, in the order of their names' code points with null last, weigh `weights` in turn and
    together get `share` times all words.  Returns one row per row of `docs`: doc_id, source, size (its
    words), source_size, target (its source's words in the mix) and taken (its words in the
    mix, a multiple of its size).  Repeated rows count separately; a text without words is
    taken 0 times.  Only one total per source reaches the driver.
    """
    spark = docs.sparkSession
    sizes = docs.select("doc_id", "source", word_count().alias("size"), F.monotonically_increasing_id().alias("row"))
    sizes = materialize(spark, sizes, "mixing-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    totals = sorted(totals.itertuples(index=False, name=None), key=lambda t: (t[0] is None, t[0] or ""))
    names, source_sizes = [t[0] for t in totals], [int(t[1]) for t in totals]
    turns = [weights[i % len(weights)] for i in range(len(names))]
    targets = target_sizes(source_sizes, turns, share * sum(source_sizes))
    sources = spark.createDataFrame(
        list(zip(names, source_sizes, targets)), "source string, source_size long, target double"
    )

    def choose(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("size", ignore_index=True)
        size, target = int(frame["source_size"].iloc[0]), float(frame["target"].iloc[0])
        passes = min(MOST_PASSES, int(target // size))
        extra = fit_budget(frame["size"].to_numpy(), frame["n"].to_numpy(), int(round(target - passes * size)))
        return pd.DataFrame({"source": frame["source"], "size": frame["size"], "passes": passes, "extra": extra})

    histogram = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    same_source = F.col("h.source").eqNullSafe(F.col("s.source"))
    plan = (
        histogram.alias("h")
        .join(sources.alias("s"), same_source)
        .select("h.source", "size", "n", "source_size", "target")
        .groupBy("source")
        .applyInPandas(choose, "source string, size long, passes long, extra long")
    )
    plan = materialize(spark, plan, "mixing-plan")

    # The `extra` documents with the smallest hashes: parts below the limit count whole, one part is ranked.
    ranked = sizes.withColumn("hash", F.xxhash64("doc_id", F.lit(seed)))
    ranked = ranked.withColumn("part", F.shiftright("hash", 52)).drop("source_size")
    group = ["source", "size"]
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranked.where("size > 0").groupBy(*group, "part").agg(F.count("*").alias("n"))
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    parts = parts.alias("p").join(
        plan.alias("q"), F.col("p.source").eqNullSafe(F.col("q.source")) & (F.col("p.size") == F.col("q.size"))
    )
    parts = parts.select("p.source", "p.size", "part", "passes", (F.col("extra") - F.col("before")).alias("room"), "n")
    placed = ranked.alias("r").join(
        parts.alias("p"),
        F.col("r.source").eqNullSafe(F.col("p.source"))
        & (F.col("r.size") == F.col("p.size"))
        & (F.col("r.part") == F.col("p.part")),
        "left",
    )
    placed = placed.select(
        "r.doc_id", "r.source", "r.size", "row", "hash", "r.part", F.coalesce("passes", F.lit(0)).alias("passes"), "room", "n"
    )
    split = F.coalesce((F.col("room") > 0) & (F.col("room") < F.col("n")), F.lit(False))
    order = Window.partitionBy(*group, "part").orderBy("hash", "row")
    whole = placed.where(~split).withColumn("again", F.coalesce((F.col("room") >= F.col("n")).cast("long"), F.lit(0)))
    cut = placed.where(split).withColumn("again", (F.row_number().over(order) <= F.col("room")).cast("long"))
    taken = (F.col("size") * (F.col("passes") + F.col("again"))).alias("taken")
    return (
        whole.unionByName(cut)
        .alias("t")
        .join(sources.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
        .select("doc_id", "t.source", "size", "source_size", "target", taken)
    )


def take(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = WEIGHTS, seed: int = 13) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as mix() takes it.

    Rows with the same doc_id (or none) are taken equally often: as the most favoured of them.
    """
    times = (
        mix(docs, share, weights, seed)
        .where("taken > 0")
        .groupBy(F.col("doc_id").alias("taken_id"))
        .agg(F.max(F.expr("int(taken div size)")).alias("times"))
    )
    repeats = times.select("taken_id", F.explode(F.array_repeat(F.lit(0), F.col("times"))))
    return docs.join(repeats, docs.doc_id.eqNullSafe(repeats.taken_id)).select(*[docs[c] for c in docs.columns])


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources of all documents."""
    return mix(spark.read.parquet(table_path(folder, "documents")))
