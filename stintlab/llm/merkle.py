"""A Merkle tree over a dataset: one hash vouches for every row, and short proofs vouch for single rows.

Rows are leaves, ordered within their group.  Runs of `arity` consecutive nodes become the next
level's nodes until one node is left, the group's subroot; the subroots make a tree of the same
kind, whose top is the root.

All nodes of a level are handled at once: a node's siblings have indices that follow from its
own, so equijoins of the level with itself bring them together, and the rows of each run's
first slot emit the parents.  A group that holds most rows is spread by index like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintlab.session import materialize
from stintlab.sources.tables import table_path

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of `parts` laid end to end; nulls add nothing."""
    return F.sha2(F.concat_ws("", *parts), 256)


def field(value: Column) -> Column:
    """A value as its leaf holds it: its UTF-8 size, a colon and its text, or - if it is null.

    The size keeps values that would read alike when laid end to end apart.
    """
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(columns: Sequence[str | Column] = LEAF_COLUMNS) -> Column:
    """The leaf of a row."""
    return digest(*[field(F.col(c) if isinstance(c, str) else c) for c in columns])


def number_leaves(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add `tree`, the number from 0 of a row's group, `index`, its place from 0 there, and `size`, the group's rows.

    The rows are range-sorted over all tasks, so a large group is cut into even slices.  Each task
    numbers its own rows, and one small row for each task and group adds what lies before them.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = placed.withColumn("_at", F.monotonically_increasing_id())
    placed = materialize(rows.sparkSession, placed.withColumn("_part", F.shiftright("_at", 33)), "merkle-sorted")
    slices = placed.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    in_order = whole.orderBy("_part")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        "*",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(whole).alias("size"),
        F.when(F.row_number().over(in_order) == 1, 1).alias("_begins"),
    )
    # a group's number: the groups that begin in earlier tasks, then those before it in its own
    begun = slices.groupBy("_part").agg(F.count("_begins").alias("_begun"))
    tasks = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begun = begun.select("_part", F.coalesce(F.sum("_begun").over(tasks), F.lit(0)).alias("_groups"))
    number = F.count("_begins").over(Window.partitionBy("_part").orderBy("_first")) + F.col("_groups") - 1
    slices = slices.join(begun, "_part").withColumn("_number", F.when(F.col("_begins") == 1, number))
    slices = slices.select(
        F.col(group).alias("_group"),
        F.col("_part").alias("_slice"),
        (F.col("_before") - F.col("_first")).alias("_shift"),
        "size",
        F.max("_number").over(whole).alias("tree"),
    )
    here = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_slice"))
    numbered = placed.join(slices, here).withColumn("index", F.col("_at") + F.col("_shift"))
    return numbered.drop("_at", "_part", "_group", "_slice", "_shift")


def sibling_index(shift: int, arity: int) -> Column:
    """The index of a node's sibling `shift` slots on, counted round its run."""
    if arity == 2:
        return F.col("index").bitwiseXOR(F.lit(1))
    slot = F.col("index") % arity
    return F.col("index") - slot + (slot + shift) % arity


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add `before` and `after`: the hashes of a node's siblings to its left and right, laid end to end."""
    found, before, after = nodes, [], []
    for shift in range(1, arity):
        sibling = nodes.select(
            F.col("tree").alias("_tree"), F.col("index").alias("_index"), F.col("hash").alias(f"_sibling{shift}")
        )
        beside = (F.col("tree") == F.col("_tree")) & (sibling_index(shift, arity) == F.col("_index"))
        found = found.join(sibling, beside, "left").drop("_tree", "_index")
        round_the_end = F.col("index") % arity + shift >= arity
        before.append(F.when(round_the_end, F.col(f"_sibling{shift}")))
        after.append(F.when(~round_the_end, F.col(f"_sibling{shift}")))
    return found.select(*nodes.columns, F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def climb(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """Build every tree of `leaves` (tree, index, size, hash and further columns) at once.

    Returns the levels from the leaves up, each with its nodes' siblings, and the top node of every
    tree (tree, hash, height).  The number of levels grows with the logarithm of the largest tree.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves
    tops = leaves.where("size = 1").select("tree", "hash", F.lit(0).alias("height"))
    while largest > 1:
        level = materialize(leaves.sparkSession, with_siblings(nodes.where("size > 1"), arity), "merkle-level")
        levels.append(level)
        nodes = level.where(F.col("index") % arity == 0).select(
            "tree",
            F.expr(f"index div {arity}").alias("index"),
            F.expr(f"(size + {arity - 1}) div {arity}").alias("size"),
            digest(F.col("hash"), F.col("after")).alias("hash"),
        )
        tops = tops.unionByName(nodes.where("size = 1").select("tree", "hash", F.lit(len(levels)).alias("height")))
        largest = -(-largest // arity)
    return levels, tops


def descend(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """Add to every leaf its tree's columns of `tops`, and `path`: its steps to the root.

    `tops` has tree, height, the `path` from the tree's top on, and any further columns.  A step holds
    the siblings on one level (before, after).  From the top down, a node's path is its own step
    and its parent's path.
    """
    given = [c for c in tops.columns if c not in ("tree", "height", "path")]

    def top_nodes(height: int) -> DataFrame:
        return tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("index"), "path", *given)

    found = top_nodes(len(levels))
    for height in reversed(range(len(levels))):
        parents = found.select("tree", F.col("index").alias("_parent"), F.col("path").alias("_path"), *given)
        nodes = levels[height].withColumn("_parent", F.expr(f"index div {arity}")).join(parents, ["tree", "_parent"])
        path = F.concat(F.array(F.struct("before", "after")), "_path").alias("path")
        if height:
            found = nodes.select("tree", "index", path, *given).unionByName(top_nodes(height))
        else:
            found = nodes.select(*leaves.columns, path, *given)
    alone = leaves.where("size = 1").join(top_nodes(0).drop("index"), "tree").select(*leaves.columns, "path", *given)
    return found.unionByName(alone) if levels else alone


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that `leaf` leads to by the siblings in `path`."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda h, step: digest(step.before, h, step.after))


def manifest(rows: DataFrame, group: str = "source", order: Sequence[str] = ("doc_id",), arity: int = 3) -> DataFrame:
    """Add to every row of `rows` its `subroot`, the dataset's `root`, and the `path` that proves it.

    `rows` has a column `hash`, the row's leaf (see row_hash), and may have others but for the names
    that this module adds.  Groups follow each other by `group`, nulls first, and a group's rows by `order`;
    rows alike in both follow their hashes, so the root doesn't depend on how the rows were stored.
    A null is a group or place of its own kind, repeated rows are leaves like any other, and an
    empty table gives no rows.
    """
    spark = rows.sparkSession
    leaves = materialize(spark, number_leaves(rows, group, [*order, "hash"]), "merkle-leaves")
    levels, tops = climb(leaves, arity)
    subroots = tops.select(
        F.lit(0).cast("long").alias("tree"),
        F.col("tree").alias("index"),
        "hash",
        F.col("height").alias("below"),
        F.count("*").over(Window.partitionBy(F.lit(0))).alias("size"),
    )
    subroots = materialize(spark, subroots, "merkle-subroots")
    upper, root = climb(subroots, arity)
    root = root.select("tree", "height", F.array().cast(_STEPS).alias("path"), F.col("hash").alias("root"))
    tops = descend(subroots, upper, root, arity).select(
        F.col("index").alias("tree"), F.col("below").alias("height"), "path", F.col("hash").alias("subroot"), "root"
    )
    return descend(leaves, levels, materialize(spark, tops, "merkle-tops"), arity).drop("tree", "index", "size")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the root, half of them after their line breaks were deleted.

    A document that had line breaks then no longer leads to the root, so `verified` is false.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    received = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id",
        "source",
        row_hash().alias("hash"),
        row_hash([received if c == "text" else c for c in LEAF_COLUMNS]).alias("received"),
    )
    proven = manifest(materialize(spark, leaves, "merkle-hashes"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step.before, step.after)), "")
    return proven.select(
        "doc_id",
        F.col("hash").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        fold("received", "path").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
