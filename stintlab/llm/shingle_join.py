"""Exact similarity join of documents on their word shingles, and the groups that it links.

Documents and shingles form a sparse 0/1 matrix.  Its product with its own transpose counts
the shingles that two documents share, from which their Jaccard similarity follows.  The product
is taken in blocks, and size bounds keep all but a few pairs out of it:

1.  Documents with equal shingle sets count as one row, named by a hash of the set.
2.  The columns are dealt out in blocks.  Each block finds the columns with two rows or more;
    only these can add to an overlap.  A row that shares too few columns with all others
    together to reach the similarity, given its size, is dropped.
3.  Of each row left, the rarest columns are its key columns: so many that two similar rows must
    have one in common.  The rows of a key column go to the block of its most typical row, so
    that copies of one text meet in one block.
4.  A block multiplies its rows: first the typical row by all, then each row not linked to it
    by all.  Large blocks are split into parts, and the typical row goes to each of them.  Only
    the rows that their own part leaves apart from the typical row go on to the other parts, so
    copies of one text are sent once however many they are.  A block returns no more links than
    join its rows into their groups.

Columns that a large share of rows have (a licence, a common passage) come last in the order of
columns and are never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.llm.components import components
from stintlab.llm.shingles import mixed, shingle_set
from stintlab.session import materialize
from stintlab.sources.tables import table_path

#: Links need 100 * shared shingles >= SIMILARITY * shingles in either.
SIMILARITY = 75
#: Cells (row and column) that one task holds when columns are counted, and one part of a block when rows are multiplied.
BLOCK_CELLS = 4_000_000
TILE_CELLS = 2_000_000
#: A column is common if at least one row in so many has it.
COMMON = 500
_SLICE_CELLS = 1_000_000


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles, as a signed integer."""
    with np.errstate(over="ignore"):
        total = mixed(shingles).sum(dtype=np.uint64) * np.uint64(3) + np.uint64(len(shingles))
    return int(mixed(np.array([total]))[0].view(np.int64))


def shingle_rows(docs: DataFrame, words: int = 5, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Name and size of each document's shingle set: the `keys` (long), n_shingles, set_id (null without words).

    The first row of each batch also lists the shingles that are common in that batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"].to_pylist()]
            names = [set_name(s) if len(s) else None for s in sets]
            distinct = list(dict(zip(names, sets)).values())
            columns, counts = np.unique(np.concatenate(distinct), return_counts=True) if sets else ((), ())
            often = counts >= max(8, len(distinct) // COMMON) if sets else ()
            common = [[] for _ in sets]
            shares = [[] for _ in sets]
            if sets:
                common[0], shares[0] = columns[often].view(np.int64), counts[often].astype(np.int64)
            yield pa.record_batch(
                {
                    **{key: batch[key] for key in keys},
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "set_id": pa.array(names, pa.int64()),
                    "common": pa.array(common, pa.list_(pa.int64())),
                    "shares": pa.array(shares, pa.list_(pa.int64())),
                }
            )

    schema = "n_shingles long, set_id long, common array<long>, shares array<long>"
    return docs.select(*keys, "text").mapInArrow(run, ", ".join([*(f"{key} long" for key in keys), schema]))


#: Cells dealt out in few rows: for each block, the rows (sets) with their sizes, and the cells of each in turn.
#: A count says how many rows have the cell's column, or 0 if that is not known yet.
CELLS = "block int, sets array<long>, sizes array<long>, lengths array<long>, cells array<long>, counts array<int>"
_MANY = np.iinfo(np.int32).max


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values))


def _pack(block: np.ndarray, rows: np.ndarray, cells: np.ndarray, counts: np.ndarray, names, sizes) -> pa.RecordBatch:
    """CELLS of the given cells; `rows` index `names` and `sizes`, and ascend."""
    order = np.argsort(block, kind="stable")
    block, rows, cells, counts = (x[order] for x in (block, rows, cells, counts))
    new_row = np.flatnonzero((np.diff(block, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
    new_block = np.flatnonzero(np.diff(block[new_row], prepend=-1))
    row_ends = np.append(new_block, len(new_row))[1:]
    cell_ends = np.append(new_row, len(cells))[row_ends]
    columns = [
        pa.array(block[new_row][new_block], pa.int32()),
        _lists(names[rows[new_row]], row_ends),
        _lists(sizes[rows[new_row]], row_ends),
        _lists(np.diff(np.append(new_row, len(cells))), row_ends),
        _lists(cells.view(np.int64), cell_ends),
        _lists(counts.astype(np.int32), cell_ends),
    ]
    return pa.record_batch(columns, names=[c.split()[0] for c in CELLS.split(", ")])


def _unpack(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...] | None:
    """rows, cells, counts, names, sizes of all `batches`, as _pack takes them but in any order; None without cells."""
    parts = [[batch[i].flatten().to_numpy() for i in range(1, 6)] for batch in batches]
    if not parts:
        return None
    sets, sizes, lengths, cells, counts = map(np.concatenate, zip(*parts))
    names, row = np.unique(sets, return_inverse=True)
    size = np.zeros(len(names), np.int64)
    size[row] = sizes
    return np.repeat(row.astype(np.int32), lengths), cells, counts, names, size


def column_blocks(docs: DataFrame, common: np.ndarray, blocks: int, words: int) -> DataFrame:
    """CELLS of all documents dealt out by column; the cells of `common` columns stay together by row."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def dealt(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        names, sizes = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()])
        cells, rows = np.concatenate(list(sets.values())), np.repeat(np.arange(len(sets)), sizes)
        is_common = np.isin(cells, shared.value)
        by_column = ((cells >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        block = np.where(is_common, names[rows] % blocks, by_column)
        return _pack(block, rows, cells, np.where(is_common, _MANY, 0), names, sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, held = {}, 0
            for text in batch["text"]:
                found = shingle_set(text.as_py(), words)
                if len(found):
                    sets[set_name(found)] = found
                    held += len(found)
                if held >= _SLICE_CELLS:
                    yield dealt(sets)
                    sets, held = {}, 0
            if sets:
                yield dealt(sets)

    return docs.select("text").mapInArrow(run, CELLS)


def shared_columns(dealt: DataFrame, blocks: int) -> DataFrame:
    """The rows that share enough columns with others to be similar to any: set_id, n_shingles, and
    the shared columns with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (found := _unpack(batches)) is None:
            return
        rows, cells, counts, names, sizes = found
        order = np.lexsort((rows, cells))
        rows, cells, counts = rows[order], cells[order], counts[order]
        first = np.append(True, (cells[1:] != cells[:-1]) | (rows[1:] != rows[:-1]))
        rows, cells, counts = rows[first], cells[first], counts[first]
        starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
        own = np.diff(np.append(starts, len(cells)))
        counts = np.maximum(counts, np.repeat(own, own))
        several = np.flatnonzero(counts > 1)
        several = several[np.argsort(rows[several], kind="stable")]
        rows = rows[several]
        yield _pack(names[rows] % blocks, rows, cells[several], counts[several], names, sizes)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (found := _unpack(batches)) is None:
            return
        rows, cells, counts, names, sizes = found
        held = np.bincount(rows, minlength=len(names))
        able = 100 * held >= SIMILARITY * sizes
        order = np.flatnonzero(able[rows])
        order = order[np.argsort(rows[order], kind="stable")]
        ends = np.cumsum(held[able])
        yield pa.record_batch(
            {
                "set_id": pa.array(names[able]),
                "n_shingles": pa.array(sizes[able]),
                "columns": _lists(cells[order], ends),
                "counts": _lists(counts[order], ends),
            }
        )

    # By number, not by hash, so that each task gets one block.
    counted = dealt.repartitionById(blocks, "block").mapInArrow(count, CELLS)
    return counted.repartitionById(blocks, "block").mapInArrow(
        gather, "set_id long, n_shingles long, columns array<long>, counts array<int>"
    )


class Product:
    """Rows (set_id, n_shingles, columns) to multiply by each other, and the links that join them into groups."""

    def __init__(self, rows: pd.DataFrame):
        self.names, self.sizes = rows["set_id"].to_numpy(), rows["n_shingles"].to_numpy()
        self.lengths = rows["columns"].map(len).to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        distinct, self.cells = np.unique(np.concatenate(rows["columns"].to_list()), return_inverse=True)
        self.marked = np.zeros(len(distinct), bool)
        self.group = np.arange(len(rows))
        self.links: list[tuple[int, int]] = []

    def multiply(self, row: int) -> None:
        """Link `row` with all rows similar to it that are not in its group yet."""
        own = self.cells[self.starts[row] : self.starts[row] + self.lengths[row]]
        self.marked[own] = True
        overlap = np.add.reduceat(self.marked[self.cells], self.starts, dtype=np.int64)
        self.marked[own] = False
        similar = 100 * overlap >= SIMILARITY * (self.sizes + self.sizes[row] - overlap)
        group = self.group
        for other in np.flatnonzero(similar & (group != group[row])):
            if group[other] != group[row]:
                self.links.append((self.names[row], self.names[other]))
                group[group == group[other]] = group[row]


def links_in_part(part: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join the rows of one part of a block into their groups.

    If the block has more parts, rows apart from the typical row's group follow, with b null.
    """
    product = Product(part)
    typical = int(np.flatnonzero(product.names == part["typical"].iloc[0])[0])
    product.multiply(typical)
    for row in np.flatnonzero(product.group != product.group[typical]):
        product.multiply(row)
    links = np.array(product.links, np.int64).reshape(-1, 2)
    apart = product.names[product.group != product.group[typical]] if part["parts"].iloc[0] > 1 else links[:0, 0]
    b = pd.array(np.append(links[:, 1], np.zeros(len(apart), np.int64)), "Int64")
    b[len(links) :] = pd.NA
    return pd.DataFrame({"typical": part["typical"].iloc[0], "a": np.append(links[:, 0], apart), "b": b})


def links_to_part(part: pd.DataFrame) -> pd.DataFrame:
    """Links that join the rows marked `apart`, sent from other parts, with the rows of one part."""
    product = Product(part)
    for row in np.flatnonzero(part["apart"]):
        product.multiply(row)
    return pd.DataFrame(product.links, columns=["a", "b"], dtype="int64")


def set_links(rows: DataFrame) -> DataFrame:
    """Links (a, b) that join similar rows of shared_columns into their groups."""
    needed = F.expr(f"(n_shingles * {SIMILARITY} + 99) div 100")
    ordered = F.array_sort(F.arrays_zip("counts", "columns"))
    keys = F.expr("int(size(columns))") - needed.cast("int") + 1
    able = materialize(
        rows.sparkSession,
        rows.select(
            "set_id",
            "n_shingles",
            "columns",
            F.slice(ordered, F.lit(1), keys)["columns"].alias("keys"),
            (F.size("columns") / F.col("n_shingles")).alias("typicality"),
        ),
        "shingle-rows",
    )
    key_cells = able.select(F.explode("keys").alias("key"), "set_id", "typicality")
    typical = (
        key_cells.groupBy("key")
        .agg(F.max(F.struct("typicality", "set_id")).alias("most"), F.count("*").alias("n"))
        .where("n > 1")
        .select("key", F.col("most.set_id").alias("typical"))
    )
    members = key_cells.join(typical, "key").select("typical", "set_id").distinct()
    members = materialize(rows.sparkSession, members.join(able.select("set_id", "n_shingles"), "set_id"), "shingle-blocks")
    # Rows go to the parts of their block by hash.
    parts = members.groupBy("typical").agg(
        F.ceil(F.sum("n_shingles") / TILE_CELLS).cast("int").alias("parts"), F.count("*").alias("n")
    )
    own_part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    every_part = F.expr("sequence(0, parts - 1)")
    columns = able.select("set_id", "n_shingles", "columns")
    placed = members.select("typical", "set_id").join(parts.where("n > 1"), "typical")
    first = placed.withColumn(
        "part", F.explode(F.when(F.col("set_id") == F.col("typical"), every_part).otherwise(F.array(own_part)))
    )
    found = materialize(
        rows.sparkSession,
        first.join(columns, "set_id")
        .groupBy("typical", "part")
        .applyInPandas(links_in_part, "typical long, a long, b long"),
        "shingle-links",
    )

    # Rows that stay apart meet the other parts, in as many turns as keep a task's share of them small.
    apart = found.where("b is null").select("typical", F.col("a").alias("set_id"))
    turns = (
        apart.join(able.select("set_id", "n_shingles"), "set_id")
        .groupBy("typical")
        .agg(F.ceil(F.sum("n_shingles") / TILE_CELLS).cast("int").alias("turns"))
    )
    placed = placed.join(turns, "typical").withColumn("own_part", own_part)
    stored = placed.select(
        "typical", "set_id", F.col("own_part").alias("part"), F.explode(F.expr("sequence(0, turns - 1)")).alias("turn"), F.lit(False).alias("apart")
    )
    sent = (
        placed.join(apart, ["typical", "set_id"], "left_semi")
        .withColumn("turn", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("turns")).cast("int"))
        .withColumn("part", F.explode(every_part))
        .where("part != own_part")
        .select("typical", "set_id", "part", "turn", F.lit(True).alias("apart"))
    )
    across = (
        stored.unionByName(sent)
        .join(columns, "set_id")
        .groupBy("typical", "part", "turn")
        .applyInPandas(links_to_part, "a long, b long")
    )
    return found.where("b is not null").select("a", "b").unionByName(across)


def linked_sets(docs: DataFrame, words: int = 5, keys: tuple[str, ...] = ("doc_id",)) -> tuple[DataFrame, DataFrame]:
    """The shingle_rows of `docs`, and the component of each set (node) that is similar to others."""
    spark = docs.sparkSession
    rows = materialize(spark, shingle_rows(docs, words, keys), "shingle-sets")
    total = rows.agg(F.count("*"), F.sum("n_shingles")).first()
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (total[1] or 0) // BLOCK_CELLS)
    common = (
        rows.select(F.explode(F.arrays_zip("common", "shares")).alias("c"))
        .groupBy(F.col("c.common").alias("column"))
        .agg(F.sum("c.shares").alias("rows"))
        .where(F.col("rows") * COMMON >= total[0])
        .select("column")
        .toPandas()["column"]
        .to_numpy(np.int64)
        .view(np.uint64)
    )
    links = set_links(shared_columns(column_blocks(docs, np.sort(common), blocks, words), blocks))
    return rows, components(links)


def similar_groups(docs: DataFrame, words: int = 5) -> DataFrame:
    """Group the documents of `docs` (doc_id, text) that links of similar shingle sets join.

    Returns one row per row of `docs`: doc_id, n_shingles and component_id, the smallest
    doc_id in its group.  Equal sets are linked, so repeated rows share a group.  A null text
    or one without words has no shingles and is alone.  A null doc_id takes part in links but
    names no group.  Sets and shingles are compared by 64-bit hashes.
    """
    rows, joined = linked_sets(docs, words)
    sets = (
        rows.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"))
        .join(joined, F.col("set_id") == F.col("node"), "left")
        .select("set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    )
    named = sets.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = sets.join(named, "component").select("set_id", "component_id")
    return rows.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each group of near copies, the one with the smallest doc_id.

    Every row is a document of its own, also if its doc_id is null or repeated.  One with a doc_id
    goes before one without.  Rows without words all stay.
    """
    row = "_row" + "_" * max(map(len, docs.columns)) if "_row" in docs.columns else "_row"
    numbered = materialize(docs.sparkSession, docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    rows, joined = linked_sets(numbered, keys=("doc_id", row))
    # By set first, so that no join meets all copies of one text.
    sets = (
        rows.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("first"))
        .join(joined, F.col("set_id") == F.col("node"), "left")
    )
    kept = sets.groupBy(F.coalesce("component", "set_id")).agg(F.min("first").alias("first")).select(f"first.{row}")
    kept = kept.union(rows.where("set_id is null").select(row))
    return numbered.join(kept, row, "left_semi").drop(row)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_groups(spark.read.parquet(table_path(folder, "documents")))
