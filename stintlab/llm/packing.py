"""Packing of token sequences into training windows of one size with almost no padding.

Documents of a window or more fill whole windows first.  The tails left over, all shorter
than a window, are packed by their length histogram alone: every way of filling a window
exactly with up to three tails is a column of a matrix, non-negative least squares finds how
often to repeat each way so that together they use up the histogram, and the rounded counts
are carried out.  Tails that rounding leaves over are laid end to end, greedily, and cut where a
window is full, so only the very last window is padded.

The histogram has one count per length, so the solver's work does not depend on the
number of documents.  Which tail goes where follows from its rank among the tails of its
length, worked out from per-task counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintlab.llm.tokens import encoder, tokenizer_file
from stintlab.session import materialize
from stintlab.sources.tables import table_path

_SLICE = 256
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def window_fillings(window: int, lengths: np.ndarray) -> np.ndarray:
    """Every way to fill `window` exactly with two or three of `lengths`, one row each.

    Unused places hold 0; the lengths of a row ascend.
    """
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    present[0] = True
    a, b = np.meshgrid(np.arange(window // 3 + 1), np.arange(1, window // 2 + 1), indexing="ij")
    c = window - a - b
    fits = (a <= b) & (b <= c) & present[a] & present[b] & present[c.clip(0)]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def repeat_counts(fillings: np.ndarray, histogram: np.ndarray, steps: int = 600) -> np.ndarray:
    """Non-negative least squares: how often to use each filling to use up `histogram`.

    Accelerated projected gradient on |A x - histogram|^2, where column j of A counts the
    lengths in filling j.  A has three entries a column, so a step costs a few passes over
    the fillings.
    """
    scale = max(1.0, float(histogram.max(initial=0)))
    target = histogram / scale
    target[0] = 0.0

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(fillings[:, k], x, len(histogram)) for k in range(3))
        total[0] = 0.0
        return total

    probe = np.ones(len(fillings))
    for _ in range(20):
        image = used(probe)
        probe = image[fillings].sum(axis=1)
        norm = float(np.linalg.norm(probe)) or 1.0
        probe /= norm
    x = y = np.zeros(len(fillings))
    momentum = 1.0
    for _ in range(steps):
        gradient = (used(y) - target)[fillings].sum(axis=1)
        after = np.maximum(0.0, y - gradient / (1.05 * norm))
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y = after + (momentum - 1) / faster * (after - x)
        x, momentum = after, faster
    return x * scale


@dataclass
class Plan:
    """Where each tail goes, by its length and its rank among the tails of that length.

    Run r covers `count[r]` tails of one length from rank `first[r]` on; they take the
    place `offset[r]` in the windows numbered from `sequence[r]`.  Runs are sorted by
    length and rank; `run_start[n]` is the first run of length n.  Tails past the runs
    lie end to end from position `stream[n]` on, in the windows after all others.
    """

    window: int
    run_start: np.ndarray
    first: np.ndarray
    count: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    planned: np.ndarray
    stream: np.ndarray
    filled: int

    def place(self, length: int, rank: int) -> list[tuple[int, int, int]]:
        """(length, window, offset) of each piece of one tail; more than one if it is cut."""
        if rank < self.planned[length]:
            lo, hi = self.run_start[length], self.run_start[length + 1]
            r = lo + int(np.searchsorted(self.first[lo:hi], rank, "right")) - 1
            return [(length, int(self.sequence[r]) + rank - int(self.first[r]), int(self.offset[r]))]
        at = int(self.stream[length]) + (rank - int(self.planned[length])) * length
        pieces = []
        while length:
            sequence, offset = divmod(at, self.window)
            n = min(length, self.window - offset)
            pieces.append((n, self.filled + sequence, offset))
            at, length = at + n, length - n
        return pieces


def plan_windows(window: int, histogram: np.ndarray) -> Plan:
    """Plan the windows of all tails from `histogram`, the number of tails of each length."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    fillings = window_fillings(window, np.flatnonzero(left))
    runs: list[tuple[int, int, int, int, int]] = []
    taken = np.zeros(window + 1, np.int64)
    sequences = 0
    if len(fillings):
        wanted = repeat_counts(fillings, left.astype(float))
        for j in np.argsort(-wanted, kind="stable"):
            times = int(round(wanted[j]))
            if times == 0:
                break
            lengths, uses = np.unique(fillings[j][fillings[j] > 0], return_counts=True)
            times = min(times, int((left[lengths] // uses).min()))
            if times == 0:
                continue
            offset = 0
            for n in fillings[j][fillings[j] > 0]:
                runs.append((int(n), int(taken[n]), times, sequences, offset))
                taken[n] += times
                left[n] -= times
                offset += int(n)
            sequences += times
    runs.sort()
    columns = np.array(runs, np.int64).reshape(-1, 5).T
    lengths = np.arange(window + 2)
    return Plan(
        window=window,
        run_start=np.searchsorted(columns[0], lengths),
        first=columns[1],
        count=columns[2],
        sequence=columns[3],
        offset=columns[4],
        planned=taken,
        stream=np.concatenate([[0], np.cumsum(left * np.arange(window + 1))]),
        filled=sequences,
    )


def pack(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack the ids of every document of `docs` (doc_id, text) into windows of `window` ids.

    Returns one row per piece (PIECES): its document, where it starts there, its ids as
    little-endian integers of the vocabulary's width, the document's size, and the window
    and offset that it takes.  Each document ends in `end_id`, so a null or empty text is
    one id long.  Rows with the same or a null doc_id are separate documents.  An empty
    table gives no pieces.  Windows are full but for the last one.
    """
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], encode.dtype)
        part = TaskContext.get().partitionId()
        full, seen = 0, np.zeros(window, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                some = batch.slice(at, _SLICE)
                rows = []
                for doc_id, ids in zip(some.column(0).to_pylist(), encode.encode(some.column(1).to_pylist())):
                    ids = np.concatenate([ids, end])
                    whole, tail = divmod(len(ids), window)
                    rows.append((doc_id, ids.tobytes(), len(ids), part, full, tail, int(seen[tail])))
                    full += whole
                    seen[tail] += 1
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], schema=encoded)

    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    encoded = pa.schema(list(zip(["doc_id", "ids", "doc_tokens", "part", "full", "tail", "nth"], kinds)))
    ids = materialize(
        spark,
        docs.select("doc_id", "text").mapInArrow(
            encode, "doc_id long, ids binary, doc_tokens long, part long, full long, tail long, nth long"
        ),
        "packing-ids",
    )
    counts = ids.groupBy("part", "tail").agg(
        F.count("*").alias("tails"), F.sum(F.expr(f"doc_tokens div {window}")).alias("whole")
    )
    counts = materialize(spark, counts, "packing-counts")
    histogram = np.zeros(window + 1, np.int64)
    for tail, n in counts.groupBy("tail").agg(F.sum("tails")).collect():
        histogram[tail] = n
    plan = plan_windows(window, histogram)
    tail_windows = plan.filled + -(-int(plan.stream[-1]) // window)

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = counts.groupBy("part").agg(F.sum("whole").alias("whole"))
    whole = whole.select("part", F.coalesce(F.sum("whole").over(earlier), F.lit(0)).alias("full_before"))
    tails = counts.select(
        "part", "tail", F.coalesce(F.sum("tails").over(earlier.partitionBy("tail")), F.lit(0)).alias("tails_before")
    )
    before = tails.join(whole, "part")
    shared = spark.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                rows = []
                for doc_id, ids, n, tail, full, rank in zip(*(c.to_pylist() for c in batch.slice(at, _SLICE).columns)):
                    width = len(ids) // n
                    where = [(window, tail_windows + full + k, 0) for k in range(n // window)]
                    where += plan.place(tail, rank) if tail else []
                    start = 0
                    for length, sequence, offset in where:
                        piece = ids[start * width : (start + length) * width]
                        rows.append((doc_id, start, length, piece, n, sequence, offset))
                        start += length
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], schema=packed)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    packed = pa.schema(list(zip([c.split()[0] for c in PIECES.split(", ")], kinds)))
    return (
        ids.join(before, ["part", "tail"])
        .select(
            "doc_id",
            "ids",
            "doc_tokens",
            "tail",
            (F.col("full") + F.col("full_before")).alias("full"),
            (F.col("nth") + F.col("tails_before")).alias("rank"),
        )
        .mapInArrow(place, PIECES)
    )


def checksums(pieces: DataFrame) -> DataFrame:
    """`pieces` with ids_crc32, the CRC-32 of the ids as 32-bit integers, in place of the ids."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for ids, n in zip(batch["ids"].to_pylist(), batch["length"].to_pylist()):
                kind = "<u2" if len(ids) == 2 * n else "<u4"
                sums.append(zlib.crc32(np.frombuffer(ids, kind).astype("<u4").tobytes()))
            columns = [pa.array(sums, pa.int64()) if c == "ids" else batch[c] for c in batch.schema.names]
            names = ["ids_crc32" if c == "ids" else c for c in batch.schema.names]
            yield pa.record_batch(columns, names=names)

    return pieces.mapInArrow(check, PIECES.replace("ids binary", "ids_crc32 long"))


def corpus_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into windows of 1,024 ids and return what each piece holds."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return checksums(pack(docs, tokenizer_file()))
