"""Token ids of a corpus in Arrow files of equal-length sequences.

A set of files holds one stream: the ids of every document in ascending doc_id order, each
document closed by an end id.  The stream is cut into sequences of `length` ids; only the
last sequence of a file is padded, and its mask tells ids from padding.

Each file is an Arrow IPC file whose batches hold `BATCH_ROWS` sequences:

    ids        fixed-size list of unsigned integers, `length` of them
    mask       fixed-size list of booleans, true for an id, false for padding
    continues  whether the first piece goes on with the document of the sequence before
    doc_ids    list: the document of each piece in the sequence
    lengths    list: the ids of each piece

Sequences are equally long, so `SequenceFile` finds any of them by arithmetic and returns a
view of the mapped file without a copy.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintlab.llm.tokens import encoder, tokenizer_file
from stintlab.session import materialize, new_work_dir
from stintlab.sources.tables import table_path

BATCH_ROWS = 256
_SLICE = 256


def file_schema(length: int, dtype: np.dtype) -> pa.Schema:
    return pa.schema(
        [
            ("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
            ("mask", pa.list_(pa.bool_(), length)),
            ("continues", pa.bool_()),
            ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int32())),
        ]
    )


class SequenceWriter:
    """Writes documents' ids to one file; holds no more than one batch in memory."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        self._length, self._dtype = length, dtype
        self._schema = file_schema(length, dtype)
        self._out = pa.ipc.new_file(sink, self._schema)
        self._ids = np.zeros(BATCH_ROWS * length, dtype)
        self._filled = 0
        self._pieces: list[list[tuple[int | None, int]]] = [[] for _ in range(BATCH_ROWS)]
        self._continues = [False] * BATCH_ROWS

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        done = 0
        while done < len(ids):
            row, at = divmod(self._filled, self._length)
            n = min(self._length - at, len(ids) - done)
            self._ids[self._filled : self._filled + n] = ids[done : done + n]
            self._continues[row] = self._continues[row] or (at == 0 and done > 0)
            self._pieces[row].append((doc_id, n))
            self._filled += n
            done += n
            if self._filled == len(self._ids):
                self._flush()

    def _flush(self) -> None:
        rows = -(-self._filled // self._length)
        size = rows * self._length
        self._ids[self._filled : size] = 0
        pieces = self._pieces[:rows]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(self._ids[:size]), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < self._filled), self._length),
            pa.array(self._continues[:rows], pa.bool_()),
            pa.array([[d for d, _ in p] for p in pieces], pa.list_(pa.int64())),
            pa.array([[n for _, n in p] for p in pieces], pa.list_(pa.int32())),
        ]
        self._out.write_batch(pa.record_batch(columns, schema=self._schema))
        self._filled = 0
        self._pieces = [[] for _ in range(BATCH_ROWS)]
        self._continues = [False] * BATCH_ROWS

    def close(self) -> None:
        if self._filled:
            self._flush()
        self._out.close()


class SequenceFile:
    """Random access to the sequences of one file, mapped into memory where it is local."""

    def __init__(self, path: str):
        system, name = _file_system(path)
        source = pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name)
        self._file = pa.ipc.open_file(source)
        last = self._file.num_record_batches - 1
        self._rows = last * BATCH_ROWS + self._file.get_batch(last).num_rows if last >= 0 else 0

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of one sequence, as a view of the file, and its mask."""
        if not 0 <= row < self._rows:
            raise IndexError(row)
        batch, at = divmod(row, BATCH_ROWS)
        sequence = self._file.get_batch(batch).slice(at, 1)
        ids = sequence["ids"].flatten().to_numpy(zero_copy_only=True)
        return ids, sequence["mask"].flatten().to_numpy(zero_copy_only=False)

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Every document of the file with its ids, in order; one batch is read at a time."""
        current, parts = None, []
        for i in range(self._file.num_record_batches):
            batch = self._file.get_batch(i)
            ids = batch["ids"].flatten().to_numpy()
            length = batch.schema.field("ids").type.list_size
            rows = zip(batch["continues"].to_pylist(), batch["doc_ids"].to_pylist(), batch["lengths"].to_pylist())
            for row, (continues, doc_ids, lengths) in enumerate(rows):
                at = row * length
                for k, (doc_id, n) in enumerate(zip(doc_ids, lengths)):
                    if parts and not (continues and k == 0):
                        yield current, np.concatenate(parts)
                        parts = []
                    current = doc_id
                    parts.append(ids[at : at + n])
                    at += n
        if parts:
            yield current, np.concatenate(parts)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as tasks and drivers on any machine see it."""
    if "://" not in path and path.startswith("file:"):
        path = path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def write_sequences(
    docs: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 2
) -> DataFrame:
    """Write the ids of every document of `docs` (doc_id, text) below `folder`.

    Returns one row per file: part, path.  Files follow each other in doc_id order (null
    first, repeated ids side by side).  A null or empty text is a document of the end id
    alone; an empty table makes no file.  Every task writes under a name of its own and then
    renames the file, so a task that runs again leaves one whole file.  `folder` must be
    one that all executors can write, and `tokenizer` a path that they can read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], encode.dtype)
        writer = sink = None
        part = TaskContext.get().partitionId()
        system, where = _file_system(folder)
        temporary, final = f"{where}/.{part:06d}-{uuid.uuid4().hex}", f"{where}/part-{part:06d}.arrow"
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                some = batch.slice(at, _SLICE)
                if writer is None:
                    system.create_dir(where, recursive=True)
                    sink = system.open_output_stream(temporary)
                    writer = SequenceWriter(sink, length, encode.dtype)
                doc_ids, texts = (some.column(c).to_pylist() for c in (0, 1))
                for doc_id, ids in zip(doc_ids, encode.encode(texts), strict=True):
                    writer.add(doc_id, np.concatenate([ids, end]))
        if writer is not None:
            writer.close()
            sink.close()
            system.move(temporary, final)
            yield pa.record_batch({"part": pa.array([part]), "path": [f"{folder}/part-{part:06d}.arrow"]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, "part long, path string")


def read_documents(files: DataFrame) -> DataFrame:
    """The documents in the files of write_sequences, one task per file at most.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32, the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, path in zip(batch["part"].to_pylist(), batch["path"].to_pylist()):
                rows, start = [], 0
                for doc_id, ids in SequenceFile(path).documents():
                    rows.append((part, doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                    if len(rows) == 10_000:
                        yield _rows_batch(rows)
                        rows = []
                if rows:
                    yield _rows_batch(rows)

    found = files.repartitionById(max(1, files.count()), F.col("part").cast("int")).mapInArrow(
        read, "part long, doc_id long, start_in_file long, n_tokens long, ids_crc32 long"
    )
    found = materialize(files.sparkSession, found, "sequence-index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("file_start"))
    return found.join(starts, "part").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32"
    )


def _rows_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["part", "doc_id", "start_in_file", "n_tokens", "ids_crc32"]
    return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)


def corpus_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as sequence files and return what the files hold of each document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    out = new_work_dir(spark, "sequences")
    files = materialize(spark, write_sequences(docs, out, tokenizer_file()), "sequence-files")
    return read_documents(files)
