"""Alignment of two tokenizers: which tokens of one end where tokens of the other end, and how often.

Both tokenizers encode the same bytes.  Wherever a token of each ends at the same byte, the two are
linked, and the text is cut into groups there.  How often an id pair is linked in the whole
corpus tells how good a link is.

Every document is encoded once.  Its groups are written to a work table as compressed codes, which
take little more room than the text.  The counts, the figures that depend on them, and the groups as text
are then read from there.

The distinct pairs are numbered by a minimal perfect hash, so their counts fit a dense vector:
every task adds up its own, the vectors are summed in a tree, and each document's links are looked
up in the sums by hash.  The bytes of one token of a linked pair always end with those of the
other, so there are at most as many pairs as the two vocabularies' tokens have endings, whatever
the corpus holds; that bounds the hash, the vectors, and what the driver and the tasks hold of them.
"""

from __future__ import annotations

import functools
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.llm.perfect_hash import PerfectHash
from stintlab.llm.tokens import tokenizer_file
from stintlab.llm.words import Word, WordMemory, cut_words, spelled
from stintlab.session import materialize
from stintlab.sources.tables import table_path

_SLICE = 256
_FAN_IN = 16
# Words that a task remembers twice over (see WordMemory), a few hundred bytes each.
MOST_WORDS = 250_000
_RUN = 64
_AFTER_ANY = re.compile(r"[ \n]\S(?:.*\S)?", re.DOTALL)
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
)


class Alignment(NamedTuple):
    """Aligned words, the ids of both tokenizers for all of them, and where each word's ids end.

    `linked` marks the first ids that end where one of the second does, and `beside` has the position of
    each first id's next end among the second.
    """

    words: list[Word]
    a_ids: np.ndarray
    b_ids: np.ndarray
    a_stops: np.ndarray
    b_stops: np.ndarray
    linked: np.ndarray
    beside: np.ndarray


class Aligner:
    """Aligns the ids of a byte-level BPE vocabulary (A) with those of a sentence-piece model (B).

    Every text gets a leading space, which the second library writes by itself.  A pair of ids is one
    integer, a * `width` + b.
    """

    def __init__(self, bpe_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(bpe_path)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=piece_path)
        as_byte = _byte_letters()
        size, self.width = self._a.get_vocab_size(), self._b.get_piece_size()
        self._a_bytes = [_letters_to_bytes(self._a.id_to_token(i) or "", as_byte) for i in range(size)]
        self._b_bytes = [self._piece_bytes(i) for i in range(self.width)]
        self._a_sizes = np.fromiter(map(len, self._a_bytes), np.int64, size)
        self._b_sizes = np.fromiter(map(len, self._b_bytes), np.int64, self.width)
        # An id as text with the mark behind it: within and at the end of a group, for A and then for B.
        # Its place here is the id's code.
        self._texts = [f"{i}{mark}" for n, marks in ((size, ",|"), (self.width, ",;")) for mark in marks for i in range(n)]

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self._b.id_to_piece(piece_id)
        if self._b.is_byte(piece_id):
            return bytes([int(piece[3:-1], 16)])
        return piece.replace("▁", " ").encode()

    def align(self, words: list[Word]) -> Alignment:
        """The alignment of those of `words` that both tokenizers keep byte by byte."""
        texts = list(map(spelled, words))
        # Words that start anew after any other word are encoded many at a time.
        free = list(map(_AFTER_ANY.fullmatch, texts))
        joined = list(compress(texts, free))
        runs = [joined[at : at + _RUN] for at in range(0, len(joined), _RUN)]
        kept, a, b = self._encode(runs + [[text] for text, is_free in zip(texts, free) if not is_free])
        if kept != texts:
            words = list(map(dict(zip(texts, words)).__getitem__, kept))
        return self._link(words, kept, np.array(a, np.int64), np.array(b, np.int64))

    def _encode(self, runs: list[list[str]]) -> tuple[list[str], list[int], list[int]]:
        """Encode each run as one text; a run whose bytes change is halved until the words at fault stand alone."""
        wholes = ["".join(run) for run in runs]
        encoded = self._a.encode_batch_fast(wholes, add_special_tokens=False)
        own = [whole[:1] == " " for whole in wholes]
        pieces = self._b.encode([whole[has:] for whole, has in zip(wholes, own)], num_threads=1)
        kept, a, b = [], [], []
        for run, whole, a_ids, b_ids, has in zip(runs, wholes, encoded, pieces, own):
            # without a space of the run's own, the first piece is the one that the library wrote
            found = run, a_ids.ids, b_ids if has else b_ids[1:]
            if not self._same_bytes(whole.encode(), found[1], found[2]):
                half = len(run) // 2
                found = self._encode([run[:half], run[half:]]) if half else ([], [], [])
            for total, part in zip((kept, a, b), found):
                total += part
        return kept, a, b

    def _same_bytes(self, whole: bytes, a: list[int], b: list[int]) -> bool:
        return b"".join(map(self._a_bytes.__getitem__, a)) == whole == b"".join(map(self._b_bytes.__getitem__, b))

    def _link(self, words: list[Word], texts: list[str], a_ids: np.ndarray, b_ids: np.ndarray) -> Alignment:
        """Link the ids of all words at once, as if the words were one text."""
        a_ends, b_ends = self._a_sizes[a_ids].cumsum(), self._b_sizes[b_ids].cumsum()
        text_ends = np.fromiter(map(len, map(str.encode, texts)), np.int64, len(texts)).cumsum()
        a_stops, b_stops = (np.searchsorted(ends, text_ends, "right") for ends in (a_ends, b_ends))
        beside = np.searchsorted(b_ends, a_ends)
        linked = b_ends[beside] == a_ends if len(a_ends) else np.zeros(0, bool)
        return Alignment(words, a_ids, b_ids, a_stops, b_stops, linked, beside)

    def codes(self, found: Alignment) -> list[bytes]:
        """Each word's groups as codes of four bytes, in the order of their text."""
        closes = np.zeros(len(found.b_ids), bool)
        closes[found.beside[found.linked]] = True
        # Each group's A ids come before its B ids; a group's number is how many links lie before it.
        a_codes = found.a_ids + found.linked * len(self._a_bytes)
        codes = np.concatenate([a_codes, found.b_ids + closes * self.width + 2 * len(self._a_bytes)])
        group = np.concatenate([2 * (found.linked.cumsum() - found.linked), 2 * (closes.cumsum() - closes) + 1])
        coded = codes[np.argsort(group, kind="stable")].astype(np.int32).tobytes()
        ends = (4 * (found.a_stops + found.b_stops)).tolist()
        return [coded[start:end] for start, end in zip([0, *ends], ends)]

    def is_first(self, codes: np.ndarray) -> np.ndarray:
        """Which of `codes` stand for ids of A."""
        return codes < 2 * len(self._a_bytes)

    def links(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs of coded groups, one for each group, and which codes end a group."""
        size = len(self._a_bytes)
        closes = codes >= 2 * size + self.width
        a_ids = codes[(codes >= size) & (codes < 2 * size)].astype(np.int64) - size
        return a_ids * self.width + codes[closes] - (2 * size + self.width), closes

    def groups(self, codes: np.ndarray, ends: np.ndarray) -> list[str]:
        """Coded groups as text, for each document whose codes end at one of `ends`."""
        texts = list(map(self._texts.__getitem__, codes.tolist()))
        return ["".join(texts[start:end])[:-1] for start, end in zip([0, *ends], ends)]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: its own if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _letters_to_bytes(token: str, as_byte: dict[str, int]) -> bytes:
    return bytes(as_byte[c] for c in token if c in as_byte)


@functools.lru_cache(maxsize=1)
def aligner(bpe_path: str, piece_path: str) -> Aligner:
    """One aligner for each pair of tokenizers and Python worker, shared by its tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Aligner(bpe_path, piece_path)


@functools.lru_cache(maxsize=1)
def word_memory(bpe_path: str, piece_path: str) -> WordMemory:
    """The coded groups of each word, kept in a Python worker from task to task."""
    shared = aligner(bpe_path, piece_path)

    def codes_of(words: list[Word]) -> Iterator[bytes | None]:
        found = shared.align(words)
        return map(dict(zip(found.words, shared.codes(found))).get, words)

    return WordMemory(codes_of, MOST_WORDS)


def _count(texts: list[str | None], memory: WordMemory) -> dict[int, int]:
    """How often each pair is linked in `texts`, from the links that `memory` has of each word."""
    split, known = _split(texts, memory)
    words = Counter(chain.from_iterable(split))
    links = list(map(known.__getitem__, words))
    sizes = np.fromiter(map(len, links), np.int64, len(links))
    times = np.fromiter(words.values(), np.int64, len(words)).repeat(sizes)
    pairs, at = np.unique(np.fromiter(chain.from_iterable(links), np.int64, len(times)), return_inverse=True)
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, at, times)
    return dict(zip(pairs.tolist(), counts.tolist()))


def _split(texts: list[str | None], memory: WordMemory) -> tuple[list[list[Word]], dict]:
    """The words of each text and their values in `memory`; no words for a text that cannot be aligned.

    Those are null and empty texts, and texts with a word whose value is None.
    """
    split = [cut_words(text, space_first=True) if text else [] for text in texts]
    known = memory.values(split)
    if memory.empty:
        split = [words if memory.empty.isdisjoint(words) else [] for words in split]
    return split, known


class LinkCounts:
    """How often each pair of ids is linked in the corpus, by the pair's perfect hash."""

    def __init__(self, numbers: PerfectHash, counts: np.ndarray, width: int):
        self._numbers, self._counts = numbers, counts
        highest = np.zeros(width, np.int64)
        np.maximum.at(highest, numbers.keys % width, counts)
        self._best = counts == highest[numbers.keys % width]

    def look_up(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each link's count, and whether no other id is linked with its second id more often.

        Pairs that were never counted have neither.
        """
        at = self._numbers.number(links)
        if not len(self._counts):
            return np.zeros(len(at), np.int64), at >= 0
        return np.where(at < 0, 0, self._counts[at]), (at >= 0) & self._best[at]


def _encode(docs: DataFrame, bpe_path: str, piece_path: str) -> DataFrame:
    """Each text's groups as codes; none for a text that cannot be aligned."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_memory(bpe_path, piece_path)
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                some = batch.slice(at, _SLICE)
                split, known = _split(some.column(1).to_pylist(), memory)
                coded = [b"".join(map(known.__getitem__, words)) for words in split]
                packed = [pa.compress(codes, "zstd", asbytes=True) for codes in coded]
                columns = [some.column(0), pa.array(map(len, coded), pa.int64()), pa.array(packed)]
                yield pa.record_batch(columns, ["doc_id", "size", "codes"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, size long, codes binary")


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids of some encoded documents at a time, their codes, and where each one's codes end."""
    word_memory.cache_clear()  # all words are encoded
    for batch in batches:
        for at in range(0, batch.num_rows, _SLICE):
            ids, sizes, packed = batch.slice(at, _SLICE).columns
            each = zip(packed, sizes.to_pylist())
            codes = b"".join(pa.decompress(p.as_buffer(), size, "zstd", asbytes=True) for p, size in each)
            yield ids, np.frombuffer(codes, np.int32), sizes.to_numpy().cumsum() // 4


def count_links(encoded: DataFrame, bpe_path: str, piece_path: str) -> LinkCounts:
    """Count every linked pair of ids in the documents of `encoded`."""
    spark = encoded.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links_of = aligner(bpe_path, piece_path).links
        total: Counter[int] = Counter()
        for _, codes, _ in _decode(batches):
            pairs, counts = np.unique(links_of(codes)[0], return_counts=True)
            total.update(dict(zip(pairs.tolist(), counts.tolist())))
        yield pa.record_batch([pa.array(total, pa.int64()), pa.array(total.values(), pa.int64())], ["pair", "links"])

    counted = encoded.mapInArrow(count, "pair long, links long")
    partial = materialize(spark, counted, "alignment-links")
    pairs = partial.select("pair").distinct().toPandas()["pair"].to_numpy(np.int64)
    numbers = PerfectHash(np.sort(pairs))
    shared = spark.sparkContext.broadcast(numbers)

    def densify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            np.add.at(counts, shared.value.number(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([counts.tobytes()])], ["node", "counts"])

    def add(vectors: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_buffer(), np.int64) for v in vectors["counts"])
        return pa.table({"node": [vectors["node"][0].as_py() // _FAN_IN], "counts": [total.tobytes()]})

    vectors = materialize(spark, partial.mapInArrow(densify, "node long, counts binary"), "alignment-vectors")
    nodes = (vectors.agg(F.max("node")).first()[0] or 0) + 1
    while nodes > 1:
        vectors = vectors.groupBy(F.floor(F.col("node") / _FAN_IN)).applyInArrow(add, "node long, counts binary")
        nodes = -(-nodes // _FAN_IN)
    top = vectors.select("counts").first()
    counts = np.frombuffer(top[0], np.int64) if top else np.zeros(0, np.int64)
    return LinkCounts(numbers, counts, aligner(bpe_path, piece_path).width)


def align(docs: DataFrame, bpe_path: str, piece_path: str) -> DataFrame:
    """Align both tokenizers' ids on every text of `docs` (doc_id, text).

    Returns per row (ALIGNED): the ids of each, the groups that common ends cut them into, the links,
    how many of these are the most frequent for their second id in all of `docs`, the sum of the links'
    counts, and the groups as text: ids joined by commas, | between the two tokenizers, ; between
    groups.  A null or empty text has zeros and no groups, and so has one whose bytes a tokenizer
    does not keep.  Repeated rows and null ids are rows like any other and count as often as they
    occur; further columns are left out, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    encoded = materialize(spark, _encode(docs, bpe_path, piece_path), "alignment-documents")
    shared = spark.sparkContext.broadcast(count_links(encoded, bpe_path, piece_path))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(bpe_path, piece_path)
        for ids, codes, ends in _decode(batches):
            links, closes = both.links(codes)
            count, best = shared.value.look_up(links)
            n_a, n_links = _sums(both.is_first(codes), ends), _sums(closes, ends)
            link_ends = n_links.cumsum()
            # two tokens that end together end one group
            figures = [n_a, np.diff(ends, prepend=0) - n_a, n_links, n_links, _sums(best, link_ends), _sums(count, link_ends)]
            columns = [ids, *(pa.array(f, pa.int64()) for f in figures), pa.array(both.groups(codes, ends.tolist()))]
            yield pa.record_batch(columns, names)

    names = [c.split()[0] for c in ALIGNED.split(", ")]
    return encoded.mapInArrow(look_up, ALIGNED)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each document's `values`, which end at `ends`."""
    return np.diff(np.concatenate([[0], values.cumsum(dtype=np.int64)])[ends], prepend=0)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the ids of two public vocabularies on all documents, with a hash in place of the groups."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    aligned = align(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("*", groups.alias("groups_sha256")).drop("groups")
