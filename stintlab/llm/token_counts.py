"""Token counts of whole texts without their ids.

An Arrow function gets a batch of texts and returns one number for each.  It works through
the batch in slices of about equally many bytes, so a slice of long texts needs no more memory
than one of short texts.  A text longer than a slice is cut where the tokenizer starts a new
token anyway, and its parts' counts add up.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.llm.tokens import tokenizer_file
from stintlab.llm.words import Word, WordMemory, cut_words, spelled
from stintlab.sources.tables import table_path

SLICE_BYTES = 1 << 20
# Sentence-piece vocabularies write a space as this mark, which counts as one in a text, too.
_SPACE_MARK = "▁"
_BETWEEN_WORDS = re.compile(rf"(?<=[^\s{_SPACE_MARK}]) (?=[^\s{_SPACE_MARK}])")


class TokenCounter:
    """Counts the ids that a tokenizer file gives for texts, without added special tokens."""

    def __init__(self, path: str, most_words: int = 500_000):
        self._pieces = path.endswith(".model")
        count = _piece_counts(path) if self._pieces else _bpe_counts(path)
        self._memory = WordMemory(count, most_words)

    def count(self, texts: list[str], after_space: bool = False) -> list[int]:
        """Ids of each text, or with `after_space` of each text with a space before it."""
        split = [self._words(text, after_space) for text in texts]
        known = self._memory.values(split).__getitem__
        return [sum(map(known, words)) for words in split]

    def _words(self, text: str, after_space: bool) -> list[Word]:
        if not text:
            return []
        if self._pieces and _SPACE_MARK in text:
            return [(" " + text,)]
        return cut_words(text, space_first=after_space or self._pieces)


def _bpe_counts(path: str) -> Callable[[list[Word]], list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(words: list[Word]) -> list[int]:
        return list(map(len, tokenizer.encode_batch_fast(list(map(spelled, words)), add_special_tokens=False)))

    return count


def _piece_counts(path: str) -> Callable[[list[Word]], list[int]]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)

    def count(words: list[Word]) -> list[int]:
        texts = list(map(spelled, words))
        # The library writes a space before every text: it stands for the word's own, or is one id too many.
        own = [text[:1] == " " for text in texts]
        ids = model.encode([text[has:] for text, has in zip(texts, own)], num_threads=1)
        return [len(i) - (not has) for i, has in zip(ids, own)]

    return count


@functools.lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter for each tokenizer file and Python worker, shared by its tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenCounter(path)


def parts(text: str, size: int = SLICE_BYTES) -> Iterator[str]:
    """`text` in parts of at least `size` characters, without the spaces between words where it is cut."""
    start = 0
    while len(text) - start > size and (cut := _BETWEEN_WORDS.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """`texts` in runs that start anew with every SLICE_BYTES bytes."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.flatnonzero(np.diff(size // SLICE_BYTES, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(texts))):
        yield texts.slice(start, end - start)


def token_count(text: Column | str, tokenizer: str) -> Column:
    """How many tokens each whole text has, as a long; 0 for a null or empty text.

    `tokenizer` is a file of the tokenizers library (.json) or of sentencepiece (.model) that
    every executor can read.  No special tokens are added; special tokens written in a text
    count as the library reads them.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        count = counter(tokenizer).count
        found: list[int] = []
        for some in _slices(texts):
            short = [text or "" for text in some.to_pylist()]
            long = {i: text for i, text in enumerate(short) if len(text) > SLICE_BYTES}
            for i in long:
                short[i] = ""
            counts = count(short)
            for i, text in long.items():
                counts[i] = sum(count([part], after_space=k > 0)[0] for k, part in enumerate(parts(text)))
            found += counts
        return pa.array(found, pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_bytes of its text in UTF-8, n_tokens, and over_limit.

    A null or empty text has 0 bytes and tokens.  Repeated rows and null ids are rows like any
    other, further columns are left out, and an empty table gives no rows.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of all documents and mark those with more than 512."""
    return count_tokens(spark.read.parquet(table_path(folder, "documents")), tokenizer_file())
