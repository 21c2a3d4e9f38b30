"""Language of whole texts from averaged embeddings of hashed character groups.

A text is a bag of groups of one to three neighbouring characters, in lower case, with every
run of other characters than letters read as one word border.  Each group is hashed to a
bucket with an embedding; the mean embedding of the text goes through a linear softmax over the
languages.  Both layers are trained together by stochastic gradient descent.  A held-back part
of the training rows sets the softmax's temperature and the score below which a prediction is
marked as unsure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.llm.folds import fold, sample_by_id
from stintlab.sources.tables import table_path

BUCKETS = 1 << 13
UNKNOWN = "und"
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def bucket_counts(text: str | None) -> np.ndarray | None:
    """How often the text's character groups fall into each bucket; None without any letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    if not letters.any():
        return None
    codes = np.where(letters, codes, np.uint32(0))
    codes = codes[letters | np.concatenate([[True], letters[:-1]])]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    one = codes * _MIX[0]
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * _MIX[1] + codes[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * _MIX[2] + codes[2:]
    groups = np.concatenate([one[codes > 0], two * _MIX[0], three * _MIX[1]])
    return np.bincount(groups >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float
    sure_from: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the score is high enough to rely on."""
        counts = bucket_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0, False
        p = _softmax((counts @ self.logits / counts.sum() + self.bias)[None] / self.temperature)[0]
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] >= self.sure_from)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(
    counts: np.ndarray, languages: np.ndarray, width: int = 16, epochs: int = 30, rate: float = 40.0, sure: float = 0.99
) -> LanguageModel:
    """Train on rows of bucket counts and their languages.

    One row in five is held back to calibrate the scores: the temperature minimises the loss
    there, and predictions are sure from the lowest score on above which a share `sure` of
    them is right.  Classes count alike, however many rows they have.
    """
    names = sorted(map(str, set(languages)))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 1.0)
    rng = np.random.default_rng(5)
    x = (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    y = np.searchsorted(names, languages)
    order = rng.permutation(len(x))
    held, learn = order[: len(x) // 5], order[len(x) // 5 :]
    weight = 1 / np.bincount(y[learn], minlength=len(names)).clip(1)
    weight = weight[y] / weight[y[learn]].mean()
    embedding = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    output = rng.normal(0, 0.1, (width, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(learn), 64):
            rows = rng.choice(learn, 64) if len(learn) < 64 else learn[at : at + 64]
            mean = x[rows] @ embedding
            error = _softmax(mean @ output + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error *= (weight[rows] / len(rows))[:, None]
            back = error @ output.T
            output -= 0.05 * step * (mean.T @ error).clip(-1, 1)
            bias -= 0.01 * step * error.sum(axis=0)
            embedding -= step * (x[rows].T @ back)
        rng.shuffle(learn)
    logits = embedding @ output
    if not len(held):
        return LanguageModel(names, logits, bias, 1.0, 0.0)
    z = x[held] @ logits + bias
    truth = np.arange(len(held)), y[held]
    scales = np.geomspace(0.1, 10, 41)
    temperature = float(min(scales, key=lambda t: -np.log(_softmax(z / t)[truth] + 1e-12).mean()))
    p = _softmax(z / temperature)
    top, right = p.max(axis=1), p.argmax(axis=1) == y[held]
    by_score = np.argsort(-top, kind="stable")
    good = np.flatnonzero(np.cumsum(right[by_score]) >= sure * np.arange(1, len(held) + 1))
    sure_from = float(top[by_score[good[-1]]]) if len(good) else 1.0
    return LanguageModel(names, logits, bias, temperature, sure_from)


def train(docs: DataFrame, most: int = 3000) -> LanguageModel:
    """Fit on the whole texts of at most `most` rows of `docs` (doc_id, text, lang), chosen by a hash of doc_id.

    Rows without a language or a letter teach nothing.  Only their bucket counts, whose size does not
    depend on the texts' length, reach the driver.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for lang, text in zip(frame["lang"], frame["text"]):
                if (counts := bucket_counts(text)) is not None:
                    used = np.flatnonzero(counts)
                    rows.append((lang, used.astype("<u2").tobytes(), counts[used].astype("<u4").tobytes()))
            yield pd.DataFrame(rows, columns=["lang", "buckets", "counts"])

    chosen = sample_by_id(docs.where("lang is not null and text is not null").select("doc_id"), most)
    rows = (
        docs.select("doc_id", "lang", "text")
        .join(F.broadcast(chosen.distinct()), "doc_id")
        .where("lang is not null")
        .mapInPandas(count, "lang string, buckets binary, counts binary")
        .toPandas()
        .sort_values(["lang", "buckets", "counts"])
    )
    counts = np.zeros((len(rows), BUCKETS), np.float32)
    for row, used, n in zip(counts, rows["buckets"], rows["counts"]):
        row[np.frombuffer(used, "<u2")] = np.frombuffer(n, "<u4")
    return fit(counts, rows["lang"].to_numpy(str))


def language(text: Column | str, model: LanguageModel) -> Column:
    """A struct lang_pred, score, sure for each whole text; UNKNOWN with score 0 if it is null or has no letter."""

    @F.pandas_udf("lang_pred string, score double, sure boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(model.predict, texts)), columns=["lang_pred", "score", "sure"])

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; one fold in four is held out of the training."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    held_out = fold("doc_id", 4) == 2
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
