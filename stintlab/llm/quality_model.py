"""Document quality learned from preference pairs with a Bradley-Terry model.

The model says that document a is preferred to document b with probability
sigmoid(score(a) - score(b)), where a score is a weighted sum of features of the whole
text.  The weights minimise the logistic loss on all pairs of a good and a bad labelled document.
A quantile of the scores of all labelled documents, at their share of bad ones, is the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.llm.folds import fold
from stintlab.llm.text_measures import Measures
from stintlab.session import materialize, remove_work_dirs
from stintlab.sources.tables import table_path

#: A document passes from this score on.
PASS_SCORE = 0.3

#: Keys, and a vector for each.
Sums = tuple[np.ndarray, np.ndarray]


def features(text: str | None) -> np.ndarray:
    """Shares and means over the whole text; none depends on its language's letters."""
    m = Measures(text)
    words, lines, size = max(1, m.n_words), max(1, len(m.lines)), max(1, len(m.raw))
    ascii_marks = np.concatenate([m.byte_counts[32:65], m.byte_counts[91:97], m.byte_counts[123:128]])
    shape = [
        np.log1p(m.n_words),
        m.word_chars / words,
        m.n_words / lines / 100,
        m.n_dup_lines / lines,
        m.n_repeat_words / words,
        min(1.0, m.n_symbols / words),
        m.upper_share,
        len(set(m.words)) / words,
        m.byte_counts[128:].sum() / size,
        m.byte_counts[10] / size,
    ]
    return np.concatenate([shape, np.sqrt(ascii_marks / size)])


@dataclass
class PairwiseModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    slope: float

    def standard(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.scale).clip(-8, 8)

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        return self.standard(x) @ self.weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 that rise with the preference; the threshold maps to PASS_SCORE."""
        z = self.slope * (self.raw_scores(x) - self.threshold) + np.log(PASS_SCORE / (1 - PASS_SCORE))
        return 1 / (1 + np.exp(-z.clip(-50, 50)))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the features `x` of each whole text."""
    return docs.select("doc_id", text_features("text").alias("x"))


def text_features(text: Column | str) -> Column:
    """The features of each whole text."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    return measure(text)


def sums(rows: DataFrame, width: int, of: Callable[[np.ndarray, np.ndarray], Sums]) -> Sums:
    """Ascending keys, and for each the sum of its vectors of `width` numbers, over all `rows` (good, x).

    `of` gives keys and vectors for a batch of rows, from their `good` and their features.
    """
    names = [f"v{i}" for i in range(width)]

    def batch_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                keys, values = of(batch.column("good").to_numpy(zero_copy_only=False), x)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *map(pa.array, values.T.copy())], ["key", *names])

    found = rows.select("good", "x").mapInArrow(batch_sums, ", ".join(["key long", *[f"{n} double" for n in names]]))
    table = found.groupBy("key").agg(*[F.sum(n).alias(n) for n in names]).toPandas().sort_values("key")
    return table["key"].to_numpy(np.int64), table[names].to_numpy(float)


def by_key(keys: np.ndarray, values: np.ndarray) -> Sums:
    """Distinct keys with their number of rows and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(np.column_stack([np.ones(len(keys)), values[order]]), starts)


def pair_loss(model: PairwiseModel, rows: DataFrame, products: np.ndarray, penalty: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean logistic loss over every pair of a good and a bad row, its gradient and about its second derivative.

    A pair's loss depends on two scores only.  Rows whose scores share a narrow bin are therefore summed
    where they lie, and each pair of bins counts for all pairs of their rows.  `products` holds the mean outer
    product of the standard features, for bad and for good rows.
    """
    w = model.weights
    bin_width = max(1 / 16, 16 * np.abs(w).sum() / 1000)

    def bins(good: np.ndarray, x: np.ndarray) -> Sums:
        z = model.standard(x)
        return by_key(np.floor(z @ w / bin_width).astype(np.int64) * 2 + good, z)

    keys, found = sums(rows, len(w) + 1, bins)
    share, means, score, spread = [], [], [], []
    for kind in (0, 1):
        part = found[keys % 2 == kind]
        share.append(part[:, 0] / part[:, 0].sum())
        means.append(part[:, 1:] / part[:, :1])
        score.append(means[kind] @ w)
        spread.append(products[kind] - (means[kind].T * share[kind]) @ means[kind])
    ahead = score[1][:, None] - score[0][None, :]
    weight = share[1][:, None] * share[0][None, :]
    wrong = 1 / (1 + np.exp(ahead.clip(-500, 500)))
    loss = float((weight * np.logaddexp(0, -ahead)).sum() + penalty / 2 * w @ w)
    pull = weight * wrong
    gradient = pull.sum(axis=0) @ means[0] - pull.sum(axis=1) @ means[1] + penalty * w
    bend = pull * (1 - wrong)
    cross = means[1].T @ bend @ means[0]
    curve = penalty * np.eye(len(w)) - cross - cross.T
    for kind, total in ((0, bend.sum(axis=0)), (1, bend.sum(axis=1))):
        curve += (means[kind].T * total) @ means[kind] + total.sum() * spread[kind]
    return loss, gradient, curve


def fit(rows: DataFrame, steps: int = 25, penalty: float = 1e-3) -> PairwiseModel:
    """Fit weights on every pair of a good and a bad row of `rows` (good, x), by Newton's method.

    Without rows of both kinds there is no pair; every document then scores the same and passes.
    """
    width = len(features(""))
    model = PairwiseModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, 1.0)
    kinds, found = sums(rows, 2 * width + 1, lambda good, x: by_key(good.astype(np.int64), np.hstack([x, x * x])))
    if len(kinds) < 2:
        return model
    total = found.sum(axis=0) / found[:, 0].sum()
    model.mean = total[1 : width + 1]
    model.scale = np.sqrt((total[width + 1 :] - model.mean**2).clip(0)) + 1e-6

    def outer(good: np.ndarray, x: np.ndarray) -> Sums:
        z = model.standard(x)
        return np.arange(2 * width), np.vstack([z[~good].T @ z[~good], z[good].T @ z[good]])

    products = sums(rows, width, outer)[1].reshape(2, width, width) / found[:, :1, None]
    loss, gradient, curve = pair_loss(model, rows, products, penalty)
    move = -np.linalg.solve(curve, gradient)
    for _ in range(steps):
        trial = replace(model, weights=model.weights + move)
        new_loss, new_gradient, new_curve = pair_loss(trial, rows, products, penalty)
        if new_loss > loss:
            move = move / 4
        else:
            model, gain, loss = trial, loss - new_loss, new_loss
            move = -np.linalg.solve(new_curve, new_gradient)
            if gain < 1e-5 * loss:
                break
        if np.abs(move).max() < 1e-6:
            break
    return with_threshold(model, rows)


def with_threshold(model: PairwiseModel, rows: DataFrame) -> PairwiseModel:
    """The model with the quantile of all rows' scores at the share of bad ones as its threshold."""
    bin_width = max(1e-9, np.abs(model.weights).sum() / 4000)

    def bins(good: np.ndarray, x: np.ndarray) -> Sums:
        raw = model.raw_scores(x)
        return by_key(np.floor(raw / bin_width).astype(np.int64) * 2 + good, raw[:, None])

    keys, found = sums(rows, 2, bins)
    bad, good = (found[keys % 2 == kind].sum(axis=0) for kind in (0, 1))
    raw = found[:, 1] / found[:, 0]
    order = np.argsort(raw)
    last = np.cumsum(found[order, 0])
    at = bad[0] / (bad[0] + good[0]) * (last[-1] - 1)
    below, above = (raw[order][np.searchsorted(last, i, "right")] for i in (np.floor(at), np.ceil(at)))
    threshold = float(below + (at - np.floor(at)) * (above - below))
    return replace(model, threshold=threshold, slope=4.0 / (float(good[1] / good[0] - bad[1] / bad[0]) + 1e-9))


def train(texts: DataFrame, labels: DataFrame) -> PairwiseModel:
    """A model of labels.quality (1 good, 0 bad) fitted on all labelled documents of `texts`, as `measured` gives them."""
    spark, made = texts.sparkSession, []
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    try:
        return fit(materialize(spark, texts.join(known, "doc_id").select("good", "x"), "labelled-features", made))
    finally:
        remove_work_dirs(spark, made)


def quality_score(x: Column | str, model: PairwiseModel) -> Column:
    """The score of each text from its features, from 0 to 1; an empty or null text scores as one without words."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(rows.tolist(), float))) if len(rows) else pd.Series(dtype=float)

    return score(x)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that a model of all `labels` passes, with all their columns."""
    return docs.where(quality_score(text_features("text"), train(measured(docs), labels)) >= PASS_SCORE)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one fold in five is held out of the training."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    texts = materialize(spark, measured(docs), "text-features")
    model = train(texts, labels.where(fold("doc_id", 5) != 0))
    scored = texts.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_score("x", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))
