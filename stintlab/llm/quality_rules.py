"""Quality rules run as a short-circuit cascade.

Every rule looks at the whole text of one document and says whether it rejects it.  A
document is kept if no rule does, whatever their order, so the order only decides how much
work is done: rules are timed on a bounded sample and run in order of rejections per second,
and a document leaves the cascade at the first rule that rejects it.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.llm.text_measures import Measures
from stintlab.sources.tables import table_path


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


_LETTER_WORD = re.compile(r"[^\W\d_]\S*")

BASE_RULES = (
    Rule("too_few_words", lambda m: m.n_words < 50),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
RULES = (
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
    Rule("capitals", lambda m: m.upper_share > 0.5),
    Rule("words_without_letters", lambda m: 10 * len(_LETTER_WORD.findall(m.text)) < 7 * m.n_words),
    Rule("cut_off_lines", lambda m: 10 * sum(x.rstrip().endswith((b"...", "…".encode())) for x in m.lines) > 3 * len(m.lines)),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000) -> list[Rule]:
    """`rules` ordered by rejections per second on about `sample_rows` random texts of `docs`.

    Each task measures the texts of the sample that it reads itself, so no text moves.
    """

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for rule in rules:
                fresh = [Measures(text) for text in frame["text"]]
                began = time.thread_time()
                rejected = sum(map(rule.rejects, fresh))
                rows.append((rule.name, time.thread_time() - began, rejected))
            yield pd.DataFrame(rows, columns=["rule", "seconds", "rejected"])

    sample = docs.select("text").sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=7)
    found = sample.mapInPandas(measure, "rule string, seconds double, rejected long").toPandas()
    totals = found.groupby("rule").sum()
    rate = (totals["rejected"] / totals["seconds"].clip(lower=1e-9)).to_dict()
    return sorted(rules, key=lambda rule: -rate.get(rule.name, 0.0))


VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean"
)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, base: Sequence[Rule] = BASE_RULES) -> DataFrame:
    """The measures and the verdict on every document of `docs` (doc_id, text).

    Returns doc_id and VERDICT: base_failed says that a base rule rejects the document, kept
    that no rule at all does.  A null or empty text has no words and fails; rows with the
    same or a null doc_id are judged each by itself; an empty table gives no rows.
    """
    cascade = order_rules(docs, rules)

    @F.pandas_udf(VERDICT)
    def verdict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for m in map(Measures, texts):
            failed = any(rule.rejects(m) for rule in base)
            kept = not failed and not any(rule.rejects(m) for rule in cascade)
            rows.append((m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, failed, kept))
        return pd.DataFrame(rows, columns=[field.split()[0] for field in VERDICT.split(", ")])

    return docs.select("doc_id", verdict("text").alias("verdict")).select("doc_id", "verdict.*")


def keep_good(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + RULES) -> DataFrame:
    """The rows of `docs` that no rule rejects, with all their columns."""
    cascade = order_rules(docs, rules)

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        return pd.Series([not any(rule.rejects(m) for rule in cascade) for m in map(Measures, texts)], dtype=bool)

    return docs.where(passes("text"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the standard rules."""
    return judge(spark.read.parquet(table_path(folder, "documents")))
