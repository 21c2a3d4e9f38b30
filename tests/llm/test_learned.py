"""Language, quality rules, quality model: held-out accuracy, and defined results for odd rows."""

import numpy as np

from stintlab.llm import language, quality_model, quality_rules
from stintlab.llm.text_measures import Measures
from tests.conftest import data_dir
from tests.llm.documents import odd_table


def test_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = language.document_languages(spark, folder).where("held_out")
    rows = found.join(spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null"), "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


def test_language_of_odd_rows(spark):
    docs = odd_table(spark)
    model = language.train(docs)
    got = docs.select("doc_id", language.language("text", model).alias("l")).select("doc_id", "l.*").collect()
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id in (1, 2, 3, 4)} == {1: "und", 2: "und", 3: "und", 4: "en"}
    untaught = language.train(docs.limit(0))
    assert untaught.predict("some text") == ("und", 0.0, False)


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = quality_model.document_quality(spark, folder).where("held_out")
    rows = found.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) > 0.95 * len(rows)


def test_quality_of_odd_rows(spark):
    docs = odd_table(spark)
    labels = spark.createDataFrame([(1, 0), (4, 0), (6, 1), (7, 1), (9, 1), (None, 1)], "doc_id long, quality int")
    kept = quality_model.keep_good(docs, labels)
    assert kept.columns == docs.columns and {6, 7} <= {r.doc_id for r in kept.collect()}
    assert quality_model.keep_good(docs, labels.limit(0)).count() == docs.count()


def test_quality_model_learns_from_every_pair(spark):
    rng = np.random.default_rng(5)
    good = rng.random(700) < 0.4
    x = rng.normal(size=(700, len(quality_model.features("")))) + 0.3 * good[:, None]
    rows = spark.createDataFrame([(bool(g), v.tolist()) for g, v in zip(good, x)], "good boolean, x array<double>")
    model = quality_model.fit(rows.repartition(5))
    z = model.standard(x)
    pairs = (z[good][:, None] - z[~good][None]).reshape(-1, x.shape[1])
    wrong = 1 / (1 + np.exp(pairs @ model.weights))
    slope = pairs.T @ wrong / len(pairs) - 1e-3 * model.weights
    assert np.abs(slope).max() < 2e-3 < 0.02 < np.abs(pairs.mean(axis=0) / 2).max()
    assert abs(model.threshold - np.quantile(model.raw_scores(x), 1 - good.mean())) < 0.01


def test_measures():
    m = Measures("a b c x\na b c y\n\na b c x\n#& é")
    assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (14, 15, 2, 1, 11)
    assert Measures("a b c d").n_repeat_words == 0 and Measures("a a a a").n_repeat_words == 4
    assert (Measures(None).n_words, Measures("a\xa0b\x1cc").n_words) == (0, 1)


def test_verdict_does_not_depend_on_the_rules_order(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    forward = quality_rules.judge(docs).collect()
    backward = quality_rules.judge(docs, quality_rules.RULES[::-1]).collect()
    assert sorted(forward, key=str) == sorted(backward, key=str)
    assert quality_rules.keep_good(docs).count() == sum(r.kept for r in forward)


def test_rules_on_odd_rows(spark):
    got = {r.doc_id: r for r in quality_rules.judge(odd_table(spark)).collect()}
    assert not any(got[i].kept for i in (1, 2, 3, 4)) and got[6].kept and got[6].n_words == 30_000
    assert quality_rules.judge(odd_table(spark).limit(0)).count() == 0


def test_rules_are_ordered_by_rejections_per_second(spark):
    docs = spark.createDataFrame([("x",)] * 500, "text string")
    rules = [quality_rules.Rule("never", lambda m: False), quality_rules.Rule("always", lambda m: True)]
    assert [r.name for r in quality_rules.order_rules(docs, rules)] == ["always", "never"]
