import numpy as np
import pytest
from pyspark.sql import functions as F

from stintlab.llm import mixing, quality_rules, shingle_join
from tests.conftest import data_dir
from tests.llm.documents import odd_table


def test_targets_share_the_excess():
    assert mixing.target_sizes([100, 100, 100], [5, 2, 1], 450) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.target_sizes([0, 10], [5, 1], 15) == [0, 15]
    assert mixing.target_sizes([], [], 0) == []


@pytest.mark.parametrize("seed", range(5))
def test_budget_is_met_exactly_where_lengths_allow(seed):
    rng = np.random.default_rng(seed)
    lengths = np.unique(rng.integers(1, 3000, 300))
    counts = rng.integers(1, 50, len(lengths))
    budget = int(0.37 * (lengths @ counts))
    taken = mixing.fit_budget(lengths, counts, budget)
    assert (taken >= 0).all() and (taken <= counts).all() and lengths @ taken == budget


def test_small_budgets_equal_brute_force():
    lengths, counts = np.array([6, 10, 15]), np.array([2, 1, 1])
    sums = {6 * a + 10 * b + 15 * c for a in range(3) for b in range(2) for c in range(2)}
    for budget in range(40):
        taken = mixing.fit_budget(lengths, counts, budget)
        assert lengths @ taken <= budget and (taken <= counts).all()
        assert lengths @ taken == max(s for s in sums if s <= budget)


def test_sources_meet_their_targets(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
        assert sum(r.size for r in own) == own[0].source_size
    assert sorted(rows, key=str) == sorted(mixing.mix(docs.repartition(3)).collect(), key=str)


def test_odd_rows(spark):
    docs = odd_table(spark)
    rows = mixing.mix(docs).collect()
    assert len(rows) == 8 and sum(r.size for r in rows) == 3 * 3 + 60_001
    taken = mixing.take(docs)
    assert taken.columns == docs.columns and taken.count() > 0
    assert mixing.mix(docs.limit(0)).count() == 0


def test_own_columns_pass_through_unchanged(spark):
    """Columns named like those that the operators work with are data like any other."""
    docs = odd_table(spark)
    for name in ("times", "taken_id", "_row", "_again"):
        docs = docs.withColumn(name, F.coalesce("doc_id", F.lit(-1)) * 3)
    for kept in (mixing.take(docs), shingle_join.keep_one(docs), quality_rules.keep_good(docs)):
        assert kept.columns == docs.columns
        assert all(r.times == r.taken_id == r._row == r._again == 3 * (-1 if r.doc_id is None else r.doc_id) for r in kept.collect())
