import random
from itertools import combinations

import pytest

from stintlab.llm import shingle_join
from stintlab.llm.components import components
from tests.llm.documents import odd_table, sentence, table


def word_sets(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows):
    """Brute force: every pair, then the smallest id reachable."""
    sets = {i: word_sets(t) for i, t in rows}
    group = {i: {i} for i in sets}
    for a, b in combinations(sets, 2):
        both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if both and 100 * both >= 75 * either and group[a] is not group[b]:
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    return {i: min(g) for i, g in group.items()}


def copies(rng, text, n, changes):
    """`n` copies of `text`, each with up to `changes` words replaced."""
    out = []
    for _ in range(n):
        words = text.split()
        for _ in range(rng.randint(0, changes)):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("tile_cells", [500, 2_000_000])
def test_groups_equal_brute_force(spark, monkeypatch, tile_cells):
    monkeypatch.setattr(shingle_join, "TILE_CELLS", tile_cells)
    rng = random.Random(1)
    common = sentence(rng, 60)
    texts = copies(rng, sentence(rng, 120), 60, 6) + copies(rng, sentence(rng, 40), 12, 2)
    texts += [sentence(rng, rng.randint(1, 80)) + " " + common for _ in range(40)]
    texts += [sentence(rng, 50) for _ in range(20)] + ["A B c", "a b C", "a b"] + [texts[0]] * 5
    rng.shuffle(texts)
    got = shingle_join.similar_groups(table(spark, texts)).collect()
    want = expected_groups(list(enumerate(texts)))
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(word_sets(t)) for i, t in enumerate(texts)}


def test_odd_rows(spark):
    docs = odd_table(spark)
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in shingle_join.similar_groups(docs).collect())
    assert [g for g in got if g[0] < 6] == [(0, 1, 4), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4)]
    assert {g[2] for g in got if g[0] >= 6} == {6}
    kept = shingle_join.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [1, 2, 3, 4, 6]
    assert shingle_join.similar_groups(docs.limit(0)).count() == 0


def test_one_copy_stays_where_ids_repeat_or_are_missing(spark):
    rng = random.Random(2)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, d), (None, d + " end"), (None, "x y z"), (None, "x y z"), (4, None), (4, None)]
    kept = shingle_join.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, a), (2, b), (3, c), (3, d), (None, "x y z"), (4, None), (4, None)], key=str
    )


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (95, 90)]
    got = components(spark.createDataFrame(chain, "a long, b long"))
    assert dict(map(tuple, got.collect())) == {**dict.fromkeys(range(1, 41), 1), 90: 90, 95: 90, 100: 90}
