import numpy as np

from stintlab.llm import vector_search


def expected(rows, k):
    whole = [(i, np.floor(4 * np.array(v, float))) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for q, query in whole:
        if q % 10 == 0:
            best = sorted((-int(v @ query), i) for i, v in whole if i != q and len(v) == len(query))[:k]
            out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    return out


def test_equals_brute_force(spark, monkeypatch):
    """Several shards, turns and blocks; many ties; vectors that take no part."""
    for name, rows in (("SHARD_ROWS", 50), ("QUERY_ROWS", 7), ("SHARDS_IN_TURN", 2), ("LEAF_ROWS", 4)):
        monkeypatch.setattr(vector_search, name, rows)
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 3).astype(float).tolist()) for i in range(400)]
    rows += [(400, None), (410, []), (420, [1.0, None, 2.0]), (430, [float("nan")] * 3), (440, [float("inf"), 0.0, 0.0])]
    rows += [(450, [1.0, 2.0]), (451, [0.5, 0.1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumnRenamed("x", "score")
    got = vector_search.top_inner_products(vectors, "vec_id % 10 = 0", k=5, scale=4)
    assert set(map(tuple, got.collect())) == expected(rows, 5)
    assert vector_search.top_inner_products(vectors.union(vectors), "vec_id % 10 = 0", 5, 4).count() == got.count()
    assert vector_search.top_inner_products(vectors.limit(0), "vec_id % 10 = 0").count() == 0


def test_search_leaves_out_boxes_that_cannot_win():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(20_000, 2)).round(2)
    tree = vector_search.KDTree(np.arange(20_000), vectors)
    best = []
    tree.search(-1, np.array([1.0, 0.5]), 5, best)
    assert len(best) == 5 and min(s for s, _ in best) >= int(np.sort(vectors @ [1.0, 0.5])[-5])
