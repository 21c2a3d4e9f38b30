"""Merkle manifests against a plain recursive tree over the same rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from stintlab.llm.merkle import fold, manifest, row_hash
from tests.llm.documents import DOCUMENT, odd_table, sentence


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def top_and_proofs(nodes, arity):
    """The top of a tree and each leaf's siblings on the way there."""
    proofs, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = at - at % arity
            proofs[i] += "".join(n for k, n in enumerate(nodes[run : run + arity], run) if k != at)
        nodes = [h(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
        places = [at // arity for at in places]
    return nodes[0], proofs


def check(docs, arity):
    rows = docs.collect()
    groups = {}
    for r in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r))):
        groups.setdefault(r.source, []).append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    made = [top_and_proofs([leaf(r) for r in groups[s]], arity) for s in order]
    root, upper = top_and_proofs([top for top, _ in made], arity)
    want = sorted(
        (str(r.doc_id), leaf(r), top, root, proof + above)
        for s, (top, proofs), above in zip(order, made, upper)
        for r, proof in zip(groups[s], proofs)
    )
    found = manifest(docs.select("doc_id", "source", row_hash().alias("hash")), arity=arity)
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s.before, s.after)), "")
    got = found.select("doc_id", "hash", "subroot", "root", siblings.alias("siblings"), fold("hash", "path").alias("up"))
    got = got.collect()
    assert sorted((str(r.doc_id), r.hash, r.subroot, r.root, r.siblings) for r in got) == want
    assert {r.up for r in got} == {root}


@pytest.mark.parametrize("arity", [2, 3])
def test_tree_equals_a_plain_one(spark, arity):
    rng = random.Random(arity)
    sources = [None, "b", "é", "Z", "ｚ", "\U0001f600"] + ["hot"] * 20
    rows = [(i, sentence(rng, 3) + "\n", "en", rng.choice(sources), i) for i in rng.sample(range(500), 120)]
    rows += [(900, "alone", "en", "a", 5)]
    check(spark.createDataFrame(rows, DOCUMENT).repartition(7), arity)


def test_odd_rows(spark):
    docs = odd_table(spark)
    check(docs, 3)
    one = docs.where("doc_id = 1")
    check(one, 3)
    leaves = docs.limit(0).select("doc_id", "source", row_hash().alias("hash"))
    assert manifest(leaves).count() == 0


def test_a_changed_row_leads_elsewhere(spark):
    rows = [(i, f"line\n{i}", "en", "s", 6) for i in range(10)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    changed = row_hash(["doc_id", "source", "lang", "n_chars", F.replace("text", F.lit("\n"), F.lit(""))])
    found = manifest(docs.select("doc_id", "source", row_hash().alias("hash"), changed.alias("changed")))
    right, wrong = fold("hash", "path") == F.col("root"), fold("changed", "path") == F.col("root")
    assert found.where(right & ~wrong).count() == 10
