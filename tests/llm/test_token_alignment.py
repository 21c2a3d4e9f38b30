"""Token alignment against whole texts encoded by the libraries and compared byte by byte."""

import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stintlab.llm.perfect_hash import PerfectHash
from stintlab.llm.token_alignment import _count, align
from stintlab.llm.tokens import tokenizer_file
from stintlab.llm.words import WordMemory
from tests.llm.documents import odd_table, sentence, table
from tests.llm.test_token_counts import mixed_texts

BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def plain_alignment(texts):
    """Per text: ids of both tokenizers, links by common byte ends, and groups; None without tokens."""
    a = Tokenizer.from_file(tokenizer_file(BPE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        pieces = [b.id_to_piece(i) for i in b.encode(text or "")]
        b_bytes = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p[:3] == "<0x" else p.replace("▁", " ").encode() for p in pieces]
        if not text or b"".join(b_bytes) != whole:
            found.append(None)
            continue
        a_ids = a.encode(" " + text).ids
        # every letter of a byte-level vocabulary stands for one byte
        a_sizes = [len(a.id_to_token(i)) for i in a_ids]
        assert sum(a_sizes) == len(whole)
        a_ends = {end: n for n, end in enumerate(np.cumsum(a_sizes).tolist(), 1)}
        b_ends = {end: n for n, end in enumerate(np.cumsum(list(map(len, b_bytes))).tolist(), 1)}
        links, groups, i, j = [], [], 0, 0
        b_ids = b.encode(text)
        for end in sorted(set(a_ends) & set(b_ends)):
            at, bt = a_ends[end], b_ends[end]
            links.append((a_ids[at - 1], b_ids[bt - 1]))
            groups.append(",".join(map(str, a_ids[i:at])) + "|" + ",".join(map(str, b_ids[j:bt])))
            i, j = at, bt
        found.append((len(a_ends), len(b_ends), links, ";".join(groups)))
    return found


def check(docs):
    rows = docs.select("doc_id", "text").collect()
    plain = plain_alignment([r.text for r in rows])
    counts = Counter(link for p in plain if p for link in p[2])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    want = []
    for r, p in zip(rows, plain):
        if p is None:
            want.append((r.doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, links, groups = p
        n_best = sum(counts[link] == best[link[1]] for link in links)
        want.append((r.doc_id, n_a, n_b, groups.count(";") + 1, len(links), n_best, sum(counts[x] for x in links), groups))
    got = align(docs, tokenizer_file(BPE), tokenizer_file(PIECES)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_alignment_equals_whole_texts(spark):
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(1, 50)) for _ in range(150)] + mixed_texts(300)
    texts += ["<|endoftext|> b<|endoftext|> <s>", "naïve café\n語語 語 😀", "\n", " ", "a\n", "\nb"]
    check(table(spark, texts).repartition(20))


def test_odd_rows(spark):
    check(odd_table(spark))
    assert align(odd_table(spark).limit(0), tokenizer_file(BPE), tokenizer_file(PIECES)).count() == 0


def test_each_text_is_encoded_once(spark, tmp_path):
    """The result comes from what the first reading of the texts has stored, not from encoding them again."""
    path = str(tmp_path / "documents")
    table(spark, ["one two", "two three", None]).write.parquet(path)
    aligned = align(spark.read.parquet(path), tokenizer_file(BPE), tokenizer_file(PIECES))
    assert aligned.count() == 3
    assert not [file for file in aligned.inputFiles() if path in file]


def test_links_are_looked_up_once_for_each_word():
    links = {"one": [7], "two": [7, 9], "bad": None}
    asked = []

    class Links(list):
        def __iter__(self):
            asked.append(self)
            return super().__iter__()

    memory = WordMemory(lambda words: [links[w] and Links(links[w]) for w in words], 10)
    assert _count(["one two two", None, "", "two one"], memory) == {7: 5, 9: 3}
    assert len(asked) == 2
    assert _count(["one bad", "one"], memory) == {7: 1}
    assert _count([None], memory) == {}


def test_perfect_hash_numbers_without_gaps():
    keys = np.random.default_rng(1).choice(10**12, 50_000, replace=False)
    numbers = PerfectHash(keys[:40_000])
    assert sorted(numbers.number(keys[:40_000])) == list(range(40_000))
    assert (numbers.number(keys[40_000:]) == -1).all()
    assert (PerfectHash(keys[:0]).number(keys) == -1).all()
