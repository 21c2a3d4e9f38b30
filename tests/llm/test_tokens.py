"""Encoder, sequence files and packing: the ids are those of the tokenizers library, none lost or repeated."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stintlab.llm import packing
from stintlab.llm.sequence_files import SequenceFile, read_documents, write_sequences
from stintlab.llm.tokens import Encoder, tokenizer_file
from tests.llm.documents import odd_table, sentence, table


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def test_encoder_equals_library(library):
    rng = random.Random(2)
    texts = ["".join(rng.choices(" \n\t aAé9!.,'s 　\x1f", k=rng.randint(0, 25))) for _ in range(3000)]
    texts += ["it's, he'll. a,b c.", "<|endoftext|> a <|endoftext|>", None]
    encode = Encoder(tokenizer_file(), max_words=500)
    for _ in range(2):
        for at in range(0, len(texts), 100):
            for text, ids in zip(texts[at : at + 100], encode.encode(texts[at : at + 100])):
                assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_sequence_files_round_trip(spark, library, tmp_path):
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(0, 90)) for _ in range(300)] + [None, ""]
    docs = table(spark, texts).repartition(5)
    files = write_sequences(docs, str(tmp_path / "ids"), tokenizer_file(), length=64).cache()
    want = {i: library.encode(t or "").ids + [2] for i, t in enumerate(texts)}
    start = 0
    got = {r.doc_id: r for r in read_documents(files).collect()}
    for i, ids in want.items():
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), crc)
        start += len(ids)
    stream = []
    for path in [r.path for r in files.orderBy("part").collect()]:
        held = SequenceFile(path)
        for row in range(len(held)):
            ids, mask = held[row]
            assert len(ids) == len(mask) == 64 and not ids.flags.owndata
            assert mask.all() or row == len(held) - 1
            stream += ids[mask].tolist()
        with pytest.raises(IndexError):
            held[len(held)]
    assert stream == [i for ids in want.values() for i in ids]


def test_sequence_files_of_odd_rows(spark, tmp_path):
    files = write_sequences(odd_table(spark), str(tmp_path / "ids"), tokenizer_file())
    got = read_documents(files).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 1, 2, 3, 4, 4, 6, 7]
    empty = write_sequences(odd_table(spark).limit(0), str(tmp_path / "none"), tokenizer_file())
    assert read_documents(empty).count() == 0


@pytest.mark.parametrize("n", [1, 400])
def test_packing_holds_every_id_once(spark, library, n):
    rng = random.Random(5)
    texts = [sentence(rng, int(rng.lognormvariate(2.5, 1))) for _ in range(n)] + ["", None]
    pieces = packing.pack(table(spark, texts).repartition(3), tokenizer_file(), window=64).collect()
    documents, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        windows[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        parts = sorted(documents[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u2").tolist()
        assert ids == library.encode(text or "").ids + [0] and {p.doc_tokens for p in parts} == {len(ids)}
        assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
    fill = []
    for parts in windows.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        fill.append(sum(p.length for p in parts))
    assert sorted(fill)[1:] == [64] * (len(fill) - 1) and max(fill) <= 64


def test_packing_of_odd_rows(spark):
    docs = odd_table(spark)
    pieces = packing.checksums(packing.pack(docs, tokenizer_file()))
    totals = pieces.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert all(r["sum(length)"] % r.doc_tokens == 0 for r in totals)
    assert packing.pack(docs.limit(0), tokenizer_file()).count() == 0


def test_most_tails_are_packed_without_a_cut():
    lengths = np.random.default_rng(6).integers(1, 64, 100_000)
    histogram = np.bincount(lengths, minlength=65)
    plan = packing.plan_windows(64, histogram)
    assert plan.planned.sum() > 0.9 * len(lengths)
    assert (plan.planned <= histogram).all()
