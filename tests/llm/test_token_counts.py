"""Token counts against whole texts encoded by the libraries themselves."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stintlab.llm import token_counts
from stintlab.llm.token_counts import TokenCounter, count_tokens, parts
from stintlab.llm.tokens import tokenizer_file
from stintlab.llm.words import cut_words, spelled
from tests.llm.documents import odd_table, sentence, table

FILES = ["byte_bpe_50k.json", "piece_bpe_32k.model"]


def whole_count(name):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=tokenizer_file(name))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def mixed_texts(n, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choices("  \n\t aAé9!.,'s▁ 　\x1f\0", k=rng.randint(0, 25))) for _ in range(n)]


def test_words_spell_their_text():
    for text in mixed_texts(3000) + ["a b\nc d", "a"]:
        assert "".join(map(spelled, cut_words(text))) == text
        assert "".join(map(spelled, cut_words(text, space_first=True))) == " " + text


@pytest.mark.parametrize("name", FILES)
def test_counter_equals_library(name):
    texts = mixed_texts(600) + ["<|endoftext|> a<|endoftext|>\nb <s> </s>", "it's, he'll.\na,b c", "語" * 90]
    count, want = TokenCounter(tokenizer_file(name), most_words=300), whole_count(name)
    expected = [want(text) for text in texts]
    for _ in range(2):
        assert [n for at in range(0, len(texts), 50) for n in count.count(texts[at : at + 50])] == expected


@pytest.mark.parametrize("name", FILES)
def test_long_texts_are_cut_where_it_changes_nothing(name):
    text = " ".join(mixed_texts(400)) + "x" * 200
    cut = list(parts(text, 100))
    assert len(cut) > 10 and " ".join(cut) == text
    count = TokenCounter(tokenizer_file(name)).count
    assert sum(count([p], after_space=i > 0)[0] for i, p in enumerate(cut)) == whole_count(name)(text)


@pytest.mark.parametrize("name", FILES)
def test_counts_of_a_table(spark, name):
    rng = random.Random(8)
    texts = [sentence(rng, rng.randint(0, 60)) for _ in range(200)] + [None, "", sentence(rng, 300_000)]
    got = {r.doc_id: r for r in count_tokens(table(spark, texts), tokenizer_file(name), limit=50).collect()}
    want = whole_count(name)
    assert len(texts[-1]) > token_counts.SLICE_BYTES
    for i, text in enumerate(texts):
        n = want(text or "")
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 50)


def test_odd_rows(spark):
    docs = odd_table(spark)
    got = count_tokens(docs, tokenizer_file())
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"] and got.count() == docs.count()
    assert count_tokens(docs.limit(0), tokenizer_file()).count() == 0
