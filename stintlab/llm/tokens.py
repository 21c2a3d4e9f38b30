"""Token ids of whole texts, encoded by the tokenizers library in Spark's Python workers."""

from __future__ import annotations

import functools
import gc
import os
import re
from array import array
from collections.abc import Callable

import numpy as np



def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

# A mark after letters is a token group of its own, so "word," has the ids of "word" and of ",".
_CLOSING = (",", ".")


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer and remembers the words it has met.

    Such a tokenizer never merges across a space that stands between two visible
    characters, so a text's ids are the ids of its words (each with its leading space)
    in order.  A word goes through the tokenizers library when it is new; a repeated word
    costs one dictionary look-up.  At most two generations of `max_words` words are
    remembered: when the younger one is full it becomes the older one, from which only
    words that come again are taken over.
    """

    def __init__(self, path: str, max_words: int = 550_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        # For a space and letters, which are one group, so the search for groups can be left out.
        self._one_group = Tokenizer.from_file(path)
        self._one_group.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        marks = self._tokenizer.encode_batch_fast(list(_CLOSING), add_special_tokens=False)
        self._marks = {mark: np.array(e.ids, self.dtype).tobytes() for mark, e in zip(_CLOSING, marks)}
        self._max_words = max_words
        self._known: dict[str | tuple[str], bytes] = {}
        self._older: dict[str | tuple[str], bytes] = {}

    def _learn(self, words: set) -> None:
        """Make sure that `words` are in the younger generation."""
        if len(self._known) + len(words) > self._max_words:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        other, plain, closed = [], set(), []
        for word in words.difference(known):
            if (ids := older.get(word)) is not None:
                known[word] = ids
            elif not isinstance(word, str):
                other.append(word)
            elif word.isalpha():
                plain.add(word)
            elif word[-1:] in _CLOSING and word[:-1].isalpha():
                closed.append(word)
                if (bare := word[:-1]) not in known:
                    plain.add(bare)
            else:
                other.append(word)
        self._encode_new(self._tokenizer, other, lambda w: w[0] if isinstance(w, tuple) else " " + w)
        self._encode_new(self._one_group, list(plain), " ".__add__)
        known.update((word, known[word[:-1]] + self._marks[word[-1]]) for word in closed)

    def _encode_new(self, tokenizer, words: list, written: Callable) -> None:
        encoded = tokenizer.encode_batch_fast(list(map(written, words)), add_special_tokens=False)
        code = "H" if self.dtype.itemsize == 2 else "I"
        self._known.update((w, array(code, e.ids).tobytes()) for w, e in zip(words, encoded, strict=True))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text, without added special tokens; none for a null or empty text."""
        # Nothing here forms cycles, and the collector would walk through all words again and again.
        collecting = gc.isenabled()
        gc.disable()
        try:
            split = [_words(text) for text in texts]
            self._learn(set().union(*split))
            ids = self._known.__getitem__
            return [np.frombuffer(b"".join(map(ids, words)), self.dtype) for words in split]
        finally:
            if collecting:
                gc.enable()


def _words(text: str | None) -> list[str | tuple[str]]:
    """`text` cut at every space between two visible characters.

    The first word stands in a tuple, since no space leads it and its ids can differ.
    """
    if not text:
        return []
    # White space beside white space or at an end need not start a token; most texts have none.
    plain = text.replace("\n", " ") == " ".join(text.split())
    words = text.split(" ") if plain else re.split(r"(?<=\S) (?=\S)", text)
    words[0] = (words[0],)
    return words


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each vocabulary file and Python worker, shared by its tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
