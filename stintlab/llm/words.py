"""Texts cut into words at places where a tokenizer's ids cannot depend on what stands before.

Byte-level BPE tokenizers start a new token at white space that follows a visible character.
So do sentence-piece vocabularies whose pieces hold white space only at their front.  The ids
of a text are then those of its words in order, and a word that comes again need not be
encoded again.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

# A space or line break between two visible characters; the cut lies before it.
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")

Word = str | tuple[str]


def cut_words(text: str, space_first: bool = False) -> list[Word]:
    """`text` as words, after one more leading space if `space_first`.

    A word that starts with a line break stands as it is; any other string has lost its
    leading space.  Whatever fits neither case stands whole in a tuple.  `spelled` undoes this.
    """
    if text.replace("\n", " ") == " ".join(text.split()):  # single spaces and line breaks only
        words: list[Word] = text.replace("\n", " \n").split(" ")
        if not space_first:
            words[0] = (words[0],)
        return words
    return [_word(part) for part in _CUT.split(" " + text if space_first else text)]


def _word(part: str) -> Word:
    if part[:1] == " " and part[1:2] != "\n":
        return part[1:]
    return part if part[:1] == "\n" else (part,)


def spelled(word: Word) -> str:
    """The characters that a word of cut_words stands for."""
    if isinstance(word, tuple):
        return word[0]
    return word if word[:1] == "\n" else " " + word


class WordMemory:
    """Values of words, each worked out once while it stays in use.

    `values_of` gets all new words of a batch at a time.  At most two generations of `most`
    words are kept: when the younger one is full it becomes the older one, from which only
    words that come again are taken over.  Words of over LONG characters, such as whole
    texts of languages without spaces, are forgotten after their batch.  `empty` holds the
    known words whose value is None.
    """

    LONG = 48

    def __init__(self, values_of: Callable[[list[Word]], Iterable], most: int):
        self._values_of, self._most = values_of, most
        self._known: dict = {}
        self._older: dict = {}
        self._passing: list[Word] = []
        self.empty: set[Word] = set()

    def values(self, texts: Sequence[Iterable[Word]]) -> dict:
        """A mapping that holds the value of every word in `texts` until the next call."""
        words = set(chain.from_iterable(texts))
        for word in self._passing:
            self._known.pop(word, None)
        self.empty.difference_update(self._passing)
        new = words.difference(self._known)
        if len(self._known) + len(new) > self._most:
            self._known, self._older, new = {}, self._known, words
            self.empty.intersection_update(self._older)
        known, older = self._known, self._older
        if older:
            again = older.keys() & new
            known.update(zip(again, map(older.__getitem__, again)))
            new = new.difference(again)
        listed = list(new)
        self._passing = [w for w in listed if len(w[0] if isinstance(w, tuple) else w) > self.LONG]
        # Values form no cycles, and the collector would walk through all that are kept again and again.
        collecting = gc.isenabled()
        gc.disable()
        try:
            known.update(zip(listed, self._values_of(listed), strict=True))
        finally:
            if collecting:
                gc.enable()
        self.empty.update(word for word in listed if known[word] is None)
        return known
