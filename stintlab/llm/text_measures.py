"""Counts over one whole text that quality rules and models share, each worked out when first asked for.

A word is a run of characters other than space and the control characters tab to carriage
return.  A null text counts as an empty one.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class Measures:
    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def raw(self) -> bytes:
        return self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - sum(map(self.text.count, _SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.raw.count, SYMBOLS.encode()))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines with a word."""
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of three words that occurs at least twice in the text."""
        n = self.n_words
        if n < 4:
            return 0
        words = np.fromiter(map(hash, self.words), np.int64, n).view(np.uint64)
        windows = words[:-2] * _MIX[0] + (words[1:-1] ^ (words[1:-1] >> np.uint64(29))) * _MIX[1] + words[2:] * _MIX[2]
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        inside = np.zeros(n, bool)
        again = np.concatenate([order[1:][same], order[:-1][same]])
        for k in range(3):
            inside[again + k] = True
        return int(inside.sum())

    @cached_property
    def byte_counts(self) -> np.ndarray:
        return np.bincount(np.frombuffer(self.raw, np.uint8), minlength=256)

    @cached_property
    def upper_share(self) -> float:
        """ASCII capitals among ASCII letters."""
        upper, lower = int(self.byte_counts[65:91].sum()), int(self.byte_counts[97:123].sum())
        return upper / max(1, upper + lower)
