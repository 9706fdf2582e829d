"""A compressed full-text index over words, as sorted suffixes, that finds and locates phrases.

The index keeps the word before each suffix, in order of the suffixes, as a
wavelet tree: one row of bits per bit of a word's number, each regrouped by the
row above.  Counting how often a word stands before a place of that order takes
one look per row.  A phrase is searched from its last word to its first, each
word narrowing the interval of suffixes that start with what was read.  The
places of some suffixes are kept; any other is found by stepping back through
the text to one of these.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

#: Of so many neighbouring suffixes one has its place kept.
SAMPLED = 8


def sorted_suffixes(words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; a 0 ends a text, sorts before all words, and differs from every other 0."""
    order = np.argsort(words, kind="stable")
    new = np.ones(len(words), bool)
    new[1:] = (np.diff(words[order]) != 0) | (words[order][1:] == 0)
    rank = np.empty(len(words), np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    tied = np.arange(len(words))
    length = 1
    while True:
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
        if not len(tied):
            return order
        starts = order[tied]
        key = rank[starts] << 32 | rank[starts + length]
        by_key = np.argsort(key)
        starts, key = starts[by_key], key[by_key]
        order[tied] = starts
        new = np.append(True, np.diff(key) != 0)
        rank[starts] = tied[np.flatnonzero(new)[np.cumsum(new) - 1]]
        length *= 2


class WordIndex:
    """Finds phrases in texts, which are given as word numbers from 1 on with a 0 after each text."""

    def __init__(self, words: np.ndarray, n_words: int):
        suffixes = sorted_suffixes(words)
        before = words[suffixes - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=n_words + 1))])
        self.rows: list[tuple[int, np.ndarray]] = []
        for bit in reversed(range(int(n_words).bit_length())):
            ones = (before >> bit & 1).astype(bool)
            self.rows.append((bit, np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)))
            before = np.concatenate([before[~ones], before[ones]])
        # The first word of every text is kept, so that no step leads from one text into another.
        starts = np.flatnonzero(np.append(True, words[:-1] == 0))
        offsets = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
        self.kept = (offsets % SAMPLED == 0)[suffixes]
        self.nth_kept = np.cumsum(self.kept) - 1
        self.places = suffixes[self.kept]

    @cached_property
    def first(self) -> np.ndarray:
        """Where each word's bits end up from place 0."""
        words = np.arange(len(self.smaller) - 1)
        return self._down(words, np.zeros(len(words), np.int64))

    def _down(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros in self.rows:
            at = np.where(words >> bit & 1, zeros[-1] + at - zeros[at], zeros[at])
        return at

    def narrowed(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The place among all suffixes of ``words`` followed by what sorts before the suffixes at ``at``."""
        return self.smaller[words] + self._down(words, at) - self.first[words]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First suffix and end of the suffixes that start with each phrase; a row's leading zeros are no words."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.kept))
        for word in phrases.T[::-1]:
            open_ = np.flatnonzero((word > 0) & (low < high))
            low[open_], high[open_] = (self.narrowed(word[open_], at[open_]) for at in (low, high))
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where in the texts the suffixes start."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        while len(open_ := np.flatnonzero(~self.kept[at])):
            word, down = np.zeros(len(open_), np.int64), at[open_]
            for bit, zeros in self.rows:
                one = zeros[down + 1] == zeros[down]
                word |= one.astype(np.int64) << bit
                down = np.where(one, zeros[-1] + down - zeros[down], zeros[down])
            at[open_] = self.smaller[word] + down - self.first[word]
            steps[open_] += 1
        return self.places[self.nth_kept[at]] + steps
