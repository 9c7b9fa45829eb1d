"""An FM-index over a delimited list of words, searched for many patterns at once with one error allowed.

The words stand one after the other, each between delimiters.  The last column
of their sorted rotations, sorted by symbol and place, turns one step of a
backward search into two binary searches: an interval of suffix ranks is
narrowed to the suffixes that a given symbol precedes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

END = 0


def rows_of(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(lengths)), lengths)


def _within(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on within each run of the given lengths."""
    return np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Ranks of all suffixes of ``text`` read up to their delimiter and beyond, by doubling the compared length."""
    rank, reach = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        beyond = np.r_[rank[reach:], np.full(min(reach, len(rank)), -1)]
        pairs = rank * (len(rank) + 1) + beyond + 1
        order = np.argsort(pairs, kind="stable")
        new = np.r_[0, np.cumsum(pairs[order][1:] != pairs[order][:-1])]
        rank = np.empty(len(text), np.int64)
        rank[order] = new
        reach *= 2
        if new[-1] == len(text) - 1 or reach >= len(text):
            return order


class Hits(NamedTuple):
    """Which word each pattern matches; a pair comes once for every way to match it."""
    patterns: np.ndarray
    words: np.ndarray


class WordIndex:
    """FM-index of words given as one array of symbols (above 0) and their lengths."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        starts = np.cumsum(lengths) - lengths + np.arange(len(lengths)) + 1
        text = np.full(len(symbols) + len(lengths) + 1, END, np.int64)
        text[np.repeat(starts, lengths) + _within(lengths)] = symbols
        order = suffix_order(text)
        self.size = len(text)
        self.last = text[order - 1]
        # place and symbol as one sorted number: the rank of a symbol up to a place is one binary search
        by_symbol = np.argsort(self.last, kind="stable")
        self.steps = self.last[by_symbol] * self.size + by_symbol
        self.symbols = np.unique(symbols)
        owner = np.full(self.size, -1)
        owner[starts - 1] = np.arange(len(lengths))
        self.word_at = owner[order]

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that begin with ``symbol`` followed by a suffix of the interval from ``low`` to ``high``."""
        return np.searchsorted(self.steps, symbol * self.size + low), np.searchsorted(self.steps, symbol * self.size + high)

    def _any_symbol(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(state, symbol) for every symbol that precedes a suffix of the state's interval."""
        sizes = high - low
        small = sizes <= len(self.symbols)
        few = np.flatnonzero(small)
        rows = np.repeat(low[few], sizes[few]) + _within(sizes[few])
        seen = np.unique(np.repeat(few, sizes[few]) * (1 << 32) + self.last[rows])
        many = np.flatnonzero(~small)
        states = np.r_[seen >> 32, np.repeat(many, len(self.symbols))]
        symbols = np.r_[seen & 0xFFFFFFFF, np.tile(self.symbols, len(many))]
        return states[symbols != END], symbols[symbols != END]

    def search(self, symbols: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> Hits:
        """Whole words that differ from a pattern by one symbol replaced, left out or put in, before its last ``exact`` symbols.

        Patterns are read backwards.  Their last ``exact`` symbols, next to the
        closing delimiter, must match as they are.  From there on each pattern
        takes its one error at every place in turn and must match to the opening
        delimiter without another.
        """
        begins = np.cumsum(lengths) - lengths
        patterns, left = np.arange(len(lengths)), lengths.copy()
        low, high = self.extend(np.zeros(len(lengths), np.int64), np.full(len(lengths), self.size), np.zeros(len(lengths), np.int64))
        found = []
        # states that have used their error: pattern, symbols left to read, interval
        spent = [np.empty(0, np.int64)] * 4
        while len(patterns) or len(spent[0]):
            free = np.flatnonzero(left <= lengths[patterns] - exact[patterns])
            if len(free):
                states, other = self._any_symbol(low[free], high[free])
                states = free[states]
                added = self.extend(low[states], high[states], other)
                own = np.where(left[states] > 0, symbols[np.maximum(begins[patterns[states]] + left[states] - 1, 0)], END)
                replaced = (left[states] > 0) & (other != own)
                shorter = free[left[free] > 0]
                new = [np.r_[patterns[states], patterns[states[replaced]], patterns[shorter]],
                       np.r_[left[states], left[states[replaced]] - 1, left[shorter] - 1],
                       np.r_[added[0], added[0][replaced], low[shorter]], np.r_[added[1], added[1][replaced], high[shorter]]]
                spent = [np.r_[a, b] for a, b in zip(spent, new)]
            spent = self._read(spent, symbols, begins, found)
            patterns, left, low, high = self._read([patterns, left, low, high], symbols, begins, None)
        if not found:
            return Hits(np.empty(0, np.int64), np.empty(0, np.int64))
        return Hits(*(np.concatenate(part) for part in zip(*found)))

    def _read(self, states: list, symbols: np.ndarray, begins: np.ndarray, found: list | None) -> list:
        """Read one more symbol of every state; a state with none left ends, at a word if the opening delimiter comes next."""
        patterns, left, low, high = states
        done = left == 0
        if found is not None and done.any():
            first, last = self.extend(low[done], high[done], np.zeros(int(done.sum()), np.int64))
            rows = np.repeat(first, last - first) + _within(last - first)
            found.append((np.repeat(patterns[done], last - first), self.word_at[rows]))
        patterns, left, low, high = (part[~done] for part in states)
        low, high = self.extend(low, high, symbols[begins[patterns] + left - 1])
        alive = high > low
        return [patterns[alive], left[alive] - 1, low[alive], high[alive]]
