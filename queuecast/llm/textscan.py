"""Vectorised reading of Arrow text columns: word spans, hashes of spans and of runs of words.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.  Everything here works on whole texts; long columns
are handled in slices of a few megabytes so that a task's memory stays flat.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _power_tables(length: int) -> list[np.ndarray]:
    if len(_powers[0]) < length:
        for at, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(length, base, np.uint64)
            table[0] = 1
            _powers[at] = np.cumprod(table)
    return _powers


def text_slices(column, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets) covering the column; null texts count as empty.

    A slice holds at least one row, however long.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of the byte spans; equal spans hash alike wherever they stand. Starts must ascend."""
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        end = max(first + 1, int(np.searchsorted(starts, base + SLICE_BYTES)))
        stop = int(ends[first:end].max())
        powers, inverses = _power_tables(stop - base + 1)
        sums = np.zeros(stop - base + 1, np.uint64)
        np.cumsum(codes[data[base:stop]] * powers[:stop - base], out=sums[1:])
        here = starts[first:end] - base
        there = ends[first:end] - base
        hashes[first:end] = mix((sums[there] - sums[here]) * inverses[here] + (there - here).astype(np.uint64))
        first = end
    return hashes


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Byte spans of all words and the row each belongs to."""
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none, none, none)
    solid = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    opens = cut[:-1].copy()
    opens[1:] |= ~solid[:-1]
    closes = cut[1:].copy()
    closes[:-1] |= ~solid[1:]
    starts = np.flatnonzero(solid & opens)
    return Words(starts, np.flatnonzero(solid & closes) + 1, np.searchsorted(offsets, starts, "right") - 1)


def run_hashes(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` consecutive items, and whether the run stays within one row."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, bool)
    total = hashes[:count].copy()
    for step in range(1, size):
        total *= _MULTIPLIER
        total += hashes[step:step + count]
    return mix(total), rows[:count] == rows[size - 1:]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values
