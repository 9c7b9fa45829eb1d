"""Byte-level BPE token ids of whole Arrow columns, each distinct word encoded once."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

from queuecast.llm import textscan

VOCABULARY = "byte_bpe_50k"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_REMEMBERED = 400_000

# A token of its own wherever it stands in a text; it has the first id behind the merged ones.
END_OF_TEXT = b"<|endoftext|>"

# A blank before one of these bytes always begins a new pre-token: printable ASCII and the lead byte of U+00C0 to U+00FF.
_OPENS = np.zeros(256, bool)
_OPENS[0x21:0x7F] = True
_OPENS[0xC3] = True


def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def _encoding(folder: str):
    import tiktoken
    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def byte_level_encoder(folder: str) -> Callable[[str], list[int]]:
    encoding = _encoding(folder)
    mark, own = END_OF_TEXT.decode(), [encoding.max_token_value + 1]
    return lambda text: own if text == mark else encoding.encode_ordinary(text)


def _marks(data: np.ndarray, offsets: np.ndarray, mark: bytes) -> np.ndarray:
    """Where ``mark`` begins, leaving out places where it runs from one row into the next."""
    text, found, at = data.tobytes(), [], -1
    while (at := text.find(mark, at + 1)) >= 0:
        found.append(at)
    found = np.array(found, np.int64)
    return found[np.searchsorted(offsets, found, "right") == np.searchsorted(offsets, found + len(mark) - 1, "right")]


class TokenReader:
    """Turns text columns into ids and keeps the ids of words seen before (a bounded number of them).

    ``encode`` is given pieces of text that begin at a blank before a word;
    with ``whole_blanks`` a run of blanks is not cut but stays before its word.
    A ``mark`` is always a piece by itself, and blanks before it stay with the
    text before it.
    """

    def __init__(self, encode: Callable[[str], list[int]], whole_blanks: bool = False, mark: bytes | None = None):
        self.encode, self.whole_blanks, self.mark = encode, whole_blanks, mark
        self.known: dict[int, bytes] = {}

    def read(self, column) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, number of ids per row, all ids); null texts have no ids."""
        for first, end, data, offsets in textscan.text_slices(column):
            blank, opens = data == 32, np.zeros(len(data), bool)
            if self.whole_blanks:
                opens[1:] = blank[1:] & ~blank[:-1]
            else:
                opens[:-1] = blank[:-1] & _OPENS[data[1:]]
            if self.mark:
                marks = _marks(data, offsets, self.mark)
                opens[marks[marks > 0] - 1] = False
                opens[marks] = True
                opens[marks[marks + len(self.mark) < len(data)] + len(self.mark)] = True
            opens[offsets[:-1][np.diff(offsets) > 0]] = True
            starts = np.flatnonzero(opens)
            ends = np.r_[starts[1:], len(data)].astype(np.int64)[:len(starts)]
            hashes, places, inverse = np.unique(textscan.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            ids = [self.known.get(key) for key in hashes.tolist()]
            for at in [at for at, value in enumerate(ids) if value is None]:
                start = places[at]
                ids[at] = array("I", self.encode(data[starts[start]:ends[start]].tobytes().decode())).tobytes()
                self.known[int(hashes[at])] = ids[at]
            if len(self.known) > MOST_REMEMBERED:
                self.known.clear()
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            flat = np.frombuffer(b"".join(ids), np.uint32)
            lengths = sizes[inverse]
            shift = (np.cumsum(sizes) - sizes)[inverse] - (np.cumsum(lengths) - lengths)
            tokens = flat[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]
            rows = np.searchsorted(offsets, starts, "right") - 1
            yield first, np.bincount(rows, lengths, minlength=end - first).astype(np.int64), tokens
