"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The machine is the composition of three: the normaliser (a blank becomes the
visible blank, one is put before the text), the pieces (an arc per piece) and
byte fallback (a character outside the vocabulary becomes its bytes).  For a
byte-pair model the weight of an arc depends on the arc before it: zero if
merging the joined text would leave the same two pieces, infinite otherwise.
Composed with an input, exactly one path from start to end stays finite, so
the tropical shortest path is the first finite one: the search composes
lazily, tries the longest arc first and never enters a dead end twice.
"""

from __future__ import annotations

import gc
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from queuecast.llm import frames, tokens

MODEL = "piece_bpe_32k.model"
BLANK = "▁"
DECODED_IDS = 1 << 20
# Pairs of pieces whose verdict is remembered; this bounds a task's memory.
MOST_PAIRS = 1_000_000
_FALLBACK = -1
_FINAL = ""


class PieceTransducer:
    """Compiled pieces of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.byte_ids = {int(model.id_to_piece(n)[3:5], 16): n for n in ids if model.is_byte(n)}
        special = {n for n in ids if model.is_byte(n) or model.is_control(n) or model.is_unknown(n) or model.is_unused(n)}
        self.pieces = {model.id_to_piece(n): n for n in ids if n not in special}
        self.longest = max(map(len, self.pieces))
        self.scores = {piece: model.get_score(n) for piece, n in self.pieces.items()}
        self.texts = {n: piece for piece, n in self.pieces.items()}
        # every state of the piece arcs knows the longest piece on the way to it, every piece the next shorter one
        self.arcs: dict = {_FINAL: _FALLBACK}
        self.shorter = {_FALLBACK: _FALLBACK}
        self.sizes = {_FALLBACK: 1}
        for piece in sorted(self.pieces):
            state, n = self.arcs, self.pieces[piece]
            for character in piece:
                state = state.setdefault(character, {_FINAL: state[_FINAL]})
            self.shorter[n], self.sizes[n], state[_FINAL] = state[_FINAL], len(piece), n
        if any(BLANK in piece.lstrip(BLANK) for piece in self.pieces):
            raise ValueError("a piece continues over a blank, so words cannot be encoded on their own")
        self.weights: dict[tuple[int, int], bool] = {}
        self.edges: dict[int, tuple[list, list] | None] = {}

    def _halves(self, text: str) -> list[str]:
        """The last parts left when the best adjacent pair, leftmost first, is merged until a whole piece or no merge is left."""
        parts = list(text)
        while len(parts) > 2:
            best = max(range(len(parts) - 1), key=lambda n: (self.scores.get(parts[n] + parts[n + 1], -np.inf), -n))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _edges(self, piece: int) -> tuple[list, list] | None:
        """How a piece's first and last part grow while it is merged: (text, score) from one character up; none if merging never makes it."""
        if piece not in self.edges:
            text = self.texts[piece]
            parts = self._halves(text)
            if len(parts) > 2:
                self.edges[piece] = None
            else:
                own = (text, self.scores[text])
                inner = [self._edges(self.pieces[part]) if part in self.pieces else ([(part, 0.0)], [(part, 0.0)]) for part in parts] if len(text) > 1 else None
                self.edges[piece] = ([*inner[0][0], own], [*inner[1][1], own]) if inner else ([own], [own])
        return self.edges[piece]

    def _allowed(self, before: int, piece: int) -> bool:
        """Whether merging the text of both leaves the same two: no merge over their border comes before the next one on either side."""
        own = self._edges(piece)
        allowed = own is not None
        if allowed and before != _FALLBACK:
            left, right, scores = self._edges(before)[1], own[0], self.scores
            at, to = 0, 0
            while True:
                left_next = left[at + 1][1] if at + 1 < len(left) else -np.inf
                right_next = right[to + 1][1] if to + 1 < len(right) else -np.inf
                over = scores.get(left[at][0] + right[to][0])
                if over is not None and over > left_next and over >= right_next:
                    allowed = False
                    break
                if left_next == right_next == -np.inf:
                    break
                if left_next >= right_next:
                    at += 1
                else:
                    to += 1
        if len(self.weights) >= MOST_PAIRS:
            self.weights.clear()
        self.weights[before, piece] = allowed
        return allowed

    def encode(self, text: str) -> list[int]:
        """Ids of a text whose first blank stands for the one that the normaliser adds."""
        text = text.replace(" ", BLANK)
        arcs, weights, shorter, sizes, size = self.arcs, self.weights, self.shorter, self.sizes, len(text)
        at, last, dead, path = 0, _FALLBACK, set(), []
        while at < size:
            state = arcs
            for character in text[at:at + self.longest]:
                if character not in state:
                    break
                state = state[character]
            piece = state[_FINAL]
            while piece != _FALLBACK or state is arcs:
                allowed = piece == _FALLBACK or weights.get((last, piece))
                if allowed is None:
                    allowed = self._allowed(last, piece)
                if allowed and (not dead or at + sizes[piece] not in dead):
                    break
                piece = shorter[piece]
                while piece == _FALLBACK:  # no arc leads on from here: take back the last one and try a shorter
                    dead.add(at)
                    piece = path.pop()
                    at -= sizes[piece]
                    last = path[-1] if path else _FALLBACK
                    piece = shorter[piece]
            path.append(piece)
            at += sizes[piece]
            last = piece
        if _FALLBACK not in path:
            return path
        ids, at = [], 0
        for piece in path:
            ids += [piece] if piece != _FALLBACK else [self.byte_ids[b] for b in text[at].encode()]
            at += sizes[piece]
        return ids


@lru_cache(maxsize=2)
def transducer(path: str) -> PieceTransducer:
    compiled = PieceTransducer(path)
    gc.freeze()  # the arcs stay for good, so garbage collections need not walk through them
    return compiled


@lru_cache(maxsize=2)
def piece_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that all ids stand for, joined, and where each id's begin and end; control and unknown ids have none."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    output = [bytes([int(model.id_to_piece(n)[3:5], 16)]) if model.is_byte(n)
              else b"" if model.is_control(n) or model.is_unknown(n) or model.is_unused(n)
              else model.id_to_piece(n).replace(BLANK, " ").encode() for n in range(model.get_piece_size())]
    return np.frombuffer(b"".join(output), np.uint8), np.cumsum([0, *map(len, output)])


def _model_path(path: str | None) -> str:
    return path or os.path.join(tokens.tokenizer_folder(), MODEL)


def _encoder(path: str):
    def encode(batches):
        reader = tokens.TokenReader(transducer(path).encode, whole_blanks=True)
        for batch in frames.short_batches(batches):
            column = pa.array([" " + text if text else "" for text in batch.column("text").to_pylist()], pa.string())
            sizes, ids = [np.zeros(1, np.int64)], [np.empty(0, np.uint32)]
            for _, counts, found in reader.read(column):
                sizes.append(counts)
                ids.append(found)
            offsets = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
            yield frames.batch_with(batch, {"pieces": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids).astype(np.int32)))})

    return encode


def _decoder(path: str):
    def texts_of(column):
        """Texts of an array column, about a million ids at a time."""
        data, bounds = piece_bytes(path)
        ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))
        ids, first, start = column.flatten(), 0, 0
        while first < len(column):
            stop = max(first + 1, int(np.searchsorted(ends, start + DECODED_IDS, "right")))
            own = pc.fill_null(ids.slice(start, int(ends[stop - 1]) - start), -1).to_numpy(zero_copy_only=False)
            own = np.where((own >= 0) & (own < len(bounds) - 1), own, len(bounds) - 1)
            sizes = np.diff(bounds, append=bounds[-1])[own]
            written = np.r_[0, np.cumsum(sizes)]
            text = data[np.repeat(bounds[own] - written[:-1], sizes) + np.arange(written[-1])].tobytes()
            cuts = written[np.r_[start, ends[first:stop]] - start].tolist()
            yield from (text[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(cuts, cuts[1:]))
            first, start = stop, int(ends[stop - 1])

    def decode(batches):
        for batch in frames.short_batches(batches):
            column = batch.column("pieces")
            texts = pa.array(texts_of(column), pa.string())
            yield frames.batch_with(batch, {"decoded": pc.if_else(column.is_valid(), texts, None)})

    return decode


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``pieces``, the piece ids of ``text``; null and empty texts have none. A column of that name is replaced."""
    return docs.mapInArrow(_encoder(_model_path(path)), frames.schema_with(docs, "pieces array<int>"))


def decode_texts(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` stand for; control and unknown ids stand for nothing, null for null."""
    return encoded.mapInArrow(_decoder(_model_path(path)), frames.schema_with(encoded, "decoded string"))


def encode_and_decode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``pieces`` and ``decoded`` in one step, so that a task holds the compiled model once."""
    encode, decode = _encoder(_model_path(path)), _decoder(_model_path(path))
    return docs.mapInArrow(lambda batches: decode(encode(batches)), frames.schema_with(docs, "pieces array<int>, decoded string"))
