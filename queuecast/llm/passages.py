"""Substring de-duplication by seed and extend over whole texts.

A repeated passage is a run of at least ``window`` words that also occurs in a
document with a smaller id.  Seeds are winnowed anchors: of the short word runs
inside a window, the one with the smallest hash.  Equal windows have equal
anchors, so only windows whose anchor occurs in two documents can repeat, and
these few are extended to full windows and compared.  Neighbouring repeats
merge into maximal spans, which are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from queuecast.llm import keyed_blocks, textscan

ANCHOR_WORDS = 5


def _windows(column, ids: np.ndarray, window: int, anchor_words: int):
    """Per slice of the column: its rows' documents, and row, hash and anchor of every window."""
    anchor_words = min(anchor_words, window)
    for first, end, data, offsets in textscan.text_slices(column):
        words = textscan.find_words(data, offsets)
        hashes = textscan.span_hashes(data, words.starts, words.ends)
        whole, inside = textscan.run_hashes(hashes, words.rows, window)
        short, _ = textscan.run_hashes(hashes, words.rows, anchor_words)
        if not inside.any():
            continue
        anchors = textscan.sliding_min(short, window - anchor_words + 1)
        yield first, words.rows[:len(whole)][inside], whole[inside], anchors[inside], np.flatnonzero(inside)


def _ids(batch, name="doc_id") -> tuple[np.ndarray, np.ndarray]:
    column = batch.column(name)
    return column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), column.is_valid().to_numpy(zero_copy_only=False)


def _packed(docs: DataFrame) -> DataFrame:
    """The texts compressed one by one (``size`` bytes before), which halves what the joins below shuffle."""
    def pack(batches):
        codec = pa.Codec("zstd", 3)
        for batch in batches:
            texts = [(text or "").encode() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(text) for text in texts], pa.int64()),
                                              pa.array([codec.compress(text, asbytes=True) for text in texts], pa.binary())], ["doc_id", "size", "body"])
    return docs.mapInArrow(pack, "doc_id long, size long, body binary")


def _unpacked(batch) -> pa.Array:
    codec = pa.Codec("zstd")
    return pa.array([codec.decompress(body, size, asbytes=True) if size else b"" for size, body in zip(
        batch.column("size").to_pylist(), batch.column("body").to_pylist())], pa.binary()).cast(pa.string())


def _seed_blocks(docs: DataFrame, window: int, anchor_words: int) -> DataFrame:
    buckets = keyed_blocks.bucket_count(docs)

    def scan(batches):
        for batch in batches:
            ids, known = _ids(batch)
            found = [(anchors[keep], ids[first + rows[keep]]) for first, rows, _, anchors, _ in
                     _windows(batch.column("text"), ids, window, anchor_words)
                     for keep in [np.r_[True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])] & known[first + rows]]]
            if not found:
                continue
            keys, holders, first = keyed_blocks.grouped(*(np.concatenate(x) for x in zip(*found)))
            last = np.r_[first[1:], True]
            asks = first | last  # its smallest and largest holder tell of a key held twice
            yield from keyed_blocks.pack(keys[asks], holders[asks], False, buckets, short=True)
            yield from keyed_blocks.pack(keys[~asks], holders[~asks], True, buckets, short=True)

    return docs.select("doc_id", "text").mapInArrow(scan, keyed_blocks.BLOCKS)


def _shared(buckets: int):
    """Answer with the anchors that two documents hold, for each of these."""
    def answer(keys, docs, settled_keys, settled_docs):
        keys, docs, first = keyed_blocks.grouped(keys, docs)
        alone = first & np.r_[first[1:], True] if len(keys) else first
        yield from keyed_blocks.pack(np.r_[keys[~alone], settled_keys], np.r_[docs[~alone], settled_docs], True, buckets)
    return answer


def _later(buckets: int):
    """Answer with the windows that an earlier document holds, for each document but the first."""
    def answer(keys, docs, settled_keys, settled_docs):
        keys, docs, first = keyed_blocks.grouped(keys, docs)
        yield from keyed_blocks.pack(np.r_[keys[~first], settled_keys], np.r_[docs[~first], settled_docs], True, buckets)
    return answer


def _member(rows: np.ndarray, values: np.ndarray, lists) -> np.ndarray:
    """Whether each (row, value) is among the values listed for its row."""
    listed = [(row, np.frombuffer(keys, values.dtype)) for row, keys in enumerate(lists) if keys]
    if not listed:
        return np.zeros(len(rows), bool)
    tag = lambda row, keys: textscan.mix(keys ^ (np.asarray(row).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    return np.isin(tag(rows, values), np.concatenate([tag(row, keys) for row, keys in listed]))


def _window_blocks(seeded: DataFrame, window: int, anchor_words: int) -> DataFrame:
    buckets = keyed_blocks.bucket_count(seeded)

    def scan(batches):
        for batch in batches:
            ids, _ = _ids(batch)
            found = []
            lists = batch.column("keys").to_pylist()
            for first, rows, whole, anchors, places in _windows(_unpacked(batch), ids, window, anchor_words):
                hit = _member(rows, keyed_blocks.shortened(anchors), lists[first:first + int(rows[-1]) + 1])
                found.append((whole[hit], ids[first + rows[hit]], places[hit], first + rows[hit]))
            if not found:
                continue
            keys, holders, places, rows = (np.concatenate(x) for x in zip(*found))
            distinct, owners, begins = keyed_blocks.grouped(keys, holders)
            least = owners[begins][np.searchsorted(distinct[begins], keys)]
            later = holders > least
            yield from keyed_blocks.pack(distinct[begins], owners[begins], False, buckets)
            # inside a run of repeated windows, every few of them cover the same words as all
            inner = np.zeros(len(keys), bool)
            joined = later[1:] & later[:-1] & (np.diff(places) == 1) & (np.diff(rows) == 0)
            inner[1:-1] = joined[1:] & joined[:-1]
            kept = later & (~inner | (places % max(1, window // 2) == 0))
            yield from keyed_blocks.pack(keys[kept], holders[kept], True, buckets)

    return seeded.mapInArrow(scan, keyed_blocks.BLOCKS)


def _strip(window: int):
    def strip(batches):
        for batch in batches:
            ids, _ = _ids(batch)
            texts, lists = _unpacked(batch), batch.column("keys").to_pylist()
            covered: dict[int, list] = {}
            if any(lists):
                for first, rows, whole, _, places in _windows(texts, ids, window, window):
                    hit = _member(rows, whole, lists[first:first + int(rows[-1]) + 1])
                    # a window's place among the slice's words, made relative to the first word of its row
                    row_start = np.r_[True, rows[1:] != rows[:-1]]
                    begin = places[row_start][np.cumsum(row_start) - 1]
                    for row, place in zip((first + rows[hit]).tolist(), (places - begin)[hit].tolist()):
                        covered.setdefault(row, []).append(place)
            counts, removed, kept, spans = [], [], [], []
            for row, text in enumerate(texts.to_pylist()):
                words = (text or "").encode().split()
                merged = _merge(covered.get(row, ()), window)
                counts.append(len(words))
                removed.append(sum(end - start for start, end in merged))
                for start, end in reversed(merged):
                    del words[start:end]
                kept.append(b" ".join(words).decode())
                spans.append([{"start": start, "end": end} for start, end in merged])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["doc_id", "n_words", "n_removed", "kept", "repeats"])
    return strip


def _merge(places, window: int) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for place in places:
        if spans and place <= spans[-1][1]:
            spans[-1] = (spans[-1][0], place + window)
        else:
            spans.append((place, place + window))
    return spans


def remove_repeated_passages(docs: DataFrame, window: int = 13, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Remove every run of ``window`` words that also starts in a document with a smaller ``doc_id``.

    Returns, per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``,
    ``n_removed``, ``kept`` (remaining words joined by one blank) and
    ``repeats`` (the removed maximal spans as word positions).  All windows are
    judged on the input.  Null texts have no words.  A row without id keeps
    its whole text and covers nothing; rows that share an id are versions of
    one document and never cover each other.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    buckets = keyed_blocks.bucket_count(docs)
    seeds = keyed_blocks.meet(_seed_blocks(docs, window, anchor_words), _shared(buckets), keyed_blocks.BLOCKS, short=True)
    packed = _packed(docs)
    seeded = packed.join(keyed_blocks.by_document(seeds, short=True), "doc_id")
    repeats = keyed_blocks.meet(_window_blocks(seeded, window, anchor_words), _later(buckets), keyed_blocks.BLOCKS)
    marked = packed.join(keyed_blocks.by_document(repeats), "doc_id", "left")
    return marked.select("doc_id", "size", "body", "keys").mapInArrow(_strip(window), (
        "doc_id long, n_words long, n_removed long, kept string, repeats array<struct<start:int,end:int>>"))
