"""Asking which documents share a hashed key, without one row per key.

A task packs the (key, document) pairs of a batch into one binary block per
bucket of keys, so that Spark shuffles a few large rows instead of hundreds of
millions of small ones.  Keys that many documents share are combined before
the shuffle: a batch asks about each key at most twice, whatever the number of
its documents that hold it, so no bucket grows with the popularity of a key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = "bucket int, settled boolean, keys binary, docs binary"
_ARROW_BLOCKS = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("keys", pa.binary()), ("docs", pa.binary())])


def bucket_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack(keys: np.ndarray, docs: np.ndarray, settled: bool, buckets: int, short: bool = False) -> Iterator[pa.RecordBatch]:
    """One row per bucket. Open pairs meet by key; settled ones only travel on and are dealt by document.

    ``short`` keeps 32 bits of each key besides its bucket, for uses that check what they find.
    """
    if not len(keys):
        return
    bucket = ((docs.astype(np.uint64) if settled else keys) % np.uint64(buckets)).astype(np.int32)
    if short and keys.dtype == np.uint64:
        keys = shortened(keys)
    order = np.argsort(bucket, kind="stable")
    keys, docs, bucket = keys[order], docs[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    starts, ends = [0, *cuts.tolist()], [*cuts.tolist(), len(bucket)]
    yield pa.RecordBatch.from_arrays([
        pa.array(bucket[starts]), pa.array([settled] * len(starts)),
        pa.array([keys[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        pa.array([docs[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], schema=_ARROW_BLOCKS)


def shortened(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(32)).astype(np.uint32)


def grouped(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs ordered by key and document, and where each key begins."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
    keys, docs = keys[new], docs[new]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return keys, docs, first


def meet(blocks: DataFrame, answer: Callable, schema: str, short: bool = False) -> DataFrame:
    """Bring the blocks of a bucket together; ``answer(keys, docs, settled keys, settled docs)`` yields record batches."""

    kind = np.uint32 if short else np.uint64

    def gather(batches):
        parts: dict[bool, list] = {False: [], True: []}
        for batch in batches:
            for settled, keys, docs in zip(*(batch.column(name).to_pylist() for name in ("settled", "keys", "docs"))):
                parts[settled].append((np.frombuffer(keys, kind), np.frombuffer(docs, np.int64)))
        none = (np.empty(0, kind), np.empty(0, np.int64))
        both = [tuple(np.concatenate(x) for x in zip(*(parts[settled] or [none]))) for settled in (False, True)]
        parts.clear()
        yield from answer(*both[0], *both[1])

    return blocks.repartition(bucket_count(blocks), "bucket").mapInArrow(gather, schema)


def by_document(settled: DataFrame, short: bool = False) -> DataFrame:
    """One row (``doc_id``, ``keys``) per document of the settled blocks, its keys as one binary value."""

    def answer(_, __, keys, docs):
        order = np.argsort(docs, kind="stable")
        keys, docs = keys[order], docs[order]
        starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]]) if len(docs) else np.empty(0, np.int64)
        ends = np.r_[starts[1:], len(docs)].astype(np.int64)[:len(starts)]
        for at in range(0, len(starts), 10_000):
            span = slice(at, at + 10_000)
            yield pa.RecordBatch.from_arrays([pa.array(docs[starts[span]]), pa.array(
                [keys[a:b].tobytes() for a, b in zip(starts[span].tolist(), ends[span].tolist())], pa.binary())], ["doc_id", "keys"])

    return meet(settled, answer, "doc_id long, keys binary", short)
