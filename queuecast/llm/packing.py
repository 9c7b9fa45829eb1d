"""Best-fit packing of tokenised documents into sequences of a fixed capacity.

Only the lengths matter, and there are at most ``capacity`` of them, so the
plan is made for the histogram of lengths: items above a third of the capacity
pair at most twice per sequence by greedy matching, the smaller ones fill the
tightest gaps.  Spark then ranks the documents of each length and looks up
their places.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from queuecast import storage
from queuecast.llm import frames, tokens

CAPACITY = 2048
END_ID = 0
# Documents of one length are ranked in groups of about this many rows.
RANKED_ROWS = 100_000


class Placement(NamedTuple):
    """``count`` items of one length go to sequences from ``sequence`` on, ``each`` per sequence, the first at ``offset``."""
    length: int
    rank: int
    count: int
    sequence: int
    each: int
    offset: int


def plan(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Places for ``counts[length]`` items of every length from 1 to ``capacity``."""
    left, ranks, placements = dict(counts), dict.fromkeys(counts, 0), []
    gaps: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def place(length, count, sequence, each, offset):
        placements.append(Placement(length, ranks[length], count, sequence, each, offset))
        ranks[length] += count
        left[length] -= count

    for length in sorted((x for x in counts if 3 * x > capacity), reverse=True):
        while left[length]:
            partner = next((x for x in range(min(length, capacity - length), capacity // 3, -1) if left.get(x, 0) > (x == length)), 0)
            count = left[length] if not partner else left[length] // 2 if partner == length else min(left[length], left[partner])
            place(length, count, sequences, 1, 0)
            if partner:
                place(partner, count, sequences, 1, length)
            gaps.setdefault(capacity - length - partner, []).append((sequences, count))
            sequences += count
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        for gap in sorted(x for x in gaps if x >= length):
            groups, each = gaps.pop(gap), gap // length
            while groups and left[length]:
                sequence, count = groups.pop()
                full = min(count, left[length] // each)
                if full:
                    place(length, full * each, sequence, each, capacity - gap)
                    gaps.setdefault(gap - each * length, []).append((sequence, full))
                if full < count:
                    rest = left[length]
                    if rest:
                        place(length, rest, sequence + full, rest, capacity - gap)
                        gaps.setdefault(gap - rest * length, []).append((sequence + full, 1))
                        full += 1
                    if full < count:
                        groups.append((sequence + full, count - full))
            if groups:
                gaps.setdefault(gap, []).extend(groups)
            if not left[length]:
                break
        if left[length]:
            each = capacity // length
            full, rest = divmod(left[length], each)
            for count, own in ((full, each), (1 if rest else 0, rest)):
                if count:
                    place(length, count * own, sequences, own, 0)
                    gaps.setdefault(capacity - own * length, []).append((sequences, count))
                    sequences += count
    return placements


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenise every document, end it with ``END_ID`` and cut only those above the capacity, shorter piece first.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.
    """
    folder = folder or tokens.tokenizer_folder()
    kinds = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    kinds += [("ids", pa.list_(pa.int32()))] * with_ids

    def cut(batches):
        reader = tokens.TokenReader(tokens.byte_level_encoder(folder), mark=tokens.END_OF_TEXT)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, counts, ids in reader.read(batch.column("text")):
                rows, begin = [], 0
                for row, count in enumerate(counts.tolist(), first):
                    own = np.append(ids[begin:begin + count], np.uint32(END_ID)).astype("<u4")
                    begin += count
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])) if len(own) > capacity else [(0, (0, len(own)))]:
                        rows.append((doc_ids[row], piece, a, b - a, zlib.crc32(own[a:b].tobytes()), *([own[a:b].astype(np.int32)] * with_ids)))
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), kinds)], [name for name, _ in kinds])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def _ranked(pieces: DataFrame, most: int) -> DataFrame:
    """Number the pieces of each length from 0, in groups that stay small when one length holds most rows."""
    groups = -(-most // RANKED_ROWS)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), F.lit(groups)))
    sizes = pieces.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = sizes.select("length", "part", F.coalesce(before, F.lit(0)).alias("shift"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    return pieces.withColumn("own", own).join(shifts, ["length", "part"]).withColumn("rank", F.col("own") - 1 + F.col("shift")).drop("part", "own", "shift")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pack all rows of ``docs`` (``doc_id``, ``text``) into few sequences of at most ``capacity`` tokens.

    Returns the columns of :func:`token_pieces` with ``sequence_id`` and
    ``offset``, the place in that sequence; places leave no gap from 0 on.
    Null and empty texts are a single end token.  Rows that repeat another are
    packed like any other; other columns are ignored.
    """
    pieces = storage.write_table(token_pieces(docs, capacity, folder, with_ids), storage.new_run_dir(docs.sparkSession, "token_pieces"))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    table = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 6)
    most = max(counts.values(), default=1)

    def look_up(batches):
        keys = table[:, 0] * (most + 1) + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            _, first, _, sequence, each, offset = table[np.searchsorted(keys, length * (most + 1) + rank, "right") - 1].T
            places = {"sequence_id": pa.array(sequence + (rank - first) // each), "offset": pa.array(offset + (rank - first) % each * length)}
            names = [name for name in batch.schema.names if name != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), *places.values()], [*names, *places])

    ranked = _ranked(pieces, most).select(*pieces.columns, F.col("rank").cast("long"))
    return ranked.mapInArrow(look_up, frames.schema_with(pieces, "sequence_id long, offset long"))


def sequences(packed: DataFrame) -> DataFrame:
    """Training sequences (``sequence_id``, ``ids``) from packed pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
