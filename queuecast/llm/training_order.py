"""Tokenised training data in a keyed random order, written as fixed-stride binary shards.

A keyed Feistel network permutes the numbers of all sequences; walking its
cycles keeps them below their count, so every sequence gets one slot of a
gapless global order without sorting random keys.  Shards hold consecutive
slots at a fixed stride, so a reader can start at any slot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from queuecast import storage
from queuecast.llm import textscan, tokens

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 8192
END_ID = 0
ROUNDS = 6


def slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Slots of the given sequence numbers: a permutation of 0 to ``count`` - 1 that ``key`` chooses."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    values = numbers.astype(np.uint64)
    open_ = np.ones(len(values), bool)
    while open_.any():
        left, right = values[open_] >> half, values[open_] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (textscan.mix(right + textscan.mix(np.array([(key * ROUNDS + turn) % 2**64], np.uint64))) & mask)
        values[open_] = (left << half) | right
        open_ = values >= np.uint64(count)
    return values.astype(np.int64)


def token_sequences(docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, folder: str | None = None) -> DataFrame:
    """Token ids of all texts, each ended by ``END_ID``, joined and cut into equal sequences (``part``, ``place``, ``ids``).

    Ids are little-endian 16-bit numbers.  The last sequence of a batch is filled up with end tokens.
    """
    folder = folder or tokens.tokenizer_folder()

    def cut(batches):
        reader, part, place = tokens.TokenReader(tokens.byte_level_encoder(folder), mark=tokens.END_OF_TEXT), TaskContext.get().partitionId(), 0
        for batch in batches:
            rest = np.empty(0, np.uint16)
            for _, counts, ids in reader.read(batch.column("text")):
                stream = np.r_[rest, np.insert(ids.astype(np.uint16), np.cumsum(counts), END_ID)]
                whole = len(stream) // sequence_tokens * sequence_tokens
                rest = stream[whole:]
                yield from emit(stream[:whole], part, place)
                place += whole // sequence_tokens
            if len(rest):
                yield from emit(np.pad(rest, (0, sequence_tokens - len(rest)), constant_values=END_ID), part, place)
                place += 1

    def emit(stream, part, place):
        rows = stream.astype("<u2").reshape(-1, sequence_tokens)
        if len(rows):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), part, np.int32)), pa.array(np.arange(place, place + len(rows))),
                                              pa.array([row.tobytes() for row in rows], pa.binary())], ["part", "place", "ids"])

    return docs.select("text").mapInArrow(cut, "part int, place long, ids binary")


def shard_blocks(numbered: DataFrame, count: int, key: int, sequence_tokens: int = SEQUENCE_TOKENS,
                 shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Sequences (``number``, ``ids``) as compressed blocks (``shard``, ``slots``, ``block``), each for one shard.

    Token ids compress far better this way than row by row in a shuffle, which moves all of them.
    """
    width = 2 * sequence_tokens

    def pack(batches):
        codec = pa.Codec("zstd", 3)
        for batch in batches:
            if not len(batch):
                continue
            own = slots(batch.column("number").to_numpy(), count, key)
            order = np.argsort(own)
            own, ids = own[order], batch.column("ids").take(pa.array(order)).buffers()[2]
            shard, firsts = np.unique(own // shard_sequences, return_index=True)
            bounds = np.r_[firsts, len(own)]
            blocks = [codec.compress(ids.slice(at * width, (end - at) * width), asbytes=True) for at, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(own)),
                                              pa.array(blocks, pa.binary())], ["shard", "slots", "block"])

    return numbered.mapInArrow(pack, "shard long, slots array<long>, block binary")


def block_sequences(blocks: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The sequences (``shard``, ``slot``, ``ids``) of ``shard_blocks``."""
    width = 2 * sequence_tokens

    def unpack(batches):
        codec = pa.Codec("zstd")
        for batch in batches:
            sizes, own = batch.column("slots").value_lengths().to_numpy(), batch.column("slots").flatten()
            ids = b"".join(codec.decompress(block.as_buffer(), size * width) for block, size in zip(batch.column("block"), sizes.tolist()))
            places = np.arange(0, len(ids) + 1, width, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("shard").to_numpy(), sizes)), own,
                                              pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(places), pa.py_buffer(ids)])], ["shard", "slot", "ids"])

    return blocks.mapInArrow(unpack, "shard long, slot long, ids binary")


def write_shards(docs: DataFrame, path: str, key: int, sequence_tokens: int = SEQUENCE_TOKENS,
                 shard_sequences: int = SHARD_SEQUENCES, folder: str | None = None) -> int:
    """Write all documents as shards below the new folder ``path`` and return the number of sequences.

    ``shard=N`` holds the slots from N * ``shard_sequences`` on, in order, each
    as its ids and a line feed.  Null and empty texts are a single end token;
    an empty table writes no shard.  Spark commits whole tasks, so a lost
    executor leaves no partial shard.
    """
    spark = docs.sparkSession
    table, sequences = storage.new_run_dir(spark, "token_sequences"), token_sequences(docs, sequence_tokens, folder)
    # about as large as the texts themselves, and needed only until the shards are written
    sequences.write.option("compression", "zstd").parquet(table)
    cut = spark.read.schema(sequences.schema).parquet(table)
    sizes = cut.groupBy("part").count()
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # one row per task that cut the texts
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    count = cut.count()

    numbered = cut.join(F.broadcast(starts), "part").select((F.col("start") + F.col("place")).alias("number"), "ids")
    shards = max(1, -(-count // shard_sequences))
    blocks = shard_blocks(numbered, count, key, sequence_tokens, shard_sequences).repartitionById(shards, F.col("shard").cast("int"))
    (block_sequences(blocks, sequence_tokens).sortWithinPartitions("shard", "slot")
     .select("shard", F.col("ids").cast("string").alias("value")).write.partitionBy("shard").option("compression", "none").text(path))
    return count


def read_shards(spark: SparkSession, path: str, first_slot: int = 0, sequence_tokens: int = SEQUENCE_TOKENS,
                shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Sequences (``slot``, ``shard``, ``ids``) from ``first_slot`` on; earlier shards are not opened.

    A task cuts one shard at a time, so it never holds several of them.
    """
    stride = 2 * sequence_tokens + 1
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where(F.col("shard") >= first_slot // shard_sequences)
    places = F.sequence(F.lit(0), (F.length("content") / stride).cast("int") - 1)
    # a column is copied each time that it is read; as an element of an array the file is read once for all places
    cut = F.transform(F.array("content"), lambda file: F.transform(places, lambda place: F.substring(file, place * stride + 1, F.lit(2 * sequence_tokens))))[0]
    rows = files.where(F.length("content") > 0).select(F.col("shard").cast("long").alias("shard"), F.posexplode(cut).alias("place", "ids"))
    return rows.select((F.col("shard") * shard_sequences + F.col("place")).alias("slot"), "shard", "ids").where(F.col("slot") >= first_slot)
