"""Ready-to-run corpus jobs: each takes a session and a data directory and returns a DataFrame.

The data directory holds ``documents`` (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``), ``labels`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from queuecast import storage
from queuecast.llm import (
    line_chunks, line_frequency, neighbours, packing, passages, piece_transducer, secret_scan, shingle_join, site_quality,
    toxicity, training_order,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in 13-word passages of earlier documents, and a digest of the rest."""
    stripped = passages.remove_repeated_passages(_table(spark, data_dir, "documents"), window=13)
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its set of four-word shingles and the group it is linked to at a similarity of 0.85."""
    return shingle_join.similar_groups(_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets by kind, a digest of those found by pattern, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_samples(docs)))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
                        F.sha2(secret_scan.joined(by_pattern), 256).alias("base_sha256"), secret_scan.joined(F.col("secrets")).alias("spans"),
                        of("random").alias("n_random"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: text statistics and whether it stays after removing lines that its source repeats."""
    judged = line_frequency.judge_documents(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "n_frequent_words", "text_left")


def site_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: evidence from its text, the rate of good documents around it, and the verdict."""
    judged = site_quality.classify(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select("doc_id", "evidence", "site_rate", "good_quality")


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text without multi-line chunks that occurred before, and how many lines went."""
    return line_chunks.remove_repeated_chunks(_table(spark, data_dir, "documents")).select("doc_id", "n_removed_lines", "text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document: its tokens' digest and its place in a training sequence of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), capacity=2048).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards in a keyed random order; returns the digest of every sequence, read back from them."""
    path = storage.new_run_dir(spark, "training_shards")
    training_order.write_shards(_table(spark, data_dir, "documents"), path, key=20240229)
    return training_order.read_shards(spark, path).select("slot", "shard", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector, by cosine."""
    return neighbours.nearest_to_members(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, most=5)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SentencePiece ids, and whether decoding them gives back the text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = piece_transducer.encode_and_decode(docs)
    return coded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the chance that it is toxic, learnt from three quarters of the labels, and the verdict."""
    held_out = toxicity.held_out(F.col("doc_id"))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.with_toxicity(docs, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
