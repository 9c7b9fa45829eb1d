"""From raw documents to packed training sequences, stage by stage.

Every stage takes the session, the documents that the stage before it kept and
the data directory, and returns the documents that go on.  ``run`` writes the
result of each stage as a table in the shared checkpoint folder and reads it
back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from queuecast import storage
from queuecast.llm import line_chunks, packing, secret_scan, shingle_join, site_quality


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return site_quality.classify(docs, labels).where("good_quality").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut multi-line chunks that occurred before; a document of which nothing is left goes."""
    cut = line_chunks.remove_repeated_chunks(docs)
    left = cut.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    groups = shingle_join.similar_groups(docs, shingle_words=5, percent=80)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by its kind."""
    models = secret_scan.train(secret_scan.labelled_samples(docs))
    redacted = secret_scan.redact_secrets(docs, models)
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = storage.new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = storage.write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
