"""Connected components of a link table, as repeated joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from queuecast import storage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every id in ``links`` (``a``, ``b``) with the smallest id it is connected to.

    Each round hangs the neighbours of an id below their smallest neighbour,
    first the larger and then the smaller ones, until every component is a star
    around its smallest id; the number of rounds grows with the logarithm of
    the longest chain.  Rounds are written as tables in the shared checkpoint
    folder, so a lost executor costs one round.  Null ids and links of an id
    to itself are left out.  Returns ``id`` and ``component``.
    """
    spark = links.sparkSession
    folder = storage.new_run_dir(spark, "components")
    edges = _store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    state = None
    for step in range(1, 1000):
        both = edges.union(edges.select("b", "a"))
        larger = _hang(both, F.col("b") > F.col("a"))
        edges = _store(_hang(larger.where("a > b"), F.lit(True), inner=True), f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b")).distinct()


def _store(df: DataFrame, path: str) -> DataFrame:
    return storage.write_table(df, path)


def _hang(edges: DataFrame, chosen, inner: bool = False) -> DataFrame:
    """Link the chosen neighbours of every ``a``, and with ``inner`` also ``a`` itself, to the smallest id around ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    hung = edges.join(least, "a").where(chosen).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if inner:
        hung = hung.union(least.select("a", F.col("m").alias("b")))
    return hung.where("a != b").distinct()
