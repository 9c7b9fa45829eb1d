"""Hard negatives for contrastive training: rows of another label that score almost as high as a true match.

Scores are exact integer inner products, but few pairs are ever scored.  Every
vector is turned and described by a few one-bit codes: the signs of the turned
vector, then the signs of what that description leaves over, and so on.  With
each code goes its alignment, the inner product of the code and what it
describes.  Codes and bit planes of an anchor give, by counting common bits, an
estimate of their inner product.  What no code describes has a known length, so
by the Cauchy-Schwarz inequality the true score lies in an interval around the
estimate.  Only pairs whose interval reaches the scores looked for are scored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from queuecast import storage

CODES = 5
PLANES = 7
# Anchors compared in one pass over the vectors; this bounds what is sent to every task.
ANCHOR_BLOCK = 4096
# Pairs estimated at once in a task; this bounds its memory.
PAIRS_AT_ONCE = 1 << 21
SCALE = 256

_CODED = "vec_id long, label int, vector binary, codes binary, alignments binary, rest double"


def _rotation(width: int) -> np.ndarray:
    """The same random rotation in every task."""
    turned, _ = np.linalg.qr(np.random.default_rng([20240229, width]).standard_normal((width, width)))
    return turned


def describe(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes (row, code, 64-bit word), their alignments, and the length of what they leave over."""
    width = vectors.shape[1]
    left = vectors.astype(float) @ _rotation(width)
    codes = np.zeros((len(left), CODES, -(-width // 64)), np.uint64)
    alignments = np.zeros((len(left), CODES))
    for at in range(CODES):
        signs = left >= 0
        packed = np.packbits(signs, axis=1, bitorder="little")
        codes[:, at] = np.pad(packed, ((0, 0), (0, codes.shape[2] * 8 - packed.shape[1]))).view(np.uint64)
        alignments[:, at] = np.abs(left).sum(axis=1) / width
        left = left - np.where(signs, 1.0, -1.0) * alignments[:, at:at + 1]
    return codes, alignments, np.linalg.norm(left, axis=1)


class Anchors(NamedTuple):
    """Anchors with, for each, the score ranges in which its best partners are sought."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    same_label: bool


class Estimator:
    """Bounds on the inner products of a block of anchors with coded vectors."""

    def __init__(self, vectors: np.ndarray):
        turned = vectors.astype(float) @ _rotation(vectors.shape[1])
        self.low = turned.min(axis=1, keepdims=True)
        self.step = np.maximum((turned.max(axis=1, keepdims=True) - self.low) / (2 ** PLANES - 1), 1e-9)
        levels = np.rint((turned - self.low) / self.step).astype(np.uint8)
        rounded = levels * self.step + self.low
        planes = [np.packbits(levels >> plane & 1, axis=1, bitorder="little") for plane in range(PLANES)]
        words = -(-vectors.shape[1] // 64)
        self.planes = [np.pad(p, ((0, 0), (0, words * 8 - p.shape[1]))).view(np.uint64) for p in planes]
        self.total = rounded.sum(axis=1, keepdims=True)
        self.length = np.linalg.norm(turned, axis=1, keepdims=True)
        self.rounding = np.linalg.norm(turned - rounded, axis=1, keepdims=True)

    def bounds(self, codes: np.ndarray, alignments: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of every anchor (rows) with every vector (columns)."""
        estimate = np.zeros((len(self.total), len(codes)))
        for at in range(CODES):
            common = np.zeros(estimate.shape, np.int32)
            for plane, bits in enumerate(self.planes):
                for word in range(codes.shape[2]):
                    common += np.bitwise_count(bits[:, word, None] & codes[None, :, at, word]).astype(np.int32) << plane
            ones = np.bitwise_count(codes[:, at]).sum(axis=1, dtype=np.int64)
            # signs are +1 for set bits and -1 for the others
            estimate += (2 * (common * self.step + ones * self.low) - self.total) * alignments[:, at]
        described = np.sqrt(codes.shape[2] * 64.0) * alignments.sum(axis=1)
        spread = self.length * rest + self.rounding * described
        spread += 1e-9 * (1 + np.abs(estimate) + spread)
        return estimate - spread, estimate + spread


def _best_partners(coded: DataFrame, anchors: Anchors, most: int) -> DataFrame:
    """For every anchor and score range, the ``most`` highest scoring rows (``anchor``, ``place``, ``rank``, ``vec_id``, ``score``)."""
    count, ranges = anchors.lowest.shape

    def search(batches):
        estimator, rows_at_once = Estimator(anchors.vectors), max(1, PAIRS_AT_ONCE // count)
        kept = {}
        bars = anchors.lowest.copy()
        for batch in batches:
            for first in range(0, batch.num_rows, rows_at_once):
                rows = batch.slice(first, rows_at_once)
                ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
                vectors, codes, alignments = (np.frombuffer(b"".join(rows.column(name).to_pylist()), kind).reshape(len(ids), *shape) for name, kind, shape in (
                    ("vector", np.int64, (-1,)), ("codes", np.uint64, (CODES, -1)), ("alignments", float, (CODES,))))
                least, greatest = estimator.bounds(codes, alignments, rows.column("rest").to_numpy())
                fits = (labels == anchors.labels[:, None]) == anchors.same_label
                fits &= ids != anchors.ids[:, None]
                fits &= (greatest >= bars.min(axis=1)[:, None]) & (least <= anchors.highest.max(axis=1)[:, None])
                for anchor in np.flatnonzero(fits.any(axis=1)).tolist():
                    near = np.flatnonzero(fits[anchor])
                    scores = vectors[near] @ anchors.vectors[anchor]
                    for place in range(ranges):
                        better = (scores >= bars[anchor, place]) & (scores <= anchors.highest[anchor, place])
                        if better.any():
                            old = kept.get((anchor, place), (np.empty(0, np.int64), np.empty(0, np.int64)))
                            own, score = np.r_[old[0], ids[near[better]]], np.r_[old[1], scores[better]]
                            order = np.lexsort((own, -score))[:most]
                            kept[anchor, place] = own[order], score[order]
                            if len(order) == most:
                                bars[anchor, place] = score[order[-1]]
        if kept:
            sizes = [len(own) for own, _ in kept.values()]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([anchors.ids[anchor] for anchor, _ in kept], sizes)), pa.array(np.repeat([place for _, place in kept], sizes).astype(np.int32)),
                *(pa.array(np.concatenate(part)) for part in zip(*kept.values()))], ["anchor", "place", "vec_id", "score"])

    found = coded.mapInArrow(search, "anchor long, place int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a finite vector, as integers (``SCALE`` times each component, rounded down) and one-bit codes.

    Of several rows with one ``vec_id``, the least by label and vector stays.
    Missing components of shorter vectors count as 0.
    """
    component = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where("vec_id is not null and label is not null").where(F.coalesce(finite, F.lit(False)))
    whole = usable.select("vec_id", F.struct(F.col("label").cast("int").alias("label"), F.transform(component, lambda x: F.floor(x * SCALE)).alias("vector")).alias("row"))
    single = whole.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    width = max(1, usable.agg(F.max(F.size("embedding"))).first()[0] or 1)

    def encode(batches):
        for batch in batches:
            rows = np.zeros((batch.num_rows, width), np.int64)
            column = batch.column("vector")
            sizes = np.diff(column.offsets.to_numpy())
            rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
            codes, alignments, rest = describe(rows)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *(
                pa.array([row.tobytes() for row in part], pa.binary()) for part in (rows, codes, alignments)), pa.array(rest)],
                ["vec_id", "label", "vector", "codes", "alignments", "rest"])

    return single.mapInArrow(encode, _CODED)


def mine_hard_negatives(vectors: DataFrame, chosen: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives of the anchors that ``chosen`` (a condition on ``vec_id`` and ``label``) selects.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  An anchor's
    positives are the ``positives`` highest scoring other rows of its label.  For
    each of them come the ``negatives`` highest scoring rows of other labels
    whose score is at most the positive's and at least ``least_percent`` of it;
    ties go to the smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    All vectors are read once per block of ``ANCHOR_BLOCK`` anchors and step.
    Rows without a label, or whose vector is null or holds a null or non-finite
    component, take no part; without anchors the result is empty.
    """
    spark = vectors.sparkSession
    folder = storage.new_run_dir(spark, "hard_negatives")
    coded = storage.write_table(coded_vectors(vectors), f"{folder}/coded")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    result, after, block = spark.createDataFrame([], schema), None, 0
    while True:
        anchors = coded.where(chosen) if after is None else coded.where(chosen).where(F.col("vec_id") > after)
        rows = anchors.orderBy("vec_id").limit(ANCHOR_BLOCK).select("vec_id", "label", "vector").collect()
        if not rows:
            return result
        after = rows[-1]["vec_id"]
        ids, labels = np.array([row["vec_id"] for row in rows]), np.array([row["label"] for row in rows])
        own = np.frombuffer(b"".join(bytes(row["vector"]) for row in rows), np.int64).reshape(len(rows), -1)
        anywhere = np.full((len(rows), 1), np.inf)
        matches = storage.write_table(_best_partners(coded, Anchors(ids, labels, own, -anywhere, anywhere, True), positives), f"{folder}/positives-{block}")
        # nothing lies between these limits until a positive sets them
        lowest, highest = np.full((len(rows), positives), np.inf), np.full((len(rows), positives), -np.inf)
        at = {key: n for n, key in enumerate(ids.tolist())}
        for match in matches.select("anchor", "rank", "score").collect():
            place = at[match["anchor"]], match["rank"] - 1
            lowest[place], highest[place] = -(-match["score"] * least_percent // 100), match["score"]
        found = _best_partners(coded, Anchors(ids, labels, own, lowest, highest, False), negatives)
        pairs = found.select("anchor", (F.col("place") + 1).alias("positive_rank"), F.col("rank").alias("negative_rank"),
                             F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        positive = matches.select("anchor", F.col("rank").alias("positive_rank"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        mined = pairs.join(positive, ["anchor", "positive_rank"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", F.col("negative_rank").alias("rank"), "negative_id", "positive_score", "negative_score")
        stored = storage.write_table(mined, f"{folder}/mined/block={block}")
        result = stored if block == 0 else spark.read.schema(stored.schema).option("recursiveFileLookup", True).parquet(f"{folder}/mined")
        block += 1
