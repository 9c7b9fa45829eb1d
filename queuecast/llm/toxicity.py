"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

The features of a text are its words, its pairs of neighbouring words and its
pairs of words with one word between them, each as a 64-bit hash.  FTRL-proximal
gives every feature a learning rate of its own, which shrinks as the feature is
seen, and sets the weight of a feature without lasting effect to exactly 0.
The few weights left are small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from queuecast.llm import frames, textscan

# Labelled documents used for training, and features that may get a weight.
MOST_LABELS = 20_000
MOST_FEATURES = 200_000
# A feature may get a weight if this many toxic training documents hold it.
LEAST_DOCUMENTS = 3

SHARD_DOCUMENTS = 2500
ROUNDS = 4
PASSES = 2

RATE = 3.0
BETA = 1.0
L1 = 4.0
L2 = 0.02

_PAIR, _SKIP = np.uint64(0x6A09E667F3BCC909), np.uint64(0xBB67AE8584CAA73B)

# Letters of words in small form; every other single-byte character separates words.
_FOLDED = np.full(256, 32, np.uint8)
_FOLDED[128:] = np.arange(128, 256)
for _first, _last, _small in (("0", "9", "0"), ("a", "z", "a"), ("A", "Z", "a")):
    _FOLDED[ord(_first):ord(_last) + 1] = np.arange(ord(_small), ord(_small) + ord(_last) - ord(_first) + 1)


def _folded(data: np.ndarray) -> np.ndarray:
    """The bytes with capital letters, accented ones of Latin-1 included, as small ones and all marks as blanks."""
    folded = _FOLDED[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    folded[accented] += 32
    return folded


def text_features(column) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of a text column: first row, end row, and the hashed features with the row of each (repeats included)."""
    for first, end, data, offsets in textscan.text_slices(column):
        data = _folded(data)
        words = textscan.find_words(data, offsets)
        hashes = textscan.span_hashes(data, words.starts, words.ends)
        pairs, inside = textscan.run_hashes(hashes, words.rows, 2)
        apart = textscan.mix(hashes[:-2] * _SKIP + hashes[2:]) if len(hashes) > 2 else hashes[:0]
        within = words.rows[:-2] == words.rows[2:] if len(hashes) > 2 else np.empty(0, bool)
        yield first, end, np.r_[hashes, (pairs ^ _PAIR)[inside], apart[within]], np.r_[
            words.rows, words.rows[:len(inside)][inside], words.rows[:len(within)][within]]


def _known(features: np.ndarray, rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, place in ``keys``) pairs of the features that ``keys`` (ascending) holds."""
    if not len(keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places = np.minimum(np.searchsorted(keys, features), len(keys) - 1)
    held = keys[places] == features
    pairs = np.unique(rows[held].astype(np.int64) * len(keys) + places[held])
    return pairs // len(keys), pairs % len(keys)


class Model(NamedTuple):
    """The log-odds of a text without known features, and the features that change them."""
    bias: float
    keys: np.ndarray
    weights: np.ndarray

    def scores(self, column) -> np.ndarray:
        parts = []
        for first, end, features, rows in text_features(column):
            rows, places = _known(features, rows, self.keys)
            parts.append(np.bincount(rows, self.weights[places], minlength=end - first))
        odds = self.bias + (np.concatenate(parts) if parts else np.empty(0))
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-odds))


def ftrl_weights(z: np.ndarray, n: np.ndarray, l1) -> np.ndarray:
    """Weights that the summed gradients ``z`` and squared gradients ``n`` amount to."""
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((BETA + np.sqrt(n)) / RATE + L2))


def ftrl_pass(examples, z: np.ndarray, n: np.ndarray) -> None:
    """Learn from each example (its features, 1 or 0) in turn, updating ``z`` and ``n``; the last feature is the bias."""
    bias = len(z) - 1
    for features, label in examples:
        own = np.append(features, bias)
        l1 = np.full(len(own), L1)
        l1[-1] = 0.0
        weights = ftrl_weights(z[own], n[own], l1)
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        grown = n[own] + gradient * gradient
        z[own] += gradient - (np.sqrt(grown) - np.sqrt(n[own])) / RATE * weights
        n[own] = grown


def _shard_learner(state: np.ndarray):
    def learn(rows):
        rows, (z, n) = rows.sort_by("turn"), state.copy()
        examples = list(zip((np.array(f, np.int64) for f in rows.column("features").to_pylist()), rows.column("toxic").to_pylist()))
        for _ in range(PASSES):
            ftrl_pass(examples, z, n)
        return pa.table({"rows": [len(examples)], "z": [z.tobytes()], "n": [n.tobytes()]})
    return learn


def fit(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> Model:
    """Train on at most ``most_labels`` labelled documents, chosen by the hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); other values, nulls and
    repeated ids are left out.  The documents are dealt to shards of bounded
    size.  In every round each shard goes on from the same state in a task of
    its own, and the states are averaged.  Without labels of both kinds every
    text scores 0.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))
    counts = chosen.agg(F.count("*"), F.sum("toxic")).first()
    if not counts[1] or counts[0] == counts[1]:
        return Model(-np.inf, np.empty(0, np.uint64), np.empty(0))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def list_features(batches):
        for batch in batches:
            for _, _, features, rows in text_features(batch.column("text")):
                order = np.lexsort((features, rows))
                features, rows = features[order], rows[order]
                new = np.r_[True, (features[1:] != features[:-1]) | (rows[1:] != rows[:-1])] if len(features) else np.empty(0, bool)
                yield pa.RecordBatch.from_arrays([pa.array(features[new].view(np.int64))], ["feature"])

    common = (texts.where("toxic = 1").select("text").mapInArrow(list_features, "feature long").groupBy("feature").count()
              .where(F.col("count") >= LEAST_DOCUMENTS).orderBy(F.desc("count"), "feature").limit(MOST_FEATURES).select("feature").collect())
    keys = np.sort(np.array([row["feature"] for row in common], np.int64).view(np.uint64))

    def pick_features(batches):
        for batch in batches:
            for first, end, features, rows in text_features(batch.column("text")):
                rows, places = _known(features, rows, keys)
                offsets = np.searchsorted(rows, np.arange(end - first + 1)).astype(np.int32)
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([part.column("shard"), part.column("turn"), part.column("toxic"),
                                                  pa.ListArray.from_arrays(pa.array(offsets), pa.array(places.astype(np.int32)))], ["shard", "turn", "toxic", "features"])

    shards = -(-counts[0] // SHARD_DOCUMENTS)
    turn = F.xxhash64("doc_id", F.lit(1))
    examples = (texts.select(F.pmod(turn, F.lit(shards)).cast("int").alias("shard"), turn.alias("turn"), "toxic", "text")
                .mapInArrow(pick_features, "shard int, turn long, toxic int, features array<int>").persist())
    state = np.zeros((2, len(keys) + 1))
    for _ in range(ROUNDS):
        learned = examples.groupBy("shard").applyInArrow(_shard_learner(state), "rows long, z binary, n binary").collect()
        total = sum(row["rows"] for row in learned)
        state = sum(np.array([np.frombuffer(row["z"]), np.frombuffer(row["n"])]) * (row["rows"] / total) for row in learned)
    examples.unpersist()
    weights = ftrl_weights(state[0], state[1], np.append(np.full(len(keys), L1), 0.0))
    used = np.flatnonzero(weights[:-1])
    return Model(float(weights[-1]), keys[used], weights[used])


def with_toxicity(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """Add ``column``, the chance (0 to 1) that a text is toxic, replacing any column of that name; null texts score as empty ones."""
    def score(batches):
        for batch in batches:
            yield frames.batch_with(batch, {column: pa.array(model.scores(batch.column("text")))})
    return docs.mapInArrow(score, frames.schema_with(docs, f"`{column}` double"))


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that training never sees, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
