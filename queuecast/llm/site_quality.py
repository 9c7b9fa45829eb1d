"""Quality classifier: document evidence combined with host and path posteriors by hierarchical empirical Bayes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from queuecast import storage
from queuecast.llm import frames, textscan

# Labelled documents used for fitting; their features are all that reaches the driver.
MOST_LABELS = 20_000

_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\n"
_CLASSES = np.zeros(256, np.int64)
_CLASSES[128:] = 1
_CLASSES[ord("a"):ord("z") + 1] = 2
_CLASSES[ord("A"):ord("Z") + 1] = 3
_CLASSES[ord("0"):ord("9") + 1] = 4
_CLASSES[[32, 9, 11, 12, 13]] = 5
_CLASSES[list(_MARKS)] = 6 + np.arange(len(_MARKS))
_WIDTH = 6 + len(_MARKS)


def features(column) -> np.ndarray:
    """One row per text: square roots of the shares of each kind of character, words, word length and word variety."""
    parts = []
    for first, end, data, offsets in textscan.text_slices(column):
        count, sizes = end - first, np.maximum(np.diff(offsets), 1)
        rows = np.repeat(np.arange(count), np.diff(offsets))
        shares = np.bincount(rows * _WIDTH + _CLASSES[data], minlength=count * _WIDTH).reshape(count, _WIDTH) / sizes[:, None]
        words = textscan.find_words(data, offsets)
        totals = np.bincount(words.rows, minlength=count)
        hashes = textscan.mix(textscan.span_hashes(data, words.starts, words.ends) ^ words.rows.astype(np.uint64))
        _, firsts = np.unique(hashes, return_index=True)
        variety = np.bincount(words.rows[firsts], minlength=count) / np.sqrt(np.maximum(totals, 1) * np.minimum(np.maximum(totals, 1), 200))
        length = np.bincount(words.rows, words.ends - words.starts, minlength=count) / np.maximum(totals, 1)
        parts.append(np.column_stack([np.sqrt(shares), np.log1p(totals), np.log1p(length), variety]))
    return np.concatenate(parts) if parts else np.empty((0, _WIDTH + 3))


class Evidence(NamedTuple):
    """A fitted logistic model: log-odds of good quality from standardised features."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)


def fit(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS, penalty: float = 1.0) -> Evidence:
    """Fit on at most ``most_labels`` labelled documents, chosen by the hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); other values and nulls are left out.
    Without labels of both kinds the model gives every document even odds.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))

    def measure(batches):
        for batch in batches:
            x = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int32()), pa.array([row.tobytes() for row in x], pa.binary())], ["quality", "x"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInArrow(measure, "quality int, x binary").collect()
    x = np.array([np.frombuffer(row["x"]) for row in rows]).reshape(len(rows), _WIDTH + 3)
    y = np.array([row["quality"] for row in rows], float)
    if len(set(y.tolist())) < 2:
        return Evidence(np.zeros(_WIDTH + 3), np.ones(_WIDTH + 3), np.zeros(_WIDTH + 4))
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = np.column_stack([np.ones(len(x)), np.clip((x - mean) / scale, -8, 8)])
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-6, *[penalty] * (x.shape[1] - 1)])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + ridge, x.T @ (y - chance) - ridge @ weights)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return Evidence(mean, scale, weights)


def with_evidence(docs: DataFrame, model: Evidence) -> DataFrame:
    """Add ``evidence``, the log-odds of good quality from the text alone."""
    def score(batches):
        for batch in batches:
            yield frames.batch_with(batch, {"evidence": pa.array(model.log_odds(features(batch.column("text"))))})
    return docs.mapInArrow(score, frames.schema_with(docs, "evidence double"))


def _strength(groups: DataFrame, mean: float) -> float:
    """Prior weight, in documents, that matches how much group means differ beyond chance (method of moments)."""
    spread = F.col("good") / F.col("n") - mean
    # the expected spread of a mean of n chances whose own variance was measured
    got = groups.agg(F.sum(F.col("n") * spread * spread), F.sum(F.col("squares") - F.col("good") * F.col("good") / F.col("n")),
                     F.sum("n"), F.count("*")).first()
    if not got[2] or got[2] <= got[3]:
        return 1e6
    within = got[1] / (got[2] - got[3])
    between = (got[0] - (got[3] - 1) * within) / got[2]
    return float(np.clip(within / between, 1, 1e6)) if between > 0 else 1e6


def _log_odds(chance: Column) -> Column:
    chance = F.greatest(F.least(chance, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(chance / (1 - chance))


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", most_labels: int = MOST_LABELS) -> DataFrame:
    """Judge every document by its text, its path and its host.

    The chances from the texts are summed per host and per path of a host.  A
    host's rate of good documents is drawn towards the global one, and a path's
    towards its host's, the more so the fewer documents it has.  A document is
    judged by its evidence shifted by the rate of its path, its own chance left
    out.  Adds ``evidence``, ``site_rate`` and ``good_quality`` to all columns
    of ``docs`` (replacing any of these names).  Null and empty texts are
    scored as empty, null hosts and paths form groups of their own.
    """
    model = fit(docs, labels, most_labels)
    names = {"_host": F.coalesce(F.col(host).cast("string"), F.lit("\0")), "_path": F.coalesce(F.col(path).cast("string"), F.lit("\0"))}
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("squares").alias("squares")]
    scored = with_evidence(docs.select("text", *(column.alias(name) for name, column in names.items())), model)
    folder = storage.new_run_dir(docs.sparkSession, "site_quality")
    paths = storage.write_table(scored.withColumn("p", chance).groupBy("_host", "_path").agg(
        F.count("*").alias("n"), F.sum("p").alias("good"), F.sum(F.col("p") * F.col("p")).alias("squares")), f"{folder}/paths")
    hosts = paths.groupBy("_host").agg(*sums)
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    mean = 0.5 if total is None else float(total)
    host_weight, path_weight = _strength(hosts, mean), _strength(paths, mean)
    sites = storage.write_table(paths.join(hosts.select("_host", F.col("n").alias("host_n"), F.col("good").alias("host_good")), "_host")
                                .select("_host", "_path", "n", "good", "host_n", "host_good"), f"{folder}/sites")

    kept = [name for name in docs.columns if name not in ("evidence", "site_rate", "good_quality")]
    judged = with_evidence(docs.select(*kept).withColumns(names), model).join(sites, ["_host", "_path"])
    host_rate = (F.col("host_good") - chance + host_weight * mean) / (F.col("host_n") - 1 + host_weight)
    rate = (F.col("good") - chance + path_weight * host_rate) / (F.col("n") - 1 + path_weight)
    return judged.select(*kept, "evidence", rate.alias("site_rate")).withColumn(
        "good_quality", F.col("evidence") + _log_odds(F.col("site_rate")) - _log_odds(F.lit(mean)) > 0)
