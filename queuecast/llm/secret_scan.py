"""Secret detection: fixed patterns plus character Markov models of random strings and ordinary identifiers."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from queuecast.llm import frames, textscan

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Shortest run of alphabet characters that the models judge, and shortest ordinary word that they learn from.
RUN_LENGTH = 12
RUN = re.compile(rf"[{re.escape(ALPHABET)}]{{{RUN_LENGTH},}}")
GENERATED_STRINGS = 20_000
# Weight, in observations, of the single-character frequencies behind those of pairs.
BACK_OFF = 5.0

_codes = np.zeros(256, np.int64)
_codes[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(1, len(ALPHABET) + 1)
_in_run = _codes > 0
_SIZE = len(ALPHABET) + 1


class CharacterModels(NamedTuple):
    """Log-likelihood ratio, random over ordinary, of each character after each other one (0 stands for the start)."""
    ratios: np.ndarray

    def score(self, value: str) -> float:
        codes = _codes[np.frombuffer(value.encode(), np.uint8)]
        return float(self.ratios[np.r_[0, codes[:-1]], codes].sum())

    def is_random(self, value: str, least_ratio: float) -> bool:
        """Whether the models favour a random string; equals signs only pad a key, and a run of signs alone is a ruled line."""
        value = value.replace("=", "")
        return any(c.isalnum() for c in value) and self.score(value) >= least_ratio


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Training strings (``sample``, ``random``): digests in the usual key spellings, and the ordinary long words of all texts."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    strings = docs.sparkSession.range(GENERATED_STRINGS).select(F.explode(F.array(
        F.base64(F.unhex(digest)), digest, F.upper(F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", "")))).alias("sample"))
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"[{ALPHABET[:-1]}\\-]{{{RUN_LENGTH},}}"), F.lit(0))).alias("sample"))
    return (words.where(~F.col("sample").rlike("AKIA[A-Z0-9]{16}|[0-9a-f]{24}|[:=]")).withColumn("random", F.lit(False))
            .union(strings.withColumn("random", F.lit(True))))


def train(samples: DataFrame) -> CharacterModels:
    """Count character pairs per class (at most a few thousand counts reach the driver) and smooth them."""
    letters = F.split("sample", "")
    pairs = samples.where("length(sample) > 0").select("random", F.explode(F.zip_with(
        F.concat(F.array(F.lit(" ")), letters), letters, lambda left, right: F.concat(left, right))).alias("pair"))
    counts = np.zeros((2, _SIZE, _SIZE))
    for random, pair, count in pairs.where(F.col("pair").rlike(f"^[ {ALPHABET[:-1]}\\-]{{2}}$")).groupBy("random", "pair").count().collect():
        left, right = _codes[np.frombuffer(pair.encode(), np.uint8)]
        counts[int(random), left, right] += count
    # a pair that was seldom seen falls back on how common its second character is
    single = counts.sum(axis=1) + 0.5
    single /= single.sum(axis=1, keepdims=True)
    chances = (counts + BACK_OFF * single[:, None, :]) / (counts.sum(axis=2, keepdims=True) + BACK_OFF)
    return CharacterModels(np.log(chances[1]) - np.log(chances[0]))


def _base_spans(text: str) -> list[tuple[int, int, int]]:
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for kind, pattern, least in ((1, ACCESS, 20), (2, HEX, 24)):
        # both alphabets lie within that of a run, so longer runs hold every match that counts
        for run in RUN.finditer(text):
            spans += [(run.start() + m.start(), kind, run.start() + m.end()) for m in pattern.finditer(run[0]) if m.end() - m.start() >= least]
    return spans


def _suspects(column) -> set[int]:
    """Rows with a long run or a sign of assignment; no other row can hold a secret."""
    rows: set[int] = set()
    for first, end, data, offsets in textscan.text_slices(column):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _in_run[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= RUN_LENGTH
        row_of = lambda places: np.searchsorted(offsets, places, "right") - 1
        # texts follow each other without a gap, so a run may reach over several rows: each of them is a suspect
        opened = np.bincount(row_of(starts[long]), minlength=end - first + 1)
        closed = np.bincount(row_of(ends[long] - 1) + 1, minlength=end - first + 1)
        marked = np.cumsum(opened - closed) > 0
        marked[row_of(np.flatnonzero((data == ord(":")) | (data == ord("="))))] = True
        rows.update((first + np.flatnonzero(marked)).tolist())
    return rows


def _scan(models: CharacterModels, least_ratio: float):
    def scan(batches):
        for batch in batches:
            column = batch.column("text")
            suspects = _suspects(column)
            found = []
            for row in range(len(column)):
                spans = []
                if row in suspects:
                    text = column[row].as_py() or ""
                    spans = _base_spans(text)
                    spans += [(m.start(), 3, m.end()) for m in RUN.finditer(text)
                              if not any(start < m.end() and m.start() < end for start, _, end in spans) and models.is_random(m[0], least_ratio)]
                found.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)])
            spans = pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield frames.batch_with(batch, {"secrets": spans})
    return scan


def find_secrets(docs: DataFrame, models: CharacterModels, least_ratio: float = 12.0) -> DataFrame:
    """Add ``secrets``, the spans (kind, start, end in code points) found in ``text``, ordered by start and kind.

    Assigned passwords, access keys and long hexadecimal strings are found by
    pattern; other runs of ``RUN_LENGTH`` characters or more count as ``random``
    if the models favour that by ``least_ratio`` nats.  Null and empty texts
    have no secrets.  All columns are kept; one already named ``secrets`` is
    replaced.
    """
    return docs.mapInArrow(_scan(models, least_ratio),
                           frames.schema_with(docs, "secrets array<struct<kind:string,start:bigint,end:bigint>>"))


def redact(text: str, spans) -> str:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first names the whole."""
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done:span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join(parts) + text[done:]


def redact_secrets(docs: DataFrame, models: CharacterModels, least_ratio: float = 12.0) -> DataFrame:
    """The rows of ``docs`` with all secrets in ``text`` redacted; other texts and all other columns stay as they are."""
    def replace(batches):
        for batch in _scan(models, least_ratio)(batches):
            texts = [redact(text.as_py(), spans) if spans else text.as_py() for text, spans in zip(batch.column("text"), batch.column("secrets").to_pylist())]
            yield frames.batch_with(batch, {"text": pa.array(texts, pa.string())}).select(schema.names)
    schema = frames.schema_with(docs, "text string")
    return docs.mapInArrow(replace, schema)


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
