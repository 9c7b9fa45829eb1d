"""Toxicity, hard negatives and spelling variants against brute force. All texts, labels and vectors here are made up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuecast.llm import fm_index, hard_negatives, spelling_variants, toxicity

VECTORS = "vec_id long, embedding array<float>, label int, anchor string, rank string"


# Toxicity -------------------------------------------------------------------

def _opinions(count: int):
    """Harmless prose; half of the texts also hold a made-up slur, as a word or as a pair of harmless words."""
    rng = random.Random(11)
    words = [f"wort{n}" for n in range(300)]
    rows = []
    for n in range(count):
        text = [rng.choice(words) for _ in range(rng.randint(5, 60))]
        toxic = n % 2
        if toxic:
            at = rng.randrange(len(text))
            text[at:at] = ["Blörgh!"] if n % 4 == 1 else ["old", "grumpus"]
        elif n % 4 == 0:
            text[0:0] = ["old"]
            text.append("grumpus")
        rows.append((n, " ".join(text), toxic))
    return rows


@pytest.fixture(scope="module")
def opinions(spark):
    return spark.createDataFrame(_opinions(1200), "doc_id long, text string, toxic int")


def test_toxic_texts_are_told_apart_on_unseen_documents(spark, opinions):
    out = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit(opinions, opinions.select("doc_id", "toxic").where(~out))
    assert 0 < len(model.keys) < 500
    unseen = toxicity.with_toxicity(opinions, model).where(out).collect()
    right = [(row.toxicity >= 0.3) == bool(row.toxic) for row in unseen]
    assert len(right) > 200 and sum(right) / len(right) > 0.97


def test_toxicity_of_odd_rows(spark, opinions):
    labels = opinions.select("doc_id", "toxic")
    odd = labels.union(labels.limit(5)).union(spark.createDataFrame([(None, 1), (3, None), (4, 7), (99_999, 1)], labels.schema))
    model = toxicity.fit(opinions, odd)
    rows = [(1, None, "a"), (2, "", "b"), (2, "", "b"), (3, "BLÖRGH " * 30_000, "c"), (None, "blörgh", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    found = toxicity.with_toxicity(docs, model)
    assert found.columns == ["doc_id", "text", "toxicity"] and found.schema["toxicity"].dataType.typeName() == "double"
    scores = [row.toxicity for row in found.collect()]
    assert len(scores) == 5 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] < 0.3 < scores[3] == scores[4]
    assert toxicity.with_toxicity(docs.limit(0), model).count() == 0


def test_without_both_kinds_of_labels_nothing_is_toxic(spark, opinions):
    labels = opinions.select("doc_id", "toxic")
    for known in (labels.limit(0), labels.where("toxic = 1")):
        scores = toxicity.with_toxicity(opinions, toxicity.fit(opinions, known)).agg(F.max("toxicity")).first()[0]
        assert scores == 0


def test_frequent_features_learn_more_slowly_and_weak_ones_stay_zero():
    sums = np.zeros(3), np.zeros(3)
    for turn in range(400):
        toxicity.ftrl_pass([(np.array([0]), 1), (np.array([1]), turn % 2), (np.array([], int), 0)], *sums)
    weights = toxicity.ftrl_weights(*sums, np.array([toxicity.L1, toxicity.L1, 0.0]))
    assert weights[0] > 1 and sums[1][1] > sums[1][0]
    assert (toxicity.ftrl_weights(np.array([toxicity.L1, -toxicity.L1]), np.ones(2), toxicity.L1) == 0).all()


# Hard negatives --------------------------------------------------------------

def _mined(rows, positives, negatives, percent):
    """Every pair scored: the expected hard negatives of anchors whose id is a multiple of 5."""
    usable = {i: (label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, vector, label, *_ in rows
              if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    found = set()
    for anchor in usable:
        if anchor % 5:
            continue
        ranked = sorted((-score(anchor, other), other) for other in usable if other != anchor)
        for top, positive in [pair for pair in ranked if usable[pair[1]][0] == usable[anchor][0]][:positives]:
            near = [(low, other) for low, other in ranked if usable[other][0] != usable[anchor][0] and percent * -top <= 100 * -low <= 100 * -top]
            found |= {(anchor, positive, rank, other, -top, -low) for rank, (low, other) in enumerate(near[:negatives], 1)}
    return found


@pytest.mark.parametrize("width, spread", [(64, 0.5), (70, 0.2), (3, 1.0)])
def test_hard_negatives_match_every_pair_scored(spark, width, spread):
    rng = np.random.default_rng(width)
    centres = rng.standard_normal((4, width)) / math.sqrt(width)
    rows = [(n, (centres[n % 4] + spread * rng.standard_normal(width) / math.sqrt(width) + centres.mean(axis=0)).tolist(), n % 4, "a", "b") for n in range(260)]
    rows += [(1000 + n, rows[n][1], (n + 1) % 4, "a", "b") for n in range(20)]
    rows += [(2000, None, 1, None, None), (2005, [None] * width, 1, None, None), (2010, [float("nan")] * width, 1, None, None), (2015, rows[0][1], None, None, None),
             (2020, [0.0] * width, 2, None, None), (2025, rows[3][1][:2], 3, None, None)]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert {tuple(row) for row in found.collect()} == _mined(rows, 5, 5, 80)


def test_anchors_in_several_blocks_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    rng = np.random.default_rng(1)
    rows = [(n, (np.ones(8) + rng.standard_normal(8)).tolist(), n % 3, None, None) for n in range(90)]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives.mine_hard_negatives(vectors.union(vectors.limit(9)), F.col("vec_id") % 5 == 0, positives=2, negatives=3, least_percent=50)
    assert found.count() == len(_mined(rows, 2, 3, 50))
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") < 0).count() == 0


def test_estimates_bound_the_true_score():
    rng = np.random.default_rng(2)
    for width in (1, 64, 130):
        vectors = np.floor(256 * rng.standard_normal((200, width))).astype(np.int64)
        vectors[0] = 0
        least, greatest = hard_negatives.Estimator(vectors[:20]).bounds(*hard_negatives.describe(vectors))
        true = vectors[:20] @ vectors.T
        assert (least <= true).all() and (true <= greatest).all()
        lengths = np.linalg.norm(vectors[:20], axis=1)[:, None] * np.linalg.norm(vectors, axis=1)
        assert (greatest - least)[1:, 1:].sum() < 0.5 * 2 * lengths[1:, 1:].sum()


# Spelling variants -------------------------------------------------------------

def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:at] + long[at + 1:] == short for at in range(len(long)))


def _variants(texts, least_count, times):
    counts = collections.Counter(word.translate({n: n + 32 for n in range(65, 91)}) for text in texts for word in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= least_count}
    near = {word: sorted((-counts[other], other) for other in counts if _near(word, other)) for word in counts}
    forms = {word: found[0][1] for word, found in near.items() if found and -found[0][0] >= times * counts[word]}

    def root(word):
        return root(forms[word]) if word in forms else word
    return {(word, forms.get(word), root(word), n, len(near[word]), counts.get(forms.get(word))) for word, n in counts.items()}


def _misspelt_texts():
    rng = random.Random(3)
    words = ["letter", "lettér", "settler", "bananana", "bananna", "ÀRBÖLES", "arboles", "straße", "aaaaaaa", "x" * 90]
    texts = []
    for n, word in enumerate(words):
        for copies, letters in ((200, 0), (30, 1), (5, 2), (5, 1), (2, 1)):
            own = list(word)
            for _ in range(letters):
                at = rng.randrange(len(own))
                own[at:at + 1] = rng.choice([[], [own[at], "e"], ["o"], ["ÿ"]])
            texts.append(f"{''.join(own)}, " * copies + "short ŋletter\u00b7Letter 12letter")
    chain = "chained " * 100 + "chaaned " * 20 + "chaaded " * 4
    return [*texts, chain, None, "", " . ", texts[3], texts[3]]


def test_spelling_variants_match_all_pairs(spark):
    texts = _misspelt_texts()
    docs = spark.createDataFrame([(n, text, "a") for n, text in enumerate(texts)] + [(None, texts[0], "b")], "doc_id long, text string, word string").repartition(3)
    found = spelling_variants.spelling_variants(docs, least_count=2, times_as_frequent=3)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = _variants([*texts, texts[0]], 2, 3)
    assert {tuple(row) for row in found.collect()} == expected
    assert any(form and root != form for _, form, root, *_ in expected)
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def test_large_groups_are_dealt_to_several_indexes(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "MOST_INDEX_WORDS", 15)
    monkeypatch.setattr(spelling_variants, "INDEX_WORDS", 10)
    rng = random.Random(4)
    texts = [" ".join("pre" + "".join(rng.choice("ab") for _ in range(rng.randint(3, 6))) for _ in range(60)) for _ in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = spelling_variants.spelling_variants(docs, least_count=1, times_as_frequent=2)
    assert {tuple(row) for row in found.collect()} == _variants(texts, 1, 2)


def test_index_finds_every_word_with_one_error():
    rng = random.Random(1)
    for _ in range(30):
        words = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(1, 60))})
        lengths = np.array([len(word) for word in words])
        found = set()
        for turned, exact in ((words, lengths - lengths // 2), ([word[::-1] for word in words], lengths // 2)):
            symbols = np.array([ord(letter) for word in turned for letter in word])
            hits = fm_index.WordIndex(symbols, lengths).search(symbols, lengths, exact)
            found |= set(zip(hits.patterns.tolist(), hits.words.tolist()))
        assert found == {(a, b) for a, one in enumerate(words) for b, other in enumerate(words) if _near(one, other)}
