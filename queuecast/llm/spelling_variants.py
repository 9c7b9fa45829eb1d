"""Spelling variants: rare words of a collection led back to the frequent word that they differ from by one letter.

Words are counted over all texts.  Two words with one difference share their
first or their second half, so every word is searched for twice in an FM-index
of the vocabulary: once with its first half matched as it is and the error in
the second, once the other way round.  Words can only match in a half if they
share its outermost letters, which is how the vocabulary is dealt to tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from queuecast import storage
from queuecast.llm import textscan
from queuecast.llm.fm_index import WordIndex

# Shortest words compared; halves of shorter ones would have fewer than EDGE letters.
LEAST_LETTERS = 6
EDGE = 3
# Words that one index should hold, and the most that one may hold.
INDEX_WORDS = 20_000
MOST_INDEX_WORDS = 60_000
# Words searched for at once, and counted words held before they are passed on; these bound a task's memory.
WORDS_AT_ONCE = 2000
HELD_WORDS = 300_000

_TWO_BYTE = 0xC3
_LETTER = np.zeros(256, bool)
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1] = _LETTER[_TWO_BYTE] = True


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, textscan.Words]:
    """The bytes with A to Z as small letters, and the spans of all runs of letters (A to Z and U+00C0 to U+00FF)."""
    letter = _LETTER[data]
    letter[1:] |= data[:-1] == _TWO_BYTE
    text = np.where(letter, data, np.uint8(32))
    text[(text >= ord("A")) & (text <= ord("Z"))] += 32
    return text, textscan.find_words(text, offsets)


def _strings(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.tobytes()), pa.py_buffer(text[at].tobytes()))


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """How often each word of at least ``least_letters`` letters occurs in all texts (``word``, ``n``); null texts have none.

    Tasks add up their words before any are shuffled, holding a bounded number of them.
    """
    def count(batches):
        held, rows = [], 0
        for batch in batches:
            for _, _, data, offsets in textscan.text_slices(batch.column("text")):
                held.append(_count_slice(data, offsets, least_letters))
                rows += held[-1].num_rows
                if rows > HELD_WORDS:
                    held = [_added_up(held)]
                    rows = held[0].num_rows
                    if rows > HELD_WORDS // 2:
                        yield from held[0].to_batches(max_chunksize=50_000)
                        held, rows = [], 0
        if held:
            yield from _added_up(held).to_batches(max_chunksize=50_000)

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _added_up(tables: list[pa.Table]) -> pa.Table:
    added = pa.concat_tables(tables).combine_chunks().group_by("word").aggregate([("n", "sum")])
    return pa.table({"word": added.column("word"), "n": added.column("n_sum")})


def _count_slice(data: np.ndarray, offsets: np.ndarray, least_letters: int) -> pa.Table:
    text, runs = letter_runs(data, offsets)
    wide = np.r_[0, np.cumsum(data == _TWO_BYTE)]
    long = runs.ends - runs.starts - (wide[runs.ends] - wide[runs.starts]) >= least_letters
    starts, ends = runs.starts[long], runs.ends[long]
    _, firsts, times = np.unique(textscan.span_hashes(text, starts, ends), return_index=True, return_counts=True)
    return pa.table({"word": _strings(text, starts[firsts], ends[firsts]), "n": times})


def _near_in_group(rows: pa.Table) -> pa.Table:
    """For each word asked about: how many words of the group's index are near it in this half, and the most frequent of them."""
    ends_first = rows.column("half")[0].as_py() == "first"
    part = {role: rows.filter(pc.equal(rows.column("role"), role)) for role in ("indexed", "asked")}
    words = {role: table.column("word").to_pylist() for role, table in part.items()}
    counts = part["indexed"].column("n").to_numpy()
    if not words["indexed"] or not words["asked"]:
        patterns = found = np.empty(0, np.int64)
    else:
        symbols, lengths = {}, {}
        for role, own in words.items():
            # to extend a match of the first half to the right, words are written backwards
            written = "".join(word[::-1] for word in own) if ends_first else "".join(own)
            symbols[role] = np.frombuffer(written.encode("utf-32-le"), np.uint32).astype(np.int64)
            lengths[role] = np.array([len(word) for word in own])
        asked = lengths["asked"]
        exact = asked // 2 if ends_first else asked - asked // 2
        index, begins, pairs = WordIndex(symbols["indexed"], lengths["indexed"]), np.r_[0, np.cumsum(asked)], []
        for first in range(0, len(asked), WORDS_AT_ONCE):
            some = slice(first, first + WORDS_AT_ONCE)
            hits = index.search(symbols["asked"][begins[first]:begins[min(some.stop, len(asked))]], asked[some], exact[some])
            pairs.append(np.unique((hits.patterns + first) * len(counts) + hits.words))
        pairs = np.concatenate(pairs)
        patterns, found = pairs // len(counts), pairs % len(counts)
        if not ends_first:
            # a word with the same first half was found by the other search
            other = np.array([words["asked"][a][:asked[a] // 2] != words["indexed"][b][:asked[a] // 2] for a, b in zip(patterns.tolist(), found.tolist())], bool)
            patterns, found = patterns[other], found[other]
    alphabetic = np.empty(len(counts), np.int64)
    alphabetic[sorted(range(len(counts)), key=words["indexed"].__getitem__)] = np.arange(len(counts))
    order = np.lexsort((alphabetic[found], -counts[found], patterns))
    patterns, found = patterns[order], found[order]
    own, firsts, near = np.unique(patterns, return_index=True, return_counts=True)
    return pa.table({"word": pa.array([words["asked"][n] for n in own], pa.string()), "n_near": near.astype(np.int64),
                     "best": pa.array([words["indexed"][n] for n in found[firsts]], pa.string()), "best_n": counts[found[firsts]].astype(np.int64)})


def near_words(vocabulary: DataFrame, words: int) -> DataFrame:
    """For each of the ``words`` distinct words of ``vocabulary`` (``word``, ``n``) with any near word: how many, and the most frequent.

    Groups of words that share their outer letters are dealt to about
    ``INDEX_WORDS`` words a task.  Where one such group is larger than an index
    may be, its words are dealt to several indexes and to as many groups of
    questions, and every group of questions meets every index.
    """
    halves = F.explode(F.array(F.struct(F.lit("first").alias("half"), F.substring("word", 1, EDGE).alias("edge")),
                               F.struct(F.lit("second").alias("half"), F.substring("word", -EDGE, EDGE).alias("edge")))).alias("key")
    keyed = vocabulary.select("word", "n", halves).select("word", "n", "key.*")
    sizes = keyed.groupBy("half", "edge").agg(F.ceil(F.count("*") / MOST_INDEX_WORDS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    bucket = F.when(F.col("parts") > 1, F.concat(F.lit("only "), "edge")).otherwise(
        F.pmod(F.xxhash64("edge"), F.lit(max(1, -(-words // INDEX_WORDS)))).cast("string"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    dealt = keyed.join(sizes, ["half", "edge"]).select("half", "word", "n", bucket.alias("bucket"), own.alias("own"), other)
    roles = F.inline(F.array(F.struct(F.lit("indexed").alias("role"), F.col("own").alias("index"), F.col("other").alias("question")),
                             F.struct(F.lit("asked").alias("role"), F.col("other").alias("index"), F.col("own").alias("question"))))
    found = dealt.select("half", "bucket", "word", "n", roles).groupBy("half", "bucket", "index", "question").applyInArrow(
        _near_in_group, "word string, n_near long, best string, best_n long")
    # the least of (-n, word) is the most frequent word, ties to the first in code-point order
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("best"), (-F.col("best.less")).alias("best_n"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """The end of each word's chain of forms (``word``, ``form``): every turn doubles the steps already followed."""
    roots, turn = storage.write_table(forms.select("word", F.col("form").alias("root")), f"{folder}/roots-0"), 0
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(beyond, "root", "left_semi").isEmpty():
            return roots
        turn += 1
        roots = storage.write_table(roots.join(beyond, "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"{folder}/roots-{turn}")


def spelling_variants(docs: DataFrame, least_count: int = 5, times_as_frequent: int = 5) -> DataFrame:
    """Every word of at least ``LEAST_LETTERS`` letters and ``least_count`` occurrences with its usual form.

    Two words are near if one letter replaced, left out or put in tells them
    apart.  ``form`` is a word's most frequent near word, if that one occurs at
    least ``times_as_frequent`` times as often, and ``root`` the end of the chain
    of forms, the word itself if it has none.  Also returns ``n``, ``n_near``
    (near words) and ``form_n``.  Empty and null texts add no words.
    """
    folder = storage.new_run_dir(docs.sparkSession, "spelling_variants")
    vocabulary = storage.write_table(word_counts(docs).where(F.col("n") >= least_count), f"{folder}/vocabulary")
    near = vocabulary.join(near_words(vocabulary, vocabulary.count()), "word", "left")
    usual: Column = F.col("best_n") >= F.col("n") * times_as_frequent
    formed = storage.write_table(near.select("word", F.when(usual, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                             F.when(usual, F.col("best_n")).alias("form_n")), f"{folder}/forms")
    roots = _roots(formed.where("form is not null"), folder)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
