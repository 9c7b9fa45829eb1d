"""Near-duplicate groups: an exact Jaccard self-join of word-shingle sets with a prefix tree.

The sets are ordered globally by item hash.  Two similar sets have few private
items, so some run of consecutive items in that order is common to both; its
length follows from the similarity threshold.  Winnowed signatures of such
runs gather possibly similar sets into families, exactly and without comparing
pairs.  Each family is then joined over a prefix tree.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from queuecast import storage
from queuecast.llm import graph, keyed_blocks, prefix_tree, textscan

# A family larger than this is joined in blocks of sets, one pair of blocks per group of rows.
FAMILY_ITEMS = 4_000_000
# Set sizes at which longer common runs can be relied on.
SIZE_STEPS = (20, 60)


def _sets(column, shingle_words: int):
    """Per slice: first row, number of rows, and the distinct shingle hashes of its rows, ascending within each row."""
    for first, end, data, offsets in textscan.text_slices(column):
        words = textscan.find_words(data, offsets)
        hashes = textscan.span_hashes(data, words.starts, words.ends, fold_case=True)
        items, inside = textscan.run_hashes(hashes, words.rows, shingle_words)
        items, rows = items[inside], words.rows[:len(inside)][inside]
        counts = np.bincount(words.rows, minlength=end - first)
        short = [(row, textscan.run_hashes(hashes[at:at + count], words.rows[at:at + count], int(count))[0])
                 for row, at, count in zip(range(end - first), np.cumsum(counts) - counts, counts) if 0 < count < shingle_words]
        if short:
            # a short text's whole sequence is its one shingle; its length keeps it apart from longer ones
            items = np.r_[items, np.concatenate([textscan.mix(item + np.uint64(counts[row])) for row, item in short])]
            rows = np.r_[rows, np.array([row for row, _ in short])]
        order = np.lexsort((items, rows))
        items, rows = items[order], rows[order]
        new = np.ones(len(items), bool)
        new[1:] = (items[1:] != items[:-1]) | (rows[1:] != rows[:-1])
        yield first, end - first, items[new], rows[new]


def _digests(items: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """An order-free 64-bit digest of each row's set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(textscan.mix(items ^ np.uint64(0xA5A5A5A5A5A5A5A5)))])
    ends = np.searchsorted(rows, np.arange(count), "right")
    starts = np.searchsorted(rows, np.arange(count), "left")
    return textscan.mix(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64))


def common_run(percent: int, fewest: int) -> int:
    """Length of the run of common items that two different sets sharing ``fewest`` or more items surely have."""
    least = fewest
    for common in range(max(fewest, 1), fewest + 2000):
        private = common * (100 - percent) // percent
        if private:
            least = min(least, math.ceil(common / (private + 1)))
    return max(1, least)


def _signatures(items: np.ndarray, rows: np.ndarray, count: int, percent: int):
    """(signature, row) pairs such that two similar sets have at least one signature in common."""
    sizes = np.bincount(rows, minlength=count)[rows]
    lower = 0
    for tier, upper in enumerate((*SIZE_STEPS, None)):
        fewest = -(-percent * (lower + 1) // 100)
        chosen = (sizes >= fewest) & (sizes <= upper if upper else True)
        run = common_run(percent, fewest)
        length = run if upper else min(3, run)
        hashes, inside = textscan.run_hashes(items[chosen], rows[chosen], length)
        hashes = textscan.mix(hashes + np.uint64(tier))
        own = rows[chosen][:len(hashes)]
        if run > length:
            hashes = textscan.sliding_min(hashes, run - length + 1)
            inside = own[:len(hashes)] == rows[chosen][run - 1:]
            own = own[:len(hashes)]
            inside[1:] &= (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1]) | ~inside[:-1]
        yield hashes[inside], own[inside]
        lower = upper


def _set_facts(shingle_words: int):
    def scan(batches):
        for batch in batches:
            for first, count, items, rows in _sets(batch.column("text"), shingle_words):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, count), pa.array(np.bincount(rows, minlength=count).astype(np.int64)),
                    pa.array(_digests(items, rows, count).view(np.int64))], ["doc_id", "n_shingles", "digest"])
    return scan


def _signature_blocks(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    buckets = keyed_blocks.bucket_count(docs)

    def scan(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            found = [(keys, ids[first + own]) for first, count, items, rows in _sets(batch.column("text"), shingle_words)
                     for keys, own in _signatures(items, rows, count, percent)]
            if not found:
                continue
            keys, holders, first = keyed_blocks.grouped(*(np.concatenate(x) for x in zip(*found)))
            yield from keyed_blocks.pack(keys[first], holders[first], False, buckets)
            yield from _links(keys, holders, first, lambda a, b: keyed_blocks.pack(b.view(np.uint64), a, True, buckets))

    return docs.mapInArrow(scan, keyed_blocks.BLOCKS)


def _links(keys, holders, first, emit):
    """Distinct links from each holder of a key to the key's smallest holder."""
    if len(keys):
        least = holders[first][np.cumsum(first) - 1]
        pairs = np.unique(np.stack([holders, least])[:, ~first], axis=1)
        if pairs.shape[1]:
            yield from emit(pairs[0], pairs[1])


def _link_batch(a, b):
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _meet_links(keys, docs, settled_keys, settled_docs):
    if len(settled_docs):
        yield from _link_batch(settled_docs, settled_keys.view(np.int64))
    keys, docs, first = keyed_blocks.grouped(keys, docs)
    yield from _links(keys, docs, first, _link_batch)


def _join_cells(shingle_words: int, percent: int):
    def join(ids: list, texts: list):
        ids = np.array(ids, np.int64)
        sets: list[np.ndarray] = []
        for _, count, items, rows in _sets(pa.array(texts, pa.large_string()), shingle_words):
            sets += np.split(items, np.searchsorted(rows, np.arange(1, count)))
        kept = [at for at, items in enumerate(sets) if len(items)]
        distinct = {sets[at].tobytes(): at for at in reversed(kept)}
        same = [(at, distinct[sets[at].tobytes()]) for at in kept if distinct[sets[at].tobytes()] != at]
        chosen = sorted(distinct.values())
        found = same + [(chosen[a], chosen[b]) for a, b in prefix_tree.linking_pairs([sets[at] for at in chosen], percent)]
        if found:
            left, right = np.array(found).T
            yield from _link_batch(ids[left], ids[right])

    def scan(batches):
        cell, ids, texts = None, [], []
        for batch in batches:
            for own, doc_id, text in zip(*(batch.column(name).to_pylist() for name in ("cell", "doc_id", "text"))):
                if own != cell:
                    yield from join(ids, texts)
                    cell, ids, texts = own, [], []
                ids.append(doc_id)
                texts.append(text)
        yield from join(ids, texts)
    return scan


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents connected by links of Jaccard similarity ``percent`` / 100 or more.

    A document's set holds its distinct runs of ``shingle_words`` lower-cased
    (A-Z) words; a shorter text is one shingle, an empty or null one has none
    and links with nothing.  Returns, per row of ``docs`` (``doc_id``,
    ``text``): ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` it is connected to.  Rows that share an id count as one
    document when linking; a row without an id keeps a null component.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")
    folder = storage.new_run_dir(docs.sparkSession, "similar_groups")
    facts = storage.write_table(docs.mapInArrow(_set_facts(shingle_words), "doc_id long, n_shingles long, digest long"), f"{folder}/facts")
    # equal sets are one node, named by their smallest document
    nodes = facts.where("n_shingles > 0 and doc_id is not null").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("node"))
    candidates = keyed_blocks.meet(_signature_blocks(known, shingle_words, percent), _meet_links, "a long, b long").distinct()
    families = graph.connected_components(candidates)

    members = (nodes.join(facts.select("digest", "n_shingles", "doc_id"), ["digest", "n_shingles"]).where("doc_id = node")
               .select("doc_id", "n_shingles").distinct().join(families.withColumnRenamed("id", "doc_id"), "doc_id"))
    blocks = (members.groupBy("component").agg(F.count("*").alias("n"), F.ceil(F.sum("n_shingles") / FAMILY_ITEMS).alias("blocks"))
              .where("n > 1"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    cells = (members.join(blocks, "component").select("doc_id", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("doc_id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))
    gathered = known.join(cells, "doc_id").repartition(keyed_blocks.bucket_count(docs), "cell").sortWithinPartitions("cell")
    links = gathered.select("cell", "doc_id", "text").mapInArrow(_join_cells(shingle_words, percent), "a long, b long")
    groups = graph.connected_components(links)

    component = F.coalesce("component", "node", "doc_id").alias("component_id")
    return (facts.join(nodes, ["digest", "n_shingles"], "left").join(groups.withColumnRenamed("id", "node"), "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")))
