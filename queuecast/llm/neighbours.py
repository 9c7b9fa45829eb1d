"""Approximate nearest neighbours: a neighbour graph built by NN-descent and searched greedily.

Similarity is the cosine.  Equal vectors are one node of the graph.  The graph
starts from buckets of vectors that point alike; each round then lets the
neighbours of every node meet and keeps, for each of them, the nearest found.
Rounds pass 8-bit copies of the vectors; results are scored on the originals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from queuecast import storage
from queuecast.llm.keyed_blocks import bucket_count

NEIGHBOURS = 24
BUCKET_VECTORS = 400
BUCKET_TABLES = 4
MOST_ROUNDS = 8
LEAST_NEW = 0.01
ENTRY_NODES = 512


def _unit(column) -> np.ndarray:
    """8-bit directions as float rows of length one."""
    rows = np.frombuffer(b"".join(column), np.int8).reshape(len(column), -1).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def vector_nodes(vectors: DataFrame, copies: int) -> DataFrame:
    """One row per distinct vector: ``node`` (its smallest id), ``ids`` (its ``copies`` smallest), ``vector`` and ``code`` (8 bits a component).

    Vectors that are null, zero or hold a null or non-finite component are left out.
    """
    component = F.transform("embedding", lambda x: x.cast("double"))
    fine = F.coalesce(F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(component, lambda x: x != 0), F.lit(False))
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = vectors.where("vec_id is not null").where(fine).select("vec_id", component.alias("vector")).distinct()
    nodes = distinct.withColumn("rank", rank).where(F.col("rank") <= copies).groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))

    def encode(batches):
        for batch in batches:
            codes = []
            for vector in batch.column("vector").to_pylist():
                vector = np.array(vector)
                codes.append(np.rint(vector / np.abs(vector).max() * 127).astype(np.int8).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary())], ["node", "ids", "vector", "code"])

    return nodes.select(F.col("ids")[0].alias("node"), "ids", "vector").mapInArrow(encode, "node long, ids array<long>, vector array<double>, code binary")


OFFERS = "bucket int, held boolean, nodes binary, others binary, near binary"


def _offers(nodes: np.ndarray, others: np.ndarray, near: np.ndarray, buckets: int, held: bool = False):
    """Pack proposed neighbours per bucket of nodes, so that few large rows are shuffled; ``held`` ones are in the graph already."""
    if len(nodes):
        bucket = nodes % buckets
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        parts = np.split(order, cuts)
        yield pa.RecordBatch.from_arrays([pa.array([int(bucket[p[0]]) for p in parts], pa.int32()), pa.array([held] * len(parts)), *(
            pa.array([values[p].tobytes() for p in parts], pa.binary()) for values in (nodes, others, near.astype(np.float32)))],
            ["bucket", "held", "nodes", "others", "near"])


def _nearest(nodes, others, near, most, fresh=None):
    """Positions of the ``most`` nearest distinct others of each node, grouped by node; of equal pairs, one not ``fresh`` stays."""
    order = np.lexsort((others, nodes) if fresh is None else (fresh, others, nodes))
    order = order[np.r_[True, (np.diff(nodes[order]) != 0) | (np.diff(others[order]) != 0)]] if len(order) else order
    order = order[np.lexsort((others[order], -near[order], nodes[order]))]
    nodes = nodes[order]
    starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]]) if len(nodes) else np.empty(0, np.int64)
    place = np.arange(len(nodes)) - np.repeat(starts, np.diff(np.r_[starts, len(nodes)]))
    return order[place < most]


def _within(ids: np.ndarray, units: np.ndarray, most: int, worst=None, fresh=None):
    """Each member's nearest others within one small group.

    With ``worst`` and ``fresh``, only those nearer than the member's worst
    neighbour, and no pair of two members that met in an earlier round.
    """
    near = units @ units.T
    np.fill_diagonal(near, -2)
    if worst is not None:
        near[(near <= worst[:, None]) | ~(fresh[:, None] | fresh)] = -2
    most = min(most, len(ids) - 1)
    if most < 1:
        return None
    best = np.argpartition(-near, most - 1, axis=1)[:, :most]
    near = np.take_along_axis(near, best, axis=1).ravel()
    useful = near > -2
    return np.repeat(ids, most)[useful], ids[best].ravel()[useful], near[useful]


def _meet(groups: DataFrame, offered: int, buckets: int) -> DataFrame:
    """Let the members of every row (``ids``, ``codes``; in later rounds ``worst`` and ``fresh``) meet and offer each its nearest others."""
    later = [name for name in ("worst", "fresh") if name in groups.columns]

    def meet(batches):
        for batch in batches:
            found = []
            more = [batch.column(name) for name in later]
            for at, (ids, codes) in enumerate(zip(batch.column("ids"), batch.column("codes").to_pylist())):
                pairs = _within(ids.values.to_numpy(), _unit(codes), offered, *(column[at].values.to_numpy(zero_copy_only=False) for column in more))
                if pairs:
                    found.append(pairs)
            if found:
                nodes, others, near = (np.concatenate(x) for x in zip(*found))
                keep = _nearest(nodes, others, near, NEIGHBOURS)
                yield from _offers(nodes[keep], others[keep], near[keep], buckets)
    return groups.select("ids", "codes", *later).mapInArrow(meet, OFFERS)


def _keep_nearest(offers: DataFrame, most: int) -> DataFrame:
    """The graph rows (``node``, ``others``, ``near`` and ``fresh``: not held before) that the offers of all groups amount to."""
    def keep(batches):
        parts = [(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64), np.frombuffer(c, np.float32), np.full(len(a) // 8, not held)) for batch in batches
                 for held, a, b, c in zip(*(batch.column(name).to_pylist() for name in ("held", "nodes", "others", "near")))]
        if parts:
            nodes, others, near, fresh = (np.concatenate(x) for x in zip(*parts))
            order = _nearest(nodes, others, near, most, fresh)
            nodes, others, near, fresh = nodes[order], others[order], near[order], fresh[order]
            starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
            offsets = pa.array(np.r_[starts, len(nodes)].astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[starts]), *(pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (others, near, fresh))],
                                             ["node", "others", "near", "fresh"])
    return offers.repartition(bucket_count(offers), "bucket").mapInArrow(keep, "node long, others array<long>, near array<float>, fresh array<boolean>")


def _alike(nodes: DataFrame, count: int, seed: int) -> DataFrame:
    """Deal the nodes into groups that point alike: by the strongest of random directions, often enough for small groups."""
    def deal(batches):
        for batch in batches:
            units, cells = _unit(batch.column("code").to_pylist()), np.zeros(batch.num_rows, np.int64)
            width, size, turn = units.shape[1], count, 0
            while size > BUCKET_VECTORS:
                directions = np.random.default_rng([seed, turn]).standard_normal((width, min(64, max(2, size // BUCKET_VECTORS)))).astype(np.float32)
                cells = cells * 64 + (units @ directions).argmax(axis=1)
                size //= directions.shape[1]
                turn += 1
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("code"), pa.array(cells)], ["node", "code", "cell"])
    cells = nodes.select("node", "code").mapInArrow(deal, "node long, code binary, cell long")
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / (4 * BUCKET_VECTORS)).alias("parts"))
    part = F.pmod(F.xxhash64("node", F.lit(seed)), F.col("parts"))
    return cells.join(sizes, "cell").groupBy("cell", part.alias("part")).agg(F.collect_list("node").alias("ids"), F.collect_list("code").alias("codes"))


def neighbour_graph(nodes: DataFrame, most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """NN-descent over ``nodes``: each node's ``NEIGHBOURS`` nearest others found (``node``, ``others``, ``near``).

    A round joins every node's neighbours, and as many nodes that have it as a
    neighbour, with their vectors.  Only pairs that a new link brought together
    are compared, and only what improves a node's list is passed on.  It ends
    when less than ``LEAST_NEW`` of all links are new.  Every round is written
    to the shared checkpoint folder.
    """
    folder, buckets, count = storage.new_run_dir(nodes.sparkSession, "neighbour_graph"), bucket_count(nodes), nodes.count()
    offers = [_meet(_alike(nodes, count, seed), NEIGHBOURS, buckets) for seed in range(BUCKET_TABLES)]
    start = offers[0]
    for more in offers[1:]:
        start = start.union(more)
    graph = storage.write_table(_keep_nearest(start, NEIGHBOURS), f"{folder}/0")
    for turn in range(1, most_rounds + 1):
        links = graph.select("node", F.posexplode(F.arrays_zip("others", "fresh")).alias("rank", "link")).select(
            "node", "rank", F.col("link.others").alias("other"), F.col("link.fresh").alias("fresh"))
        # a popular node meets only as many of the nodes that chose it as it has neighbours: those that rank it first
        rank = F.row_number().over(Window.partitionBy("other").orderBy("rank", F.xxhash64("node", F.lit(turn))))
        back = links.withColumn("place", rank).where(F.col("place") <= NEIGHBOURS).select(F.col("other").alias("node"), F.col("node").alias("other"), "fresh")
        full = F.size("near") >= NEIGHBOURS
        members = nodes.join(graph, "node", "left").select(
            F.col("node").alias("other"), "code", F.when(full, F.element_at("near", -1)).otherwise(F.lit(-2.0)).cast("float").alias("worst"))
        groups = (links.select("node", "other", "fresh").union(back).groupBy("node", "other").agg(F.max("fresh").alias("fresh")).join(members, "other")
                  .groupBy("node").agg(F.collect_list(F.struct("other", "code", "worst", "fresh")).alias("met")).where(F.exists("met", lambda m: m["fresh"]))
                  .select(F.col("met.other").alias("ids"), F.col("met.code").alias("codes"), F.col("met.worst").alias("worst"), F.col("met.fresh").alias("fresh")))
        # the old lists take part, so a neighbour is only replaced by a nearer one
        held = graph.mapInArrow(_old_offers(buckets), OFFERS)
        graph = storage.write_table(_keep_nearest(_meet(groups, NEIGHBOURS // 2, buckets).union(held), NEIGHBOURS), f"{folder}/{turn}")
        new = graph.agg(F.sum(F.size(F.filter("fresh", lambda x: x))), F.sum(F.size("others"))).first()
        if (new[0] or 0) <= LEAST_NEW * (new[1] or 0):
            break
    return graph


def _old_offers(buckets: int):
    def offer(batches):
        for batch in batches:
            others = batch.column("others")
            sizes = np.diff(others.offsets.to_numpy())
            yield from _offers(np.repeat(batch.column("node").to_numpy(), sizes), others.flatten().to_numpy(), batch.column("near").flatten().to_numpy(), buckets, held=True)
    return offer


def search(nodes: DataFrame, graph: DataFrame, queries: DataFrame, most: int, width: int = 256, expanded: int = 64, most_steps: int = 30) -> DataFrame:
    """Greedy graph search: the ``most`` nearest ids of every query (``query_id``, ``code``, ``vector``, ``node``), its own id left out.

    All queries start at the best of a bounded set of entry nodes, and at
    ``node`` where it is not null (a query that is in the graph itself), and step
    together: each expands its ``expanded`` nearest nodes not yet expanded
    among the ``width`` nearest seen, until none is left.  Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``, the cosine of the
    original vectors; ties go to smaller ids.
    """
    folder = storage.new_run_dir(nodes.sparkSession, "neighbour_search")
    entries = nodes.orderBy(F.xxhash64("node"), "node").limit(ENTRY_NODES).select("node", "code").collect()
    schema = "query_id long, code binary, seen array<long>, near array<float>, done array<boolean>, next array<long>"

    def advance(ids, near, done):
        """Order the nodes seen, keep the nearest and choose those to expand."""
        order = np.lexsort((ids, -near))[:width]
        ids, near, done = ids[order], near[order], done[order].copy()
        chosen = np.flatnonzero(~done)[:expanded]
        done[chosen] = True
        return ids, near, done, ids[chosen]

    def begin(batches):
        ids, units = np.array([row["node"] for row in entries], np.int64), _unit([bytes(row["code"]) for row in entries]) if entries else None
        for batch in batches:
            if entries:
                rows = []
                for near, own in zip(_unit(batch.column("code").to_pylist()) @ units.T, batch.column("node").to_pylist()):
                    extra = [own] if own is not None and own not in ids else []
                    rows.append(advance(np.r_[ids, np.array(extra, np.int64)], np.r_[near, np.ones(len(extra), np.float32)], np.zeros(len(ids) + len(extra), bool)))
                yield _states(batch, rows)

    def step(batches):
        for batch in batches:
            rows = []
            for code, seen, near, done, ids, codes in zip(*(batch.column(name).to_pylist() for name in ("code", "seen", "near", "done", "ids", "codes"))):
                seen, near, done = np.array(seen, np.int64), np.array(near, np.float32), np.array(done, bool)
                if ids:
                    fresh = ~np.isin(ids, seen)
                    found = np.array(ids, np.int64)[fresh]
                    if len(found):
                        gained = _unit([c for c, new in zip(codes, fresh) if new]) @ _unit([code])[0]
                        seen, near, done = np.r_[seen, found], np.r_[near, gained], np.r_[done, np.zeros(len(found), bool)]
                rows.append(advance(seen, near, done))
            yield _states(batch, rows)

    def _states(batch, rows):
        lists = [pa.array([row[at].tolist() for row in rows], pa.list_(kind)) for at, kind in enumerate((pa.int64(), pa.float32(), pa.bool_(), pa.int64()))]
        return pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("code"), *lists], ["query_id", "code", "seen", "near", "done", "next"])

    state = storage.write_table(queries.select("query_id", "code", "node").mapInArrow(begin, schema), f"{folder}/0")
    codes = nodes.select(F.col("node").alias("other"), F.col("code").alias("other_code"))
    for turn in range(1, most_steps + 1):
        wanted = state.select("query_id", F.explode("next").alias("node"))
        if wanted.isEmpty():
            break
        around = wanted.join(graph.select("node", "others"), "node").select("query_id", F.explode("others").alias("other")).distinct()
        met = around.join(codes, "other").groupBy("query_id").agg(F.collect_list("other").alias("ids"), F.collect_list("other_code").alias("codes"))
        state = storage.write_table(state.join(met, "query_id", "left").mapInArrow(step, schema), f"{folder}/{turn}")

    found = state.select("query_id", F.explode("seen").alias("node")).join(nodes.select("node", "ids", F.col("vector").alias("other")), "node").join(
        queries.select("query_id", "vector"), "query_id")
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    cosine = dot("vector", "other") / (F.sqrt(dot("vector", "vector")) * F.sqrt(dot("other", "other")))
    scored = found.select("query_id", F.explode("ids").alias("vec_id"), cosine.alias("score")).where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def nearest_to_members(vectors: DataFrame, chosen, most: int = 5) -> DataFrame:
    """Index all ``vectors`` (``vec_id``, ``embedding``) and find the nearest others of those rows that ``chosen`` selects."""
    folder = storage.new_run_dir(vectors.sparkSession, "vector_nodes")
    nodes = storage.write_table(vector_nodes(vectors, most + 1), f"{folder}/nodes")
    same = vectors.where(chosen).select(F.col("vec_id").alias("query_id"), F.transform("embedding", lambda x: x.cast("double")).alias("vector")).distinct()
    queries = storage.write_table(same.join(nodes.select("vector", "code", "node"), "vector"), f"{folder}/queries")
    return search(nodes, neighbour_graph(nodes), queries, most)
