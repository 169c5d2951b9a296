"""Approximate nearest neighbours by cosine, with NN-descent and greedy graph search.

The graph starts from exact neighbours within random leaves of bounded size.  NN-descent then
joins every point with its neighbours and reverse neighbours, compares the neighbours with
each other, and keeps each one's best finds: near points tend to share neighbours.  Two neighbours
that a point already had in the round before are not compared again.  A query
walks the finished graph from its own point, always through its nearest unvisited ones.

Equal vectors are one point of the graph, so a vector with very many copies costs no more than
any other.  Half-precision unit vectors guide the search; final scores come from the originals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from adtally.llm.components import saved

#: Neighbours that a point keeps, and reverse neighbours that join in at most.
NEIGHBOURS = 24
#: Points of a leaf, and random divisions into leaves for each doubling of their number.
LEAF, DIVISIONS = 1500, 2
#: The descent ends after a round that replaces at most this share of all neighbours.
SETTLED = 0.03
#: Best finds that one comparison passes on to a point.
FINDS = 5
#: Points that one step of a search visits, and nearest points that it remembers.  It ends when
#: it has visited all of these.
WIDTH, POOL = 140, 280
#: Points whose neighbourhoods one task compares.
TOGETHER = 500

NEAR = "array<struct<sim:float,id:long>>"
_NEAR = pa.struct([("sim", pa.float32()), ("id", pa.int64())])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows found nearest to each row for which ``is_query`` (on the id) holds.

    Returns ``query_id, rank, vec_id, score``: nearest first, ties to the smaller id, never the
    row itself, fewer if there are fewer.  Scores are exact cosines.  Vectors that are null,
    zero, of another length than most, or with null or non-finite components take no part.
    Repeated rows count once; other columns are ignored.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    length = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).count() \
        .orderBy(F.desc("count"), "n").first()
    dims = length.n if length else 1
    units = saved(rows.where(F.size("vector") == dims).withColumn("id", F.xxhash64("vector"))
                  .mapInArrow(lambda batches: _units(batches, dims), "vec_id long, id long, vector array<double>, unit binary"))
    points = saved(units.groupBy("id").agg(F.first("unit").alias("unit")))
    queries = units.where(is_query).select(F.col("vec_id").alias("query_id"), "id", F.col("vector").alias("wanted"))
    graph = neighbour_graph(points, dims)
    found = search(graph, queries.select("id").distinct().join(points, "id"), dims, 8 * k)

    # Only the smallest ids of a vector's copies can be among the nearest k.
    copies = units.withColumn("nth", F.row_number().over(Window.partitionBy("id").orderBy("vec_id"))).where(F.col("nth") <= k + 1)
    product = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    score = product("wanted", "vector") / F.sqrt(product("wanted", "wanted")) / F.sqrt(product("vector", "vector"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return queries.join(found.select(F.col("query").alias("id"), F.explode("pool.id").alias("hit")), "id").drop("id") \
        .join(copies.select(F.col("id").alias("hit"), "vec_id", "vector"), "hit") \
        .where("query_id <> vec_id").dropDuplicates(["query_id", "vec_id"]) \
        .select("query_id", "vec_id", score.alias("score")).withColumn("rank", F.row_number().over(best)) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_graph(points: DataFrame, dims: int, seed: int = 3) -> DataFrame:
    """Neighbourhoods of ``points (id, unit)``: ``id, ids, units``, the latter back to back."""
    count = points.count()
    bits = int(np.ceil(np.log2(max(1.0, count / LEAF))))
    planes = np.random.default_rng(seed).normal(size=(DIVISIONS * max(2, bits), dims, bits)).astype(np.float32)
    leaves = points.mapInArrow(lambda batches: _leaves(batches, planes), "leaf long, id long, unit binary")
    # Similar vectors may fill one leaf; it is then cut at random.
    parts = leaves.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * LEAF)).alias("parts"))
    graph = _nearest(leaves.join(parts, "leaf").groupBy("leaf", F.pmod(F.xxhash64("id", "leaf"), F.col("parts")))
                     .applyInArrow(lambda table: _within(table, dims), f"id long, near {NEAR}"), NEIGHBOURS)
    tasks = max(1, -(-count // TOGETHER))
    graph = saved(graph.withColumn("old", F.array().cast("array<long>")))
    while True:
        worst = F.when(F.size("near") == NEIGHBOURS, F.element_at("near", -1)["sim"]).otherwise(-2.0).cast("float")
        known = points.join(graph.select("id", worst.alias("worst")), "id", "left")
        finds = _neighbourhoods(graph, known).groupBy(F.pmod("at", F.lit(tasks))) \
            .applyInArrow(lambda table: _descend(table, dims), f"id long, near {NEAR}")
        graph = saved(graph.select("id", "near", F.col("near.id").alias("old"))
                      .union(finds.withColumn("old", F.lit(None).cast("array<long>"))).groupBy("id")
                      .agg(F.flatten(F.collect_list("near")).alias("near"), F.first("old", True).alias("old"))
                      .select("id", _best(NEIGHBOURS).alias("near"), F.coalesce("old", F.array()).alias("old")))
        new, all_of_them = graph.agg(F.sum(F.size(F.array_except("near.id", "old"))), F.sum(F.size("near"))).first()
        if (new or 0) <= SETTLED * (all_of_them or 0):
            break
    return _neighbourhoods(graph, points).groupBy(F.pmod("at", F.lit(tasks))) \
        .applyInArrow(_pack, "id long, ids array<long>, units binary")


def search(graph: DataFrame, queries: DataFrame, dims: int, most: int) -> DataFrame:
    """Walk the graph from each of ``queries (id, unit)``, which are points of it.

    Returns ``query, pool``: the ``most`` nearest points found, the query's own included."""
    graph = graph.repartition("id").persist()
    start = F.array(F.struct(F.lit(1.0).cast("float").alias("sim"), F.col("id").alias("id"))).cast(NEAR)
    state = queries.select(F.col("id").alias("query"), "unit", start.alias("pool"), F.array().cast("array<long>").alias("seen"))
    while True:
        state = saved(state.withColumn("open", F.slice(F.array_except("pool.id", "seen"), 1, WIDTH)))
        if state.where(F.size("open") > 0).isEmpty():
            break
        worst = F.when(F.size("pool") == POOL, F.element_at("pool", -1)["sim"]).otherwise(-2.0).cast("float")
        visits = state.select("query", "unit", worst.alias("worst"), F.explode("open").alias("id"))
        finds = visits.join(graph, "id").mapInArrow(lambda batches: _visit(batches, dims), f"query long, near {NEAR}")
        nothing = [F.lit(None).cast(t).alias(c) for c, t in (("unit", "binary"), ("seen", "array<long>"))]
        state = state.select("query", F.col("pool").alias("near"), "unit", F.concat("seen", "open").alias("seen")) \
            .union(finds.select("query", "near", *nothing)).groupBy("query") \
            .agg(F.flatten(F.collect_list("near")).alias("near"), F.first("unit", True).alias("unit"), F.first("seen", True).alias("seen")) \
            .select("query", "unit", _best(POOL).alias("pool"), "seen")
    found = saved(state.select("query", F.slice("pool", 1, most).alias("pool")))
    graph.unpersist()
    return found


def _best(most: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct("near"), asc=False), 1, most)


def _nearest(lists: DataFrame, most: int) -> DataFrame:
    return lists.groupBy("id").agg(F.flatten(F.collect_list("near")).alias("near")).select("id", _best(most).alias("near"))


def _neighbourhoods(graph: DataFrame, known: DataFrame) -> DataFrame:
    """A row ``at, id, new, ...`` for each neighbour ``id`` of each point ``at``, either way."""
    ahead = graph.select(F.col("id").alias("at"), F.explode("near.id").alias("id"), "old") \
        .select("at", "id", (~F.array_contains("old", F.col("id"))).alias("new"))
    few = Window.partitionBy("at").orderBy(F.xxhash64("id", "at"))
    behind = ahead.select(F.col("id").alias("at"), F.col("at").alias("id"), "new") \
        .withColumn("nth", F.row_number().over(few)).where(F.col("nth") <= NEIGHBOURS).drop("nth")
    return ahead.union(behind).groupBy("at", "id").agg(F.min("new").alias("new")).join(known, "id")


def _units(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
            largest = np.abs(values).max(axis=1)
            good = np.isfinite(largest) & (largest > 0)
            values = values[good] / largest[good, None]
            units = (values / np.linalg.norm(values, axis=1, keepdims=True)).astype(np.float16)
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays(
                [*(kept.column(c) for c in ("vec_id", "id", "vector")), pa.array([u.tobytes() for u in units], pa.binary())],
                ["vec_id", "id", "vector", "unit"])


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(-1, dims).astype(np.float32)


def _leaves(batches: Iterator[pa.RecordBatch], planes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            units = _matrix(batch.column("unit"), planes.shape[1])
            for k, sides in enumerate(planes):
                leaf = (units @ sides > 0) @ (1 << np.arange(sides.shape[1], dtype=np.int64)) + (k << 40)
                yield pa.RecordBatch.from_arrays([pa.array(leaf), batch.column("id"), batch.column("unit")], ["leaf", "id", "unit"])


def _lists(owner: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> pa.Table:
    """Rows ``id, near`` from pairs that are sorted by owner.  Sims are rounded, so that a pair
    gets the same one from every task."""
    start = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]][:len(owner)])
    pairs = pa.StructArray.from_arrays([pa.array(np.round(sims, 4).astype(np.float32)), pa.array(ids)], fields=list(_NEAR))
    return pa.table({"id": pa.array(owner[start]), "near": pa.ListArray.from_arrays(np.r_[start, len(owner)].astype(np.int32), pairs)})


def _top(sims: np.ndarray, most: int) -> np.ndarray:
    """Columns of the largest values of each row, in no order."""
    return np.argpartition(-sims, most - 1, axis=1)[:, :most]


def _within(table: pa.Table, dims: int) -> pa.Table:
    """Exact neighbours within a leaf."""
    ids, units = table["id"].to_numpy(), _matrix(table["unit"], dims)
    sims = units @ units.T
    np.fill_diagonal(sims, -2)
    top = _top(sims, min(NEIGHBOURS, len(ids) - 1)) if len(ids) > 1 else np.zeros((len(ids), 0), np.int64)
    return _lists(np.repeat(ids, top.shape[1]), ids[top.ravel()], np.take_along_axis(sims, top, 1).ravel())


def _groups(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The table sorted by ``at``, and where each value begins."""
    table = table.sort_by("at").combine_chunks()
    at = table["at"].to_numpy()
    return table, np.r_[np.flatnonzero(np.r_[True, at[1:] != at[:-1]]), len(at)]


def _descend(table: pa.Table, dims: int) -> pa.Table:
    """Compare the neighbours of each point, unless both are old; better ones than they had."""
    table, cuts = _groups(table)
    ids, units, worst = table["id"].to_numpy(), _matrix(table["unit"], dims), table["worst"].to_numpy()
    old = ~table["new"].to_numpy()
    found: list[list[np.ndarray]] = [[], [], []]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b - a > 1 and not old[a:b].all():
            sims = units[a:b] @ units[a:b].T
            sims[np.outer(old[a:b], old[a:b])] = -2
            np.fill_diagonal(sims, -2)
            top = _top(sims, min(FINDS, b - a - 1))
            best = np.take_along_axis(sims, top, 1)
            row, column = np.nonzero(best > worst[a:b, None])
            for part, values in zip(found, (ids[a + row], ids[a + top[row, column]], best[row, column]), strict=True):
                part.append(values)
    owner, other, sims = (np.concatenate(part) if part else np.zeros(0, t) for part, t in zip(found, (np.int64, np.int64, np.float32), strict=True))
    order = np.lexsort((other, owner))
    owner, other, sims = owner[order], other[order], sims[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (other[1:] != other[:-1])][:len(owner)]
    return _lists(owner[new], other[new], sims[new])


def _pack(table: pa.Table) -> pa.Table:
    table, cuts = _groups(table)
    units = table["unit"].to_pylist()
    return pa.table({"id": table["at"].take(pa.array(cuts[:-1])), "ids": pa.ListArray.from_arrays(
        cuts.astype(np.int32), table["id"].combine_chunks()),
        "units": pa.array([b"".join(units[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})


def _visit(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    """A query's similarity to the neighbours of a visited point, if its pool has room for it."""
    for batch in batches:
        queries, worst = batch.column("query").to_numpy(), batch.column("worst").to_numpy()
        ids = batch.column("ids")
        flat, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().to_numpy())
        units = np.frombuffer(b"".join(batch.column("unit").to_pylist()), np.float16).reshape(-1, dims).astype(np.float32)
        kept: list[list[np.ndarray]] = [[], [], []]
        start = 0
        for k, (end, packed) in enumerate(zip(ends, batch.column("units"), strict=True)):
            sims = np.frombuffer(packed.as_buffer(), np.float16).reshape(-1, dims).astype(np.float32) @ units[k]
            good = np.flatnonzero(sims >= worst[k])
            for part, values in zip(kept, (np.full(len(good), queries[k]), flat[start:end][good], sims[good]), strict=True):
                part.append(values)
            start = end
        if kept[0]:
            owner, other, sims = map(np.concatenate, kept)
            order = np.argsort(owner, kind="stable")
            yield from _lists(owner[order], other[order], sims[order]).rename_columns(["query", "near"]).to_batches()
