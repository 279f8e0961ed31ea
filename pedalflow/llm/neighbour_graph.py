"""Approximate nearest neighbours by NN-descent and greedy graph search.

Distinct vectors are dealt by hash to shards of bounded size, and each shard gets a neighbour graph. It starts at random
and improves by NN-descent: a neighbour of a neighbour is likely a neighbour, so each iteration joins every vector's
neighbours with their own neighbour lists and keeps the nearest of all candidates, until few lists change. Reverse edges
take part, a bounded number per vector.

A query walks each shard's graph greedily: from a few entry points it always expands the best vectors it has met, and
stops when none of the kept ones is left to expand. The best results of all shards are merged and scored in double
precision. Vectors are compared by inner product; for the graph they are lifted to equal length, which turns the largest
inner product into the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.tables import stored
from pedalflow.llm.vectors import complete, matrix, widened

_SHARD = "shard long, reps binary, width int, numbers binary"
_LISTS = "shard long, place short, near array<short>, changed int"
_SPREAD = 8


def _lifted(x: np.ndarray) -> np.ndarray:
    square = (x * x).sum(axis=1)
    return np.concatenate([x, np.sqrt(np.maximum(square.max(initial=0) - square, 0))[:, None]], axis=1)


def _table(row: dict, side: str = "") -> np.ndarray:
    return np.frombuffer(row[f"{side}numbers"], np.float32).reshape(-1, row[f"{side}width"])


def _pack(rows: pa.Table, key: int) -> pa.Table:
    numbers = matrix(rows.column("vector").combine_chunks(), np.float32)
    return pa.table({"shard": pa.array([key], pa.int64()), "reps": [rows.column("rep").to_numpy().tobytes()],
                     "width": pa.array([numbers.shape[1]], pa.int32()), "numbers": [numbers.tobytes()]})


def _random_lists(shards: DataFrame, degree: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = len(row["reps"]) // 8
                near = np.random.default_rng(row["shard"]).integers(0, max(n - 1, 1), (n, min(degree, n - 1)))
                near += near >= np.arange(n)[:, None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["shard"])), pa.array(np.arange(n, dtype=np.int16)),
                     pa.array(list(near.astype(np.int16)), pa.list_(pa.int16())), pa.array(np.zeros(n, np.int32))],
                    names=["shard", "place", "near", "changed"])

    return shards.select("shard", "reps").mapInArrow(run, _LISTS)


def _both_ways(lists: DataFrame, degree: int) -> DataFrame:
    """Neighbour lists with up to ``degree`` reverse neighbours added; ``around`` holds them all."""
    edges = lists.select("shard", F.explode("near").alias("to"), "place")
    chosen = F.slice(F.sort_array(F.collect_list(F.struct(F.hash("to", "place").alias("h"), "place"))), 1, degree)
    back = edges.groupBy("shard", F.col("to").alias("place")).agg(chosen.alias("back"))
    around = F.array_union("near", F.coalesce(F.col("back.place"), F.array().cast("array<short>")))
    return lists.join(back, ["shard", "place"], "left").select("shard", "place", "near", around.alias("around"))


def _improved(key, candidates: pa.Table, shard: pa.Table, degree: int) -> pa.Table:
    x = _lifted(_table(shard.to_pylist()[0]))
    place = candidates.column("place").to_numpy()
    lists = candidates.column("around").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    n = len(x)
    pairs = np.unique(np.repeat(place.astype(np.int64), sizes) * n + lists.flatten().to_numpy())
    a, b = pairs // n, pairs % n
    a, b = a[a != b], b[a != b]
    score = np.concatenate([np.einsum("ij,ij->i", x[a[i:i + 100_000]], x[b[i:i + 100_000]])
                            for i in range(0, len(a), 100_000)] or [np.zeros(0)])
    order = np.lexsort((b, -score, a))
    a, b = a[order], b[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    a, b = a[rank < degree], b[rank < degree]
    ends = np.searchsorted(a, np.arange(n + 1))
    near = [b[s:e].astype(np.int16) for s, e in zip(ends[:-1], ends[1:])]
    own = candidates.filter(candidates.column("own"))
    before = dict(zip(own.column("place").to_pylist(), own.column("near").to_pylist()))
    changed = [len(set(x_.tolist()).difference(before.get(i) or ())) for i, x_ in enumerate(near)]
    return pa.table({"shard": np.full(n, key[0].as_py()), "place": np.arange(n, dtype=np.int16),
                     "near": pa.array(near, pa.list_(pa.int16())), "changed": np.array(changed, np.int32)})


def build_graph(shards: DataFrame, degree: int = 16, rounds: int = 8, settled: float = 0.02) -> DataFrame:
    """NN-descent over packed shards; ends when less than ``settled`` of all list entries change."""
    lists = stored(_random_lists(shards, degree), "neighbours")
    for _ in range(rounds):
        around = stored(_both_ways(lists, degree), "neighbours")
        mine = around.select("shard", "place", F.explode("around").alias("via"))
        theirs = around.select("shard", F.col("place").alias("via"), "around")
        none = F.lit(None).cast("array<short>")
        candidates = (mine.join(theirs, ["shard", "via"])
                      .select("shard", "place", "around", none.alias("near"), F.lit(False).alias("own"))
                      .unionByName(around.select("shard", "place", "around", "near", F.lit(True).alias("own"))))
        lists = stored(candidates.groupBy("shard").cogroup(shards.groupBy("shard")).applyInArrow(
            lambda key, c, s: _improved(key, c, s, degree), _LISTS), "neighbours")
        changed, size = lists.agg(F.sum("changed"), F.sum(F.size("near"))).first()
        if not size or changed <= settled * size:
            break
    return _both_ways(lists, degree).select("shard", "place", "around")


def greedy_search(queries: np.ndarray, x: np.ndarray, around: np.ndarray, keep: int, entries: int = 32,
                  at_once: int = 4) -> np.ndarray:
    """Places of the ``keep`` best vectors that each query meets; ``around`` lists neighbours, filled up with -1."""
    n, rows = len(x), np.arange(len(queries))[:, None]
    keep = min(keep, n)
    first = np.unique(np.linspace(0, n - 1, max(entries, keep)).astype(np.int64))
    met = np.zeros((len(queries), n + 1), bool)
    met[:, first] = met[:, n] = True
    score = queries @ x[first].T
    order = np.argsort(-score, axis=1)[:, :keep]
    best, score = first[order], np.take_along_axis(score, order, axis=1)
    waiting = np.ones_like(best, bool)
    while waiting.any():
        turn = np.argsort(~waiting, axis=1, kind="stable")[:, :at_once]
        due = np.take_along_axis(waiting, turn, axis=1)
        np.put_along_axis(waiting, turn, False, axis=1)
        new = around[np.where(due, np.take_along_axis(best, turn, axis=1), n)].reshape(len(queries), -1)
        new = np.where(met[rows, new], n, new)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = n
        met[rows, new] = True
        fresh = np.full(new.shape, -np.inf, np.float32)
        q, c = np.nonzero(new < n)
        fresh[q, c] = np.einsum("ij,ij->i", queries[q], x[new[q, c]])
        score = np.concatenate([score, fresh], axis=1)
        best, waiting = np.concatenate([best, new], axis=1), np.concatenate([waiting, new < n], axis=1)
        order = np.argsort(-score, axis=1, kind="stable")[:, :keep]
        best, score, waiting = (np.take_along_axis(v, order, axis=1) for v in (best, score, waiting))
    return best


def _searched(row: dict, k: int, keep: int) -> pa.RecordBatch:
    q, x = _table(row, "q_"), _table(row)
    width = max(q.shape[1], x.shape[1])
    q, x, n = widened(q, width), widened(x, width), len(x)
    lists = row["lists"]
    around = np.full((n + 1, max([1, *(len(r["around"]) for r in lists)])), n)
    for r in lists:
        around[r["place"], :len(r["around"])] = r["around"]
    best = greedy_search(q, x, around, keep)
    score = np.einsum("ij,ikj->ik", q.astype(np.float64), x[best].astype(np.float64))
    order = np.argsort(-score, axis=1, kind="stable")[:, :k]
    reps = np.frombuffer(row["reps"], np.int64)[np.take_along_axis(best, order, axis=1)]
    asks = np.repeat(np.frombuffer(row["q_reps"], np.int64), order.shape[1])
    return pa.RecordBatch.from_arrays([pa.array(asks), pa.array(reps.reshape(-1)),
                                       pa.array(np.take_along_axis(score, order, axis=1).reshape(-1))],
                                      names=["asks", "rep", "score"])


def search(table: DataFrame, queries: Column, k: int = 20, shard_size: int = 4096, degree: int = 16, keep: int = 128,
           vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """About the ``k`` vectors with the largest inner product for every row of ``table`` where ``queries`` is true.

    Returns ``query_id``, ``rank`` from 1, ``vector_id`` and ``score`` (exact, in double precision); ties go to the smaller
    id and a query's own id doesn't count. ``keep`` is how many vectors a query holds on to in each shard: more finds more.

    Rows with a null id, or whose vector is null, empty, zero or holds a null or non-finite number, take no part. Equal
    vectors are searched once and all returned in order of id. Shorter vectors count as if they ended in zeros. A repeated
    row counts once. An empty table gives no rows; other columns are ignored.
    """
    numbers = F.transform(F.col(vector), lambda x: x.cast("float"))
    rows = stored(table.filter(F.col(vector_id).isNotNull() & complete(F.col(vector)))
                  .filter(F.exists(F.col(vector), lambda x: x != 0))
                  .select(F.col(vector_id).cast("long").alias("id"), numbers.alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).distinct()
                  .withColumn("print", F.xxhash64("vector")), "vectors")
    distinct = stored(rows.groupBy("print", "vector").agg(F.min("id").alias("rep"), F.max("asks").alias("asks")),
                      "distinct_vectors")
    count = distinct.count()
    shard_count, groups = -(-count // shard_size) or 1, -(-count // (16 * shard_size)) or 1
    shard = F.pmod(F.xxhash64("rep"), F.lit(shard_count))
    shards = stored(distinct.groupBy(shard.alias("shard")).applyInArrow(lambda key, t: _pack(t, key[0].as_py()), _SHARD),
                    "vector_shards")
    graph = (build_graph(shards, degree).groupBy("shard")
             .agg(F.collect_list(F.struct("place", "around")).alias("lists")))
    asked = (distinct.filter("asks").withColumn("q", F.pmod(F.xxhash64(F.lit("q"), F.col("rep")), F.lit(groups)))
             .groupBy("q").applyInArrow(lambda key, t: _pack(t, key[0].as_py()), _SHARD)
             .select(F.col("shard").alias("q"), F.col("reps").alias("q_reps"), F.col("width").alias("q_width"),
                     F.col("numbers").alias("q_numbers")))
    pairs = (shards.join(graph, "shard")
             .withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
             .withColumn("part", F.pmod("shard", F.lit(_SPREAD)).cast("int"))
             .join(asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1)))), ["q", "part"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _searched(batch.slice(i, 1).to_pylist()[0], k + 1, max(keep, k + 1))

    found = (pairs.select("q_reps", "q_width", "q_numbers", "reps", "width", "numbers", "lists")
             .mapInArrow(run, "asks long, rep long, score double"))
    nearest = Window.partitionBy("asks").orderBy(F.desc("score"), "rep")
    found = found.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1).drop("n")

    # Copies of one vector tie, so only the first of them can be among the nearest.
    in_group = Window.partitionBy("print", "vector").orderBy("id")
    named = distinct.select("print", "vector", "rep")
    copies = (rows.select("id", "print", "vector").withColumn("n", F.row_number().over(in_group))
              .filter(F.col("n") <= k + 1).join(named, ["print", "vector"]).select("rep", "id"))
    asking = (rows.filter("asks").select(F.col("id").alias("query_id"), "print", "vector")
              .join(named.withColumnRenamed("rep", "asks"), ["print", "vector"]).select("asks", "query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vector_id")
    return (found.join(copies, "rep").withColumnRenamed("id", "vector_id").join(asking, "asks")
            .filter("vector_id != query_id").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vector_id", "score"))
