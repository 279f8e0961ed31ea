"""Exact top-k search by inner product with multi-resolution segment statistics.

Every vector is cut into 1, 4 and 16 segments, and the mean and the deviation of each segment are kept. For two vectors the
segments' means and deviations give a lower bound of their distance, which with the known lengths is an upper bound of
their inner product. A query first scores a few promising vectors exactly; vectors whose bound stays below the k-th best
score are then discarded, from the coarse to the fine resolution, and only the survivors are scored exactly.

Queries and vectors are packed into blocks. Each block of vectors meets each block of queries once, in a task of its own,
so neither side is broadcast and both may grow; what a pair of blocks returns is its k best per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.tables import stored
from pedalflow.llm.vectors import complete, matrix, widened

_RESOLUTIONS = (1, 4, 16)
_SPREAD = 32


def _statistics(table: np.ndarray, segments: int) -> np.ndarray:
    """Per segment the mean and the deviation, scaled so that products of two rows bound the inner product."""
    parts = np.array_split(table, min(segments, table.shape[1]), axis=1)
    root = np.sqrt([p.shape[1] for p in parts])
    mean = np.stack([p.mean(axis=1) for p in parts], axis=1)
    deviation = np.stack([p.std(axis=1) for p in parts], axis=1)
    return np.concatenate([mean * root, deviation * root], axis=1)


def _best(query_ids, queries, ids, rows, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and exact score of the ``k`` best vectors of a block for each query, and ties of the last."""
    exact = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * float(rows.shape[1]) < 2 ** 53
    as_number = (lambda x: x.astype(np.float64)) if exact else (lambda x: x.astype(object))
    q, x = queries.astype(np.float64), rows.astype(np.float64)
    slack = 1e-9 * (1 + np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(x, axis=1)[None].max(initial=0))
    stats = [(_statistics(q, s), _statistics(x, s)) for s in _RESOLUTIONS]
    bound = stats[0][0] @ stats[0][1].T
    other = query_ids[:, None] != ids[None]
    out = []
    nq, nx = as_number(queries), as_number(rows)
    for i in range(len(q)):
        open_ = np.flatnonzero(other[i])
        if len(open_) > k:
            some = open_[np.argpartition(-(stats[1][1][open_] @ stats[1][0][i]), k - 1)[:k]]
            least = float(min(nx[some] @ nq[i])) - slack[i, 0]
            open_ = open_[bound[i, open_] >= least]
            for of_query, of_rows in stats[1:]:
                open_ = open_[of_rows[open_] @ of_query[i] >= least]
        scores = nx[open_] @ nq[i]
        order = np.lexsort((ids[open_], -scores))[:k]
        out.append((np.full(len(order), query_ids[i]), ids[open_[order]], scores[order]))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def _packed(table: pa.Table, name: str, key: int) -> pa.RecordBatch:
    numbers = matrix(table.column("numbers").combine_chunks(), np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array([key], pa.int64()), pa.array([table.column("id").to_numpy().tobytes()]),
         pa.array([numbers.shape[1]], pa.int32()), pa.array([numbers.tobytes()])],
        names=[name, f"{name}_ids", f"{name}_width", f"{name}_numbers"])


def _vector_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of at most ``size`` vectors in the order in which the rows lie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                yield _packed(pa.Table.from_batches([batch.slice(at, size)]), "x", TaskContext.get().partitionId() + at)

    return rows.mapInArrow(run, "x long, x_ids binary, x_width int, x_numbers binary")


def search(table: DataFrame, queries: Column, k: int = 10, scale: int = 1024, block: int = 2048,
           vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row of ``table`` where ``queries`` is true.

    Vectors are rounded down to whole multiples of ``1 / scale`` and compared as integers, so scores are exact. Returns
    ``query_id``, ``rank`` from 1, ``vector_id`` and ``score``; ties go to the smaller id, and rows with the query's own id
    don't count. With fewer than ``k`` other vectors all are returned.

    Rows with a null id, or whose vector is null, empty or holds a null or non-finite number, take no part. Vectors of
    different lengths are compared as if the shorter ended in zeros. A repeated row counts once. An empty table gives no
    rows; other columns are ignored.
    """
    numbers = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = stored(table.filter(F.col(vector_id).isNotNull() & complete(F.col(vector)))
                  .select(F.col(vector_id).cast("long").alias("id"), numbers.alias("numbers"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).distinct(), "search_rows")
    groups = rows.filter("asks").count() // block + 1
    asked = (rows.filter("asks").select(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("q"), "id", "numbers")
             .groupBy("q").applyInArrow(lambda key, t: pa.Table.from_batches([_packed(t, "q", key[0].as_py())]),
                                        "q long, q_ids binary, q_width int, q_numbers binary"))

    # Every block of vectors meets every block of queries. The part of the key that spreads them keeps the vectors of
    # one block of queries from meeting in one task.
    spread = F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1)))
    pairs = (_vector_blocks(rows.select("id", "numbers"), block)
             .withColumn("part", F.pmod(F.xxhash64("x_ids"), F.lit(_SPREAD)).cast("int"))
             .withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
             .join(asked.withColumn("part", spread), ["q", "part"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q, x = (np.frombuffer(row[f"{s}_numbers"], np.int64).reshape(-1, row[f"{s}_width"]) for s in "qx")
                width = max(q.shape[1], x.shape[1])
                found = _best(np.frombuffer(row["q_ids"], np.int64), widened(q, width),
                              np.frombuffer(row["x_ids"], np.int64), widened(x, width), k)
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in found],
                                                 names=["query_id", "vector_id", "score"])

    found = (pairs.select("q_ids", "q_width", "q_numbers", "x_ids", "x_width", "x_numbers")
             .mapInArrow(run, "query_id long, vector_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vector_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vector_id", "score"))
