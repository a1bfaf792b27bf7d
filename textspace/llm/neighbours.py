"""Exact nearest neighbours: every query is measured against every vector, in blocks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textspace.session import cut_lineage

BLOCK_ROWS = 1_024
# Components of the queries that one pass over the vectors holds in memory.
QUERY_NUMBERS = 2_000_000
PAIRS = "asked long, node long, first_id long, distance double"


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(vec_id, vector, node)``: vectors without null or non-finite components that are not all zero.

    All have the commonest length.  Equal vectors share a ``node``, the hash of their components.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = table.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )
    # Adding zero turns -0.0 into 0.0, so that equal vectors have equal hashes.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (sizes["n"] if sizes else 0)).withColumn("node", F.xxhash64("vector"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distances of the rows of ``x`` and ``y``, summed in the order of the components, as the scores are."""
    total = np.zeros(len(x))
    for a, b in zip(x.T, y.T):
        total += (a - b) * (a - b)
    return np.sqrt(total)


class NearestSoFar:
    """The ``n`` nearest nodes of each query among the blocks seen; ties go to the smaller ``first_id``."""

    def __init__(self, queries: np.ndarray, n: int):
        self.queries, self.n = queries, n
        self.squares = (queries * queries).sum(1)
        self.distance = np.full((len(queries), n), np.inf)
        self.first_id = np.full((len(queries), n), np.iinfo("i8").max)
        self.node = np.zeros((len(queries), n), np.int64)

    def add(self, x: np.ndarray, nodes: np.ndarray, first_ids: np.ndarray) -> None:
        """A matrix product rules out most pairs, with a margin for its rounding; the rest are measured exactly."""
        x_squares = (x * x).sum(1)
        for at in range(0, len(self.queries), BLOCK_ROWS):
            part = slice(at, at + BLOCK_ROWS)
            sums = self.squares[part, None] + x_squares
            rough = sums - 2 * self.queries[part] @ x.T
            margin = sums * (x.shape[1] + 8) * 1e-15
            limit = self.distance[part, -1] ** 2
            if len(x) > self.n:
                limit = np.fmin(limit, np.partition(rough + margin, self.n - 1, 1)[:, self.n - 1])
            # Written so that pairs whose squares overflow are measured too.
            rows, columns = np.nonzero(~(rough - margin > limit[:, None] * (1 + 1e-12)))
            exact = _distances(self.queries[at + rows], x[columns])
            ends = np.searchsorted(rows, np.arange(len(rough) + 1))
            for row in np.unique(rows):
                new, q = slice(ends[row], ends[row + 1]), at + row
                distance = np.concatenate((self.distance[q], exact[new]))
                first_id = np.concatenate((self.first_id[q], first_ids[columns[new]]))
                node = np.concatenate((self.node[q], nodes[columns[new]]))
                best = np.lexsort((first_id, distance))[: self.n]
                self.distance[q], self.first_id[q], self.node[q] = distance[best], first_id[best], node[best]


def _nearest_nodes(nodes: DataFrame, queries: DataFrame, n: int) -> DataFrame:
    """``(asked, node, first_id, distance)``: the ``n`` nearest ``nodes`` of each of ``queries (node, vector)``.

    The queries are held in memory; every partition of ``nodes`` gives its own nearest, of which the best stay.
    """
    rows = queries.select("node", "vector").collect()
    asked = np.array([row["node"] for row in rows], np.int64)
    held = nodes.sparkSession.sparkContext.broadcast(np.array([row["vector"] for row in rows], float))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not len(asked):
            return
        best = NearestSoFar(held.value, n)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                ids = (block.column(name).to_numpy() for name in ("node", "first_id"))
                best.add(_matrix(block.column("vector")), *ids)
        found = best.first_id < np.iinfo("i8").max
        columns = [np.repeat(asked, n)[found.ravel()], best.node[found], best.first_id[found], best.distance[found]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["asked", "node", "first_id", "distance"])

    order = Window.partitionBy("asked").orderBy("distance", "first_id")
    pairs = nodes.select("node", "first_id", "vector").mapInArrow(search, PAIRS)
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).drop("place")


def nearest_vectors(
    table: DataFrame, query_ids: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of ``table`` by Euclidean distance for each of its rows named in ``query_ids (vec_id)``.

    Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score``, the distance in double
    precision; ties go to the smaller vec_id and a row never finds itself.  The search is
    exact: its work is the number of distinct queries times that of distinct vectors.
    Vectors that are null or zero, or hold null or non-finite
    components, take no part, nor do those of another length than most.  Of repeated
    rows with one id, one counts.
    """
    vectors = cut_lineage(usable_vectors(table, id_column, vector_column).dropDuplicates(["vec_id"]), "vectors")
    distinct = vectors.groupBy("node").agg(F.first("vector").alias("vector"), F.min("vec_id").alias("first_id"))
    nodes = cut_lineage(distinct, "distinct_vectors")
    asked = cut_lineage(vectors.join(query_ids.select("vec_id").distinct(), "vec_id", "left_semi"), "asked_vectors")
    queries = cut_lineage(asked.dropDuplicates(["node"]), "distinct_queries")
    numbers = queries.agg(F.sum(F.size("vector"))).first()[0] or 0
    passes = numbers // QUERY_NUMBERS + 1
    # One more than k, as the query is among them.
    parts = (queries.where(F.pmod(F.xxhash64("node"), F.lit(passes)) == i) for i in range(passes))
    found = reduce(DataFrame.union, [cut_lineage(_nearest_nodes(nodes, part, k + 1), "nearest") for part in parts])

    by_id = Window.partitionBy("node").orderBy("vec_id")
    members = vectors.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
    named = asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("asked"))
    pairs = found.select("asked", "node", F.col("distance").alias("score")).join(members.select("node", "vec_id"), "node")
    scored = pairs.join(named, "asked").where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
