"""Approximate answers that trade a bounded error for less work on a large corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textspace.operators.search import best_by_cosine

# Relative standard deviation of the HyperLogLog++ sketch behind distinct counts.
DISTINCT_RSD = 0.01

# Share of a query's squared weight whose terms name the candidates of approximate search.
CANDIDATE_SHARE = 0.97


def approx_distinct_terms(terms: DataFrame, group: str) -> DataFrame:
    """``(group, terms)`` per group plus a null-group row for all rows, by HyperLogLog++."""
    return terms.rollup(group).agg(
        F.approx_count_distinct("term", DISTINCT_RSD).cast("long").alias("terms")
    )


def heaviest_terms(query_weights: DataFrame, share: float) -> DataFrame:
    """``(query_id, term)``: each query's terms of largest weight, until they hold ``share`` of its squared weight."""
    order = Window.partitionBy("query_id").orderBy(F.desc("wq"), "term")
    square = F.col("wq") * F.col("wq")
    before = F.coalesce(F.sum(square).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum(square).over(Window.partitionBy("query_id"))
    return query_weights.select("query_id", "term", (before < share * total).alias("heavy")).where("heavy").drop("heavy")


def approx_top(
    query_weights: DataFrame,
    index: DataFrame,
    qnorms: DataFrame,
    dnorms: DataFrame,
    limit: int = 10,
    share: float = CANDIDATE_SHARE,
) -> DataFrame:
    """Approximate top-``limit`` cosine search with exact scores for what it returns.

    Candidates of a query are all documents that hold one of its heaviest terms,
    which together make up ``share`` of its squared weight; a candidate is scored by all
    terms of the query, so every returned score equals the exact score.  Documents that share
    only light terms with the query can be missed.
    """
    q = query_weights.where(F.col("w") != 0).select("query_id", "term", F.col("w").alias("wq"))
    heavy = heaviest_terms(q, share).withColumn("leads", F.lit(True))
    leading = q.withColumnRenamed("wq", "w").join(heavy, ["query_id", "term"], "left").fillna(False, ["leads"])
    return best_by_cosine(leading, qnorms, index, dnorms, limit)
