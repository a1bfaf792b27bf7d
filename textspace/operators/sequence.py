"""Measures between neighbouring documents in path order.

Documents are numbered by ``ordinal`` (see :func:`textspace.sources.corpus.with_ordinal`).
A pair of neighbours is an equi-join on ``ordinal`` and ``ordinal + 1``, and the
dot product of a pair is a join of the two weight lists on ``(ordinal, term)``,
so no step needs the corpus in one task.  Running sums use range buckets of
the ordinal instead of one window over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textspace.functions.numeric import distance_from_sums, r3, safe_cosine

# Ordinals per bucket of a running sum; each bucket is one window partition.
RUNNING_BUCKET = 1 << 16

# Exact integer sums over a whole corpus can exceed a long, so they are decimals.
WIDE = "decimal(38,0)"


def pair_table(ordinals: DataFrame, offset: Column) -> DataFrame:
    """``(ordinal, doc_id, other_id)``: each document with the one at ``offset(ordinal)``."""
    other = ordinals.select(F.col("ordinal").alias("_o"), F.col("doc_id").alias("other_id"))
    return ordinals.select("ordinal", "doc_id", offset.alias("_o")).join(other, "_o").drop("_o")


def pair_sums(pairs: DataFrame, index: DataFrame, norms: DataFrame) -> DataFrame:
    """Add ``dot``, ``ss_a`` and ``ss_b`` (exact thousandths) to ``(ordinal, doc_id, other_id)``."""
    w = index.where(F.col("w") != 0).select("doc_id", "term", "w")
    left = w.join(pairs.select("ordinal", "doc_id"), "doc_id").select("ordinal", "term", F.col("w").alias("wa"))
    right = (
        w.join(pairs.select("ordinal", F.col("other_id").alias("doc_id")), "doc_id")
        .select("ordinal", "term", F.col("w").alias("wb"))
    )
    dots = left.join(right, ["ordinal", "term"]).groupBy("ordinal").agg(
        F.sum(F.col("wa") * F.col("wb")).alias("dot")
    )
    ss = norms.select("doc_id", "ss")
    return (
        pairs.join(dots, "ordinal", "left")
        .join(ss.withColumnRenamed("ss", "ss_a"), "doc_id")
        .join(ss.select(F.col("doc_id").alias("other_id"), F.col("ss").alias("ss_b")), "other_id")
        .select("ordinal", "doc_id", "other_id", F.coalesce("dot", F.lit(0)).alias("dot"), "ss_a", "ss_b")
    )


def running_sums(df: DataFrame, order_col: str, cols: list[str], bucket: int = RUNNING_BUCKET) -> DataFrame:
    """Replace ``cols`` by their running totals in ``order_col`` order (exact decimals).

    Rows are split into buckets of ``bucket`` consecutive order values; the
    running total inside a bucket is a window over that bucket only, and the
    totals of all earlier buckets come from a table with one row per bucket.
    """
    b = F.floor(F.col(order_col) / F.lit(bucket)).alias("_b")
    wide = df.select("*", b, *[F.col(c).cast(WIDE).alias(f"_v_{c}") for c in cols])
    totals = wide.groupBy("_b").agg(*[F.sum(f"_v_{c}").alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_b", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0).cast(WIDE)).alias(f"_off_{c}") for c in cols]
    )
    inside = Window.partitionBy("_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    out = wide.join(F.broadcast(offsets), "_b")
    for c in cols:
        out = out.withColumn(c, F.sum(f"_v_{c}").over(inside) + F.col(f"_off_{c}"))
    return out.drop("_b", *[f"_v_{c}" for c in cols], *[f"_off_{c}" for c in cols])


def consecutive(ordinals: DataFrame, index: DataFrame, norms: DataFrame) -> DataFrame:
    """Sums for each pair (i, i+1): ``(ordinal, doc_id, next_doc_id, dot, ss_a, ss_b)``."""
    pairs = pair_table(ordinals, F.col("ordinal") + 1)
    return pair_sums(pairs, index, norms).withColumnRenamed("other_id", "next_doc_id")


def consecutive_cosine(sums: DataFrame, cumulative: bool = False) -> DataFrame:
    """``(doc_id, next_doc_id, cosine)``, rounded; the running form carries sums over pairs."""
    if cumulative:
        sums = running_sums(sums, "ordinal", ["dot", "ss_a", "ss_b"])
    return sums.select(
        "doc_id", "next_doc_id", r3(safe_cosine(F.col("dot"), F.col("ss_a"), F.col("ss_b"))).alias("cosine")
    )


def consecutive_distance(sums: DataFrame, cumulative: bool = False) -> DataFrame:
    """``(doc_id, next_doc_id, distance)``, rounded; the running form sums squared differences."""
    sq = sums.select(
        "ordinal", "doc_id", "next_doc_id", (F.col("ss_a") + F.col("ss_b") - F.lit(2) * F.col("dot")).alias("sq")
    )
    if cumulative:
        sq = running_sums(sq, "ordinal", ["sq"])
    return sq.select(
        "doc_id", "next_doc_id", r3(distance_from_sums(F.col("sq"), F.lit(0), F.lit(0))).alias("distance")
    )


def previous_cosine(ordinals: DataFrame, index: DataFrame, norms: DataFrame, n_docs: Column) -> DataFrame:
    """``(doc_id, prev_doc_id, cosine)``: each document with the one before; the first wraps to the last."""
    pairs = pair_table(ordinals, F.pmod(F.col("ordinal") - 1, n_docs))
    sums = pair_sums(pairs, index, norms)
    return sums.select(
        "doc_id",
        F.col("other_id").alias("prev_doc_id"),
        r3(safe_cosine(F.col("dot"), F.col("ss_a"), F.col("ss_b"))).alias("cosine"),
    )
