"""Scoring documents against queries: sparse dot products, cosine, distance and top-k.

Weights are carried as exact thousandths (``w``), so dot products and sums of
squares are exact integers and scores do not depend on row order.  Only term
pairs with a non-zero weight on both sides contribute to a dot product, which
also removes terms present in every document (their IDF is 0) before the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textspace.functions.numeric import distance_from_sums, r3, safe_cosine
from textspace.operators.blocks import best_dots, cosine_order, distance_order
from textspace.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small, cut_lineage

# Pairs of queries and documents whose sums a task holds at once.
PAIRS_PER_TASK = 1_000_000


def query_norms(queries: DataFrame, query_weights: DataFrame) -> DataFrame:
    """``(query_id, ssq)`` for every query, 0 for queries without weighted terms."""
    per_query = query_weights.groupBy("query_id").agg(F.sum(F.col("w") * F.col("w")).alias("ssq"))
    return (
        queries.select("query_id")
        .join(per_query, "query_id", "left")
        .select("query_id", F.coalesce("ssq", F.lit(0)).cast("long").alias("ssq"))
    )


def sparse_dots(
    query_weights: DataFrame,
    index: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """``(query_id, doc_id, dot)`` for every pair sharing a term with non-zero weights.

    The query side is broadcast when its size is proven small, so the index is
    streamed without a shuffle by term (a very common term would otherwise make
    one skewed join partition); larger query sets fall back to a shuffle join.
    The sum per pair is combined map-side before the shuffle by pair.
    """
    q = query_weights.where(F.col("w") != 0).select("query_id", "term", F.col("w").alias("wq"))
    d = index.where(F.col("w") != 0).select("doc_id", "term", F.col("w").alias("wd"))
    q = broadcast_if_small(q, max_broadcast_rows)
    return (
        q.join(d, "term")
        .groupBy("query_id", "doc_id")
        .agg(F.sum(F.col("wq") * F.col("wd")).alias("dot"))
    )


def positive_cosine(dots: DataFrame, qnorms: DataFrame, dnorms: DataFrame) -> DataFrame:
    """``(query_id, doc_id, score)`` with score = r3(cosine) for pairs sharing a term.

    Scores that round to 0 are kept here; callers filter on ``score > 0``.
    """
    q = broadcast_if_small(qnorms)
    return (
        dots.join(dnorms.select("doc_id", "ss"), "doc_id")
        .join(q, "query_id")
        .select("query_id", "doc_id", r3(safe_cosine(F.col("dot"), F.col("ssq"), F.col("ss"))).alias("score"))
    )


def all_pairs(query_weights: DataFrame, qnorms: DataFrame, index: DataFrame, docs: DataFrame) -> DataFrame:
    """Every (query, document) pair: ``(query_id, ssq, dot)`` and the columns of ``docs (doc_id, ss, ...)``.

    The output has queries x documents rows by definition, but no pair is shuffled.  The
    index is partitioned by document, and slices of the queries are broadcast to it, so a pair's
    products meet in the task that holds the document.  There are so many partitions that
    the pairs of one fit in memory.  An empty term that every text has makes pairs of those that share no other.
    """
    weights = query_weights.where(F.col("w") != 0).select("query_id", "term", F.col("w").alias("wq"))
    everyone = qnorms.select("query_id", F.lit("").alias("term"), F.lit(0).cast("long").alias("wq"))
    asked = cut_lineage(weights.unionByName(everyone).join(qnorms, "query_id"), "query_terms")
    docs = cut_lineage(docs, "pair_documents")
    slices = asked.count() // DEFAULT_BROADCAST_ROWS + 1
    parts = qnorms.count() * docs.count() // (PAIRS_PER_TASK * slices) + 1

    known = index.where(F.col("w") != 0).join(asked.select("term").distinct(), "term", "left_semi")
    terms = known.select("doc_id", "term", F.col("w").alias("wd")).unionByName(
        docs.select("doc_id", F.lit("").alias("term"), F.lit(0).cast("long").alias("wd"))
    )
    held = terms.repartition(parts, "doc_id").join(docs.repartition(parts, "doc_id").hint("shuffle_hash"), "doc_id")
    slice_of = F.pmod(F.xxhash64("query_id"), F.lit(slices))
    pairs = [
        # Each slice has about as many rows as may be broadcast.
        held.join(F.broadcast(asked.where(slice_of == i)), "term")
        .groupBy("query_id", "ssq", *docs.columns)
        .agg(F.sum(F.col("wq") * F.col("wd")).alias("dot"))
        for i in range(slices)
    ]
    return reduce(DataFrame.unionByName, pairs)


def pair_cosine() -> Column:
    """The rounded cosine of a row of :func:`all_pairs`, 0 where no term is shared."""
    return r3(safe_cosine(F.col("dot"), F.col("ssq"), F.col("ss")))


def pair_distance() -> Column:
    """The rounded Euclidean distance of a row of :func:`all_pairs`."""
    return r3(distance_from_sums(F.col("ssq"), F.col("ss"), F.col("dot")))


def ranked(df: DataFrame, part: str, order: list[Column], limit: int | None = None) -> DataFrame:
    """Add ``rank`` (row_number from 1) within ``part`` in ``order``; keep rank <= limit.

    With a constant limit Spark plans a per-partition group limit before the
    shuffle, so only ``limit`` rows per group and input partition are moved.
    """
    out = df.withColumn("rank", F.row_number().over(Window.partitionBy(part).orderBy(*order)).cast("int"))
    if limit is not None:
        out = out.where(F.col("rank") <= F.lit(limit))
    return out


def top_positive(scores: DataFrame, limit: int) -> DataFrame:
    """Rows with score > 0, ranked by score descending then doc_id; rank <= limit."""
    return ranked(
        scores.where(F.col("score") > 0), "query_id", [F.desc("score"), F.asc("doc_id")], limit
    )


def best_by_cosine(query_weights: DataFrame, qnorms: DataFrame, index: DataFrame, dnorms: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: as ``top_by_cosine``, for queries with so many terms that no postings can be skipped."""
    dots = cut_lineage(best_dots(query_weights, qnorms, index, dnorms, k, cosine_order), "best_dots")
    return top_positive(positive_cosine(dots, qnorms, dnorms), k).select("query_id", "rank", "doc_id", "score")


def close_dots(query_weights: DataFrame, qnorms: DataFrame, index: DataFrame, dnorms: DataFrame, k: int) -> DataFrame:
    """:func:`sparse_dots` of the pairs that :func:`nearest` can return: of the documents that
    share a term with a query, the k nearest in each block of documents."""
    return cut_lineage(best_dots(query_weights, qnorms, index, dnorms, k, distance_order), "close_dots")


def nearest(
    qnorms: DataFrame,
    dnorms: DataFrame,
    dots: DataFrame,
    k: int,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The k documents nearest to each query: ``(query_id, rank, doc_id, distance)``.

    distance = r3(Euclidean distance); order is distance, then doc_id.  Every
    document counts, also those sharing no term with the query, without
    building all query x document pairs:

    * documents sharing a term get their exact distance from ``dots``;
    * a document sharing no term lies at sqrt(ssq + ss).  Because weights are
      non-negative, sharing only brings a document closer, so the true k
      nearest are among the sharing documents and the k best documents of the
      ranking that ignores sharing.  That ranking depends on the query only
      through ``ssq``, and its k best all have ss at most a bound derived from
      the k-th smallest ss of the corpus, so each query is compared with that
      short prefix of the corpus only.
    """
    dn = dnorms.select("doc_id", "ss")
    share = (
        dots.join(dn, "doc_id")
        .join(broadcast_if_small(qnorms), "query_id")
        .select("query_id", "doc_id", r3(distance_from_sums(F.col("ssq"), F.col("ss"), F.col("dot"))).alias("distance"))
    )
    # k-th smallest ss of the corpus (a distributed top-k of k rows).
    kth = dn.orderBy("ss", "doc_id").limit(k).agg(F.max("ss").alias("m_k"))
    # Rounded distance, in thousandths, of that document from each query; every
    # document that can tie with it or beat it has ss below the bound.
    bounds = qnorms.crossJoin(kth).select(
        "query_id",
        "ssq",
        (
            F.pow(F.rint(F.sqrt((F.col("ssq") + F.col("m_k")).cast("double"))) + F.lit(2.0), 2)
            - F.col("ssq")
        ).alias("bound"),
    )
    max_bound = bounds.agg(F.max("bound")).scalar()
    # Documents with equal ss lie equally far from every query, so only the k
    # lowest doc_ids of each ss value can be among the k nearest.  The group
    # limit runs before the shuffle, so even a third of the corpus sharing one
    # ss (empty documents) moves only k rows per task.
    prefix = ranked(dn.where(F.col("ss").cast("double") <= max_bound), "ss", [F.asc("doc_id")], k).drop("rank")
    plain = (
        broadcast_if_small(bounds, max_broadcast_rows)
        .join(prefix, F.col("ss").cast("double") <= F.col("bound"))
        .select("query_id", "doc_id", r3(distance_from_sums(F.col("ssq"), F.col("ss"), F.lit(0))).alias("distance"))
    )
    plain_top = ranked(plain, "query_id", [F.asc("distance"), F.asc("doc_id")], k).drop("rank")
    candidates = share.unionByName(plain_top.join(share, ["query_id", "doc_id"], "left_anti"))
    return ranked(candidates, "query_id", [F.asc("distance"), F.asc("doc_id")], k).select(
        "query_id", "rank", "doc_id", "distance"
    )
