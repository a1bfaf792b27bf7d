"""Search jobs: ranking documents against queries and comparing documents in path order.

Query texts get the same analysis as documents and are weighted with the
corpus IDF; queries never change N or df.  Scores are rounded with ``r3``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textspace.operators.analysis import analyze
from textspace.operators.approx import approx_top
from textspace.operators.search import (
    all_pairs,
    close_dots,
    nearest,
    pair_cosine,
    pair_distance,
    ranked,
)
from textspace.operators.sequence import consecutive, consecutive_cosine as cc, consecutive_distance, previous_cosine
from textspace.operators.weighting import doc_count
from textspace.plans.common import (
    CorpusIndex,
    QuerySide,
    english_stops,
    load_corpus_index,
    load_query_side,
    table,
)
from textspace.plans.search_index import search_index, write_search_index
from textspace.session import work_dir, write_and_read
from textspace.sources.corpus import clean_queries, corpus_texts, doc_ordinals, latest_versions

# Number of results of the fixed-size rankings.
TOP_RELEVANT = 10
NEAREST = 7


def query_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded cosine of every query with every document, 0 where no term is shared."""
    idx = load_corpus_index(spark, folder)
    qs = load_query_side(spark, folder, idx)
    pairs = all_pairs(qs.weights, qs.norms, idx.index, idx.norms.select("doc_id", "ss"))
    return pairs.select("query_id", "doc_id", pair_cosine().alias("score"))


def query_euclidean(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded distance of every query to every document, with the document's label."""
    idx = load_corpus_index(spark, folder)
    qs = load_query_side(spark, folder, idx)
    labels = latest_versions(table(spark, folder, "corpus_files").select("doc_id", "label", "modified_at"))
    docs = idx.norms.select("doc_id", "ss").join(labels.select("doc_id", "label"), "doc_id")
    pairs = all_pairs(qs.weights, qs.norms, idx.index, docs)
    return pairs.select("query_id", "doc_id", pair_distance().alias("distance"), "label")


def top_relevant(spark: SparkSession, folder: str, index_dir: str | None = None) -> DataFrame:
    """The ten documents of highest positive cosine per query: ``(query_id, rank, doc_id, score)``.

    With ``index_dir``, a folder that ``write_search_index`` wrote, the corpus is not read.
    """
    queries = clean_queries(table(spark, folder, "search_queries"))
    return search_index(spark, folder, index_dir).search(queries, english_stops(spark, folder), TOP_RELEVANT)


def search_top_documents(
    spark: SparkSession, folder: str, out_dir: str | None = None, index_dir: str | None = None
) -> DataFrame:
    """Hits of every submitted query up to its top_k (10 when unset); writes the hit table.

    With ``index_dir``, a folder that ``write_search_index`` wrote, the corpus is not read.
    """
    queries = clean_queries(table(spark, folder, "search_queries"))
    max_k = queries.agg(F.max("top_k")).collect()[0][0] or 0
    hits = search_index(spark, folder, index_dir).search(queries, english_stops(spark, folder), int(max_k))
    wanted = hits.join(queries.select("query_id", "top_k"), "query_id").where(F.col("rank") <= F.col("top_k"))
    out = out_dir or work_dir(spark, "search_top_documents")
    return write_and_read(wanted.select("query_id", "doc_id", "score", "rank"), f"{out}/hits")


def nearest_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The seven nearest documents per query with their labels: ``(query_id, rank, doc_id, distance, label)``."""
    idx = load_corpus_index(spark, folder)
    qs = load_query_side(spark, folder, idx)
    dots = close_dots(qs.weights, qs.norms, idx.index, idx.norms, NEAREST)
    labels = latest_versions(table(spark, folder, "corpus_files").select("doc_id", "label", "modified_at"))
    return nearest(qs.norms, idx.norms, dots, NEAREST).join(labels.select("doc_id", "label"), "doc_id").select(
        "query_id", "rank", "doc_id", "distance", "label"
    )


def approx_top_relevant(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate top ten by cosine, among the documents that hold one of a query's heaviest terms."""
    idx = load_corpus_index(spark, folder)
    qs = load_query_side(spark, folder, idx)
    return approx_top(qs.weights, idx.index, qs.norms, idx.norms, TOP_RELEVANT)


def query_term_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per query, the terms that the corpus knows with their df and idf, and those it does not."""
    idx = load_corpus_index(spark, folder)
    queries = clean_queries(table(spark, folder, "search_queries")).select("query_id", "text")
    terms = analyze(queries, english_stops(spark, folder), "en", id_col="query_id").select("query_id", "term").distinct()
    known = terms.join(idx.idf, "term", "left").groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("term", "df", "idf"))).alias("terms")
    )
    rows = queries.select("query_id").join(known, "query_id", "left")
    found = F.filter("terms", lambda t: t["df"].isNotNull())
    missing = F.filter("terms", lambda t: t["df"].isNull())
    column = lambda terms, name, kind: F.coalesce(F.transform(terms, lambda t: t[name]), F.array().cast(f"array<{kind}>"))
    return rows.select(
        "query_id",
        F.coalesce(F.array_size("terms"), F.lit(0)).cast("long").alias("n_terms"),
        column(found, "term", "string").alias("found"),
        column(found, "df", "bigint").alias("found_df"),
        column(found, "idf", "double").alias("found_idf"),
        column(missing, "term", "string").alias("missing"),
        F.coalesce(F.exists("terms", lambda t: F.coalesce(t["idf"], F.lit(0.0)) > 0), F.lit(False)).alias("can_match"),
    )


def match_new_files(
    spark: SparkSession, folder: str, since: str = "2026-10-01 00:00:00 UTC", out_dir: str | None = None
) -> DataFrame:
    """The ten indexed documents most similar to each file that first arrived at ``since`` or later.

    The index of the earlier files is written first; new files are weighted with its
    idf and matched against it as written, and never change it.
    """
    out = out_dir or work_dir(spark, "match_new_files")
    files, stops = table(spark, folder, "corpus_files"), english_stops(spark, folder)
    earlier = files.where(F.col("ingested_at") < F.lit(since).cast("timestamp"))
    index = write_search_index(earlier, stops, f"{out}/index")
    new = corpus_texts(files.join(earlier.select("doc_id").distinct(), "doc_id", "left_anti"))
    found = index.match(new.withColumnRenamed("doc_id", "query_id"), stops, TOP_RELEVANT)
    labels = latest_versions(earlier.select("doc_id", "label", "modified_at")).select("doc_id", "label")
    hits = found.join(labels, "doc_id").select(
        F.col("query_id").alias("doc_id"), "rank", F.col("doc_id").alias("similar_doc_id"), "score", "label"
    )
    return write_and_read(hits, f"{out}/matches")


def _ordered(spark: SparkSession, folder: str) -> tuple[CorpusIndex, DataFrame]:
    idx = load_corpus_index(spark, folder)
    return idx, doc_ordinals(table(spark, folder, "corpus_files")).select("doc_id", "ordinal")


def consecutive_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded cosine of each document with the next in path order."""
    idx, ords = _ordered(spark, folder)
    return cc(consecutive(ords, idx.index, idx.norms))


def consecutive_cosine_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """The running form: dot products and sums of squares carried over from pair to pair."""
    idx, ords = _ordered(spark, folder)
    return cc(consecutive(ords, idx.index, idx.norms), cumulative=True)


def consecutive_euclidean(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded distance of each document to the next in path order."""
    idx, ords = _ordered(spark, folder)
    return consecutive_distance(consecutive(ords, idx.index, idx.norms))


def consecutive_euclidean_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """The running form: squared differences carried over from pair to pair."""
    idx, ords = _ordered(spark, folder)
    return consecutive_distance(consecutive(ords, idx.index, idx.norms), cumulative=True)


def previous_doc_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded cosine of each document with the previous one; the first pairs with the last."""
    idx, ords = _ordered(spark, folder)
    return previous_cosine(ords, idx.index, idx.norms, doc_count(idx.texts))


def labelled_nearest(idx: CorpusIndex, qs: QuerySide, labels: DataFrame, k: int) -> DataFrame:
    """k nearest documents with a non-null label: ``(query_id, rank, doc_id, distance, label)``."""
    lab = labels.where(F.col("label").isNotNull()).select("doc_id", "label")
    norms = idx.norms.join(lab.select("doc_id"), "doc_id", "left_semi")
    return nearest(qs.norms, norms, close_dots(qs.weights, qs.norms, idx.index, norms, k), k).join(lab, "doc_id")


__all__ = [
    "approx_top_relevant",
    "consecutive_cosine",
    "consecutive_cosine_cumulative",
    "consecutive_euclidean",
    "consecutive_euclidean_cumulative",
    "labelled_nearest",
    "match_new_files",
    "nearest_neighbors",
    "previous_doc_cosine",
    "query_cosine",
    "query_euclidean",
    "query_term_coverage",
    "ranked",
    "search_top_documents",
    "top_relevant",
]
