"""Building blocks shared by the jobs: tables, the analysed corpus and its TF-IDF index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textspace.operators.analysis import analyze
from textspace.operators.search import query_norms
from textspace.operators.weighting import (
    df_token,
    doc_norms,
    idf_from_df,
    query_weights,
    substring_df,
    term_counts,
    tfidf,
    doc_count,
)
from textspace.functions.numeric import to_milli
from textspace.session import cut_lineage, read_table, write_and_read
from textspace.sources.corpus import clean_queries, corpus_texts


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return read_table(spark, folder, name)


def english_stops(spark: SparkSession, folder: str) -> DataFrame:
    """The stop-word table of the folder (the analysis picks its English words)."""
    return table(spark, folder, "stop_words")


@dataclass
class CorpusIndex:
    """The analysed corpus and its sparse index.

    texts: ``(doc_id, text)`` latest versions, null text as empty.
    terms: ``(doc_id, pos, term)`` analysed term stream.
    counts: ``(doc_id, term, n, first_pos, tf)`` written term counts.
    index: ``(doc_id, term, n, tf, df, idf, weight, w)``.
    idf: ``(term, df, idf)``.
    norms: ``(doc_id, n_terms, ss, norm)`` for every document.
    """

    texts: DataFrame
    terms: DataFrame
    counts: DataFrame
    index: DataFrame
    idf: DataFrame
    norms: DataFrame


def corpus_index(
    files: DataFrame,
    stop_words: DataFrame,
    df_mode: str = "token",
    out_dir: str | None = None,
    lexicon: DataFrame | None = None,
) -> CorpusIndex:
    """Analyse the latest version of every file and weight its terms by TF-IDF.

    ``df_mode="substring"`` counts a term's documents by substring search in the
    raw texts (so a term also counts documents where it sits inside a longer
    word); ``"token"`` counts documents that hold the term.  With a ``lexicon``
    tokens are replaced by their lemmas before stop words are dropped.

    The index and the document norms are written once to the shared checkpoint
    folder and read back, so jobs that use them in several branches of a plan
    do not analyse the corpus again for each branch.
    """
    texts = corpus_texts(files)
    terms = analyze(texts, stop_words, "en", lexicon)
    # The term counts feed both the document frequencies and the weights; they are
    # written once so the analysis is not repeated for the second use.
    counts = cut_lineage(term_counts(texts, stop_words, lexicon), "term_counts")
    if df_mode == "substring":
        df = substring_df(texts, counts.select("term").distinct())
    else:
        df = df_token(counts)
    idf = cut_lineage(idf_from_df(df, doc_count(texts)), "idf")
    weights = tfidf(counts, idf).drop("w")
    written = write_and_read(weights, f"{out_dir}/index") if out_dir else cut_lineage(weights, "index")
    index = written.withColumn("w", to_milli(F.col("weight")))
    norms = cut_lineage(doc_norms(index, texts), "norms")
    return CorpusIndex(texts, terms, counts, index, idf, norms)


def load_corpus_index(
    spark: SparkSession, folder: str, df_mode: str = "token", out_dir: str | None = None, lemmas: bool = False
) -> CorpusIndex:
    """:func:`corpus_index` over the folder's ``corpus_files`` and ``stop_words``, and its ``lexicon`` for ``lemmas``."""
    lexicon = table(spark, folder, "lexicon") if lemmas else None
    return corpus_index(table(spark, folder, "corpus_files"), english_stops(spark, folder), df_mode, out_dir, lexicon)


@dataclass
class QuerySide:
    """Analysed queries: ``queries`` (query_id, text, top_k, is_empty), ``weights`` and ``norms``."""

    queries: DataFrame
    weights: DataFrame
    norms: DataFrame


def query_side(queries: DataFrame, stop_words: DataFrame, idf: DataFrame) -> QuerySide:
    """Analyse query texts like documents and weight them with the corpus IDF."""
    clean = clean_queries(queries)
    terms = analyze(clean.select("query_id", "text"), stop_words, "en", id_col="query_id")
    weights = query_weights(terms, idf)
    return QuerySide(clean, weights, query_norms(clean, weights))


def load_query_side(spark: SparkSession, folder: str, idx: CorpusIndex) -> QuerySide:
    return query_side(table(spark, folder, "search_queries"), english_stops(spark, folder), idx.idf)
