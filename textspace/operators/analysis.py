"""Text analysis: tokens, lemmas and stop words as ``(doc_id, pos, term)`` rows.

Token rows come from built-in expressions on arrays; counts come from plain Python, which is
about ten times faster at them.  A document's tokens never leave the task that read the document: positions
come from ``posexplode``, and stop words are removed from the token array before
exploding, so renumbering needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textspace.functions.text import clean_tokens, raw_tokens
from textspace.functions.words import count_words
from textspace.session import broadcast_if_small

# A stop list or lemma-derived drop list longer than this is applied by joins.
MAX_LITERAL_WORDS = 50_000


def stop_words_for(stop_words: DataFrame, lang: str | None) -> DataFrame:
    """Distinct stop words of one language (repeated rows change nothing)."""
    if lang is None:
        return stop_words.where(F.lit(False)).select("word").distinct()
    return stop_words.where(F.col("lang") == lang).select("word").distinct()


def clean_token_rows(texts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(id, pos, token)`` of the clean tokens of every text, pos from 0."""
    return texts.select(id_col, F.posexplode(clean_tokens(F.col("text"))).alias("pos", "token"))


def raw_token_rows(texts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(id, pos, token)`` of the raw tokens (words, numbers, clitics, symbols)."""
    return texts.select(id_col, F.posexplode(raw_tokens(F.col("text"))).alias("pos", "token"))


def lexicon_conflicts(lexicon: DataFrame) -> DataFrame:
    """Terms listed with two or more distinct lemmas, with their sorted lemmas."""
    return (
        lexicon.groupBy("term")
        .agg(
            F.array_sort(F.collect_set("lemma")).alias("lemmas"),
            F.count("*").alias("n_rows"),
        )
        .where(F.size("lemmas") > 1)
    )


def lemma_map(lexicon: DataFrame) -> DataFrame:
    """``(term, lemma)`` with one lemma per term: the one that sorts first."""
    return lexicon.groupBy("term").agg(F.min("lemma").alias("lemma"))


def apply_lemmas(tokens: DataFrame, lexicon: DataFrame, token_col: str = "token") -> DataFrame:
    """Replace each token by its lemma (exact match); unknown tokens pass through.

    The lexicon is a fixed-size parameter table; it is broadcast after a size check.
    """
    lemmas = broadcast_if_small(lemma_map(lexicon).withColumnRenamed("term", token_col))
    return tokens.join(lemmas, token_col, "left").withColumn(
        "term", F.coalesce(F.col("lemma"), F.col(token_col))
    ).drop("lemma")


def drop_stop_tokens(tokens: DataFrame, stops: DataFrame, token_col: str = "token") -> DataFrame:
    """Drop tokens equal to a stop word, case-sensitively, keeping the others' pos."""
    words = stops.select(F.col("word").alias(token_col))
    return tokens.join(broadcast_if_small(words), token_col, "left_anti")


def _drop_list(stops: DataFrame, lexicon: DataFrame | None) -> list[str] | None:
    """Surface tokens to drop: those whose lemma (or themselves, if unknown) is a stop word.

    None when the list is longer than ``MAX_LITERAL_WORDS``.
    """
    if lexicon is None:
        drop = stops.select("word")
    else:
        lemmas = lemma_map(lexicon)
        unknown_stops = stops.join(
            lemmas.withColumnRenamed("term", "word"), "word", "left_anti"
        ).select("word")
        lemma_stops = lemmas.join(
            stops.withColumnRenamed("word", "lemma"), "lemma", "left_semi"
        ).select(F.col("term").alias("word"))
        drop = unknown_stops.union(lemma_stops).distinct()
    rows = drop.limit(MAX_LITERAL_WORDS + 1).collect()
    if len(rows) > MAX_LITERAL_WORDS:
        return None
    return sorted(r["word"] for r in rows)


def analyze(
    texts: DataFrame,
    stop_words: DataFrame | None,
    stop_lang: str | None = "en",
    lexicon: DataFrame | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """The full analysis chain: ``(id, pos, term)`` with pos counted among kept terms.

    Tokens are cleaned and split, replaced by their lemma when a lexicon is given,
    and dropped when the (lemmatised) term is a stop word.  The drop decision is
    made on the surface token with a bounded literal list, so kept positions are
    numbered by ``posexplode`` inside the task, without a window shuffle.
    """
    tokens = _kept_tokens(stop_words, stop_lang, lexicon)
    if tokens is None:
        return _analyze_by_joins(texts, stop_words_for(stop_words, stop_lang), lexicon, id_col)
    rows = texts.select(id_col, F.posexplode(tokens).alias("pos", "token"))
    if lexicon is None:
        return rows.withColumnRenamed("token", "term")
    return apply_lemmas(rows, lexicon).select(id_col, "pos", "term")


def _kept_tokens(stop_words: DataFrame | None, stop_lang: str | None, lexicon: DataFrame | None) -> Column | None:
    """The clean tokens of ``text`` without those to drop; None when the drop list is too long for an expression."""
    tokens = clean_tokens(F.col("text"))
    if stop_words is None or stop_lang is None:
        return tokens
    drop = _drop_list(stop_words_for(stop_words, stop_lang), lexicon)
    if drop is None:
        return None
    return F.filter(tokens, lambda t: ~t.isin(drop)) if drop else tokens


def analyzed_counts(
    texts: DataFrame,
    stop_words: DataFrame | None,
    stop_lang: str | None = "en",
    lexicon: DataFrame | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """``(id, term, n, first_pos)``: how often each term of :func:`analyze` occurs in each text, and where first.

    Ids must be unique.  The tokens of a text are counted within its own row, so nothing is shuffled and a task
    holds one batch of texts at a time.  Lemmas and very long stop lists need joins, after which the rows are grouped.
    """
    drop = _drop_list(stop_words_for(stop_words, stop_lang), None) if stop_words is not None and lexicon is None else []
    if lexicon is not None or drop is None:
        terms = analyze(texts, stop_words, stop_lang, lexicon, id_col)
        return terms.groupBy(id_col, "term").agg(F.count("*").alias("n"), F.min("pos").alias("first_pos"))
    id_type = texts.schema[id_col].dataType.simpleString()
    return texts.select(id_col, F.col("text").cast("binary")).mapInArrow(
        count_words(frozenset(drop)), f"`{id_col}` {id_type}, term string, n long, first_pos int"
    )


def _analyze_by_joins(
    texts: DataFrame, stops: DataFrame, lexicon: DataFrame | None, id_col: str
) -> DataFrame:
    """Fallback for very long stop lists: lemma join, anti join, then renumber per text."""
    rows = texts.select(id_col, F.posexplode(clean_tokens(F.col("text"))).alias("pos", "token"))
    if lexicon is None:
        terms = rows.withColumnRenamed("token", "term")
    else:
        terms = apply_lemmas(rows, lexicon)
    kept = drop_stop_tokens(terms.select(id_col, "pos", "term"), stops, "term")
    order = Window.partitionBy(id_col).orderBy("pos")
    return kept.select(id_col, (F.row_number().over(order) - 1).cast("int").alias("pos"), "term")
