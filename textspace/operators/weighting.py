"""Term weighting: counts, log TF, document frequency, IDF, TF-IDF and norms.

Tables are sparse: a ``(doc_id, term)`` row exists only where the count is at
least 1.  Every weight is a multiple of 0.001 and is also carried as ``w``, the
same value in whole thousandths, so sums over weights are exact integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textspace.functions.numeric import r3, to_milli
from textspace.operators.analysis import analyzed_counts
from textspace.session import broadcast_if_small, cut_lineage
from textspace.functions.text import ASCII_PUNCTUATION, digit_characters, non_space_runs

# Runs up to this length are expanded into all their substrings when counting
# document frequency by substring; longer terms are matched by a containment join.
MAX_EXPANDED_TERM = 48
# Characters of a run that are searched together.
CHUNK = 1_024


def raw_tf(terms: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(id, term, n)``: occurrences of each term in each text (partial aggregation)."""
    return terms.groupBy(id_col, "term").agg(F.count("*").alias("n"))


def term_counts(texts: DataFrame, stop_words: DataFrame | None, lexicon: DataFrame | None = None) -> DataFrame:
    """``(doc_id, term, n, first_pos, tf)`` of the analysed texts.

    ``first_pos``, the term's first position in the document, lets the
    vocabulary be numbered from the counts, without analysing the texts again.
    """
    return analyzed_counts(texts, stop_words, "en", lexicon).withColumn("tf", log_tf(F.col("n")))


def log_tf(n: Column) -> Column:
    """r3(1 + log10(n)) for n >= 1."""
    return r3(F.lit(1.0) + F.log10(n.cast("double")))


def binary_tf(terms: DataFrame) -> DataFrame:
    """``(doc_id, term, present=1)`` for each distinct term of a document."""
    return terms.select("doc_id", "term").distinct().withColumn("present", F.lit(1))


def df_token(tf: DataFrame) -> DataFrame:
    """``(term, df)``: number of documents holding the term (one tf row per document)."""
    return tf.groupBy("term").agg(F.count("*").alias("df"))


def doc_count(texts: DataFrame) -> Column:
    """N, the number of documents, as a scalar subquery column."""
    return texts.agg(F.count("*").cast("long")).scalar()


def idf_from_df(df: DataFrame, n_docs: Column) -> DataFrame:
    """``(term, df, idf)`` with idf = r3(log10(N / df)), 0 when df is 0."""
    ratio = n_docs.cast("double") / F.col("df").cast("double")
    return df.select(
        "term",
        "df",
        F.when(F.col("df") > 0, r3(F.log10(ratio))).otherwise(F.lit(0.0)).alias("idf"),
    )


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """The sparse index ``(doc_id, term, n, tf, df, idf, weight, w)``.

    Up to a bounded vocabulary the IDF table is broadcast and the counts stay where they are.  Otherwise one
    shuffle by term brings them together; only the IDF side is held in memory and the counts are not sorted,
    so a task needs no more memory for a very common term.
    """
    joined = tf.join(broadcast_if_small(idf.hint("shuffle_hash")), "term")
    weight = r3(F.col("tf") * F.col("idf"))
    return joined.select(
        "doc_id", "term", "n", "tf", "df", "idf", weight.alias("weight"), to_milli(weight).alias("w")
    )


def index_from_terms(terms: DataFrame, texts: DataFrame, df_table: DataFrame | None = None):
    """Build ``(index, idf)`` from analysed terms; ``df_table`` overrides token DF."""
    counts = raw_tf(terms).withColumn("tf", log_tf(F.col("n")))
    df = df_token(counts) if df_table is None else df_table
    idf = idf_from_df(df, doc_count(texts))
    return tfidf(counts, idf), idf


def doc_norms(index: DataFrame, texts: DataFrame) -> DataFrame:
    """``(doc_id, n_terms, ss, norm)`` for every document, zero for those without terms.

    ``ss`` is the exact sum of squared weights in thousandths squared.
    """
    per_doc = index.groupBy("doc_id").agg(
        F.count("*").alias("n_terms"), F.sum(F.col("w") * F.col("w")).alias("ss")
    )
    return (
        texts.select("doc_id")
        .join(per_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
            F.coalesce("ss", F.lit(0)).cast("long").alias("ss"),
        )
        .withColumn("norm", F.sqrt(F.col("ss").cast("double")) / F.lit(1000.0))
    )


def query_weights(query_terms: DataFrame, idf: DataFrame) -> DataFrame:
    """``(query_id, term, n, tf, idf, weight, w)`` for analysed query terms.

    Terms absent from the corpus get idf 0.  The IDF table is as large as the
    vocabulary, so it is joined, not broadcast; the query side is small.
    """
    counts = raw_tf(query_terms, "query_id").withColumn("tf", log_tf(F.col("n")))
    joined = counts.join(idf.select("term", "idf"), "term", "left").withColumn(
        "idf", F.coalesce("idf", F.lit(0.0))
    )
    weight = r3(F.col("tf") * F.col("idf"))
    return joined.select(
        "query_id", "term", "n", "tf", "idf", weight.alias("weight"), to_milli(weight).alias("w")
    )


def vocabulary(terms: DataFrame) -> DataFrame:
    """``(term_id, term, first_doc_id, first_pos)`` numbered by first appearance.

    ``terms`` is either the term stream ``(doc_id, pos, term)`` or the counts of
    :func:`term_counts` ``(doc_id, term, first_pos)``.  The first occurrence per
    term is a partial aggregation; numbering uses the distributed ordinal helper
    instead of a global window.
    """
    from textspace.sources.corpus import with_ordinal

    pos = "first_pos" if "first_pos" in terms.columns else "pos"
    first = terms.groupBy("term").agg(F.min(F.struct("doc_id", F.col(pos).alias("pos"))).alias("f")).select(
        "term", F.col("f.doc_id").alias("first_doc_id"), F.col("f.pos").alias("first_pos")
    )
    numbered = with_ordinal(first, ["first_doc_id", "first_pos"], "term_id")
    return first.join(numbered, ["first_doc_id", "first_pos"]).select(
        "term_id", "term", "first_doc_id", "first_pos"
    )


def substring_df(texts: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(term, df)``: documents whose raw text contains the term as a substring.

    A term has no whitespace, ASCII punctuation or digit, so any occurrence lies
    inside one maximal run of other characters of the raw text.  Distinct runs
    are expanded into their substrings (up to ``MAX_EXPANDED_TERM`` characters)
    and equi-joined to the vocabulary; longer terms, which are rare, are matched
    against the long runs with a containment join.  Terms found nowhere get 0.
    """
    # Punctuation and digits become spaces (a per-character table lookup), so the
    # runs are the maximal non-whitespace stretches of the result.
    breaks = ASCII_PUNCTUATION + digit_characters()
    spaced = F.translate("text", breaks, " " * len(breaks))
    # Written once: the runs feed both the substring expansion and the join back to documents.
    # Documents name a run by its digest, so that long runs are not shuffled with them.
    texts_of_runs = cut_lineage(
        texts.select(
            "doc_id", F.explode(F.array_distinct(non_space_runs(spaced))).alias("run")
        ).withColumn("run_id", F.unhex(F.md5("run"))),
        "text_runs",
    )
    runs = texts_of_runs.select("doc_id", "run_id")
    distinct_runs = texts_of_runs.select("run_id", "run").distinct()
    terms = vocab.select("term").distinct().withColumn("tlen", F.length("term"))

    # One window of at most k characters from every place of a run.  Runs are first cut into
    # overlapping chunks, so that a row never carries a whole long run.
    k = MAX_EXPANDED_TERM
    numbers = lambda last: F.explode(F.sequence(F.lit(1), last))
    chunks = distinct_runs.select("run_id", "run", numbers(F.ceil(F.length("run") / CHUNK)).alias("c")).select(
        "run_id", F.substring("run", (F.col("c") - 1).cast("int") * CHUNK + 1, F.lit(CHUNK + k - 1)).alias("chunk")
    )
    windows = chunks.select("run_id", "chunk", numbers(F.least(F.length("chunk"), F.lit(CHUNK))).alias("s")).select(
        "run_id", F.substring("chunk", F.col("s"), F.lit(k)).alias("head")
    )
    heads = windows.select("run_id", "head", numbers(F.length("head")).alias("n")).select(
        "run_id", F.substring("head", F.lit(1), F.col("n")).alias("term")
    )
    short_terms = terms.where(F.col("tlen") <= k).select("term")
    short_hits = heads.join(short_terms, "term", "left_semi").distinct()

    # A longer term occurs in a run only where its first k characters do.
    long_terms = terms.where(F.col("tlen") > k).withColumn("head", F.substring("term", 1, k))
    long_hits = (
        windows.join(long_terms, "head")
        .select("run_id", "term")
        .distinct()
        .join(distinct_runs, "run_id")
        .where(F.instr(F.col("run"), F.col("term")) > 0)
    )

    hits = short_hits.select("term", "run_id").unionByName(long_hits.select("term", "run_id"))
    doc_hits = runs.join(hits, "run_id").select("term", "doc_id").distinct()
    counts = doc_hits.groupBy("term").agg(F.count("*").alias("df"))
    return terms.select("term").join(counts, "term", "left").select(
        "term", F.coalesce("df", F.lit(0)).cast("long").alias("df")
    )


def corpus_totals(tokens: DataFrame, texts: DataFrame) -> DataFrame:
    """One row: documents (empty ones included), tokens and distinct tokens."""
    n_tokens = tokens.agg(F.count("*")).scalar()
    n_terms = tokens.select("token").distinct().agg(F.count("*")).scalar()
    return texts.agg(F.count("*").alias("documents")).select(
        "documents", n_tokens.alias("tokens"), n_terms.alias("terms")
    )


def token_frequencies(tokens: DataFrame) -> DataFrame:
    """``(term, n)``: count of each distinct raw token over all documents."""
    return tokens.groupBy(F.col("token").alias("term")).agg(F.count("*").alias("n"))
