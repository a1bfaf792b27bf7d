"""Corpus jobs: reading, cleaning, tokenising and auditing the document tables.

Every job takes ``(spark, folder)``, where ``folder`` holds the input tables as
``<name>.parquet``, and returns a DataFrame.  Jobs that persist results take
``out_dir`` (default: a fresh folder under ``spark.checkpoint.dir``) and return
what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textspace.functions.text import strip_digits as strip_digits_expr
from textspace.functions.text import strip_punctuation as strip_punctuation_expr
from textspace.operators.analysis import (
    analyze,
    apply_lemmas,
    clean_token_rows,
    drop_stop_tokens,
    lemma_map,
    lexicon_conflicts,
    raw_token_rows,
    stop_words_for,
)
from textspace.operators.weighting import corpus_totals as corpus_totals_op
from textspace.operators.weighting import token_frequencies
from textspace.plans.common import table
from textspace.session import work_dir
from textspace.sources import corpus
from textspace.sources.files import write_frequencies
from textspace.sources.pdf import extract_texts

log = logging.getLogger("textspace")


# PDF files handed to the extractor in one Arrow batch.
PDF_BATCH_FILES = 64


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "corpus_files")


def strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus row with the 32 ASCII punctuation marks removed from its text."""
    f = _files(spark, folder)
    return f.select("doc_id", "modified_at", strip_punctuation_expr(F.col("text")).alias("text"))


def strip_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus row with all digit characters (Unicode ones included) removed."""
    f = _files(spark, folder)
    return f.select("doc_id", "modified_at", strip_digits_expr(F.col("text")).alias("text"))


def tokenize_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean word tokens ``(doc_id, pos, token)`` of the latest version of each file."""
    return clean_token_rows(corpus.corpus_texts(_files(spark, folder)))


def tokenize_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw word, number, clitic and symbol tokens ``(doc_id, pos, token)``."""
    return raw_token_rows(corpus.corpus_texts(_files(spark, folder)))


def validate_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon terms mapped to two or more lemmas: ``(term, lemmas, n_rows)``."""
    return lexicon_conflicts(table(spark, folder, "lexicon"))


def lemmatize(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean tokens replaced by their lexicon lemma: ``(doc_id, pos, term)``.

    A lexicon with conflicting duplicate terms is rejected: the conflicts are
    written to ``<out_dir>/lexicon_conflicts``, logged, and no rows are returned.
    """
    lexicon = table(spark, folder, "lexicon")
    tokens = clean_token_rows(corpus.corpus_texts(_files(spark, folder)))
    conflicts = lexicon_conflicts(lexicon)
    out = out_dir or work_dir(spark, "lemmatize")
    conflicts.write.parquet(f"{out}/lexicon_conflicts")
    found = spark.read.parquet(f"{out}/lexicon_conflicts")
    bad = found.limit(20).collect()
    if bad:
        log.error("lexicon rejected: %s conflicting terms, e.g. %s", found.count(), [r["term"] for r in bad])
        return tokens.where(F.lit(False)).select("doc_id", "pos", F.col("token").alias("term"))
    return apply_lemmas(tokens, lexicon).select("doc_id", "pos", "term")


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Clean tokens without English stop words, keeping original positions."""
    tokens = clean_token_rows(corpus.corpus_texts(_files(spark, folder)))
    stops = stop_words_for(table(spark, folder, "stop_words"), "en")
    return drop_stop_tokens(tokens, stops).select("doc_id", "pos", "token")


def analyze_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Full analysis with lemmas: ``(doc_id, pos, term)``, pos counted among kept terms.

    Conflicting lexicon entries take the lemma that sorts first.
    """
    texts = corpus.corpus_texts(_files(spark, folder))
    return analyze(texts, table(spark, folder, "stop_words"), "en", lexicon=lemma_map(table(spark, folder, "lexicon")))


def read_queries(spark: SparkSession, folder: str) -> DataFrame:
    """All queries: ``(query_id, text, top_k, is_empty)``."""
    return corpus.clean_queries(table(spark, folder, "search_queries"))


def corpus_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection: rows, files and counts of each kind of ingestion problem."""
    return corpus.file_audit(_files(spark, folder))


def ingest_text_corpus(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The clean document table, with unreadable files quarantined.

    Writes ``documents``, ``quarantine`` (path and reason of null-text files)
    and ``redelivered`` (one row: exact duplicate rows seen) under ``out_dir``.
    """
    files = _files(spark, folder)
    out = out_dir or work_dir(spark, "ingest_text_corpus")
    corpus.documents(files).write.parquet(f"{out}/documents")
    corpus.quarantine(files).write.parquet(f"{out}/quarantine")
    corpus.redelivered_count(files).write.parquet(f"{out}/redelivered")
    return spark.read.parquet(f"{out}/documents")


def ingest_labeled_corpus(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Files with a class folder, the class taken from the path and checked against the label.

    Rows whose folder class disagrees with the label are written to
    ``<out_dir>/label_mismatches`` and counted in the log.
    """
    labelled = corpus.labeled_files(_files(spark, folder))
    out = out_dir or work_dir(spark, "ingest_labeled_corpus")
    labelled.write.parquet(f"{out}/labelled")
    result = spark.read.parquet(f"{out}/labelled")
    bad = result.where(~F.col("label_ok"))
    bad.write.parquet(f"{out}/label_mismatches")
    log.warning("%d files have a folder class different from their label", spark.read.parquet(f"{out}/label_mismatches").count())
    return result


def ingest_pdf_corpus(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Text of every PDF file: ``(path, text, n_pages, error, length, modified_at)``.

    Files that cannot be read (empty, truncated, not a PDF, encrypted) keep a
    row with the error and null text; the job itself never fails on them.
    """
    pdfs = table(spark, folder, "pdf_files")
    # A large folder of files is already split across many scan tasks; only a
    # table read as a few partitions is spread out before the costly extraction.
    parallelism = spark.sparkContext.defaultParallelism
    if pdfs.rdd.getNumPartitions() < parallelism:
        pdfs = pdfs.repartition(parallelism, "path")
    extracted = extract_texts(pdfs, keep=("length", "modified_at"))
    out = out_dir or work_dir(spark, "ingest_pdf_corpus")
    # Whole files travel in each Arrow batch, so batches hold few files: the
    # default of 10,000 rows would put gigabytes of PDFs in one batch.
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(PDF_BATCH_FILES))
    try:
        extracted.write.parquet(f"{out}/pdf_texts")
    finally:
        spark.conf.set(key, previous)
    return spark.read.parquet(f"{out}/pdf_texts")


def distinct_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Labels in order of first appearance along the path order, with document counts."""
    docs = corpus.doc_ordinals(_files(spark, folder)).where(F.col("label").isNotNull())
    first = docs.groupBy("label").agg(
        F.min(F.struct("ordinal", "doc_id")).alias("f"), F.count("*").alias("n_docs")
    )
    from pyspark.sql import Window

    # One row per class: the window runs over the (small) class table only.
    return first.select(
        F.row_number().over(Window.orderBy("f.ordinal")).cast("int").alias("class_rank"),
        "label",
        F.col("f.doc_id").alias("first_doc_id"),
        "n_docs",
    )


def class_support(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per class that queries target; targeted classes with none count 0."""
    targets = table(spark, folder, "search_queries").where(F.col("target_label").isNotNull()).select(
        F.col("target_label").alias("label")
    ).distinct()
    latest = corpus.latest_versions(_files(spark, folder).select("doc_id", "label", "modified_at"))
    counts = latest.join(targets, "label", "left_semi").groupBy("label").agg(F.count("*").alias("support"))
    return targets.join(counts, "label", "left").select(
        "label", F.coalesce("support", F.lit(0)).cast("long").alias("support")
    )


def corpus_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row: documents, raw tokens and distinct raw tokens of the corpus."""
    texts = corpus.corpus_texts(_files(spark, folder))
    return corpus_totals_op(raw_token_rows(texts), texts)


def word_frequency_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Count of every raw token; writes the ``term;count`` file and the totals.

    ``<out_dir>/frequencies`` holds the lines, ``<out_dir>/totals`` one row of
    total tokens and distinct terms.
    """
    texts = corpus.corpus_texts(_files(spark, folder))
    freqs = token_frequencies(raw_token_rows(texts))
    out = out_dir or work_dir(spark, "word_frequency_report")
    freqs.write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    write_frequencies(counts, f"{out}/frequencies")
    totals = counts.agg(F.sum("n").cast("long").alias("tokens"), F.count("*").alias("terms"))
    totals.write.parquet(f"{out}/totals")
    t = spark.read.parquet(f"{out}/totals").collect()[0]
    log.info("word frequencies: %s tokens, %s distinct terms", t["tokens"], t["terms"])
    return counts
