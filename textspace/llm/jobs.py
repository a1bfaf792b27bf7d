"""Jobs over a folder of tables; each takes (spark, folder) and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textspace.llm.decontaminate import find_contained_items
from textspace.llm.neighbours import nearest_vectors
from textspace.llm.packing import pack_documents
from textspace.llm.quality import score_quality
from textspace.llm.secrets import scan_secrets
from textspace.llm.simhash import near_duplicates
from textspace.llm.token_files import read_documents, write_token_files
from textspace.llm.tokens import default_tokenizer
from textspace.llm.toxicity import score_toxicity
from textspace.llm.warc import capture_history, write_archives
from textspace.session import read_table, work_dir

TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain."""
    return find_contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the labelled documents is kept from learning, to measure the scores on."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def learning_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that scores may be learned from."""
    return read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    scores = score_toxicity(read_table(spark, folder, "documents"), learning_labels(spark, folder))
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "neighbour_ids",
        "cosines",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    labelled = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    return score_quality(read_table(spark, folder, "documents"), labelled).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
        "difference",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer(), end_id=2, sequence_tokens=4096)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate credentials of all documents and the probability that they are secrets."""
    return scan_secrets(read_table(spark, folder, "documents"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and read every document back from them."""
    path = work_dir(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), path, default_tokenizer(), end_id=1)
    return read_documents(spark, path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and return the capture history read back from them."""
    path = work_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return capture_history(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "file"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 100 = 0").select("vec_id"))
