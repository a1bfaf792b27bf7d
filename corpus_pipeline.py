"""From raw documents to packed training sequences, in stages that each write what they keep.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame, which is
written and read back as the next stage's documents.  The last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textspace.llm.decontaminate import drop_contaminated
from textspace.llm.jobs import TOXIC_FROM, learning_labels
from textspace.llm.packing import pack_documents
from textspace.llm.secrets import redact_secrets, scan_secrets
from textspace.llm.simhash import drop_near_duplicates
from textspace.llm.tokens import default_tokenizer
from textspace.llm.toxicity import drop_toxic
from textspace.session import cut_lineage, read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the nearest labelled examples call toxic go."""
    return drop_toxic(docs, learning_labels(spark, folder), TOXIC_FROM)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class stays."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Credentials are replaced in the texts; every document stays."""
    return redact_secrets(docs, scan_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents as pieces of full sequences."""
    return pack_documents(docs, default_tokenizer(), end_id=2, sequence_tokens=4096)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
