"""Report tables: term x document matrices, the DF/IDF table and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Documents side by side in one row of a printed matrix.
BLOCK_DOCUMENTS = 1_000


def document_names(docs: DataFrame) -> DataFrame:
    """``(doc_id, doc_name)``: file name without folder and extension.

    Names used by several files, and those that already end like one, get ``#<doc_id>`` appended, so all are unique.
    """
    stem = F.regexp_extract(F.col("path"), r"([^/]*?)(\.[^./]*)?$", 1)
    named = docs.select("doc_id", stem.alias("stem"))
    dup = named.groupBy("stem").agg(F.count("*").alias("k"))
    return named.join(dup, "stem").select(
        "doc_id",
        F.when((F.col("k") > 1) | F.col("stem").rlike("#[0-9]+$"), F.concat("stem", F.lit("#"), F.col("doc_id").cast("string")))
        .otherwise(F.col("stem"))
        .alias("doc_name"),
    )


def term_document_blocks(values: DataFrame, names: DataFrame, value_col: str, vocab: DataFrame) -> DataFrame:
    """The term by document table of ``value_col`` in blocks of neighbouring documents.

    ``names`` is ``(doc_id, doc_name, ordinal)``.  Returns ``term_id, term, block`` and ``documents``, a map
    from document name to value; a document that is not in the map has 0.
    A block covers ``BLOCK_DOCUMENTS`` documents, so rows stay small on any corpus.
    """
    placed = values.join(names, "doc_id").select(
        "term",
        F.floor(F.col("ordinal") / BLOCK_DOCUMENTS).alias("block"),
        F.struct("doc_name", F.col(value_col).alias("value")).alias("entry"),
    )
    rows = placed.groupBy("term", "block").agg(F.map_from_entries(F.collect_list("entry")).alias("documents"))
    return vocab.select("term_id", "term").join(rows, "term").select(
        "term_id", "term", "block", "documents"
    )


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write ``df`` as CSV with quoting only where a value needs it."""
    df.write.option("sep", sep).option("header", header).option("escape", '"').options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
