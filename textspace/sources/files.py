"""Reading corpora from folder trees of text files and writing frequency files.

A file becomes one row ``(path, text)`` via Spark's binary-file source, which
lists folders in parallel; the path is percent-decoded before it is used for
labels or ordering.  Spark's file sources read no zero-byte files, so these
are added from the file listing, with an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_files(spark: SparkSession, root: str, glob: str = "*.txt", recursive: bool = True) -> DataFrame:
    """``(path, text, n_bytes, modified_at)`` of every file under ``root`` matching ``glob``.

    Contents come from the binary-file source, which lists files in parallel,
    and are decoded as UTF-8 by Spark.  Zero-byte files have an empty text and no
    modification time.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(root)
    )
    plain_path = F.url_decode(F.regexp_replace("path", r"^file:(//)?", "")).alias("path")
    read = raw.select(
        plain_path,
        F.decode("content", "UTF-8").alias("text"),
        F.col("length").alias("n_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    listed = spark.createDataFrame([(name,) for name in raw.inputFiles()], "path string").select(plain_path)
    empty = listed.join(read.select("path"), "path", "left_anti")
    return read.union(empty.select("path", F.lit(""), F.lit(0), F.lit(None)))


def corpus_from_files(files: DataFrame, root: str, collection: str | None = None) -> DataFrame:
    """Shape file rows like ``corpus_files``: doc_id, path, collection, label, text, ...

    ``label`` is the first folder below ``root`` (null for files directly in
    it); ``doc_id`` is a stable hash of the path, so re-reading a folder gives
    the same ids.
    """
    base = root.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    rest = F.when(F.col("path").startswith(base + "/"), F.expr(f"substring(path, {len(base) + 2})"))
    label = F.regexp_extract(rest, r"^([^/]+)/", 1)
    return files.select(
        F.xxhash64("path").alias("doc_id"),
        "path",
        F.lit(collection if collection is not None else base.rsplit("/", 1)[-1]).alias("collection"),
        F.when(label != "", label).alias("label"),
        "text",
        "n_bytes",
        "modified_at",
        F.col("modified_at").alias("ingested_at"),
    )


def write_frequencies(freqs: DataFrame, path: str) -> None:
    """Write ``term;count`` lines without a header, quoting a value only when it needs it."""
    (
        freqs.select("term", F.col("n").cast("string"))
        .write
        .option("sep", ";")
        .option("header", False)
        .option("escape", '"')
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
