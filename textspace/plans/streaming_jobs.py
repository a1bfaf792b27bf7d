"""Streaming jobs over the folder's tables, each table read as a stream of its file.

In production the source is a landing folder that receives new Parquet files;
here the table file itself is the stream's only file.  Each job keeps its
checkpoint and state under ``out_dir`` (default: a new folder under
``spark.checkpoint.dir``); running it again with the same ``out_dir`` resumes.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textspace.plans.common import english_stops, load_corpus_index, table
from textspace.session import work_dir
from textspace.streaming import jobs


def table_source(folder: str, name: str) -> str:
    """A file-source path matching exactly the table's file (a glob, since a stream reads folders)."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def streaming_ingest_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Arriving corpus files per collection and UTC ingestion day: rows, new files, late rows."""
    schema = table(spark, folder, "corpus_files").schema
    out = out_dir or work_dir(spark, "streaming_ingest_audit")
    return jobs.ingest_audit_stream(spark, table_source(folder, "corpus_files"), schema, out)


def streaming_index_update(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The TF-IDF index kept current from the stream of corpus files."""
    schema = table(spark, folder, "corpus_files").schema
    out = out_dir or work_dir(spark, "streaming_index_update")
    return jobs.index_update_stream(
        spark, table_source(folder, "corpus_files"), schema, english_stops(spark, folder), out
    )


def _fixed_index(spark: SparkSession, folder: str, out: str) -> str:
    """Folder of the index that queries are answered from: written by the first run, found again by later ones."""
    try:
        return f"{out}/corpus/{spark.read.parquet(f'{out}/corpus_written').agg(F.min('name')).first()[0]}"
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    idx = load_corpus_index(spark, folder)
    name = uuid.uuid4().hex
    corpus = f"{out}/corpus/{name}"
    idx.index.select("doc_id", "term", "w").write.parquet(f"{corpus}/index")
    idx.idf.write.parquet(f"{corpus}/idf")
    idx.norms.select("doc_id", "ss").write.parquet(f"{corpus}/norms")
    # Written last, so an index left by a run that failed is never used.
    spark.createDataFrame([(name,)], "name string").write.parquet(f"{out}/corpus_written")
    return corpus


def streaming_query_search(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hits of queries answered as they arrive, against the index of the whole corpus at the first run."""
    out = out_dir or work_dir(spark, "streaming_query_search")
    corpus = _fixed_index(spark, folder, out)
    schema = table(spark, folder, "search_queries").schema
    return jobs.query_search_stream(
        spark,
        table_source(folder, "search_queries"),
        schema,
        spark.read.parquet(f"{corpus}/index"),
        spark.read.parquet(f"{corpus}/idf"),
        spark.read.parquet(f"{corpus}/norms"),
        english_stops(spark, folder),
        out,
    )
