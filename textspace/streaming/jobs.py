"""Structured Streaming jobs over arriving corpus files and queries.

Each job reads a file source (a folder or glob of Parquet files, new files
being new rows) and processes micro-batches with ``foreachBatch``.  Every run
of a batch writes its results to new folders named by the batch id and an
attempt id, then a commit marker; readers take one committed attempt per
batch.  The stream's checkpoint records which batches are done, so a restart
resumes where it stopped, a replayed batch deletes nothing, and no row is lost
or counted twice.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textspace.plans.search_index import write_postings
from textspace.session import broadcast_if_small, work_dir
from textspace.sources.corpus import LATE_AFTER, clean_queries
from textspace.streaming.index_state import IndexStore

log = logging.getLogger("textspace")

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Run ``handler(batch, batch_id)`` over everything available, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def new_attempt() -> str:
    """A fresh attempt id: each run of a micro-batch writes to its own folders."""
    return "a" + uuid.uuid4().hex


def _write_batch(df: DataFrame, out: str, name: str, batch_id: int, attempt: str) -> None:
    """Write one attempt of a micro-batch's output to a folder of its own."""
    df.write.parquet(f"{out}/{name}/batch={batch_id}/attempt={attempt}")


def _commit(spark: SparkSession, out: str, batch_id: int, attempt: str) -> None:
    """Mark an attempt complete; it is written after all of the attempt's outputs."""
    spark.createDataFrame([(True,)], "done boolean").write.parquet(f"{out}/_done/batch={batch_id}/attempt={attempt}")


def _read_batches(spark: SparkSession, out: str, name: str, schema: str, before: int | None = None) -> DataFrame:
    """Union of the committed attempts of ``name`` (one per batch), optionally only batches before one.

    A batch replayed after a failure may leave an uncommitted attempt, or (when
    the failure came after its commit) a second committed one; the attempt
    with the smallest id is read, so each batch counts exactly once.
    """
    empty = spark.createDataFrame([], schema + ", batch bigint")
    try:
        done = spark.read.parquet(f"{out}/_done")
        data = spark.read.parquet(f"{out}/{name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
    chosen = done.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    if before is not None:
        chosen = chosen.where(F.col("batch") < before)
    return data.join(chosen, ["batch", "attempt"], "left_semi").drop("attempt")


# --- arrival audit ------------------------------------------------------------------


AUDIT_DELTA = "collection string, day date, rows bigint, late bigint"
ARRIVALS = "doc_id bigint, ingested_at timestamp, collection string, day date"


def ingest_audit_stream(
    spark: SparkSession, source: str, schema: T.StructType, out: str, max_files: int | None = None
) -> DataFrame:
    """Files arriving per collection and UTC day of ingestion: rows, new files and late rows.

    State is two append-only tables keyed by batch: ``arrivals`` (each doc_id's
    earliest arrival in the batch) and ``counts`` (per-batch counts).  A file is new on
    the day of its earliest arrival over all batches, whatever their order; a late row (ingested more than 24 hours after
    modification) is counted, never dropped.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        rows = batch.select(
            "doc_id",
            "collection",
            "ingested_at",
            utc_day(F.col("ingested_at")).alias("day"),
            (F.col("ingested_at") > F.col("modified_at") + F.expr(LATE_AFTER)).alias("late"),
        )
        first = rows.groupBy("doc_id").agg(F.min(F.struct("ingested_at", "collection", "day")).alias("f"))
        _write_batch(first.select("doc_id", "f.*"), out, "arrivals", batch_id, attempt)
        delta = rows.groupBy("collection", "day").agg(
            F.count("*").alias("rows"), F.count(F.when(F.col("late"), 1)).alias("late")
        )
        _write_batch(delta, out, "counts", batch_id, attempt)
        _commit(spark, out, batch_id, attempt)

    _run(file_stream(spark, source, schema, max_files), handle, f"{out}/_checkpoint")
    counts = _read_batches(spark, out, "counts", AUDIT_DELTA)
    arrivals = _read_batches(spark, out, "arrivals", ARRIVALS)
    first = arrivals.groupBy("doc_id").agg(F.min(F.struct("ingested_at", "collection", "day")).alias("f"))
    new = first.groupBy("f.collection", "f.day").agg(F.count("*").alias("new_files"))
    # Every day with a first arrival has rows.
    days = counts.groupBy("collection", "day").agg(
        F.sum("rows").cast("long").alias("rows"), F.sum("late").cast("long").alias("late")
    )
    return days.join(new, ["collection", "day"], "left").select(
        "collection", "day", "rows", F.coalesce("new_files", F.lit(0)).cast("long").alias("new_files"), "late"
    )


# --- index maintenance ----------------------------------------------------------------


def index_update_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    stop_words: DataFrame,
    out: str,
    max_files: int | None = None,
) -> DataFrame:
    """Keep a TF-IDF index current while corpus files arrive.

    Each micro-batch is merged into an :class:`IndexStore` as version
    ``batch_id + 1``: newer versions replace indexed documents, older or
    repeated rows change nothing, and df and idf are updated after the batch.
    A replayed batch finds its version committed and is skipped, or rewrites
    its uncommitted folders.
    """
    store = IndexStore(spark, f"{out}/index", stop_words)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, version=batch_id + 1)

    _run(file_stream(spark, source, schema, max_files), handle, f"{out}/_checkpoint")
    return store.index()


# --- query answering --------------------------------------------------------------------


def query_search_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    index: DataFrame,
    idf: DataFrame,
    norms: DataFrame,
    stop_words: DataFrame,
    out: str,
    max_files: int | None = None,
) -> DataFrame:
    """Answer arriving queries against a fixed index; hits are appended per batch.

    ``index`` ``(doc_id, term, w)``, ``idf`` ``(term, df, idf)`` and ``norms``
    ``(doc_id, ss)`` should be read from written tables so every batch reuses
    them.  They are laid out as a search index when the stream starts, so a batch reads only
    the strongest postings of its terms.  Returns all hits ``(query_id, doc_id, score, rank)``.
    """
    weighted = index.select("doc_id", "term", "w").join(broadcast_if_small(idf.select("term", "idf")), "term")
    corpus = write_postings(weighted, norms, work_dir(spark, "stream_postings"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        queries = clean_queries(batch)
        max_k = queries.agg(F.max("top_k")).collect()[0][0] or 0
        found = corpus.search(queries, stop_words, int(max_k))
        hits = found.join(queries.select("query_id", "top_k"), "query_id")
        attempt = new_attempt()
        answered = hits.where(F.col("rank") <= F.col("top_k")).select("query_id", "doc_id", "score", "rank")
        _write_batch(answered, out, "hits", batch_id, attempt)
        _commit(spark, out, batch_id, attempt)

    _run(file_stream(spark, source, schema, max_files), handle, f"{out}/_checkpoint")
    hits = _read_batches(spark, out, "hits", "query_id bigint, doc_id bigint, score double, rank int")
    return hits.select("query_id", "doc_id", "score", "rank")
