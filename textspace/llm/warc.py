"""Web archives: WARC files of pages, and one index of all captures merged from the runs of the single files."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textspace.llm.url_filter import url_host
from textspace.session import broadcast_if_small, cut_lineage

END = "\r\n\r\n"
MIN_REVISIT_BYTES = 1_000
RECORDS_PER_FILE = 50_000
CAPTURE_SCHEMA = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, file string"
)
KEY = ["url_key", "captured_at", "page_id"]


def url_key(url: Column) -> Column:
    """The host's parts in reverse order, then path and query, so that captures of a site sort together."""
    host = url_host(url)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(host == "", F.coalesce(url, F.lit(""))).otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    )


def _first_line(run: str) -> str:
    """Every record starts with this; no payload holds it, as its id is new with each write."""
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{run}>\r\n"


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line breaks and blanks are percent-encoded."""
    for char in " \t\r\n":
        value = F.replace(value, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _page_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id, F.lit(">"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a WARC record for every row of ``pages (page_id, url, html)`` to files in the new folder ``path``.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest
    page_id is written whole, the others as revisits of it.  ``captured_at`` (an ISO 8601
    string), where there is such a column, gives the capture times; else all pages
    have the time of the write.  A null html is an empty payload, a null url gives no target.
    Rows without a page_id are written whole, and so are repeated rows of a response.
    """
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captured = F.coalesce(F.col("captured_at"), F.lit(now)) if "captured_at" in pages.columns else F.lit(now)
    records = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"), captured.alias("captured_at")
    ).withColumns({"n_bytes": F.octet_length("html").cast("long"), "digest": F.sha1("html")})
    copied = cut_lineage(
        records.where(F.col("n_bytes") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "response_id"),
        "copied_payloads",
    )
    records = records.join(broadcast_if_small(copied), "digest", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("response_id"), F.lit(False))
    text = F.concat(
        F.lit(_first_line(run := str(uuid.uuid4()))),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _page_name(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        _field("WARC-Date", F.col("captured_at")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("WARC-Payload-Length", F.col("n_bytes").cast("string")),
        _field("WARC-Refers-To", F.when(revisit, _page_name(F.col("response_id").cast("string")))),
        _field("Content-Length", F.when(revisit, "0").otherwise(F.col("n_bytes").cast("string"))),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    records.select(text).write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files below ``path``: header fields, ``payload`` and ``file``.

    Files are split between tasks at the first line that all records of one write share.
    """
    head = spark.read.text(path).where(F.col("value").startswith("WARC-Warcinfo-ID: <urn:uuid:")).first()
    run = head["value"].strip()[len("WARC-Warcinfo-ID: <urn:uuid:") : -1] if head else "none"
    raw = spark.read.option("lineSep", _first_line(run)).text(path).where("value <> ''")
    fields = F.substring_index("value", END, 1)
    field = lambda name: F.nullif(F.regexp_extract(F.concat(F.lit("\r\n"), "fields"), f"\r\n{name}: ([^\r]*)", 1), F.lit(""))
    page = lambda name: F.regexp_extract(field(name), "<urn:page:([0-9-]+)>", 1)
    return (
        raw.select("value", fields.alias("fields"), F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file"))
        .withColumn("payload", F.expr("substring(value, length(fields) + 5, length(value) - length(fields) - 8)"))
        .select(
            field("WARC-Type").alias("record_type"),
            page("WARC-Record-ID").try_cast("long").alias("page_id"),
            field("WARC-Date").alias("captured_at"),
            field("WARC-Target-URI").alias("url"),
            F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("digest"),
            field("WARC-Payload-Length").cast("long").alias("n_bytes"),
            page("WARC-Refers-To").try_cast("long").alias("refers_to"),
            "payload",
            "file",
        )
    )


def merge_runs(runs: Sequence[Sequence], key: Callable = lambda item: item) -> Iterator:
    """Merge sorted runs with a loser tree.

    Every inner node keeps the run that lost there, so after each item only the
    matches on the path from its run to the root are played again.  Equal keys
    come in the order of the runs.
    """
    count, at = len(runs), [0] * len(runs)

    def current(run: int) -> tuple:
        return (0, key(runs[run][at[run]]), run) if at[run] < len(runs[run]) else (1, None, run)

    def wins(a: tuple, b: tuple) -> bool:
        return a[0] < b[0] or a[0] == b[0] == 0 and (a[1], a[2]) < (b[1], b[2])

    losers: list = [None] * count
    best = None
    for run in range(count):
        best, node = current(run), (run + count) // 2
        while node and losers[node] is not None:
            if wins(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2
        if node:
            losers[node] = best
    while best and not best[0]:
        run = best[2]
        yield runs[run][at[run]]
        at[run] += 1
        best, node = current(run), (run + count) // 2
        while node:
            if wins(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def index_runs(records: DataFrame) -> DataFrame:
    """The captures of each reading task, sorted by URL key and time, with their ``run`` and ``place`` in it.

    Sizes and digests of responses are taken from the payload itself.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            places = pa.array(range(place, place + batch.num_rows), pa.int64())
            place += batch.num_rows
            yield batch.append_column("run", pa.array([run] * batch.num_rows, pa.int32())).append_column("place", places)

    whole = F.col("record_type") == "response"
    captures = records.select(
        F.coalesce(url_key(F.col("url")), F.lit("")).alias("url_key"),
        "captured_at",
        "page_id",
        F.when(whole, F.octet_length("payload")).otherwise(F.col("n_bytes")).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha1("payload")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "file",
    )
    return captures.sortWithinPartitions(*KEY).mapInArrow(number, f"{CAPTURE_SCHEMA}, run int, place long")


def merge_index(runs: DataFrame) -> DataFrame:
    """One capture history in the order of URL key, time and page_id, across all partitions.

    Key ranges are dealt to tasks; each merges the slices that the runs have in its
    range.  The range key includes time and page_id, so a URL with very many captures is
    spread over several tasks.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not received:
            return
        slices = pa.Table.from_batches(received)
        keys = list(zip(*(slices.column(name).to_pylist() for name in ("url_key", "captured_at"))))
        keys = [(*key, page is not None, page or 0) for key, page in zip(keys, slices.column("page_id").to_pylist())]
        run_of = slices.column("run").to_pylist()
        starts = [i for i in range(len(run_of)) if i == 0 or run_of[i] != run_of[i - 1]]
        parts = [range(a, b) for a, b in zip(starts, [*starts[1:], len(run_of)])]
        order = list(merge_runs(parts, keys.__getitem__))
        yield from slices.take(pa.array(order, pa.int64())).drop_columns(["run", "place"]).to_batches()

    dealt = runs.repartitionByRange(*KEY).sortWithinPartitions("run", "place")
    return dealt.mapInArrow(merge, CAPTURE_SCHEMA)


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """The merged index of all archives below ``path``."""
    return merge_index(cut_lineage(index_runs(read_archives(spark, path)), "capture_runs"))
