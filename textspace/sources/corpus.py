"""Corpus tables: latest versions of files, ordinals in path order, audits, queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textspace.functions.text import is_blank

# Files arriving more than this long after their modification time count as late.
LATE_AFTER = "INTERVAL 24 HOURS"


def latest_versions(files: DataFrame) -> DataFrame:
    """One row per doc_id: its version with the greatest modified_at.

    Redelivered copies of a version are identical, so any copy may be kept.  Rows are
    sorted to be grouped, so they are shuffled first: a task then sorts the texts of one
    small partition, not those of all the files that it read.
    """
    cols = [c for c in files.columns if c not in ("doc_id", "modified_at")]
    agg = files.repartition("doc_id").groupBy("doc_id").agg(
        F.max_by(F.struct(*cols), "modified_at").alias("v"),
        F.max("modified_at").alias("modified_at"),
    )
    return agg.select("doc_id", *[F.col(f"v.{c}").alias(c) for c in cols], "modified_at")


def corpus_texts(files: DataFrame) -> DataFrame:
    """``(doc_id, text)`` of the latest version of each file, null text as empty."""
    latest = latest_versions(files.select("doc_id", "text", "modified_at"))
    return latest.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def version_counts(files: DataFrame) -> DataFrame:
    """``(doc_id, n_versions)``: distinct modified_at values per file."""
    return (
        files.select("doc_id", "modified_at")
        .distinct()
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_versions"))
    )


def with_ordinal(df: DataFrame, order_cols: list[str], name: str = "ordinal") -> DataFrame:
    """``order_cols`` plus their number from 0 in that total order (keys must be unique).

    No single-partition window is used.

    The narrow projection of the order keys is range-partitioned and sorted by
    Spark, each row gets ``monotonically_increasing_id`` (partition index in the
    high bits), and the start offset of every partition comes from a per-partition
    count, which has one row per partition.  The numbered keys are checkpointed
    before they are used twice, so both uses see the same sort.
    """
    from textspace.session import cut_lineage

    keys = df.select(*order_cols).orderBy(*order_cols)
    tagged = cut_lineage(keys.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_row", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_off"),
    ).fillna(0, ["_off"])
    return tagged.join(F.broadcast(offsets), "_part").select(
        *order_cols, (F.col("_off") + F.col("_row")).alias(name)
    )


def documents(files: DataFrame) -> DataFrame:
    """The clean document table of the corpus.

    One row per doc_id at its latest version, numbered by ``ordinal`` in path
    order (binary, then doc_id); a leading byte-order mark is removed; null text
    becomes empty with ``readable`` false; ``n_versions`` counts versions.
    """
    latest = latest_versions(files)
    docs = latest.join(version_counts(files), "doc_id").select(
        "doc_id",
        "path",
        "collection",
        "label",
        F.coalesce(F.regexp_replace("text", "^\\x{feff}", ""), F.lit("")).alias("text"),
        F.col("text").isNotNull().alias("readable"),
        "n_versions",
        "modified_at",
    )
    numbered = with_ordinal(docs.select("doc_id", "path"), ["path", "doc_id"])
    return docs.join(numbered.select("doc_id", "ordinal"), "doc_id").select(
        "doc_id",
        "ordinal",
        "path",
        "collection",
        "label",
        "text",
        "readable",
        "n_versions",
        "modified_at",
    )


def doc_ordinals(files: DataFrame) -> DataFrame:
    """``(doc_id, ordinal, path, label)`` of the latest versions, numbered in path order."""
    latest = latest_versions(files.select("doc_id", "path", "label", "modified_at"))
    numbered = with_ordinal(latest.select("doc_id", "path"), ["path", "doc_id"])
    return latest.join(numbered.select("doc_id", "ordinal"), "doc_id").select(
        "doc_id", "ordinal", "path", "label"
    )


def row_key(files: DataFrame) -> list[Column]:
    """Columns that tell complete rows apart without moving their text.

    ``doc_id`` and ``modified_at`` plus a 64-bit hash of every column: two rows
    with the same key are copies (a collision would need equal doc_id and
    modified_at as well as equal hashes), and counting distinct keys shuffles a
    few bytes per row instead of the whole text.
    """
    return [F.col("doc_id"), F.col("modified_at"), F.xxhash64(*[F.col(c) for c in files.columns]).alias("_row_hash")]


def quarantine(files: DataFrame) -> DataFrame:
    """Latest versions whose text could not be read, with path and reason.

    Only a null flag travels through the shuffle, not the text itself.
    """
    flagged = files.select("doc_id", "path", "n_bytes", "modified_at", F.col("text").isNull().alias("null_text"))
    latest = latest_versions(flagged)
    return latest.where(F.col("null_text")).select(
        "doc_id", "path", "n_bytes", "modified_at", F.lit("unreadable: null text").alias("reason")
    )


def redelivered_count(files: DataFrame) -> DataFrame:
    """One row: input rows minus distinct complete rows, i.e. exact redeliveries."""
    distinct_rows = files.select(*row_key(files)).distinct().agg(F.count("*").alias("distinct_rows"))
    return files.agg(F.count("*").alias("rows")).crossJoin(distinct_rows).select(
        (F.col("rows") - F.col("distinct_rows")).alias("redelivered")
    )


def labeled_files(files: DataFrame) -> DataFrame:
    """Files whose path has a class folder below the collection root.

    ``path_label`` is the first folder of the part of the path after
    ``/data/corpora/<collection>/``, verbatim; ``label_ok`` compares it with the
    label column, two nulls counting as equal.
    """
    latest = latest_versions(files.select("doc_id", "path", "collection", "label", "modified_at"))
    rest = F.regexp_extract("path", r"^/data/corpora/[^/]+/(.*)$", 1)
    folder = F.regexp_extract(rest, r"^([^/]+)/", 1)
    with_label = latest.select(
        "doc_id",
        "path",
        "collection",
        F.when(folder != "", folder).alias("path_label"),
        "label",
    )
    return with_label.where(F.col("path_label").isNotNull()).select(
        "doc_id",
        "path",
        "collection",
        "path_label",
        "label",
        F.col("path_label").eqNullSafe(F.col("label")).alias("label_ok"),
    )


def file_audit(files: DataFrame) -> DataFrame:
    """Per collection: row counts and ingestion problems.

    All counts come from aggregations over the raw rows; ``redelivered`` and
    ``versions`` use distinct complete rows and distinct ``(doc_id, modified_at)``
    pairs computed by separate aggregations and joined on the collection.
    """
    text = F.col("text")
    base = files.groupBy("collection").agg(
        F.count("*").alias("rows"),
        F.count_distinct("doc_id").alias("files"),
        F.count(F.when(text.isNull(), 1)).alias("null_text"),
        F.count(F.when(text == "", 1)).alias("empty_text"),
        F.count(F.when((text != "") & is_blank(text), 1)).alias("blank_text"),
        F.count(
            F.when(F.col("ingested_at") > F.col("modified_at") + F.expr(LATE_AFTER), 1)
        ).alias("late"),
    )
    distinct_rows = (
        files.select("collection", *row_key(files)).distinct().groupBy("collection").agg(F.count("*").alias("_distinct"))
    )
    pairs = (
        files.select("collection", "doc_id", "modified_at")
        .distinct()
        .groupBy("collection")
        .agg(F.count("*").alias("_pairs"))
    )
    return (
        base.join(distinct_rows, "collection")
        .join(pairs, "collection")
        .select(
            "collection",
            "rows",
            "files",
            "null_text",
            "empty_text",
            "blank_text",
            (F.col("rows") - F.col("_distinct")).alias("redelivered"),
            (F.col("_pairs") - F.col("files")).alias("versions"),
            "late",
        )
    )


def clean_queries(queries: DataFrame, default_top_k: int = 10) -> DataFrame:
    """All queries: null text as empty, ``top_k`` defaulted, ``is_empty`` for blank text."""
    text = F.coalesce("text", F.lit(""))
    return queries.select(
        "query_id",
        text.alias("text"),
        F.coalesce(F.col("top_k"), F.lit(default_top_k)).cast("int").alias("top_k"),
        is_blank(text).alias("is_empty"),
    )
