"""A TF-IDF index that is kept current by merging batches of files.

The store lives under one root folder (shared storage on a cluster).  Each merge appends one
segment and publishes the index:

* ``segments/<segment>/docs``: ``(doc_id, modified_at)`` of the documents the merge added or replaced.
* ``segments/<segment>/counts``: their term counts ``(doc_id, term, n, tf)``.
* ``segments/<segment>/df``: ``(term, d)``, by how much the merge changed document frequencies.
* ``index/<segment>``: the whole index ``(doc_id, term, n, tf, df, idf, weight)`` after the merge.
* ``_commits/v=<v>/a=<attempt>``: the live segments ``(place, segment, level)`` and the name of the
  published index; written last, and an attempt without it is ignored.

Counts and document versions are never rewritten by a merge.  When ``FAN_IN`` segments of one
level have gathered, they are compacted into one of the next level, so their number grows
with the logarithm of the merges and each row is copied once a level.  Every attempt
writes new folders, so merging version ``v`` again after a failure deletes nothing; a committed version
is not merged twice.  Published indexes of earlier versions stay readable.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textspace.operators.analysis import analyze
from textspace.operators.weighting import idf_from_df, log_tf, raw_tf, tfidf
from textspace.session import write_and_read
from textspace.sources.corpus import latest_versions

log = logging.getLogger("textspace")

FAN_IN = 8
TABLES = {
    "docs": "doc_id bigint, modified_at timestamp",
    "counts": "doc_id bigint, term string, n bigint, tf double",
    "df": "term string, d bigint",
}
INDEX = ["doc_id", "term", "n", "tf", "df", "idf", "weight"]


class IndexStore:
    """Versioned sparse index under ``root``; ``stop_words`` drives the analysis."""

    def __init__(self, spark: SparkSession, root: str, stop_words: DataFrame, stop_lang: str = "en"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stop_words = stop_words
        self.stop_lang = stop_lang

    # -- versions -------------------------------------------------------------------

    def _commits(self) -> DataFrame | None:
        """The rows of all commits, or None before the first."""
        try:
            return self.spark.read.parquet(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def committed(self) -> list[int]:
        """Committed version numbers, ascending."""
        commits = self._commits()
        return [] if commits is None else sorted(int(row["v"]) for row in commits.select("v").distinct().collect())

    def current(self) -> int:
        """The newest committed version, 0 before the first merge."""
        commits = self._commits()
        return 0 if commits is None else int(commits.agg(F.max("v")).first()[0] or 0)

    def _manifest(self, version: int) -> list:
        """The live segments of a committed version, oldest first: ``(segment, level, published)``.

        A version retried after a failure may have a second committed attempt; the
        smallest attempt id is the one read.
        """
        rows = self._commits().where(F.col("v") == version)
        return rows.join(rows.agg(F.min("a").alias("a")), "a", "left_semi").orderBy("place").collect()

    def segments(self, version: int) -> list[tuple[str, int]]:
        """Live segments of a version and their levels, oldest first."""
        return [(row["segment"], row["level"]) for row in self._manifest(version)] if version else []

    def _read(self, name: str, segments: list[tuple[str, int]]) -> DataFrame:
        """A table of the given segments, with ``place``, the segment's position in age."""
        parts = [
            self.spark.read.schema(TABLES[name]).parquet(f"{self.root}/segments/{segment}/{name}").withColumn("place", F.lit(i))
            for i, (segment, _) in enumerate(segments)
        ]
        found = self.spark.createDataFrame([], TABLES[name] + ", place int")
        for part in parts:
            found = found.unionByName(part)
        return found

    def _live(self, segments: list[tuple[str, int]]) -> DataFrame:
        """``(doc_id, modified_at, place)``: the newest version of each document and the segment that holds it."""
        newest = F.max(F.struct("place", "modified_at")).alias("newest")
        return self._read("docs", segments).groupBy("doc_id").agg(newest).select("doc_id", "newest.*")

    def _live_counts(self, segments: list[tuple[str, int]], docs: DataFrame | None = None) -> DataFrame:
        live = self._live(segments) if docs is None else docs
        return self._read("counts", segments).join(live, ["doc_id", "place"], "left_semi").drop("place")

    # -- merge ----------------------------------------------------------------------

    def merge(self, batch: DataFrame, version: int | None = None) -> int:
        """Merge rows shaped like ``corpus_files`` and commit them as ``version``.

        Only a version with a greater modified_at than the indexed one replaces
        it; repeated or older rows change nothing.  Returns the version number.
        """
        committed = self.committed()
        if version is None:
            version = (committed[-1] if committed else 0) + 1
        if version in committed:
            log.info("index version %d already committed; batch skipped", version)
            return version
        segments = self.segments(max([v for v in committed if v < version], default=0))
        segment = uuid.uuid4().hex
        self._append(batch, segments, segment)
        segments = self._compact([*segments, (segment, 0)])
        self._publish(segments, segment)
        manifest = [(i, name, level, segment) for i, (name, level) in enumerate(segments)]
        schema = "place int, segment string, level int, published string"
        self.spark.createDataFrame(manifest, schema).write.parquet(f"{self.root}/_commits/v={version}/a=a{segment}")
        return version

    def _append(self, batch: DataFrame, segments: list[tuple[str, int]], segment: str) -> None:
        """Write the documents of ``batch`` that are new or newer than the indexed ones as a segment."""
        folder = f"{self.root}/segments/{segment}"
        latest = latest_versions(batch.select("doc_id", "text", "modified_at"))
        known = self._live(segments).select("doc_id", F.col("modified_at").alias("known_at"), "place")
        changed = write_and_read(
            latest.join(known, "doc_id", "left")
            .where(F.col("known_at").isNull() | (F.col("modified_at") > F.col("known_at")))
            .select("doc_id", "modified_at", F.coalesce("text", F.lit("")).alias("text"), "place"),
            f"{folder}/changed",
        )
        changed.select("doc_id", "modified_at").write.parquet(f"{folder}/docs")
        terms = analyze(changed.select("doc_id", "text"), self.stop_words, self.stop_lang)
        counts = write_and_read(raw_tf(terms).withColumn("tf", log_tf(F.col("n"))), f"{folder}/counts")
        replaced = self._live_counts(segments, changed.where("place is not null").select("doc_id", "place"))
        changes = counts.select("term", F.lit(1).alias("d")).unionByName(replaced.select("term", F.lit(-1).alias("d")))
        changes.groupBy("term").agg(F.sum("d").alias("d")).where("d <> 0").write.parquet(f"{folder}/df")

    def _compact(self, segments: list[tuple[str, int]]) -> list[tuple[str, int]]:
        """Replace the newest ``FAN_IN`` segments by one of the next level while they share a level."""
        while len(segments) >= FAN_IN and len({level for _, level in segments[-FAN_IN:]}) == 1:
            old, level = segments[-FAN_IN:], segments[-1][1] + 1
            name = uuid.uuid4().hex
            folder = f"{self.root}/segments/{name}"
            self._live(old).select("doc_id", "modified_at").write.parquet(f"{folder}/docs")
            self._live_counts(old).write.parquet(f"{folder}/counts")
            self._read("df", old).groupBy("term").agg(F.sum("d").alias("d")).where("d <> 0").write.parquet(f"{folder}/df")
            segments = [*segments[:-FAN_IN], (name, level)]
        return segments

    def _publish(self, segments: list[tuple[str, int]], name: str) -> None:
        """Write the whole index with the idf and weights of all indexed documents."""
        n_docs = self._live(segments).agg(F.count("*")).scalar()
        df = self._read("df", segments).groupBy("term").agg(F.sum("d").alias("df")).where("df > 0")
        index = tfidf(self._live_counts(segments), idf_from_df(df, n_docs)).select(INDEX)
        index.write.parquet(f"{self.root}/index/{name}")

    # -- reading --------------------------------------------------------------------

    def index(self, version: int | None = None) -> DataFrame:
        """``(doc_id, term, n, tf, df, idf, weight)``: the index as the merge of a version published it."""
        v = self.current() if version is None else version
        if v == 0:
            return self.spark.createDataFrame([], TABLES["counts"] + ", df bigint, idf double, weight double").select(INDEX)
        return self.spark.read.parquet(f"{self.root}/index/{self._manifest(v)[0]['published']}")

    def documents(self, version: int | None = None) -> DataFrame:
        """``(doc_id, modified_at)``: the indexed version of every document."""
        v = self.current() if version is None else version
        return self._live(self.segments(v)).select("doc_id", "modified_at")
