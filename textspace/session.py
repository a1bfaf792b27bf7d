"""Session-level helpers: shared work folders, checkpoints and size-checked broadcasts."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("textspace")

# Upper bound on rows of a side that may be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor sees.  Only
    in local mode, where driver and executors share one machine, is a fresh
    temporary folder taken when the setting is missing.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="textspace-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's written tables."""
    return f"{checkpoint_root(spark)}/textspace/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint root and read it back.

    The result has no lineage to recompute: a lost executor re-reads the written
    files instead of repeating the work.  Unlike ``DataFrame.checkpoint``, which
    computes its input once for the action and again for the write, the input
    is computed exactly once.
    """
    return write_and_read(df, work_dir(df.sparkSession, name))


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a new folder) and return the written table."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bounded_rows(df: DataFrame, max_rows: int) -> int | None:
    """Row count of ``df`` when it is at most ``max_rows``, else None.

    Only ``max_rows + 1`` rows are ever counted, so the check is cheap on big inputs.
    """
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking that it has at most ``max_rows`` rows.

    Larger inputs are returned unhinted, so the planner falls back to a shuffle
    join (with adaptive skew handling) instead of shipping them to every executor.
    """
    if bounded_rows(df, max_rows) is not None:
        return F.broadcast(df)
    log.info("side exceeds %d rows; not broadcast", max_rows)
    return df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small parameter table, refusing when it exceeds ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
