"""Quality scores of texts by compression: which of two dictionaries makes a text smaller."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textspace.session import collect_bounded, cut_lineage

WINDOW_BYTES = 512
DICTIONARY_BYTES = 400_000
SAMPLE_WINDOWS = 16
LEVEL = 3
# Added to a text's length, so that the few bytes of a very short text say little.
LENGTH_PRIOR = 32


def text_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary of what is frequent in ``samples``, or their plain content if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def windows(text: bytes) -> list[bytes]:
    return [text[at : at + WINDOW_BYTES] for at in range(0, len(text), WINDOW_BYTES)]


class SizeDifference:
    """Compares the compressed sizes of whole texts under a dictionary of bad and one of good text.

    A text is compressed in short windows, as a long one would soon be its own dictionary.
    """

    def __init__(self, bad: bytes, good: bytes):
        self.compressors = []
        for content in (bad, good):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)
            )

    def __call__(self, text: bytes | None) -> float:
        """Bytes that the good dictionary saves over the bad one, to a byte of text."""
        parts = windows(text or b"")
        bad, good = (sum(len(c.compress(part)) for part in parts) for c in self.compressors)
        return (bad - good) / (len(text or b"") + LENGTH_PRIOR)


def size_differences(docs: DataFrame, bad: bytes, good: bytes) -> DataFrame:
    """``(doc_id, difference)`` for every row of ``docs (doc_id, text)``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        difference = SizeDifference(bad, good)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = pa.array([difference(text.as_py()) for text in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "difference"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        measure, "doc_id long, difference double"
    )


def fit_logistic(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve of ``labels`` over ``values``, by Newton's method.

    Labels are drawn in slightly from 0 and 1, so that separable values keep a finite slope.
    """
    spread = values.std() or 1.0
    x = np.stack((values / spread, np.ones(len(values))), axis=1)
    positive, negative = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        gradient = x.T @ (weights * (target - p)) - 1e-3 * theta
        curvature = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        theta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(theta[0] / spread), float(theta[1])


def score_quality(docs: DataFrame, labelled: DataFrame, max_examples: int = 4_000) -> DataFrame:
    """``(doc_id, score, difference)`` for every row of ``docs (doc_id, text)``; near 1 for good texts.

    ``labelled (doc_id, quality)`` names good (1) and bad (0) documents.  At most ``max_examples`` of
    each are used, those with the smallest hashes of their id.  Two thirds of them fill the
    dictionaries with up to ``SAMPLE_WINDOWS`` windows a text; on the rest the size difference is
    calibrated to the chance that a text is good, given how common good labels are.

    Whole texts are scored.  Null and empty texts get the score of an even difference.
    Labels other than 0 and 1 are ignored, and labels of unknown documents only tell how common
    good labels are; repeated labels count once, as bad if any says so.  Repeated rows and null
    ids are scored like others.
    With labels of one kind only, every score is the smoothed share of good labels.
    """
    labels = cut_lineage(
        labelled.where("doc_id is not null and quality in (0, 1)")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").cast("int").alias("quality")),
        "quality_labels",
    )
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("quality") == q).orderBy(order, "doc_id").limit(max_examples) for q in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    texts = cut_lineage(
        docs.select(F.col("doc_id").cast("long"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
        .join(chosen, "doc_id")
        .dropDuplicates(["doc_id"])
        .withColumn("fills", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(3)) > 0),
        "quality_texts",
    )
    counts = {row["quality"]: row["count"] for row in labels.groupBy("quality").count().collect()}
    base = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)

    places = F.expr(
        f"""transform(sequence(0, {SAMPLE_WINDOWS - 1}), i -> substring(text, int(1 + i *
        greatest({WINDOW_BYTES}, (octet_length(text) - {WINDOW_BYTES}) div {SAMPLE_WINDOWS - 1})), {WINDOW_BYTES}))"""
    )
    samples = collect_bounded(
        texts.where("fills").select("quality", places.alias("parts")).orderBy(F.xxhash64("parts")),
        2 * max_examples,
        "the labelled sample",
    )
    parts = [[bytes(part) for row in samples if row["quality"] == q for part in row["parts"] if part] for q in (0, 1)]
    if not (parts[0] and parts[1]):
        return docs.select(F.col("doc_id").cast("long"), F.lit(base).alias("score"), F.lit(0.0).alias("difference"))
    bad, good = map(text_dictionary, parts)

    measured = size_differences(texts.where("not fills"), bad, good).join(chosen, "doc_id").orderBy("doc_id").collect()
    values, kinds = (np.array([row[name] for row in measured], float) for name in ("difference", "quality"))
    shares = np.array([1 - base, base]) / np.maximum(np.bincount(kinds.astype(int), minlength=2), 1)
    slope, intercept = fit_logistic(values, kinds, len(kinds) * shares[kinds.astype(int)])
    curve = 1 / (1 + F.exp(-(slope * F.col("difference") + intercept)))
    return size_differences(docs, bad, good).select("doc_id", curve.alias("score"), "difference")
