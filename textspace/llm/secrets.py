"""Credentials in texts: candidate strings, kept or dismissed by a random forest trained on labelled findings."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textspace.session import broadcast_if_small, cut_lineage

MIN_LENGTH = 12
NEIGHBOUR_CHARS = 60
WORD_BUCKETS = 48
PATH_BUCKETS = 16
TELLING = re.compile("[0-9]|(?:AKIA|ASIA)[A-Z]{16}")
CANDIDATE = re.compile("[A-Za-z0-9+/_-]+")
CANDIDATE_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")
WORD = re.compile(r"[^\W\d_]+")
# Words that are common in harmless identifiers and placeholders.
DICTIONARY = (
    "account article build chapter changeme commit copy date demo document draft dummy edition example "
    "file final image index invoice issue item model month number order page part photo placeholder "
    "product release report revision sample section serial series status table test track update user "
    "version video volume week your"
).split()
# Formats that name themselves: access key ids and tokens with a fixed prefix, or a value assigned to a telling name.
KNOWN_PREFIX = (
    r"((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}"
    r"|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"
)
SECRET_FORMAT = f"^{KNOWN_PREFIX}$"
ASSIGNMENT = r"(?i)(password|passwd|pwd|secret|token|api_?key)[\"']?\s*[:=]\s*"
SECRET_NAME = ASSIGNMENT + r"[\"']?$"
PREFIXED = re.compile(KNOWN_PREFIX)
# A value in quotes ends at the closing one, any other at a space, quote or angle bracket.
ASSIGNED = re.compile(ASSIGNMENT + r"""(?:"(?P<double>[^"\n]+)"|'(?P<single>[^'\n]+)'|["']?(?P<bare>[^\s"'<>]+))""")
# Plain numbers, dates, UUIDs, and checksums that are called so.
HARMLESS_FORMAT = r"^([0-9]+([-/][0-9]+)*|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})$"
HARMLESS_NAME = r"(?i)(sha-?[0-9]*|md5|checksum|commit|revision|etag)[\"']?\s*[:= ]\s*[\"']?$"
# In prose a colon, a space and a plain word may follow a telling name: "The secret: patience."
PLAIN_WORD = r"^\p{L}?\p{Ll}+[.,;:!?)]*$"
PROSE_NAME = r":\s+$"
FINDING_SCHEMA = "doc_id long, start int, candidate string, before string, features array<double>"


def _runs_in(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every run of at least 12 letters, digits and ``+ / _ -``.

    A run needs a digit, unless it holds an access key id without one.
    """
    end = 0
    while sign := TELLING.search(text, end):
        start = sign.start()
        while start > end and text[start - 1] in CANDIDATE_CHARS:
            start -= 1
        end = CANDIDATE.match(text, start).end()
        if end - start >= MIN_LENGTH:
            yield start, end


def candidates_in(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every string that may be a secret, in order; those that overlap are one.

    These are long runs with a digit, strings with a known prefix, and whatever is
    assigned to a telling name, however short and of whichever characters.
    """
    spans = [*_runs_in(text), *(match.span() for match in PREFIXED.finditer(text))]
    spans += [match.span(match.lastgroup) for match in ASSIGNED.finditer(text)]
    start = end = 0
    for first, last in sorted(spans):
        if first >= end:
            if end:
                yield start, end
            start = first
        end = max(end, last)
    if end:
        yield start, end


def _kind(char: str) -> str:
    return "a" if char.islower() else "A" if char.isupper() else "9" if char.isdigit() else "-"


def features_of(candidate: str, before: str, after: str, path: str, dictionary: list[str]) -> list[float]:
    """Length, character transitions, dictionary coverage, and hashed path and neighbouring words.

    Transitions are the shares of neighbouring characters that go from one kind
    (lower case, upper case, digit, sign) to another.
    """
    kinds = [_kind(char) for char in candidate]
    steps = list(zip(kinds, kinds[1:]))
    lower, covered = candidate.lower(), 0
    for word in dictionary:
        covered += lower.count(word) * len(word)
    shares = [steps.count((a, b)) / max(len(steps), 1) for a in "aA9-" for b in "aA9-"]
    words, paths = [0.0] * WORD_BUCKETS, [0.0] * PATH_BUCKETS
    for word in WORD.findall(before.lower())[-2:] + WORD.findall(after.lower())[:1]:
        words[zlib.crc32(word.encode()) % WORD_BUCKETS] += 1.0
    for part in re.split(r"[/\\.]", path.lower()):
        paths[zlib.crc32(part.encode()) % PATH_BUCKETS] += 1.0
    size = len(candidate)
    return [float(size), len(set(candidate)) / size, min(covered / size, 1.0), *shares, *words, *paths]


def find_candidates(docs: DataFrame, path_column: str = "source", dictionary: list[str] = DICTIONARY) -> DataFrame:
    """Every candidate of every whole text: ``doc_id, start, candidate, before, features``."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, path in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("path")):
                text = text.as_py() or ""
                for start, end in candidates_in(text):
                    before, after = text[max(start - NEIGHBOUR_CHARS, 0) : start], text[end : end + NEIGHBOUR_CHARS]
                    found = features_of(text[start:end], before, after, path.as_py() or "", dictionary)
                    rows.append((doc_id, start, text[start:end], before, found))
            types = (pa.int64(), pa.int32(), pa.string(), pa.string(), pa.list_(pa.float64()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "candidate", "before", "features"])

    path = F.col(path_column).cast("string") if path_column in docs.columns else F.lit("")
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), path.alias("path"))
    return narrow.mapInArrow(of_batches, FINDING_SCHEMA)


def format_label(candidate: Column, before: Column) -> Column:
    """1 for a string of a known secret format or name, 0 for a harmless one, null where the form does not tell.

    A name in prose makes no secret of a plain word; an assignment with an equals sign or quotes does.
    """
    harmless = candidate.rlike(HARMLESS_FORMAT) | before.rlike(HARMLESS_NAME)
    named = before.rlike(SECRET_NAME)
    return (
        F.when(candidate.rlike(SECRET_FORMAT), 1)
        .when(named & before.rlike(PROSE_NAME) & candidate.rlike(PLAIN_WORD), 0)
        .when(named, 1)
        .when(harmless, 0)
    )


def secret_probability(found: DataFrame, labelled: DataFrame, max_labelled: int, trees: int, depth: int) -> DataFrame:
    """``found`` with ``probability``, from a random forest fitted on ``labelled (features, label)``.

    Equal findings count once, so that copies leave room for the others.
    """
    sample = cut_lineage(
        labelled.select("features", "label")
        .distinct()
        .orderBy(F.xxhash64("features"), "label")
        .limit(max_labelled)
        .select("features", F.col("label").cast("double")),
        "secret_labels",
    )
    classes = [row["label"] for row in sample.select("label").distinct().collect()]
    if len(classes) < 2:
        return found.withColumn("probability", F.lit(classes[0] if classes else 1.0))
    forest = RandomForestClassifier(
        featuresCol="vector", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7
    )
    model = forest.fit(sample.select("label", array_to_vector("features").alias("vector")))
    judged = model.transform(found.withColumn("vector", array_to_vector("features")))
    columns = [judged[c] for c in found.columns]
    return judged.select(*columns, vector_to_array(judged["probability"])[1].alias("probability"))


def scan_secrets(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    path_column: str = "source",
    max_labelled: int = 20_000,
    trees: int = 30,
    depth: int = 8,
) -> DataFrame:
    """Every candidate string of ``docs (doc_id, text)`` with the probability that it is a secret.

    ``labelled (doc_id, start, label)`` holds reviewed findings of these documents, 1
    for a secret and 0 for a false positive.  Without it, candidates whose format
    or name tells what they are serve as labels.  The forest is fitted on at most
    ``max_labelled`` different findings, those with the smallest hashes.  With labels of one kind
    only, every candidate gets that label; without any, every candidate counts as a secret.

    Returns ``doc_id, start`` (from 0, in characters), ``length, candidate, probability, is_secret``.
    Null and empty texts have no candidates; repeated rows repeat theirs; a row
    without a doc_id keeps it null; a missing or null path is empty; other columns are ignored.
    """
    found = cut_lineage(find_candidates(docs, path_column), "secret_candidates")
    if labelled is None:
        known = found.select("features", format_label(F.col("candidate"), F.col("before")).alias("label"))
    else:
        reviewed = labelled.groupBy("doc_id", "start").agg(F.max("label").alias("label"))
        known = found.join(reviewed, ["doc_id", "start"]).select("features", "label")
    scored = secret_probability(found, known.where("label in (0, 1)"), max_labelled, trees, depth)
    return scored.select(
        "doc_id",
        "start",
        F.length("candidate").alias("length"),
        "candidate",
        "probability",
        (F.col("probability") >= 0.5).alias("is_secret"),
    )


def redact_secrets(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret of ``found`` replaced by ``mark`` in the document that holds it.

    Long secrets with a digit and those with a known prefix are replaced wherever they
    occur in the document, others only where they were found, as they may be plain words.
    All rows and columns stay; ``n_chars``, where there is one, follows the new text.
    """
    place = F.struct("start", F.length("candidate").alias("length"), "candidate")
    by_document = cut_lineage(
        found.where("is_secret").groupBy("doc_id").agg(F.collect_set(place).alias("secrets")), "secrets"
    )
    last_first = F.reverse(F.array_sort("secrets"))
    unmistakable = F.filter("secrets", lambda secret: _is_unmistakable(secret["candidate"]))
    longest_first = F.reverse(F.array_sort(F.array_distinct(F.transform(unmistakable, _with_length))))
    secrets = by_document.select(
        F.col("doc_id").alias("found_in"), last_first.alias("found_places"), longest_first.alias("found_secrets")
    )
    secrets = broadcast_if_small(secrets)
    joined = docs.join(secrets, docs["doc_id"].eqNullSafe(secrets["found_in"]), "left")

    def replace_at(text: Column, secret: Column) -> Column:
        start, length = secret["start"], secret["length"]
        rest = F.substring(text, start + length + 1, F.length(text))
        # Rows that share a doc_id may have other texts.
        same = F.substring(text, start + 1, length) == secret["candidate"]
        return F.when(same, F.concat(F.substring(text, F.lit(1), start), F.lit(mark), rest)).otherwise(text)

    in_place = F.aggregate(secrets["found_places"], docs["text"].cast("string"), replace_at)
    clean = F.aggregate(
        secrets["found_secrets"], in_place, lambda text, secret: F.replace(text, secret["candidate"], F.lit(mark))
    )
    hit = secrets["found_places"].isNotNull()
    changed = {"text": F.when(hit, clean).otherwise(docs["text"])}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(hit, F.length(clean)).otherwise(docs["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return joined.select(*[changed[name].alias(name) if name in changed else docs[name] for name in docs.columns])


def _is_unmistakable(candidate: Column) -> Column:
    return candidate.rlike(SECRET_FORMAT) | (F.length(candidate) >= MIN_LENGTH) & candidate.rlike("[0-9]")


def _with_length(secret: Column) -> Column:
    """Longer secrets are replaced first, as a shorter one may be part of them."""
    return F.struct(secret["length"].alias("length"), secret["candidate"].alias("candidate"))
