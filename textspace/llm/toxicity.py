"""Toxicity scores from the nearest labelled examples by TF-IDF cosine."""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textspace.session import broadcast_if_small, cut_lineage

WORD = re.compile(r"[^\W\d_]+")
STEM_LETTERS = (4, 5, 6, 7)
SHORTEST_STEM = STEM_LETTERS[0]
BLOCK_EXAMPLES = 128
TEXTS_AT_ONCE = 128
COMMON = 20
TELLING_SHARE = 0.8
VECTOR_SCHEMA = "doc_id long, terms array<int>, counts array<int>, unknown double"


def terms_of(words: list[str]) -> dict[str, tuple[int, str]]:
    """The terms of a text's words, each with its count and the word before its first occurrence.

    Terms are words and, written with a star, their first letters, which inflected
    forms share.  A term that occurs again gives a second term, written with a plus,
    as one accidental occurrence says less than two.
    """
    found: dict[str, list] = {}
    for word, before in zip(words, ["", *words]):
        if word in found:
            found[word][0] += 1
        else:
            found[word] = [1, before]
    for word, (count, before) in list(found.items()):
        for letters in STEM_LETTERS:
            if letters < len(word):
                found.setdefault(f"{word[:letters]}*", [0, before])[0] += count
    again = {f"{term}+": (count - 1, before) for term, (count, before) in found.items() if count > 1}
    return {term: (count, before) for term, (count, before) in found.items()} | again


def terms_of_text(text: pa.StringScalar) -> dict[str, tuple[int, str]]:
    return terms_of(WORD.findall((text.as_py() or "").lower()))


def frequent_terms(texts: DataFrame, more_than: float) -> list[str]:
    """The terms that more than so many of ``texts`` have, sorted."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(term for text in batch.column("text") for term in terms_of_text(text))
            columns = [pa.array(found, pa.string()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["term", "n"])

    counts = texts.select("text").mapInArrow(count_terms, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return sorted(counts.where(F.col("n") > more_than).select("term").toArrow().column("term").to_pylist())


def telling_terms(texts: DataFrame, certainty: float = 2.5) -> list[str]:
    """The terms whose share of toxic evidence is above one half with ``certainty`` standard errors (Wilson bound).

    The evidence of ``texts (text, toxic)`` for a label is the number of texts with the
    term.  Texts where the term first follows the same word count once, so a group of
    copies cannot make a term look telling.  The bound can pass one half only with more
    than the square of ``certainty`` toxic texts, so terms of fewer are not looked at.
    """
    terms = frequent_terms(texts.where("toxic = 1"), certainty**2)
    numbers = {term: i for i, term in enumerate(terms)}

    def first_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                found = [(2 * numbers[term] + toxic, before) for term, (_, before) in terms_of_text(text).items() if term in numbers]
                columns = [pa.array([use for use, _ in found], pa.int32()), pa.array([before for _, before in found], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["use", "before"])

    uses = texts.select("text", "toxic").mapInArrow(first_uses, "use int, before string")
    counts = (
        uses.select("use", F.xxhash64("before").alias("before"))
        .distinct()
        .groupBy(F.shiftright("use", 1).alias("term"))
        .agg(F.sum(F.col("use") % 2).alias("bad"), F.count("*").alias("n"))
    )
    share, z2 = F.col("bad") / F.col("n"), certainty**2
    spread = certainty * F.sqrt(share * (1 - share) / F.col("n") + z2 / (4 * F.col("n") * F.col("n")))
    bound = (share + z2 / (2 * F.col("n")) - spread) / (1 + z2 / F.col("n"))
    return sorted(terms[row["term"]] for row in counts.where(bound > 0.5).select("term").collect())


def word_hashes(words: Iterable[str], n: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n).view(np.int64)


def known_words(texts: DataFrame) -> np.ndarray:
    """The sorted 64-bit hashes of all words of ``texts``, which are the labelled examples."""

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = {word for text in batch.column("text") for word in WORD.findall((text.as_py() or "").lower())}
            yield pa.RecordBatch.from_arrays([pa.array(word_hashes(words, len(words)))], ["word"])

    found = texts.select("text").mapInArrow(distinct_words, "word long").distinct().toArrow()
    return np.sort(found.column("word").to_numpy())


def term_vectors(docs: DataFrame, words: np.ndarray, telling: list[str]) -> DataFrame:
    """``(doc_id, terms, counts, unknown)``: every term of every whole text.

    Terms are places in ``words`` and, after these, places in ``telling``.  Words that
    are not in ``words`` can match no example and only lengthen the vector:
    ``unknown`` is the sum of their squared term frequencies.
    """
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((words, {term: len(words) + i for i, term in enumerate(telling)}))
    starts = {term.rstrip("*+")[:SHORTEST_STEM] for term in telling}

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, numbers = shared.value
        for batch in batches:
            terms, counts, unknown = [], [], []
            for text in batch.column("text"):
                found = WORD.findall((text.as_py() or "").lower())
                count = Counter(found)
                hashes, n = word_hashes(count, len(count)), np.fromiter(count.values(), np.int32, len(count))
                at = np.searchsorted(words, hashes)
                known = np.zeros(len(at), bool)
                inside = at < len(words)
                known[inside] = words[at[inside]] == hashes[inside]
                unknown.append(float(((1 + np.log(n[~known])) ** 2).sum()))
                told = terms_of([word for word in found if word[:SHORTEST_STEM] in starts])
                told = [(numbers[term], k) for term, (k, _) in told.items() if term in numbers]
                terms.append(np.concatenate((at[known], [t for t, _ in told])).astype(np.int32))
                counts.append(np.concatenate((n[known], [k for _, k in told])).astype(np.int32))
            lists = [pa.array(column, pa.list_(pa.int32())) for column in (terms, counts)]
            columns = [batch.column("doc_id"), *lists, pa.array(unknown, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "terms", "counts", "unknown"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count_terms, VECTOR_SCHEMA)


@dataclass
class Vectors:
    """Sparse vectors of several texts: entry i says that text ``doc[i]`` has term ``term[i]`` ``count[i]`` times."""

    doc: np.ndarray
    term: np.ndarray
    count: np.ndarray
    unknown: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> Vectors:
        lists = [rows.column(name) for name in ("terms", "counts")]
        lists = [column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column for column in lists]
        sizes = lists[0].value_lengths().to_numpy(zero_copy_only=False)
        term, count = (column.flatten().to_numpy() for column in lists)
        return cls(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), term, count, rows.column("unknown").to_numpy())


class ExampleIndex:
    """Inverted index of labelled examples in blocks, with the largest weight of each common word in each block.

    Rare and telling terms have posting lists.  Words of more than one in ``COMMON``
    examples have a dense row in every block instead, and the row's largest weight tells
    which blocks a text can skip.  Examples are in an order that puts like ones together,
    so that these bounds are low.
    """

    def __init__(self, idf: np.ndarray, n_words: int, top_idf: float, examples: pa.Table, neighbours: int) -> None:
        """``examples``: rows of doc_id, terms, counts, unknown and toxic; terms from ``n_words`` on are telling."""
        self.idf, self.n_words, self.top_idf, self.neighbours = idf, n_words, top_idf, neighbours
        vectors, n = Vectors.of(examples), examples.num_rows
        slices = (Vectors.of(examples.slice(start, 1_000)) for start in range(0, n, 1_000))
        weights = np.concatenate([np.empty(0, np.float32), *(self.unit_weights(part).astype(np.float32) for part in slices)])
        told = np.bincount(vectors.doc, vectors.term >= n_words, n) > 0
        toxic = examples.column("toxic").to_numpy().astype(float)
        # Half a toxic example is added to each side, so that an empty set of examples gives one half.
        self.base_rate = float((toxic[~told].sum() + 0.5) / ((~told).sum() + 1))

        # Examples with the same strongest telling term and the same commonest word come together.
        commonest, strongest = np.full(n, -1), np.full(n, -1)
        for most, entries, size in (
            (commonest, np.flatnonzero(vectors.count > 1), vectors.count),
            (strongest, np.flatnonzero(vectors.term >= n_words), weights),
        ):
            entries = entries[np.lexsort((vectors.term[entries], size[entries], vectors.doc[entries]))]
            most[vectors.doc[entries]] = vectors.term[entries]
        ids = examples.column("doc_id").to_numpy()
        order = np.lexsort((ids, commonest, strongest))
        place = np.empty(n, np.int32)
        place[order] = np.arange(n)
        self.ids, self.labels = ids[order], toxic[order]

        self.n_blocks = -(-n // BLOCK_EXAMPLES)
        frequency = np.bincount(vectors.term, minlength=len(idf))
        common = np.flatnonzero((frequency > max(n / COMMON, 1)) & (np.arange(len(idf)) < n_words))
        self.row = np.full(len(idf), -1)
        self.row[common] = np.arange(len(common))
        dense = self.row[vectors.term] >= 0
        at = place[vectors.doc]
        self.common = np.zeros((self.n_blocks, len(common), BLOCK_EXAMPLES), np.float32)
        self.common[at[dense] // BLOCK_EXAMPLES, self.row[vectors.term[dense]], at[dense] % BLOCK_EXAMPLES] = weights[dense]
        self.block_max = self.common.max(2, initial=0).T

        listed = np.flatnonzero(~dense)
        listed = listed[np.argsort(vectors.term[listed], kind="stable")]
        self.posted, self.posted_weights = at[listed], weights[listed]
        self.sizes = np.where(self.row < 0, frequency, 0)  # of the posting lists
        self.starts = np.cumsum(self.sizes) - self.sizes

    def unit_weights(self, vectors: Vectors) -> np.ndarray:
        """TF-IDF weights in vectors of length one.

        All words of a text share its length; where it has telling terms, these take
        ``TELLING_SHARE`` of the squared length, however long the text is.
        """
        weights, n = (1 + np.log(vectors.count)) * self.idf[vectors.term], len(vectors.unknown)
        telling = vectors.term >= self.n_words
        words = np.bincount(vectors.doc, weights**2 * ~telling, n) + vectors.unknown * self.top_idf**2
        told = np.bincount(vectors.doc, weights**2 * telling, n)
        share = np.where(told > 0, TELLING_SHARE, 0)
        scale = np.sqrt([(1 - share) / np.maximum(words, 1e-9), share / np.maximum(told, 1e-9)])
        return weights * scale[telling.astype(int), vectors.doc]

    def cosines(self, vectors: Vectors) -> np.ndarray:
        """Cosines of texts and examples; exact for all that can be among a text's nearest, lower for others.

        The posting lists give each cosine without its common words.  The k-th largest
        of these sums is a bound that the k nearest reach, so the common words are added
        only in blocks that can reach it.
        """
        n, width, weights = len(vectors.unknown), self.n_blocks * BLOCK_EXAMPLES, self.unit_weights(vectors)
        row = self.row[vectors.term]
        common, rare = row >= 0, np.flatnonzero(row < 0)
        query = np.zeros((n, self.common.shape[1]), np.float32)
        query[vectors.doc[common], row[common]] = weights[common]
        found, ends = np.empty((n, width)), np.searchsorted(vectors.doc[rare], np.arange(n + 1))
        # Text by text, as the posting lists of many texts take far more memory than their sums.
        for doc in range(n):
            own = rare[ends[doc] : ends[doc + 1]]
            sizes, starts = self.sizes[vectors.term[own]], self.starts[vectors.term[own]]
            at = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
            found[doc] = np.bincount(self.posted[at], np.repeat(weights[own], sizes) * self.posted_weights[at], width)

        k = min(self.neighbours, width)
        least = np.partition(found, width - k, axis=1)[:, width - k]
        bounds = found.reshape(n, self.n_blocks, BLOCK_EXAMPLES).max(2) + query @ self.block_max
        for block in range(self.n_blocks):
            docs = np.flatnonzero((bounds[:, block] > 0) & (bounds[:, block] >= least - 1e-5))
            if len(docs):
                start = block * BLOCK_EXAMPLES
                found[docs, start : start + BLOCK_EXAMPLES] += query[docs] @ self.common[block]
        return found

    def nearest(self, vectors: Vectors) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the places and cosines of its nearest examples, best first.

        Cosines are compared at five decimals; ties go to the smaller doc_id.
        """
        if not len(self.ids):
            yield from [(np.empty(0, int), np.empty(0))] * len(vectors.unknown)
            return
        for cosines in self.cosines(vectors)[:, : len(self.ids)].round(5):
            k = min(self.neighbours, len(cosines))
            least = np.partition(cosines, len(cosines) - k)[len(cosines) - k]
            at = np.flatnonzero((cosines >= least) & (cosines > 0))
            at = at[np.lexsort((self.ids[at], -cosines[at]))[:k]]
            yield at, cosines[at]

    def scores(self, rows: pa.RecordBatch) -> Iterator[tuple[float, list[int], list[float]]]:
        """For each text the share of toxic votes, and the doc_ids and cosines of the examples that voted.

        A vote weighs more the nearer the example; one further vote goes to the share
        of toxic documents among the examples without telling terms.
        """
        for start in range(0, rows.num_rows, TEXTS_AT_ONCE):
            for at, cosines in self.nearest(Vectors.of(rows.slice(start, TEXTS_AT_ONCE))):
                votes = cosines / (1.1 - np.minimum(cosines, 1))
                share = (votes @ self.labels[at] + self.base_rate) / (votes.sum() + 1)
                yield float(min(max(share, 0), 1)), self.ids[at].tolist(), cosines.tolist()


def packed_index(examples: DataFrame, idf: np.ndarray, n_words: int, top_idf: float, neighbours: int) -> bytes:
    """The :class:`ExampleIndex` of ``examples``, built in a task, so that the driver holds only its compressed form.

    It is mostly zeros and small numbers, and every executor keeps it on disk.
    """

    def pack(rows: pa.Table) -> bytes:
        return zstandard.compress(pickle.dumps(ExampleIndex(idf, n_words, top_idf, rows, neighbours)))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            yield pa.RecordBatch.from_arrays([pa.array([pack(pa.Table.from_batches(rows))], pa.binary())], ["packed"])

    packed = examples.repartition(1).mapInArrow(build, "packed binary").toArrow().column("packed").to_pylist()
    return packed[0] if packed else pack(examples.limit(0).toArrow())


def score_toxicity(docs: DataFrame, labelled: DataFrame, max_examples: int = 20_000, neighbours: int = 25) -> DataFrame:
    """``(doc_id, score, neighbour_ids, cosines)`` for every row of ``docs (doc_id, text)``.

    ``labelled (doc_id, toxic)`` names the documents to learn from.  At most
    ``max_examples`` of them are used, those with the smallest hashes of their id;
    document frequencies come from all documents.  The score lies between 0 and 1;
    ``neighbour_ids`` are the labelled examples that voted.  All words of a text count,
    and terms that are telling for toxic texts count more.

    Null and empty texts, and texts that share no word with an example, get the share of
    toxic documents among the examples without telling terms.  Labels other than 0 and 1
    and labels of unknown documents are ignored; repeated labels count once, as toxic if
    any says so.  Repeated rows give repeated scores, rows without a doc_id are scored
    too, and without labels every score is one half.
    """
    spark = docs.sparkSession
    chosen = cut_lineage(
        labelled.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples),
        "toxicity_labels",
    )
    named = docs.select(F.col("doc_id").cast("long"), "text")
    texts = cut_lineage(named.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), "toxicity_texts")
    telling, words = telling_terms(texts), known_words(texts)

    vectors = cut_lineage(term_vectors(docs, words, telling), "toxicity_vectors")
    found = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(words) + len(telling))
    frequency[found.column("term").to_numpy()] = found.column("count").to_numpy()
    del found
    n_docs = vectors.count()
    idf, top_idf = np.log((2 + n_docs) / (1 + frequency)), float(np.log((2 + n_docs) / 2))
    examples = vectors.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    shared = spark.sparkContext.broadcast(packed_index(examples, idf, len(words), top_idf, neighbours))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pickle.loads(zstandard.decompress(shared.value))
        for batch in batches:
            scores = list(index.scores(batch))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([s[0] for s in scores], pa.float64()),
                    pa.array([s[1] for s in scores], pa.list_(pa.int64())),
                    pa.array([s[2] for s in scores], pa.list_(pa.float64())),
                ],
                ["doc_id", "score", "neighbour_ids", "cosines"],
            )

    schema = "doc_id long, score double, neighbour_ids array<long>, cosines array<double>"
    return vectors.mapInArrow(score_batches, schema)


def drop_toxic(docs: DataFrame, labelled: DataFrame, toxic_from: float = 0.3) -> DataFrame:
    """``docs`` without the documents that score at least ``toxic_from`` and have a toxic example among their neighbours.

    A score without such a vote only tells how common toxic examples are, so these
    documents stay, as do all without labels and rows without a doc_id.
    """
    toxic = broadcast_if_small(labelled.where("toxic = 1").select(F.col("doc_id").alias("voter")).distinct())
    scored = score_toxicity(docs, labelled).where(F.col("score") >= toxic_from)
    votes = scored.select("doc_id", F.explode("neighbour_ids").alias("voter"))
    rejected = cut_lineage(votes.join(toxic, "voter", "left_semi").select("doc_id").distinct(), "toxic_documents")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
