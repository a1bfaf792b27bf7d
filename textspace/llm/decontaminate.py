"""Documents that contain benchmark items, found by MinHash containment and checked exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textspace.session import broadcast_if_small, cut_lineage


def word_shingles(text: Column, shingle_words: int) -> Column:
    """Hashes of all runs of ``shingle_words`` words; a shorter text is one shingle, a text without words has none.

    Words are runs of letters, marks and digits in lower case.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " ")
    words = F.filter(F.split(spaced, " "), lambda w: w != "")
    # Counting from a one-element array binds the words once instead of once per shingle.
    return F.flatten(
        F.transform(
            F.array(words),
            lambda w: F.when(
                F.size(w) > 0,
                F.transform(
                    F.sequence(F.lit(0), F.greatest(F.size(w) - shingle_words, F.lit(0))),
                    lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(shingle_words)]),
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        )
    )


def item_sketches(items: DataFrame, shingle_words: int, min_containment: float) -> DataFrame:
    """``(item_id, shingle, n_shingles, in_sketch)``: the distinct shingles of each item, its MinHash sketch marked.

    Items are partitioned by size into powers of two, each with its own sketch
    length: one more than the shingles that an item of that size may miss.  The
    sketch is the item's smallest hashes, so a document that contains enough of
    the item holds at least one of them.
    """
    shingles = (
        items.where("item_id is not null")
        .select("item_id", F.explode(word_shingles(F.col("text"), shingle_words)).alias("shingle"))
        .distinct()
    )
    sized = shingles.join(shingles.groupBy("item_id").agg(F.count("*").alias("n_shingles")), "item_id")
    largest_of_size = F.pow(F.lit(2.0), F.ceil(F.log2("n_shingles")))
    sketch_length = F.floor(largest_of_size * (1 - min_containment) + 1e-9) + 1
    by_hash = Window.partitionBy("item_id").orderBy(F.xxhash64("shingle"), "shingle")
    return sized.select(
        "item_id", "shingle", "n_shingles", (F.row_number().over(by_hash) <= sketch_length).alias("in_sketch")
    )


def find_contained_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_containment: float = 0.8
) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every item of ``items (item_id, text)`` that a document contains.

    An item is contained when at least ``min_containment`` of its distinct word
    shingles occur in the document, wherever they stand.  Documents are searched
    whole.  Null and empty texts contain nothing and are contained in nothing;
    rows without an id take no part; repeated rows count once; other columns are ignored.
    """
    sketches = cut_lineage(item_sketches(items, shingle_words, min_containment), "item_sketches")
    named = docs.where("doc_id is not null").select("doc_id", "text")

    def in_docs(found: DataFrame) -> DataFrame:
        return found.select("doc_id", F.explode(word_shingles(F.col("text"), shingle_words)).alias("shingle"))

    sketch = broadcast_if_small(sketches.where("in_sketch").select("shingle", "item_id"))
    candidates = cut_lineage(
        in_docs(named).join(sketch, "shingle").select("doc_id", "item_id").distinct(), "containment_candidates"
    )
    searched = named.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    of_items = broadcast_if_small(sketches.select("shingle", "item_id", "n_shingles"))
    shared = in_docs(searched).join(of_items, "shingle").groupBy("doc_id", "item_id", "n_shingles", "shingle").count()
    return (
        shared.groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.count("*").alias("n_shared"))
        .join(candidates, ["doc_id", "item_id"], "left_semi")
        .select("doc_id", "item_id", (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
        .where(F.col("containment") >= min_containment)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_containment: float = 0.8
) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without a doc_id stay."""
    found = find_contained_items(docs, items, shingle_words, min_containment)
    hit = cut_lineage(found.select("doc_id").distinct(), "contaminated")
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)
