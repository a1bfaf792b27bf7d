"""Dense vectors: lengths and measures between vectors of the same document.

All arithmetic is on array columns with higher-order functions, evaluated in
the JVM; no vector leaves its row except through a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_of_squares(vec: Column) -> Column:
    return F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def vector_norms(vectors: DataFrame) -> DataFrame:
    """``(vec_id, dim, norm)``; a null vector gives null dim and norm."""
    v = F.col("vector")
    return vectors.select(
        "vec_id",
        F.when(v.isNotNull(), F.size(v)).cast("int").alias("dim"),
        F.when(v.isNotNull(), F.sqrt(sum_of_squares(v))).alias("norm"),
    )


def same_document_pairs(vectors: DataFrame) -> DataFrame:
    """Pairs of non-null, equal-length vectors of one document with vec_id_a < vec_id_b.

    The pairs are what is asked for, so a document with m vectors yields m(m-1)/2
    rows; the self-join on doc_id is a shuffle join, and adaptive execution
    splits a partition holding a document with very many vectors.
    """
    v = vectors.where(F.col("vector").isNotNull()).select(
        "doc_id", "vec_id", "vector", F.size("vector").alias("dim")
    )
    a = v.select("doc_id", "dim", F.col("vec_id").alias("vec_id_a"), F.col("vector").alias("va"))
    b = v.select("doc_id", "dim", F.col("vec_id").alias("vec_id_b"), F.col("vector").alias("vb"))
    return a.join(b, ["doc_id", "dim"]).where(F.col("vec_id_a") < F.col("vec_id_b"))


def pair_cosine(vectors: DataFrame) -> DataFrame:
    """``(vec_id_a, vec_id_b, cosine)``: unrounded, 0 when either vector is all zeros."""
    p = same_document_pairs(vectors)
    den = F.sqrt(sum_of_squares(F.col("va"))) * F.sqrt(sum_of_squares(F.col("vb")))
    return p.select(
        "vec_id_a", "vec_id_b", F.coalesce(F.try_divide(dot(F.col("va"), F.col("vb")), den), F.lit(0.0)).alias("cosine")
    )


def pair_distance(vectors: DataFrame) -> DataFrame:
    """``(vec_id_a, vec_id_b, distance)``: unrounded Euclidean distance."""
    p = same_document_pairs(vectors)
    sq = F.aggregate(
        F.zip_with(F.col("va"), F.col("vb"), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x
    )
    return p.select("vec_id_a", "vec_id_b", F.sqrt(sq).alias("distance"))
