"""Checks that the vector operators share."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: str | Column) -> Column:
    """True for a vector without null, NaN and infinite entries; null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf")))


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The most common length above 0 of a vector column, the larger of two equally common ones; 0 if there is none."""
    sizes = vectors.select(F.size(vector).alias("length")).where("length > 0").groupBy("length").count()
    first = sizes.orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0
