"""Most similar sets, found through the elements that sets share."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_pieces(text: Column, size: int = 3) -> Column:
    """Distinct runs of ``size`` characters; a shorter text is one piece."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - (size - 1), F.lit(1)))
    return F.array_distinct(F.transform(places, lambda i: F.substring(text, i, F.lit(size))))


def shared_elements(a: DataFrame, b: DataFrame, a_keys: Sequence[str], b_keys: Sequence[str]) -> DataFrame:
    """Per pair of sets with a common element: their keys, ``SHARED`` and ``SIMILARITY`` (shared out of all distinct).

    ``a`` and ``b`` hold their keys and an array ``ELEMENTS`` of distinct values each. Pairs are added up
    before they are joined to nothing else, so only counts move.
    """
    sized = lambda df, keys, n: df.select(*keys, F.size("ELEMENTS").alias(n), F.explode("ELEMENTS").alias("ELEMENT"))
    met = sized(a, a_keys, "_A").join(sized(b, b_keys, "_B"), "ELEMENT")
    counted = met.groupBy(*a_keys, "_A", *b_keys, "_B").agg(F.count(F.lit(1)).alias("SHARED"))
    return counted.select(*a_keys, *b_keys, "SHARED", (F.col("SHARED") / (F.col("_A") + F.col("_B") - F.col("SHARED"))).alias("SIMILARITY"))


def equal_keys(pairs: Sequence[tuple[str, str]]) -> Column:
    """All pairs of columns are equal, null with null."""
    return reduce(lambda x, y: x & y, (F.col(a).eqNullSafe(F.col(b)) for a, b in pairs))
