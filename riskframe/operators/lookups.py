"""Lookups against reference data: the top row per key, preferred rows, left joins.

"Newest value per key" is written as an aggregate of ``max(struct(order..., value...))``
instead of a ranking window: the aggregate combines map-side before the shuffle, so
a key holding a third of the rows never lands whole in one task, and ties are broken
on the value columns (greatest wins, nulls lowest) so the result never depends on
row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """One row per key: the values at the greatest ``order_cols``, greatest values on ties.

    Returns the key columns, then ``order_cols`` and ``value_cols`` as found on the
    winning row. A null in an order column ranks lowest.
    """
    fields = list(order_cols) + list(value_cols)
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    key_names = [k if isinstance(k, str) else out.columns[i] for i, k in enumerate(keys)]
    return out.select(*key_names, *[F.col("_best")[c].alias(c) for c in fields])


def keep_preferred(df: DataFrame, group_cols: Sequence[str], preferred: Column) -> DataFrame:
    """Per group, its preferred rows if it has any, otherwise all of its rows.

    Ties stay: a group with two preferred rows keeps both. Null group values form
    one group. Whether a group has a preferred row is an aggregate (one row per
    group, combined map-side) joined back null-safely, so no group is ever
    gathered whole into one task.
    """
    flagged = df.withColumn("_pref", F.coalesce(preferred, F.lit(False)))
    renamed = [f"_g{i}" for i in range(len(group_cols))]
    has_pref = flagged.groupBy(*[F.col(c).alias(r) for c, r in zip(group_cols, renamed)]).agg(
        F.max("_pref").alias("_any_pref")
    )
    cond = None
    for c, r in zip(group_cols, renamed):
        term = flagged[c].eqNullSafe(has_pref[r])
        cond = term if cond is None else cond & term
    return (
        flagged.join(has_pref, cond, "inner")
        .where(F.col("_pref") | ~F.col("_any_pref"))
        .select(*df.columns)
    )
