"""Rate-shock curves of the scenarios: completed at all tenors, and their main shapes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURVE_KEYS = ("SCENARIO_NAME", "SCENARIO_TYPE", "SCENARIO_SUBTYPE", "CURRENCY_CODE")
# Months of the ten DV01 tenors.
CURVE_MONTHS = (3, 6, 12, 24, 36, 60, 84, 120, 240, 360)
SHAPES = "CURRENCY_CODE string, COMPONENT int, TENOR_CD double, VARIANCE_SHARE double, LOADING double"


def tenor_length(tenor: Column) -> Column:
    """Months of a label such as ``6M`` or `` 10Y``; null unless it is a whole number above 0 and M or Y."""
    parts = lambda group: F.regexp_extract(tenor, r"^\s*0*([1-9][0-9]*)([MY])\s*$", group)
    return F.nullif(parts(1), F.lit("")).cast("double") * F.when(parts(2) == "Y", 12).otherwise(1)


def rate_curves(stacked: DataFrame, months: tuple[int, ...] = CURVE_MONTHS) -> DataFrame:
    """Each scenario's rate shocks per currency at all ``months``, between its points on a straight line.

    A point is the mean of the distinct shocks at one tenor; beyond the first and last point their value
    stays. ``IS_GIVEN`` tells points from filled values. A curve has one point per tenor, so it is small.
    """
    points = (
        stacked.where((F.col("RISK_FACTOR_SUBTYPE") == "RF") & F.col("CURRENCY_CODE").isNotNull())
        .select(*CURVE_KEYS, tenor_length(F.col("TENOR")).alias("AT"), F.col("NORMALIZED_BPS_SHOCK").alias("BPS"))
        .where("AT is not null and BPS is not null").distinct()
        .groupBy(*CURVE_KEYS, "AT").agg(F.avg("BPS").alias("BPS"))
    )
    curves = points.groupBy(*CURVE_KEYS).agg(F.array_sort(F.collect_list(F.struct("AT", "BPS"))).alias("POINTS"))
    filled = curves.withColumn("M", F.explode(F.array(*[F.lit(float(m)) for m in months]))).select(
        "*", F.try_element_at(F.filter("POINTS", lambda p: p["AT"] <= F.col("M")), F.lit(-1)).alias("LOW"),
        F.get(F.filter("POINTS", lambda p: p["AT"] >= F.col("M")), 0).alias("HIGH"))
    low, high, at = F.col("LOW"), F.col("HIGH"), F.col("M")
    between = low["BPS"] + (high["BPS"] - low["BPS"]) * (at - low["AT"]) / (high["AT"] - low["AT"])
    given = F.coalesce(low["AT"] == at, F.lit(False))
    return filled.select(
        *CURVE_KEYS, (at / 12).alias("TENOR_CD"),
        F.round(F.when(given | high.isNull(), low["BPS"]).when(low.isNull(), high["BPS"]).otherwise(between), 6).alias("BPS_SHOCK"),
        given.alias("IS_GIVEN"))


def _shapes(batches: Iterator[pa.RecordBatch], tenors: list[float], n: int, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for currency, values in zip(batch.column("CURRENCY_CODE").to_pylist(), batch.column("COVARIANCE").to_pylist()):
            variance, vectors = np.linalg.eigh(np.array(values).reshape(len(tenors), -1))
            share = variance[::-1] / max(variance.clip(0).sum(), np.finfo(float).tiny)
            rows = []
            for k in range(n):
                if share[k] > least:
                    loading = np.round(vectors[:, -1 - k], 6)
                    loading = loading * np.sign(loading[np.flatnonzero(loading)[0]]) + 0.0
                    rows += [(currency, k + 1, t, share[k], x) for t, x in zip(tenors, loading)]
            if rows:
                names = [c.split()[0] for c in SHAPES.split(", ")]
                kinds = [pa.string(), pa.int32(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)


def curve_shapes(curves: DataFrame, n: int = 3, least_share: float = 1e-9) -> DataFrame:
    """The first ``n`` principal components of each currency's curves.

    Only covariances are added up, map-side; each currency's small matrix is then taken apart on its
    own. Components with ``least_share`` of the variance or less are left out, as are currencies with one
    curve. A component's first loading other than 0 is positive.
    """
    tenors = [m / 12 for m in CURVE_MONTHS]
    wide = curves.groupBy(*CURVE_KEYS).agg(*[
        F.max(F.when(F.col("TENOR_CD") == t, F.col("BPS_SHOCK"))).alias(f"T{i}") for i, t in enumerate(tenors)])
    pairs = [(min(i, j), max(i, j)) for i in range(len(tenors)) for j in range(len(tenors))]
    sums = wide.groupBy("CURRENCY_CODE").agg(
        F.count(F.lit(1)).alias("N"), *[F.covar_pop(f"T{i}", f"T{j}").alias(f"C{i}_{j}") for i, j in sorted(set(pairs))])
    matrices = sums.where("N > 1").select("CURRENCY_CODE", F.array(*[f"C{i}_{j}" for i, j in pairs]).alias("COVARIANCE"))
    return matrices.mapInArrow(lambda batches: _shapes(batches, tenors, n, least_share), SHAPES)
