"""Data-quality findings as frames, and the thin steps that warn or stop a job.

Each check returns a ``DataFrame`` of findings so it can be reported, joined or
written like any other result. A job writes all its findings as one table; the log and
errors give their exact number, some examples and where the table is.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("riskframe.quality")


class DataQualityError(ValueError):
    """A blocking check failed; the job writes nothing."""


def empty_inputs(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per input: ``INPUT`` name and ``IS_EMPTY``.

    Each input is probed with ``limit(1)``, so no input is read further than its
    first row (plus whatever its own filters need).
    """
    probes = [
        frame.limit(1).agg((F.count(F.lit(1)) == 0).alias("IS_EMPTY")).select(F.lit(name).alias("INPUT"), "IS_EMPTY")
        for name, frame in frames.items()
    ]
    out = probes[0]
    for p in probes[1:]:
        out = out.unionByName(p)
    return out


def require_nonempty(spark: SparkSession, frames: Mapping[str, DataFrame], job: str = "job") -> None:
    """Raise one error naming every empty input."""
    raise_if_empty([r.INPUT for r in empty_inputs(spark, frames).where("IS_EMPTY").collect()], job)


def raise_if_empty(empty: Sequence[str], job: str) -> None:
    if empty:
        raise DataQualityError(f"{job}: these inputs are empty: {', '.join(sorted(empty))}")


def unmatched_keys(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Distinct keys whose looked-up value is null, whether no row matched or the match was null."""
    return df.where(F.col(value_col).isNull()).select(*keys).distinct()


def incomplete_rows(df: DataFrame, measure: str) -> DataFrame:
    """One row: how many rows have a null ``measure`` (``NULL_ROWS``) out of all (``TOTAL_ROWS``)."""
    return df.agg(
        F.count_if(F.col(measure).isNull()).alias("NULL_ROWS"),
        F.count(F.lit(1)).alias("TOTAL_ROWS"),
    )


def grain_conflicts(lookup: DataFrame, keys: Sequence[str], value_col: str, count_name: str) -> DataFrame:
    """Keys of a lookup (exact repeats removed) that carry two or more distinct values."""
    return (
        lookup.select(*keys, value_col)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= 2)
    )


FINDING_COLUMNS = ("PROGRAM_CODE", "LEGAL_ID", "SECURITY_CURRENCY", "LOWEST_LEVEL_PORTFOLIO_NAME", "REPORT_DATE")
# Lookup name -> the column it fills and the columns of its key.
DV01_LOOKUPS = {
    "portfolio": ("LOWEST_LEVEL_PORTFOLIO_NAME", ("PROGRAM_CODE", "LEGAL_ID", "SECURITY_CURRENCY")),
    "tax": ("TAX_RATE", ("LOWEST_LEVEL_PORTFOLIO_NAME",)),
    "fx": ("FX_RATE", ("REPORT_DATE", "SECURITY_CURRENCY")),
    "holding": ("ASSET_HOLDING", ("PROGRAM_CODE",)),
}


def failures(rows: DataFrame, checks: Mapping[str, tuple[Column, Sequence[str]]]) -> DataFrame:
    """One row per check that a row fails, with its key.

    ``checks`` maps a name to its failing condition and the columns of its key; other columns are
    null. ``rows`` is read once, however many checks there are.
    """
    kinds = dict(rows.dtypes)
    failed = F.array(*[
        F.when(condition, F.struct(F.lit(name).alias("LOOKUP"), *[
            (F.col(c) if c in keys else F.lit(None).cast(kinds[c])).alias(c) for c in FINDING_COLUMNS]))
        for name, (condition, keys) in checks.items()
    ])
    return rows.select(F.inline(F.filter(failed, lambda x: x.isNotNull())))


def findings(failed: DataFrame) -> DataFrame:
    """One row per check and distinct key of ``failures``, with the number of rows that fail there (``ROWS``)."""
    return failed.groupBy("LOOKUP", *FINDING_COLUMNS).agg(F.count(F.lit(1)).alias("ROWS"))


def missing_values(lookups: Mapping[str, tuple[str, Sequence[str]]]) -> dict[str, tuple[Column, Sequence[str]]]:
    """Checks that fail where a lookup left its column null, whether no row matched or the match was null."""
    return {name: (F.col(value).isNull(), keys) for name, (value, keys) in lookups.items()}


def lookup_findings(result: DataFrame, lookups: Mapping[str, tuple[str, Sequence[str]]] = DV01_LOOKUPS) -> DataFrame:
    """One row per lookup and unmatched key, with the number of result rows that lack its value."""
    return findings(failures(result, missing_values(lookups)))


def save_findings(found: DataFrame, path: str, names: Sequence[str]) -> dict[str, tuple[int, int]]:
    """Write ``found`` to ``path`` and return, per check with findings, the numbers of keys and of rows.

    The numbers are counted while the table is written; its keys never pass through the driver.
    """
    of = lambda name: F.col("LOOKUP") == name
    seen = Observation()
    counts = [c for i, name in enumerate(names) for c in (
        F.count_if(of(name)).alias(f"keys_{i}"), F.sum(F.when(of(name), F.col("ROWS"))).alias(f"rows_{i}"))]
    found.observe(seen, *counts).write.parquet(path)
    got = seen.get
    return {name: (got[f"keys_{i}"], got[f"rows_{i}"]) for i, name in enumerate(names) if got[f"keys_{i}"]}


def examples(found: DataFrame, name: str, keys: Sequence[str], n: int = 20) -> list[dict]:
    """At most ``n`` keys of one check, those of most rows first."""
    order = (F.desc("ROWS"), *keys)
    return [r.asDict() for r in found.where(F.col("LOOKUP") == name).orderBy(*order).limit(n).select(*keys).collect()]
