"""Column expressions shared by the pipelines.

All of these are built-in Spark expressions, so they compile into whole-stage code
and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text layouts of dates accepted in position feeds (ISO and US month/day/year).
POSITION_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")
# Month-end FX dates such as 30-Jun-26: day, English month abbreviation, two-digit year.
FX_DATE_FORMAT = "dd-MMM-yy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c: str | Column) -> Column:
    """Trimmed, upper-case code (``' gh_14 '`` -> ``'GH_14'``)."""
    return F.upper(F.trim(_col(c)))


def name_key(c: str | Column) -> Column:
    """Case- and spacing-insensitive key of a name.

    Runs of white space become one space, the ends are trimmed, and the result is
    upper-cased; punctuation is kept.
    """
    return F.upper(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def compact_key(c: str | Column) -> Column:
    """Upper-case text with all white space removed; an empty result is null.

    Used to match factor-name fragments with reference data, where a blank key
    must never match a blank lookup value.
    """
    k = F.upper(F.regexp_replace(_col(c), r"\s+", ""))
    return F.when(k != "", k)


def legal_id(c: str | Column) -> Column:
    """Integer written in the text, ignoring surrounding spaces and leading zeros.

    The cast is strict: text that is not an integer raises under ANSI mode rather
    than silently becoming null.
    """
    return F.trim(_col(c)).cast("int")


def parse_date_text(c: str | Column, formats: Sequence[str] = POSITION_DATE_FORMATS) -> Column:
    """First format that reads the text as a date, else null."""
    col = _col(c)
    return F.coalesce(*[F.try_to_date(col, fmt) for fmt in formats])


def parse_dates(df: DataFrame, col: str, formats: Sequence[str] = POSITION_DATE_FORMATS) -> DataFrame:
    """Turn a date column into ``DateType`` whatever it is stored as.

    Date, timestamp and timestamp-without-zone columns are cast; strings are
    parsed with the given formats, giving null where none fits.
    """
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return df.withColumn(col, F.col(col).cast("date"))
    return df.withColumn(col, parse_date_text(col, formats))


def date_expr(df: DataFrame, col: str, formats: Sequence[str]) -> Column:
    """The parsed-date expression that ``parse_dates`` would use for ``col``."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.col(col).cast("date")
    return parse_date_text(col, formats)


def utc_date(c: str | Column) -> Column:
    """Calendar day of an instant in UTC, whatever time zone the session shows."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def previous_month_end(c: str | Column) -> Column:
    """Last day of the month before the date: 2026-05-01 gives 2026-04-30."""
    return F.last_day(F.add_months(_col(c), -1))


def same_month_end(c: str | Column) -> Column:
    """Last day of the date's own month: 2026-05-01 gives 2026-05-31."""
    return F.last_day(_col(c))


def tenor_months(label: str | Column) -> Column:
    """Months of a tenor label such as ``003M`` (digits followed by M); null for any other text."""
    return F.regexp_extract(_col(label), r"^(\d+)M$", 1).try_cast("int")


def tenor_to_years(label: str | Column) -> Column:
    """Tenor label in years: ``003M`` gives 0.25."""
    return tenor_months(label) / F.lit(12.0)


def first_match(rules: Sequence[tuple[Column, Column | object]], otherwise: Column | object | None = None) -> Column:
    """One ``CASE WHEN`` chain from ordered (condition, value) rules; the first true rule wins."""
    if not rules:
        raise ValueError("first_match needs at least one rule")
    cond, value = rules[0]
    expr = F.when(cond, value)
    for cond, value in rules[1:]:
        expr = expr.when(cond, value)
    if otherwise is not None:
        expr = expr.otherwise(otherwise)
    return expr


def on_day(ts: str | Column, day) -> Column:
    """The timestamp falls on the calendar day (any time of day), as a half-open range.

    Written as a range on the bare column so the comparison is pushed to the scan.
    """
    col = _col(ts)
    start = F.lit(day).cast("date")
    return (col >= start.cast("timestamp_ntz")) & (col < F.date_add(start, 1).cast("timestamp_ntz"))
