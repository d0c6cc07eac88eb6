"""Wide tenor curves to long rows.

Position feeds carry one column per tenor bucket, named by its length in months
(``DV01_003M`` ... ``DV01_360M``). Tenor columns are discovered from the schema at
plan time, so feeds with different bucket sets stack by name once each is
unpivoted. The unpivot is Spark's ``stack`` generator over column expressions: one
scan, no Python per row, and null cells are kept (SQL ``UNPIVOT`` would drop them).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A tenor bucket column: optional DV01_ prefix, then its length in months and M.
TENOR_COLUMN_PATTERN = r"^(?:DV01_)?(\d+)M$"


@dataclass(frozen=True)
class TenorColumn:
    column: str
    label: str
    months: int

    @property
    def years(self) -> float:
        return self.months / 12.0


def tenor_columns(df: DataFrame, pattern: str = TENOR_COLUMN_PATTERN) -> list[TenorColumn]:
    """The tenor bucket columns of a frame, in schema order; raises when there are none."""
    found = []
    rx = re.compile(pattern)
    for name in df.columns:
        m = rx.fullmatch(name)
        if m:
            months = m.group(1)
            found.append(TenorColumn(name, name[len(name) - len(months) - 1 :], int(months)))
    if not found:
        raise ValueError(f"no tenor bucket column (pattern {pattern}) among {df.columns}")
    return found


def stack_tenors(
    tenors: Sequence[TenorColumn],
    values: Sequence[Column],
    label: str = "years",
    names: Sequence[str] = ("TENOR_CD", "DV01_VALUE"),
) -> Column:
    """A ``stack`` generator giving one (tenor, value...) row per bucket.

    ``label`` chooses the tenor column: ``years`` (0.25), ``label`` (``003M``) or
    ``both`` (label, then years). ``values`` holds, per bucket, a column or a tuple
    of columns that follow the tenor fields.
    """
    args: list[Column] = [F.lit(len(tenors))]
    for t, v in zip(tenors, values):
        if label in ("label", "both"):
            args.append(F.lit(t.label))
        if label in ("years", "both"):
            args.append(F.lit(t.years).cast("double"))
        if isinstance(v, (tuple, list)):
            args.extend(v)
        else:
            args.append(v)
    return F.stack(*args).alias(*names)


def unpivot_tenors(
    df: DataFrame,
    id_cols: Sequence[str | Column],
    label: str = "years",
    fill: float | None = 0.0,
    pattern: str = TENOR_COLUMN_PATTERN,
) -> DataFrame:
    """One row per input row and tenor bucket, with (``TENOR_CD``, ``DV01_VALUE``).

    ``label='years'`` gives ``TENOR_CD`` as a double in years; ``label='label'``
    keeps the text label; ``label='both'`` gives the label as ``TENOR_CD`` and the
    length as ``TERM_YEARS``. Null cells become ``fill`` unless it is None.
    Non-tenor columns that are not listed as ids (such as a row total) are dropped.
    """
    tenors = tenor_columns(df, pattern)
    values = [
        (F.coalesce(F.col(t.column).cast("double"), F.lit(fill)) if fill is not None else F.col(t.column).cast("double"))
        for t in tenors
    ]
    names = {"years": ("TENOR_CD", "DV01_VALUE"), "label": ("TENOR_CD", "DV01_VALUE"), "both": ("TENOR_CD", "TERM_YEARS", "DV01_VALUE")}[label]
    return df.select(*id_cols, stack_tenors(tenors, values, label, names))
