"""One function per report, each taking ``(spark, tables_dir)`` and returning a ``DataFrame``.

``reference_sql()`` gathers the DuckDB statements of the reports that SQL can state
(``*_sql`` modules beside each report module), used by the tests as an independent
check of the Spark plans.
"""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    """Report name to its reference SQL text."""
    from riskframe.queries import calendar_sql, dv01_sql, impact_sql, reviews_sql, stress_sql

    out: dict[str, str] = {}
    for module in (dv01_sql, stress_sql, impact_sql, calendar_sql, reviews_sql):
        out.update(module.SQL)
    return dict(sorted(out.items()))
