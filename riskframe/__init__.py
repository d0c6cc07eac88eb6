"""riskframe: Spark DataFrame jobs for financial risk reporting.

The package turns tenor-bucketed rate sensitivities into after-tax partial DV01 in
the reporting currency, classifies stress-scenario shocks and spreads them over
standard sensitivities, and splits scenario P&L into its currency and non-currency
parts. Every transform is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans and Tungsten runs all of the work.

Layout:

* ``riskframe.sources``   - reading named tables, newest-load snapshots, appends.
* ``riskframe.functions`` - column expressions: code cleaning, dates, rule chains.
* ``riskframe.operators`` - reusable frame operators: unpivot, top row per key,
  as-of lookup, data-quality findings.
* ``riskframe.plans``     - the business pipelines built from those operators.
* ``riskframe.streaming`` - Structured Streaming versions of the incremental jobs.
* ``riskframe.queries``   - one function per report, taking ``(spark, tables_dir)``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "queries"]
