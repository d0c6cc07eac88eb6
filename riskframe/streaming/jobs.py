"""Incremental versions of the batch jobs, kept current as input rows stream in.

Each job is a class holding a state folder (checkpoints and logs, on storage every
executor reaches). ``process`` runs the streaming queries over whatever input is
available and stops; calling it again, even in a new process, resumes from the
committed progress. ``result`` reads the maintained output as a ``DataFrame``.
After all rows of a table are processed, in any order and batching, ``result``
equals the batch job over the whole table.

* ``FxRestatements``: streaming aggregation per (currency, month end) of the
  greatest (load stamp, rate); null dates are kept as groups of their own so the
  dropped rows are counted in the same pass.
* ``PositionTotals``: streaming aggregation of the wide DV01 sums per load and
  position key; the result keeps only the greatest load seen. A watermark on the
  load stamp lets Spark drop the state of superseded loads and ignore late rows
  of older loads. Spark counts a row as late when its stamp is at or below the
  watermark, so the watermark trails the newest stamp by ``late_delay`` (one
  minute by default): rows of the newest load that land in later files still
  count, while a load stamped more than that before a newer one stops
  accumulating, which the result never shows anyway.
* ``MissingFeeds``: rows per load and feed, and alarms for feeds that a load lacks.
* ``ScenarioPairs``: stream-stream join of the with-FX and no-FX rows on
  portfolio and load stamp, so only rows of one load pair; the result keeps the
  pairs of the greatest load seen, with or without pairs of its own. Its
  watermark trails the newest stamp the same way.
* ``CuratedFactors`` and ``ConsolidatedShocks``: each micro-batch does the work on
  its own rows once and lands the outcome: factors classified, vendor shocks
  reduced to distinct rows with their number. The result joins and adds up what
  landed for the newest loads only, so a newer load withdraws what came from a
  superseded one and a late row of an older load changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.columns import FX_DATE_FORMAT, on_day
from riskframe.plans import dv01 as dv01plan
from riskframe.plans import factors, shocks
from riskframe.plans import fx as fxplan
from riskframe.plans import impact, reports
from riskframe.sources.sinks import checkpointed
from riskframe.sources.tables import latest_snapshot
from riskframe.streaming.engine import (
    BATCH_COL,
    BatchLog,
    latest_per_key,
    run_until_caught_up,
)

LOAD_COL = "INGESTION_TS"
# How far the watermark trails the newest load stamp. It must be positive: a row
# stamped exactly at the watermark counts as late, which would drop rows of the
# newest load that arrive in a later micro-batch than its first rows.
DEFAULT_LATE_DELAY = "1 minute"


class FxRestatements:
    """Restated month-end FX history, maintained as FX fetches arrive."""

    KEYS = ("FX_CURRENCY", "FX_DATE")

    def __init__(self, spark: SparkSession, state_dir: str, date_format: str = FX_DATE_FORMAT):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.date_format = date_format
        self.log = BatchLog(spark, f"{self.state_dir}/fx_restated", self._newest)

    def _newest(self, log: DataFrame) -> DataFrame:
        return latest_per_key(log, self.KEYS, ["FX_RATE", LOAD_COL, "ROWS"])

    def aggregate(self, fx_stream: DataFrame) -> DataFrame:
        clean = fxplan.clean_fx(fx_stream, date_format=self.date_format)
        return clean.groupBy(*self.KEYS).agg(
            F.max(F.struct(F.col(LOAD_COL), F.col("FX_RATE"))).alias("_best"),
            F.count(F.lit(1)).alias("ROWS"),
        )

    def process(self, fx_stream: DataFrame) -> None:
        prepare = lambda b: b.select(*self.KEYS, F.col("_best.FX_RATE").alias("FX_RATE"),
                                     F.col(f"_best.{LOAD_COL}").alias(LOAD_COL), "ROWS")
        run_until_caught_up(self.aggregate(fx_stream), self.log.writer(prepare),
                            f"{self.state_dir}/checkpoints/fx_restated", "update")

    def _current(self) -> DataFrame:
        return self._newest(self.log.read())

    def result(self) -> DataFrame:
        return self._current().where(F.col("FX_DATE").isNotNull()).select(*self.KEYS, "FX_RATE")

    def dropped_rows(self) -> DataFrame:
        """One row, ``UNPARSED_ROWS``: rows seen so far whose date is null or unreadable."""
        return self._current().agg(
            F.coalesce(F.sum(F.when(F.col("FX_DATE").isNull(), F.col("ROWS"))), F.lit(0)).cast("bigint")
            .alias("UNPARSED_ROWS")
        )


class PositionTotals:
    """DV01 totals of the newest position load, maintained as feed rows arrive."""

    KEYS = ("REPORT_DATE", "PROGRAM_CODE", "LEGAL_ID", "SECURITY_CURRENCY")

    def __init__(self, spark: SparkSession, state_dir: str, late_delay: str = DEFAULT_LATE_DELAY,
                 options: dv01plan.Dv01Options = dv01plan.FLAGSHIP):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.late_delay = late_delay
        self.options = options
        self.log = BatchLog(spark, f"{self.state_dir}/position_totals", self._newest)

    def _newest(self, log: DataFrame) -> DataFrame:
        """Totals of the newest load; an older one never becomes current again."""
        tenors = [c for c in log.columns if c not in {LOAD_COL, BATCH_COL, *self.KEYS}]
        return latest_snapshot(latest_per_key(log, [LOAD_COL, *self.KEYS], tenors), LOAD_COL)

    def process(self, positions_stream: DataFrame) -> None:
        watermarked = positions_stream.withWatermark(LOAD_COL, self.late_delay)
        wide = dv01plan.wide_totals(watermarked, self.options, [F.col(LOAD_COL)])
        run_until_caught_up(wide, self.log.writer(), f"{self.state_dir}/checkpoints/position_totals",
                            "update")

    def result(self) -> DataFrame:
        return dv01plan.unpivot_totals(self._newest(self.log.read()).drop(LOAD_COL), self.options)


class MissingFeeds:
    """Alarms for position feeds that a load lacks although an older load brought them.

    The stream counts rows per load and feed. A clock beside it makes a micro-batch due even when no row
    arrives, so an alarm is raised once a load's first row is ``waiting`` old. Every micro-batch stores all
    counts and all alarms, which are few, in folders of its own; a replayed one reads the same state of the
    batch before it and gives the same alarms again, at the same times.
    """

    ALARMS = "LOAD_TS timestamp, FEED string, RAISED_AT timestamp, WITHDRAWN_AT timestamp"

    def __init__(self, spark: SparkSession, state_dir: str, waiting: str = "10 minutes"):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.waiting = waiting

    def _root(self, name: str) -> str:
        return f"{self.state_dir}/missing_feeds/{name}"

    def counts(self, positions_stream: DataFrame) -> DataFrame:
        """Rows and first arrival per load and feed; the clock's rows have neither."""
        rows = positions_stream.select(F.col(LOAD_COL).alias("LOAD_TS"), "FEED")
        clock = self.spark.readStream.format("rate").load().select(
            F.lit(None).cast("timestamp").alias("LOAD_TS"), F.lit(None).cast("string").alias("FEED"))
        # The time of a micro-batch is part of its log, so a replay sees the same.
        return rows.unionByName(clock).withColumn("AT", F.current_timestamp()).groupBy("LOAD_TS", "FEED").agg(
            F.count(F.lit(1)).alias("ROWS"), F.min("AT").alias("FIRST_AT"), F.max("AT").alias("LAST_AT"))

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        folder = lambda name, k: f"{self._root(name)}/{BATCH_COL}={k}"
        batch.write.mode("overwrite").parquet(folder("counts", batch_id))
        counts = self.spark.read.parquet(folder("counts", batch_id))
        now = counts.agg(F.max("LAST_AT")).scalar()
        counts = counts.where("LOAD_TS is not null")
        before = self.spark.read.parquet(folder("alarms", batch_id - 1)) if batch_id else self.spark.createDataFrame([], self.ALARMS)
        started = counts.groupBy(F.col("LOAD_TS").alias("_LOAD")).agg(F.min("FIRST_AT").alias("_AT"))
        missing = reports.missing_feeds(counts).join(started, F.col("LOAD_TS") == F.col("_LOAD")).select(
            "LOAD_TS", "FEED", (F.col("_AT") + F.expr(f"INTERVAL {self.waiting}") <= now).alias("_DUE"))
        open_now = before.where("WITHDRAWN_AT is null").join(missing, ["LOAD_TS", "FEED"], "full_outer")
        known = F.col("RAISED_AT").isNotNull()
        alarms = open_now.where(known | F.col("_DUE")).select(
            "LOAD_TS", "FEED", F.coalesce("RAISED_AT", now).alias("RAISED_AT"), F.when(F.col("_DUE").isNull(), now).alias("WITHDRAWN_AT"))
        before.where("WITHDRAWN_AT is not null").unionByName(alarms).write.mode("overwrite").parquet(folder("alarms", batch_id))

    def _start(self, positions_stream: DataFrame, **trigger) -> StreamingQuery:
        writer = self.counts(positions_stream).writeStream.outputMode("complete").foreachBatch(self._update)
        return writer.option("checkpointLocation", f"{self.state_dir}/checkpoints/missing_feeds").trigger(**trigger).start()

    def process(self, positions_stream: DataFrame) -> None:
        """Read all rows that are there, then stop."""
        self._start(positions_stream, availableNow=True).awaitTermination()

    def watch(self, positions_stream: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Keep reading, and look for due alarms at least ``every`` so often, until the query is stopped."""
        return self._start(positions_stream, processingTime=every)

    def _newest(self, name: str) -> DataFrame:
        """The state after the last micro-batch."""
        log = self.spark.read.parquet(self._root(name))
        return log.where(F.col(BATCH_COL) == log.select(F.max(BATCH_COL)).scalar()).drop(BATCH_COL)

    def result(self) -> DataFrame:
        """Every feed that a load lacks by now, whether its alarm is due or not."""
        return reports.missing_feeds(self._newest("counts").where("LOAD_TS is not null"))

    def alarms(self) -> DataFrame:
        """Every alarm raised so far, each once, and when it was withdrawn."""
        return self._newest("alarms")


class ScenarioPairs:
    """With-FX and no-FX stress P&L rows of the newest load, paired as they arrive."""

    def __init__(self, spark: SparkSession, state_dir: str, late_delay: str = DEFAULT_LATE_DELAY,
                 with_fx: str = impact.WITH_FX_SCENARIO, without_fx: str = impact.NO_FX_SCENARIO,
                 risk_model: str = impact.RISK_MODEL):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.late_delay = late_delay
        self.with_fx, self.without_fx, self.risk_model = with_fx, without_fx, risk_model
        self.log = BatchLog(spark, f"{self.state_dir}/scenario_pairs", latest_snapshot)

    def pairs_and_loads(self, pnl_stream: DataFrame) -> DataFrame:
        """Pairs of one load, unioned with one marker row per input row (``_LOAD_ONLY``)."""
        rows = pnl_stream.where(impact.scenario_predicate((self.with_fx, self.without_fx), self.risk_model))
        rows = rows.withWatermark(LOAD_COL, self.late_delay)
        a = rows.where(F.col("SCENARIO_NAME") == self.with_fx)
        b = rows.where(F.col("SCENARIO_NAME") == self.without_fx).select(
            F.col("PORTFOLIO_CODE").alias("_P"), F.col(LOAD_COL).alias("_T"), F.col("PNL_AMT").alias("PNL_AMT_NO_FX")
        )
        pairs = a.join(b, (a["PORTFOLIO_CODE"] == b["_P"]) & (a[LOAD_COL] == b["_T"]), "inner").select(
            *pnl_stream.columns, "PNL_AMT_NO_FX", F.lit(False).alias("_LOAD_ONLY")
        )
        markers = rows.select(
            *[(F.col(c) if c == LOAD_COL else F.lit(None).cast(pnl_stream.schema[c].dataType)).alias(c)
              for c in pnl_stream.columns],
            F.lit(None).cast("double").alias("PNL_AMT_NO_FX"),
            F.lit(True).alias("_LOAD_ONLY"),
        )
        return pairs.unionByName(markers)

    def process(self, pnl_stream: DataFrame) -> None:
        # Marker rows only need to say which loads were seen: one per load and batch is kept.
        def prepare(batch: DataFrame) -> DataFrame:
            pairs = batch.where(~F.col("_LOAD_ONLY"))
            loads = batch.where(F.col("_LOAD_ONLY")).dropDuplicates([LOAD_COL])
            return pairs.unionByName(loads)

        run_until_caught_up(self.pairs_and_loads(pnl_stream), self.log.writer(prepare),
                            f"{self.state_dir}/checkpoints/scenario_pairs", "append")

    def result(self) -> DataFrame:
        newest = latest_snapshot(self.log.read())
        cols = [c for c in newest.columns if c not in {BATCH_COL, "_LOAD_ONLY"}]
        return newest.where(~F.col("_LOAD_ONLY")).select(*cols)


class LandedTables:
    """Prepared input rows, landed exactly once per table; rows of superseded loads may be left out when read."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.schemas: dict[str, object] = {}

    def log(self, name: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.state_dir}/landed/{name}", latest_snapshot)

    def land(self, name: str, stream: DataFrame, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
        self.schemas[name] = prepare(stream).schema
        run_until_caught_up(stream, self.log(name).writer(prepare), f"{self.state_dir}/checkpoints/landed_{name}")

    def read(self, name: str) -> DataFrame:
        return self.log(name).read(self.schemas.get(name)).drop(BATCH_COL)


class CuratedFactors:
    """Curated propagated factors of one analysis date, kept current as rows arrive."""

    COLUMNS = ("ST_PROPAGATION_KEY", "STRESS_SCENARIO_NM", "RISK_FACTOR_SUBTYPE", "TENOR", "NORMALIZED_BPS_SHOCK",
               "CURRENCY_CODE")

    def __init__(self, spark: SparkSession, state_dir: str, analysis_date: dt.date = factors.DEFAULT_ANALYSIS_DATE):
        self.landed = LandedTables(spark, state_dir)
        self.analysis_date = analysis_date

    def current_versions(self, propagation: DataFrame) -> DataFrame:
        """Only current versions of the analysis date are landed; other rows never decide the load."""
        return propagation.where(on_day("ANALYSIS_DT", self.analysis_date.isoformat())
                                 & (F.col("CURRENT_VERSION") == "Y"))

    def process(self, propagation_stream: DataFrame, country_stream: DataFrame) -> None:
        self.landed.land("factor_propagation", self.current_versions(propagation_stream), factors.classify_risk_factors)
        self.landed.land("country_currency", country_stream)

    def curated(self) -> DataFrame:
        classified = latest_snapshot(self.landed.read("factor_propagation"))
        countries = latest_snapshot(self.landed.read("country_currency"))
        return factors.curate_classified(classified, countries)

    def result(self) -> DataFrame:
        return self.curated().select(*self.COLUMNS)


class ConsolidatedShocks:
    """Consolidated weight per standard sensitivity, kept current as the four feeds arrive."""

    def __init__(self, spark: SparkSession, state_dir: str, analysis_date: dt.date = factors.DEFAULT_ANALYSIS_DATE):
        self.factors = CuratedFactors(spark, state_dir, analysis_date)
        self.landed = self.factors.landed

    def process(self, market_stream: DataFrame, factor_stream: DataFrame, propagation_stream: DataFrame,
                country_stream: DataFrame) -> None:
        counted = lambda conform: lambda batch: shocks.counted_rows(conform(batch, LOAD_COL), LOAD_COL)
        self.landed.land("market_scenarios", market_stream, counted(shocks.conform_market))
        self.landed.land("factor_scenarios", factor_stream, counted(shocks.conform_factor))
        self.factors.process(propagation_stream, country_stream)

    def result(self) -> DataFrame:
        counted = shocks.counted_rows(shocks.conform_curated(self.factors.curated()))
        for name in ("market_scenarios", "factor_scenarios"):
            counted = counted.unionByName(latest_snapshot(self.landed.read(name)).drop(LOAD_COL))
        # The same shock can come from several batches and feeds.
        distinct = shocks.eligible_shocks(counted).groupBy(*shocks.COMMON_COLUMNS).agg(F.sum("_N").alias("_N"))
        return shocks.consolidated_shocks(shocks.weighted_rows(checkpointed(distinct)))
