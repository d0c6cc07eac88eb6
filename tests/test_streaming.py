"""Streaming jobs resume from their state folder and end equal to the batch reports.

Each table is split into two files: the job processes the first, the second lands
in the same folder, and a second ``process`` with the same state folder picks up
only the new file. Once every row has been processed, in whatever batches, the
maintained result must equal the batch report over the whole table.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from riskframe.queries import dv01, impact, reference_sql, streaming, stress
from riskframe.sources.sinks import new_folder
from riskframe.streaming.engine import BatchLog, latest_per_key, table_stream
from riskframe.streaming.jobs import (
    ConsolidatedShocks,
    CuratedFactors,
    FxRestatements,
    MissingFeeds,
    PositionTotals,
    ScenarioPairs,
)
from support import compare, tables_dir


@pytest.fixture(autouse=True)
def merged_often(monkeypatch):
    """Logs are merged after every batch, so each result is read from merged and later rows."""
    monkeypatch.setattr(BatchLog, "merge_every", 1)


def rows(df):
    """Rows in a fixed order, floats rounded: sums taken in other batches differ in the last bits."""
    def canon(v):
        return round(v, 9) if isinstance(v, float) else v

    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=repr)


def copy_table(name: str, folder: str) -> None:
    pq.write_table(pq.read_table(os.path.join(tables_dir("0.001"), f"{name}.parquet")),
                   os.path.join(folder, f"{name}.parquet"))


def split_table(name: str, folder: str) -> str:
    """Write ``name`` of the smallest tables as two halves; return the second half's path, not yet landed."""
    table = pq.read_table(os.path.join(tables_dir("0.001"), f"{name}.parquet"))
    half = table.num_rows // 2
    # Rows in reverse order so that both halves hold rows of several loads.
    order = list(range(table.num_rows - 1, -1, -1))
    table = table.take(order)
    pq.write_table(table.slice(0, half), os.path.join(folder, f"{name}.parquet"))
    pending = os.path.join(folder, "pending")
    os.makedirs(pending, exist_ok=True)
    later = os.path.join(pending, f"{name}-2.parquet")
    pq.write_table(table.slice(half), later)
    return later


def land(path: str, folder: str) -> None:
    os.replace(path, os.path.join(folder, os.path.basename(path)))


JOBS = {
    "dv01_raw": (PositionTotals, dv01.total_dv01),
    "fx_rates_raw": (FxRestatements, dv01.restated_fx_rates),
    "scenario_pnl": (ScenarioPairs, impact.scenario_pairs),
}


@pytest.mark.parametrize("table", sorted(JOBS))
def test_resumed_stream_equals_batch(spark, table):
    job_class, batch_report = JOBS[table]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    later = split_table(table, folder)
    state = new_folder(spark, f"test_{table}")

    # The batch report over the whole, unsplit table.
    expected = rows(batch_report(spark, tables_dir("0.001")))

    job_class(spark, state).process(table_stream(spark, folder, table))
    land(later, folder)
    resumed = job_class(spark, state)
    resumed.process(table_stream(spark, folder, table))
    assert rows(resumed.result()) == expected
    if table == "fx_rates_raw":
        assert rows(resumed.dropped_rows()) == rows(dv01.unparsed_fx_dates(spark, tables_dir("0.001")))

    # Nothing new has landed: processing again changes nothing.
    resumed.process(table_stream(spark, folder, table))
    assert rows(resumed.result()) == expected


# The tables that each report reads.
READS = {
    "streaming_consolidated_shocks": ("market_scenarios", "factor_scenarios", "factor_propagation", "country_currency"),
    "streaming_curated_factors": ("factor_propagation", "country_currency"),
    "streaming_fx_restatements": ("fx_rates_raw",),
    "streaming_missing_feeds": ("dv01_raw",),
    "streaming_position_totals": ("dv01_raw",),
    "streaming_scenario_pairs": ("scenario_pnl",),
}


@pytest.mark.parametrize("report", sorted(READS))
def test_tables_may_be_folders_of_part_files(spark, report):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in READS[report]:
        table = pq.read_table(os.path.join(tables_dir("0.001"), f"{name}.parquet"))
        os.makedirs(os.path.join(folder, f"{name}.parquet"))
        half = table.num_rows // 2
        for k, part in enumerate((table.slice(0, half), table.slice(half))):
            pq.write_table(part, os.path.join(folder, f"{name}.parquet", f"part-{k}.parquet"))
    assert compare(getattr(streaming, report)(spark, folder), reference_sql()[report], tables_dir("0.001")) == []


def test_new_files_of_a_partitioned_folder_are_new_input(spark):
    folder, state = tempfile.mkdtemp(prefix="run-", dir="/tmp"), new_folder(spark, "test_partitioned")
    positions = spark.read.parquet(os.path.join(tables_dir("0.001"), "dv01_raw.parquet"))
    for feeds in ("FEED = 'liabilities'", "FEED <> 'liabilities'"):
        positions.where(feeds).write.mode("append").partitionBy("INGESTION_TS").parquet(f"{folder}/dv01_raw.parquet")
        job = PositionTotals(spark, state)
        job.process(table_stream(spark, folder, "dv01_raw"))
    assert rows(job.result()) == rows(dv01.total_dv01(spark, tables_dir("0.001")))


def test_resumed_curated_factors_equal_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    later = split_table("factor_propagation", folder)
    copy_table("country_currency", folder)
    state = new_folder(spark, "test_curated_factors")
    expected = rows(stress.curated_risk_factors(spark, tables_dir("0.001")).select(*CuratedFactors.COLUMNS))

    def run():
        job = CuratedFactors(spark, state)
        job.process(table_stream(spark, folder, "factor_propagation"), table_stream(spark, folder, "country_currency"))
        return job

    run()
    land(later, folder)
    assert rows(run().result()) == expected


def test_resumed_consolidated_shocks_equal_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pending = [split_table("market_scenarios", folder), split_table("factor_propagation", folder)]
    copy_table("factor_scenarios", folder)
    copy_table("country_currency", folder)
    state = new_folder(spark, "test_consolidated_shocks")
    expected = rows(stress.consolidated_shocks(spark, tables_dir("0.001")))

    def run():
        job = ConsolidatedShocks(spark, state)
        job.process(*[table_stream(spark, folder, t)
                      for t in ("market_scenarios", "factor_scenarios", "factor_propagation", "country_currency")])
        return job

    run()
    for path in pending:
        land(path, folder)
    assert rows(run().result()) == expected


def test_alarms_are_raised_after_a_while_withdrawn_and_kept_over_a_stop(spark):
    """One load lacks a feed; its alarm comes without further rows, survives a restart and ends with the feed."""
    folder, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))

    def deliver(name, rows):
        frame = spark.createDataFrame([(f, dt.datetime(2026, m, 1)) for f, m in rows], "FEED string, INGESTION_TS timestamp")
        frame.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    def until(job, wanted):
        end = time.monotonic() + 90
        while time.monotonic() < end:
            try:
                rows = job.alarms().collect()
            except Exception:  # no micro-batch has ended yet
                rows = []
            if wanted(rows):
                return rows
            time.sleep(0.5)
        raise AssertionError(f"still {rows}")

    stream = lambda: spark.readStream.schema("FEED string, INGESTION_TS timestamp").parquet(f"{folder}/*.parquet")
    deliver("one", [("a", 1), ("b", 1), ("a", 2), ("a", 2)])
    job = MissingFeeds(spark, state, "3 seconds")
    query = job.watch(stream(), "1 second")
    first, = until(job, len)
    query.stop()
    assert (first.FEED, first.LOAD_TS, first.WITHDRAWN_AT) == ("b", dt.datetime(2026, 2, 1), None)
    assert [tuple(r)[2:] for r in job.result().collect()] == [(dt.datetime(2026, 1, 1), 2)]
    deliver("two", [("b", 2)])
    query = MissingFeeds(spark, state, "3 seconds").watch(stream(), "1 second")
    last, = until(job, lambda rows: rows and rows[0].WITHDRAWN_AT)
    query.stop()
    assert last.RAISED_AT == first.RAISED_AT < last.WITHDRAWN_AT and job.result().collect() == []


def test_a_merged_log_keeps_the_newest_value_of_every_key(spark, monkeypatch):
    monkeypatch.setattr(BatchLog, "merge_every", 3)
    newest = lambda rows: latest_per_key(rows, ["K"], ["V"])
    log = BatchLog(spark, new_folder(spark, "test_log"), newest)
    assert log.read("K int, V int").count() == 0
    write, expected = log.writer(), {}
    for batch in range(8):
        changed = {k: 10 * batch + k for k in range(4) if (batch + k) % 3}
        for _ in range(1 + batch % 2):  # every other batch is replayed
            write(spark.createDataFrame(list(changed.items()), "K int, V int"), batch)
        expected |= changed
        assert dict(newest(log.read()).collect()) == expected
    # Six batches lie in the merged rows, two after them.
    assert log._batches(f"{log.root}_merged") == [2, 5] and log.read().count() == 4 + sum((b + k) % 3 > 0 for b in (6, 7) for k in range(4))
