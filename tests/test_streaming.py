"""Continuous ingestion: out-of-order landings, several batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from crease.operators import ingest, innings, match_reports
from crease.plans import jobs
from crease.plans.warehouse import Warehouse
from crease.sources import sinks
from crease.streaming import landing


def _land(folder: str, table, name: str) -> None:
    pq.write_table(table, os.path.join(folder, name))


@pytest.fixture(scope="module")
def landed_parts(odd_folder):
    """The odd archive's landed rows split in three, newest versions landing first."""
    table = pq.read_table(os.path.join(odd_folder, "match_files.parquet"))
    order = table.to_pandas().sort_values("modified", ascending=False).index.to_list()
    table = table.take(order)
    n = table.num_rows
    return [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]


def _landed_table(rows):
    import pyarrow as pa

    schema = pa.schema([("file_name", pa.string()), ("modified", pa.timestamp("us")), ("content", pa.string())])
    return pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _run_in_two_sessions(landed_parts, run):
    landing_dir = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    _land(landing_dir, landed_parts[0], "part-0.parquet")
    _land(landing_dir, landed_parts[1], "part-1.parquet")
    first = run(landing_dir).collect()
    _land(landing_dir, landed_parts[2], "part-2.parquet")
    return first, run(landing_dir)


def test_bronze_matches_stream_equals_batch(spark, odd_folder, landed_parts):
    root = sinks.new_table_folder(spark, "stream_test_matches")
    _, result = _run_in_two_sessions(
        landed_parts, lambda d: landing.ingest_matches_stream(spark, d, root, max_files_per_trigger=1)
    )
    assert _rows(result) == _rows(jobs.ingest_matches(spark, odd_folder))


def test_bronze_deliveries_stream_equals_batch(spark, odd_folder, landed_parts):
    root = sinks.new_table_folder(spark, "stream_test_deliveries")
    _, result = _run_in_two_sessions(
        landed_parts, lambda d: landing.ingest_deliveries_stream(spark, d, root, max_files_per_trigger=1)
    )
    assert _rows(result) == _rows(jobs.ingest_deliveries(spark, odd_folder))


def test_season_points_stream_equals_batch(spark, odd_folder, landed_parts):
    corrections = Warehouse.open(spark, odd_folder).corrections
    root = sinks.new_table_folder(spark, "stream_test_points")
    _, result = _run_in_two_sessions(
        landed_parts,
        lambda d: landing.season_points_stream(spark, d, root, corrections, max_files_per_trigger=2),
    )
    assert _rows(result) == _rows(match_reports.season_points(jobs.publish_matches(spark, odd_folder)))


def test_innings_totals_stream_equals_batch(spark, odd_folder, landed_parts):
    corrections = Warehouse.open(spark, odd_folder).corrections
    root = sinks.new_table_folder(spark, "stream_test_totals")
    _, result = _run_in_two_sessions(
        landed_parts,
        lambda d: landing.innings_totals_stream(spark, d, root, corrections, max_files_per_trigger=2),
    )
    assert _rows(result) == _rows(innings.innings_totals(jobs.clean_deliveries(spark, odd_folder)))


def test_replayed_batch_does_not_duplicate(spark, odd_folder, landed_parts):
    """Running again over the same landing folder adds nothing."""
    root = sinks.new_table_folder(spark, "stream_test_replay")
    landing_dir = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for i, part in enumerate(landed_parts):
        _land(landing_dir, part, f"part-{i}.parquet")
    once = _rows(landing.ingest_matches_stream(spark, landing_dir, root))
    twice = _rows(landing.ingest_matches_stream(spark, landing_dir, root))
    assert once == twice == _rows(ingest.ingest_matches(Warehouse.open(spark, odd_folder).documents()))


def test_newer_unreadable_version_withdraws_the_file(spark):
    """A file whose newer version cannot be parsed leaves bronze; the only file of its bucket included."""
    import datetime
    import json

    # made-up document for the test
    doc = {"meta": {"revision": 1}, "info": {"dates": ["2012-04-01"], "teams": ["Alpha", "Beta"],
                                             "event": {"match_number": 3}, "outcome": {"winner": "Alpha"}}}
    good = json.dumps(doc)
    t0 = datetime.datetime(2020, 1, 1)
    landing_dir = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    root = sinks.new_table_folder(spark, "stream_test_withdraw")
    _land(landing_dir, _landed_table([("only.json", t0, good)]), "a.parquet")
    assert [r.source_file for r in landing.ingest_matches_stream(spark, landing_dir, root).collect()] == ["only.json"]
    # a newer landing of the same name, deliberately cut short for the test
    _land(landing_dir, _landed_table([("only.json", t0 + datetime.timedelta(days=1), good[:20])]), "b.parquet")
    assert landing.ingest_matches_stream(spark, landing_dir, root).count() == 0
    log = landing.LandingLog(spark, root)
    reasons = log.read("quarantine", ("source_file", "reason")).collect()
    assert [(r.source_file, r.reason) for r in reasons] == [("only.json", "unparseable")]


def test_each_batch_parses_only_its_own_files(spark, landed_parts):
    """The log grows by one parsed row per file of a batch; earlier batches stay as written."""
    root = sinks.new_table_folder(spark, "stream_test_log")
    landing_dir = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    log, written = landing.LandingLog(spark, root), {}
    for i, part in enumerate(landed_parts[:2]):
        _land(landing_dir, part, f"part-{i}.parquet")
        landing.ingest_matches_stream(spark, landing_dir, root)
        files = spark.read.parquet(log.log_path).groupBy(landing.BATCH_COLUMN).count()
        counts = dict(files.collect())
        assert counts == written | {i: len(set(part["file_name"].to_pylist()))}
        written = counts


def test_totals_store_changes_and_survive_a_stop(spark):
    log = landing.LandingLog(spark, sinks.new_table_folder(spark, "stream_test_running"))
    open_totals = lambda: landing.RunningTotals(log, "wins", "season int, team string", "won: bigint")
    table = lambda rows: spark.createDataFrame(rows, "season int, team string, won bigint")
    totals = open_totals()
    assert totals.read().isEmpty()
    totals.update(table([(1, "Ash", 2), (1, None, 1), (2, "Elm", 3)]), 0)
    second = [(1, "Ash", 2), (1, None, 4), (3, "Oak", 1)]
    totals.update(table(second), 1)
    assert _rows(open_totals().read()) == _rows(table(second))
    stored = spark.read.parquet(f"{totals.changes}/{landing.BATCH_COLUMN}=1")
    assert {(r.season, r.team, r.total and r.total.won) for r in stored.collect()} == {(1, None, 4), (2, "Elm", None), (3, "Oak", 1)}
    # a batch that stopped before its marker was written is not seen, and its next run replaces what it left
    stored.write.parquet(f"{totals.changes}/{landing.BATCH_COLUMN}=2")
    assert _rows(open_totals().read()) == _rows(table(second))
    totals.update(table(second[:1]), 2)
    totals.update(table([]), 2)  # replayed after it was finished
    assert _rows(open_totals().read()) == _rows(table(second[:1]))


def test_large_batches_are_parsed_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(landing, "SLICE_BYTES", 100)
    log = landing.LandingLog(spark, sinks.new_table_folder(spark, "stream_test_slices"))
    batch = spark.createDataFrame([(f"{i}.json", "x" * 50) for i in range(41)], "file_name string, content string")
    assert log.slices(batch) == 21
    assert log.slices(batch.limit(0)) == 8


def test_a_first_load_moves_no_document(spark, landed_parts):
    root, landing_dir = sinks.new_table_folder(spark, "stream_test_first"), tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    _land(landing_dir, landed_parts[0], "part-0.parquet")
    landing.ingest_deliveries_stream(spark, landing_dir, root)
    log = landing.LandingLog(spark, root)
    plan = log.current_files(list(range(log.buckets)))._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
