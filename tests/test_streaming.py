"""Streaming results are independent of arrival order, batch size and restarts."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from queue import Queue
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from simtally.jobs import JOBS
from simtally.sources import batch_tables, files
from simtally.sources.batch_tables import BatchTable, UpsertTable, SnapshotTable
from simtally.streaming import lookups
from simtally.streaming.runner import StreamOptions
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_definition,
    bag,
    executed_plans,
    run_in_threads,
    session_conf,
    write_parquet_file,
)
from tests.workbook_files import make_feed_workbook

# Job name -> (streaming source tables, last table written in each micro-batch).
STREAMS = {
    "stream_feed_confirmation": (["eu_feed", "eu_history"], "confirmations"),
    "stream_country_yoy": (["eu_feed"], "comparison"),
    "stream_market_counts": (["usa_feed", "tha_feed"], "counts"),
    "stream_segment_routing": (["eu_feed"], "segment_detail"),
    "stream_daily_summary": (["eu_feed"], "totals"),
    "stream_feed_quality_windows": (["eu_feed", "usa_feed", "tha_feed"], "totals"),
    "stream_feed_dedup": (["eu_feed"], "activations"),
    "stream_lookup_upsert": (["usa_master", "tha_master"], "lookup"),
}


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def stops():
    """Inject failures: map a directory to ``before`` or ``after`` to fail its next commit there."""
    pending_failures = {}

    def write_commit_marker(spark, path, text):
        table_dir = next(
            (
                prefix
                for prefix in list(pending_failures)
                if path.startswith(str(prefix))
            ),
            None,
        )
        failure_point = pending_failures.pop(table_dir, None)
        if failure_point != "before":
            files.write_text(spark, path, text)
        if failure_point:
            raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batch_tables, "write_text", write_commit_marker)
        yield pending_failures


def run_with_restarts(spark, work_dir, job_name, stops):
    job, (streaming_tables, last_table) = JOBS[job_name], STREAMS[job_name]
    source = work_dir / "in"
    output = work_dir / "out"
    tables = generate_edge_case_tables()
    for table, rows in tables.items():
        random.Random(table).shuffle(rows)
        if table not in streaming_tables:
            write_parquet_file(source / f"{table}.parquet", table, rows)

    def write_input_files(part):
        for table in streaming_tables:
            write_parquet_file(
                source / f"{table}.parquet/{part}.parquet",
                table,
                tables[table][part::3],
            )

    def run_job():
        return job(spark, source, output, StreamOptions(files_per_batch=1))

    write_input_files(0)
    assert_matches_definition(job, run_job(), source)
    write_input_files(1)
    write_input_files(2)
    for failure_point in ("before", "after"):
        stops[output / last_table] = failure_point
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_job()
    assert_matches_definition(job, run_job(), source)


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory, stops):
    base_dir = tmp_path_factory.mktemp("streams")
    return run_in_threads(
        lambda name: run_with_restarts(spark, base_dir / name, name, stops), STREAMS
    )


@contextmanager
def running(job, spark, source, output, **options):
    """Run a streaming job in a background thread, yield its query and stop it on exit."""
    started_queries = Queue()
    with ThreadPoolExecutor(1) as pool:
        options = StreamOptions(
            interval="1 second", on_start=started_queries.put, **options
        )
        future = pool.submit(job, spark, source, output, options)
        query = started_queries.get(timeout=120)
        try:
            yield query
        finally:
            query.stop()
    future.result()


def test_active_stream_processes_new_files_and_allows_concurrent_reads(spark, tmp_path):
    job = JOBS["stream_daily_summary"]
    feed_rows = generate_edge_case_tables()["eu_feed"]
    source, output = tmp_path / "in", tmp_path / "out"
    for table in ("usa_feed", "tha_feed"):
        write_parquet_file(source / f"{table}.parquet", table, [])
    write_parquet_file(source / "eu_feed.parquet/0.parquet", "eu_feed", feed_rows[:70])
    write_parquet_file(tmp_path / "1.parquet", "eu_feed", feed_rows[70:])
    with running(job, spark, source, output) as query:
        assert (
            spark.conf.get("spark.sql.shuffle.partitions") == "8"
            and not spark.streams.active
        )
        query.processAllAvailable()
        (tmp_path / "1.parquet").rename(source / "eu_feed.parquet/1.parquet")
        query.processAllAvailable()
        stored_df = job(spark, source, output, StreamOptions(read_only=True))
        assert_matches_definition(job, stored_df, source)
        assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 4


def test_active_stream_detects_new_uploads(spark, tmp_path):
    job = JOBS["stream_workbook_ingest"]
    upload_dir = tmp_path / "uploads"
    output = tmp_path / "out"
    upload_dir.mkdir()
    (tmp_path / "late").write_bytes(make_feed_workbook())
    with running(job, spark, tmp_path, output, workbook_folder=upload_dir):
        (tmp_path / "late").rename(upload_dir / "_late.xlsx")
        deadline = time.monotonic() + 120
        while job(spark, tmp_path, output, StreamOptions(read_only=True)).isEmpty():
            assert time.monotonic() < deadline
            time.sleep(0.5)


def test_new_booking_scans_only_relevant_month_partitions(spark, tmp_path):
    job = JOBS["stream_feed_confirmation"]
    source = tmp_path / "in"
    output = tmp_path / "out"
    days = [date(2025, month, 28) for month in (1, 2, 3, 4)]
    write_parquet_file(source / "eu_history.parquet/0.parquet", "eu_history", [])
    for day in days:
        row = (day.month, "1", str(day), datetime(2025, 5, 1))
        write_parquet_file(source / f"eu_feed.parquet/{day}.parquet", "eu_feed", [row])
    job(spark, source, output, StreamOptions(files_per_batch=1))

    pruned_files = list(output.glob("reports/*/month_start=2025-0[14]-01/*.parquet"))
    assert len(pruned_files) == 2
    for file in pruned_files:
        file.write_bytes(b"Spoiled by the test, so that reading this file fails.")
    write_parquet_file(
        source / "eu_history.parquet/1.parquet", "eu_history", [("1", date(2025, 3, 2))]
    )
    confirmed_dates = [
        row.confirmed_date for row in sorted(job(spark, source, output).collect())
    ]
    assert confirmed_dates == [None, date(2025, 3, 2), None, None]


def test_static_tables_are_prepared_once_per_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookups, "_BUCKET_BYTES", 1000)
    job = JOBS["stream_market_counts"]
    source = tmp_path / "in"
    day = date(2025, 3, 1)
    for table in ("tha_feed", "tha_master", "tha_history"):
        write_parquet_file(source / f"{table}.parquet", table, [])
    write_parquet_file(
        source / "usa_history.parquet",
        "usa_history",
        [(str(n), day) for n in range(1, 40)],
    )
    write_parquet_file(source / "usa_master.parquet", "usa_master", [(1, "7", "Peru")])

    def append_and_run(row_id):
        rows = [(row_id, "7", datetime(2025, 3, 1))]
        write_parquet_file(
            source / f"usa_feed.parquet/{row_id}.parquet", "usa_feed", rows
        )
        with executed_plans(spark) as plans:
            counts = dict(
                job(spark, source, tmp_path / "out")
                .select("country", "activations")
                .collect()
            )
        return counts, any("load_seq" in plan for plan in plans)

    assert append_and_run(1) == ({"Peru": 1}, True)
    assert append_and_run(2) == ({"Peru": 2}, False)
    assert len(list((tmp_path / "out/lookups").glob("*/bucket=*"))) > 2
    write_parquet_file(source / "usa_master.parquet", "usa_master", [(1, "7", "Chile")])
    assert append_and_run(3) == ({"Peru": 2, "Chile": 1}, True)


def test_failure_before_log_commit_does_not_duplicate_uploads(
    spark, awkward_dir, tmp_path, stops
):
    job = JOBS["stream_workbook_ingest"]
    stops[tmp_path / "file_log"] = "before"
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, awkward_dir, tmp_path)
    log_rows = job(spark, awkward_dir, tmp_path).collect()
    batch_counts = bag(
        JOBS["workbook_ingest"](spark, awkward_dir).select("file_id", "sheet")
    )
    assert sorted(row[:5] for row in log_rows) == [
        (
            file_id,
            file_id <= 4,
            *(batch_counts[file_id, sheet] for sheet in ("EU", "USA", "THA")),
        )
        for file_id in range(1, 7)
    ]


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path, stops):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.write(spark.range(2), 0)
    stops[tmp_path] = "before"
    with pytest.raises(Stopped):
        table.write(spark.range(5, 9), 1)
    assert table.read().count() == 2
    for _ in range(2):
        table.write(spark.range(5, 7), 1)
    assert bag(table.read()) == bag([(0,), (1,), (5,), (6,)])


def test_previous_snapshot_is_readable_after_failed_write(spark, tmp_path, stops):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for batch_id in (1, 3, 5):
        table.write(spark.range(batch_id), batch_id)
    stops[tmp_path] = "before"
    with pytest.raises(Stopped):
        table.write(spark.range(7), 7)
    assert table.read().count() == 5
    table.write(spark.range(7), 7)
    assert table.read().count() == 7
    assert len(list(tmp_path.iterdir())) == 2


def test_compaction_preserves_rows_and_limits_directory_count(spark, tmp_path, stops):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, n bigint", ["id"], {"n": F.sum("n")}, 2
    )
    expected = Counter()
    for batch_id in range(7):
        batch_df = spark.range(batch_id, batch_id + 3).withColumn("n", lit(1))
        expected.update(range(batch_id, batch_id + 3))
        if batch_id == 3:
            stops[tmp_path / "base"] = "before"
            with pytest.raises(Stopped):
                table.write(batch_df, batch_id)
        table.write(batch_df, batch_id)
        assert bag(table.read()) == bag(expected.items())
    with session_conf(spark, LARGE_SCALE_CONF):
        assert bag(table.read()) == bag(expected.items())
    assert len(list((tmp_path / "changes").iterdir())) == 4


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
