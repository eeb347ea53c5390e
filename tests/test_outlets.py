"""Test upload landing and outlet lineage against a plain Python reference on synthetic files."""

import os
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import mean

import pytest
from pyspark.errors import StreamingQueryException

from simtally import Tables
from simtally.plans.ingest import with_workbook_folder
from simtally.plans.publish import mtd_report_from_workbooks, mtd_report_publish
from simtally.quality.feeds import feed_validation
from simtally.quality.outlets import (
    duplicate_uploads,
    outlet_scorecard,
    workbook_feed_landing,
)
from simtally.sources import batch_tables, files
from simtally.sources.tables import FEEDS
from simtally.streaming.runner import StreamOptions
from simtally.streaming.uploads import open_outlet_file_log, stream_outlet_supersession
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_definition,
    bag,
    executed_plans,
    session_conf,
    write_parquet_file,
    write_tables,
)
from tests.workbook_files import make_feed_workbook, make_upload_rows

VALID_WORKBOOK = make_feed_workbook(
    [("8901", "2025-03-02"), ("8902", "3/4/2025")], usa=["7001"]
)
# Raw cell values mapped to their expected cleaned values.
IDS = {"81": "81", "'081": "81", "82": "82", "0": ""}
DATES = {
    "2025-03-02": date(2025, 3, 2),
    "3/2/2025": date(2025, 3, 2),
    "3/5/2025": date(2025, 3, 5),
    "x": None,
}


@pytest.fixture(scope="module")
def sent():
    """Return the outlet_workbooks rows and the expected cleaned rows of each accepted file."""
    rng = random.Random(4)
    uploads = []
    cleaned_rows = {}
    for file_id in rng.sample(range(100), 60):
        eu = [
            (rng.choice([*IDS, None]), rng.choice(list(DATES)))
            for _ in range(rng.randrange(3))
        ]
        usa = rng.choices(list(IDS), k=rng.randrange(2))
        content = make_feed_workbook(eu, usa)
        outlet_id = rng.choice([None, 1, 1, 1, *range(2, 12)])
        if rng.random() < 0.15 or outlet_id == 11:
            content = content[:-40]
        else:
            cleaned_rows[file_id] = [
                ("EU", row_no, IDS.get(i), DATES[d])
                for row_no, (i, d) in enumerate(eu, 2)
            ]
            cleaned_rows[file_id] += [
                ("USA", row_no, IDS[i], None) for row_no, i in enumerate(usa, 2)
            ]
        uploads.append(
            (
                file_id,
                "MTD.xlsx",
                datetime(2025, 3, rng.randint(3, 6), 23),
                content,
                outlet_id,
            )
        )
    return uploads, cleaned_rows


def sort_by_arrival(uploads):
    return sorted(uploads, key=lambda upload: (upload[2], upload[0]))


def test_outlet_scorecard_matches_reference(spark, sent, tmp_path):
    uploads, cleaned_rows = sent
    counts = defaultdict(Counter)
    first_received = defaultdict(dict)
    seen = []
    for file_id, _, received_at, _, outlet_id in sort_by_arrival(uploads):
        rows = [
            (sheet, sim_no, day)
            for sheet, _, sim_no, day in cleaned_rows.get(file_id, [])
        ]
        valid_rows = [row for row in rows if row[1] and (row[0] != "EU" or row[2])]
        is_duplicate = bool(rows) and Counter(rows) in seen
        seen.append(Counter(rows))
        metrics = (
            1,
            file_id not in cleaned_rows,
            is_duplicate,
            len(rows),
            len(rows) - len(valid_rows),
        )
        counts[outlet_id].update(dict(enumerate(metrics)))
        first_received[outlet_id] = (
            dict.fromkeys(valid_rows, received_at.date()) | first_received[outlet_id]
        )

    def build_expected_row(outlet_id):
        delays = [
            (received_on - row[2]).days
            for row, received_on in first_received[outlet_id].items()
            if row[2]
        ]
        avg_delay_days = mean(delays) if delays else None
        return (
            outlet_id,
            *counts[outlet_id].values(),
            len(first_received[outlet_id]),
            avg_delay_days,
        )

    assert sum(metrics[2] for metrics in counts.values()) > 3
    scorecard_df = outlet_scorecard(
        spark, write_tables(tmp_path, outlet_workbooks=uploads)
    )
    assert bag(scorecard_df) == bag(map(build_expected_row, counts))


def test_latest_file_per_outlet_is_current_after_each_batch(
    spark, sent, tmp_path, monkeypatch
):
    uploads, cleaned_rows = sent
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def fail_on_file_log_write(session, path, text):
        assert "file_log" not in path, "stopped"
        files.write_text(session, path, text)

    for end in (20, 40, 60):
        path = source_dir / f"outlet_workbooks.parquet/{end}.parquet"
        write_parquet_file(path, "outlet_workbooks", uploads[end - 20 : end])
        if end == 40:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(batch_tables, "write_text", fail_on_file_log_write)
                stream_outlet_supersession(spark, source_dir, output_dir)
        accepted = [
            upload
            for upload in sort_by_arrival(uploads[:end])
            if upload[0] in cleaned_rows
        ]
        current_files = dict(
            {
                upload[4] or -1 - upload[0]: (upload[0], upload[4])
                for upload in accepted
            }.values()
        )
        assert bag(stream_outlet_supersession(spark, source_dir, output_dir)) == bag(
            (outlet_id, file_id, *row)
            for file_id, outlet_id in current_files.items()
            for row in cleaned_rows[file_id]
        )
        statuses = dict.fromkeys(cleaned_rows, "replaced") | dict.fromkeys(
            current_files, "current"
        )
        assert bag(
            open_outlet_file_log(spark, output_dir).read().select("file_id", "status")
        ) == bag(
            (upload[0], statuses.get(upload[0], "rejected")) for upload in uploads[:end]
        )


def test_overwritten_outlet_file_replaces_previous_rows(spark, tmp_path):
    path = tmp_path / "in/17/MTD.xlsx"
    options = StreamOptions(workbook_folder=tmp_path / "in")
    path.parent.mkdir(parents=True)
    for mtime, ids in ((1000, ["1", "2"]), (2000, ["3"])):
        path.write_bytes(make_feed_workbook(usa=ids))
        os.utime(path, (mtime, mtime))
        feed_df = stream_outlet_supersession(spark, tmp_path, tmp_path / "out", options)
        assert bag(feed_df.select("outlet_id", "sim_no")) == bag(
            (17, sim_no) for sim_no in ids
        )


def test_detects_duplicate_uploads_by_cleaned_rows(spark, tmp_path):
    resaved = make_feed_workbook(
        [("'8902", "2025-03-04"), ("8901", "3/2/2025")], ["7001"], shared=False
    )
    other_market = make_feed_workbook(
        [("8901", "2025-03-02"), ("8902", "3/4/2025")], tha=["7001"]
    )
    uploads = make_upload_rows(
        other_market,
        VALID_WORKBOOK,
        resaved,
        VALID_WORKBOOK,
        make_feed_workbook(),
        make_feed_workbook(),
    )
    duplicates_df = duplicate_uploads(
        spark, write_tables(tmp_path, feed_workbooks=uploads)
    )
    assert bag(row[:3] for row in duplicates_df.collect()) == bag(
        [(3, 2, 3), (4, 2, 3)]
    )


def test_earliest_upload_is_treated_as_original(spark, tmp_path):
    for i, name in enumerate("cabdef"):
        (tmp_path / name).write_bytes(VALID_WORKBOOK)
        os.utime(tmp_path / name, (i + 1, i + 1))
    duplicates_df = duplicate_uploads(
        spark, with_workbook_folder(Tables.open(spark, {}), tmp_path)
    )
    assert bag(duplicates_df.select("file_name", "original_file_name")) == bag(
        (name, "c") for name in "abdef"
    )


def test_landed_feeds_support_downstream_jobs_and_preserve_lineage(
    spark, sent, tmp_path
):
    tables = generate_edge_case_tables()
    output_dir = tmp_path / "landed"
    tables["feed_workbooks"] += [(upload[0] + 10, *upload[1:4]) for upload in sent[0]]
    source = Tables.open(spark, write_tables(tmp_path / "in", **tables))
    for name in tables.keys() - set(FEEDS):
        write_parquet_file(output_dir / f"{name}.parquet", name, tables[name])

    rows = workbook_feed_landing(spark, source, output_dir).collect()
    repartitioned = source.replacing(
        {"feed_workbooks": source.raw("feed_workbooks").repartition(5)}
    )
    landed_df = workbook_feed_landing(spark, repartitioned, output_dir)
    assert bag(landed_df) == bag(rows)
    assert all(
        Tables.open(spark, output_dir).raw(name).dtypes == source.raw(name).dtypes
        for name in FEEDS
    )
    assert_matches_definition(
        feed_validation,
        landed_df.select("market", "row_id", "sim_no", "status"),
        output_dir,
    )
    assert_matches_definition(
        mtd_report_publish, mtd_report_from_workbooks(spark, source), output_dir
    )

    assert bag(
        (row.file_id - 10, row.market, row.row_no, row.sim_no)
        for row in rows
        if row.file_id >= 10
    ) == bag(
        (file_id, *row[:3])
        for file_id, file_rows in sent[1].items()
        for row in file_rows
    )
    assert {(row.file_id, *row[4:6]) for row in rows} <= {
        upload[:3] for upload in tables["feed_workbooks"]
    }
    rows.sort(key=lambda row: (row.market, row.received_at, row.file_id, row.row_no))
    keys = [(row.market, row.row_id) for row in rows]
    assert keys == sorted(set(keys))
    flagged_df = spark.read.parquet(str(output_dir / "doubtful_rows")).select(
        landed_df.columns
    )
    assert bag(flagged_df) == bag(row for row in rows if row.status != "ok")


def test_landing_prefilters_masters_when_uploads_exceed_broadcast_threshold(
    spark, tmp_path
):
    ids = [str(number) for number in range(8900, 8940)]
    source_dir = write_tables(
        tmp_path,
        feed_workbooks=make_upload_rows(
            make_feed_workbook([(sim_no, "2025-03-02") for sim_no in ids])
        ),
        eu_master=[(str(number), "Peru", "") for number in range(8910, 9900)],
    )
    conf = {"spark.simtally.join.broadcastIds": "20"}
    with session_conf(spark, conf), executed_plans(spark) as plans:
        landed_df = workbook_feed_landing(spark, source_dir)
    statuses = ["not_in_master"] * 10 + ["ok"] * 30
    assert bag(landed_df.select("sim_no", "status")) == bag(zip(ids, statuses))
    assert [
        "LeftSemi" in plan_text
        for plan_text in plans
        if "eu_master.parquet" in plan_text
    ] == [True]


@pytest.mark.parametrize("sent_rows, tasks", [(60, 12), (180, 36)])
def test_validation_parallelism_scales_with_upload_size(
    spark, tmp_path, sent_rows, tasks
):
    ids = [str(8900 + number) for number in range(sent_rows)]
    source_dir = write_tables(
        tmp_path,
        feed_workbooks=make_upload_rows(
            make_feed_workbook([(sim_no, "2025-03-02") for sim_no in ids])
        ),
        eu_master=[(str(number), "Peru", "") for number in range(8910, 9900)],
    )
    conf = {"spark.simtally.join.idsPerTask": "10"}
    with session_conf(spark, conf), executed_plans(spark) as plans:
        landed_df = workbook_feed_landing(spark, source_dir)
    statuses = ["not_in_master"] * 10 + ["ok"] * (sent_rows - 10)
    assert bag(landed_df.select("sim_no", "status")) == bag(zip(ids, statuses))
    [lookup_plan] = [
        plan_text for plan_text in plans if "eu_master.parquet" in plan_text
    ]
    assert set(re.findall(r"hashpartitioning\(.*, (\d+)\)", lookup_plan)) == {
        str(tasks)
    }
    assert "coalesced" not in lookup_plan
