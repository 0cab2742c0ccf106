"""Test that streaming results are unaffected by restarts, duplicates and, where guaranteed, arrival order."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tablewright.plans import JOBS, get_reference_sql
from tablewright.plans.ledger import ACCOUNT_FEED
from tablewright.session import SHUFFLE_PARTITIONS, settings
from tablewright.sources.catalog import SCHEMAS, load
from tablewright.streaming.dedupe import deduplicate_locally
from tablewright.streaming.feed import run_file_stream, stream_files
from tablewright.streaming.replicate import CdcReplicationJob
from tablewright.streaming.sessions import SessionizationJob
from tablewright.streaming.totals import SlidingTotalsJob
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    finished_tasks,
    create_df,
    stopped_at_commit,
    collect_tuples,
)

REFERENCE_SQL = get_reference_sql()
ENTRIES_SCHEMA = "id bigint, owner string, at timestamp_ntz, arrived timestamp_ntz, amount decimal(12,2)"
MINUTE = timedelta(minutes=1)


def write_file_and_run_job(
    spark, job, rows: list, schema: str = ENTRIES_SCHEMA
) -> None:
    """Append rows to the landing directory and run the job from its checkpoint, simulating a scheduled run."""
    create_df(spark, rows, schema).write.mode("append").parquet(f"{job.folder}/landed")
    job.catch_up(
        stream_files(spark, f"{job.folder}/landed", schema), state_partitions=2
    )


def create_ledger_with_empty_feed(
    data_dir: str, target_dir: Path, table_name: str
) -> Path:
    feed_dir = target_dir / f"{table_name}.parquet"
    shutil.copytree(data_dir, target_dir, ignore=lambda *_: [feed_dir.name])
    feed_dir.mkdir()
    return feed_dir


@pytest.mark.parametrize("name", ["stream_dedupe_postings", "stream_sliding_totals"])
def test_splits_single_file_into_micro_batches_and_ingests_new_files(
    spark, awkward_dir, tmp_path, request, name
):
    feed_dir = create_ledger_with_empty_feed(awkward_dir, tmp_path / "data", "postings")
    postings = pq.read_table(f"{awkward_dir}/{feed_dir.name}").sort_by("received_at")
    pq.write_table(postings[: len(postings) // 2], feed_dir / "first.parquet")
    JOBS[name](spark, str(feed_dir.parent), str(tmp_path / "out"))
    assert list(tmp_path.glob("out/checkpoints/*/commits/1"))

    pq.write_table(postings, feed_dir / "everything.parquet")
    request.getfixturevalue("as_if_large")
    assert_matches_sql(
        JOBS[name](spark, str(feed_dir.parent), str(tmp_path / "out")),
        awkward_dir,
        REFERENCE_SQL[name],
    )


def test_local_deduplication_reduces_hot_key_duplicates_before_shuffle(spark):
    skewed_df = spark.range(0, 60_000, 1, 2).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert_rows_equal(
        deduplicate_locally(skewed_df, "key")
        .groupBy("key")
        .count()
        .groupBy("count")
        .count(),
        [(1, 40_000), (6, 1)],
    )


def test_late_row_merges_stored_sessions_across_month_boundary(spark, tmp_path):
    job = SessionizationJob(
        spark,
        str(tmp_path),
        key="id",
        by=["owner"],
        time="at",
        amount="amount",
        gap=30 * MINUTE,
    )
    first, middle, last = (
        datetime(2024, 1, 31, 23, 20) + minutes * MINUTE for minutes in (0, 30, 60)
    )
    write_file_and_run_job(
        spark, job, [(1, "a", first, first, 1), (3, "a", last, last, None)]
    )
    assert_rows_equal(
        job.result(), [("a", first, first, 1, 1), ("a", last, last, 1, None)]
    )
    write_file_and_run_job(
        spark,
        job,
        [(2, "a", middle, datetime(2024, 6, 1), 2), (1, "a", first, first, 1)],
    )
    assert_rows_equal(job.result(), [("a", first, last, 3, 3)])


def test_late_row_extends_multi_month_session(spark, tmp_path):
    job = SessionizationJob(
        spark,
        str(tmp_path),
        key="id",
        by=["owner"],
        time="at",
        amount="amount",
        gap=timedelta(days=25),
    )
    timestamps = [
        datetime(2024, 1, 28) + timedelta(days=25 * step) for step in range(5)
    ] + [datetime(2024, 10, 1)]
    rows = [(row_id, "a", ts, ts, 1) for row_id, ts in enumerate(timestamps)]
    write_file_and_run_job(spark, job, rows[1:])
    write_file_and_run_job(spark, job, rows[:1])
    assert_rows_equal(
        job.result(),
        [
            ("a", timestamps[0], timestamps[4], 5, 5),
            ("a", timestamps[5], timestamps[5], 1, 1),
        ],
    )


def test_sparse_late_rows_rewrite_only_affected_daily_partitions(spark, tmp_path):
    job = SessionizationJob(
        spark,
        str(tmp_path),
        key="id",
        by=["owner"],
        time="at",
        amount="amount",
        gap=30 * MINUTE,
    )
    timestamps = [datetime(2024, 1, 1, 12) + timedelta(days=day) for day in range(60)]
    write_file_and_run_job(
        spark,
        job,
        [(day, f"owner {day % 5}", ts, ts, 1) for day, ts in enumerate(timestamps)],
    )
    files_before = set(job.result().inputFiles())
    write_file_and_run_job(
        spark,
        job,
        [
            (100 + day, "owner 0", timestamps[day] + MINUTE, timestamps[-1], 1)
            for day in (5, 22, 40)
        ],
    )
    assert (
        len(files_before) == 60
        and len(files_before - set(job.result().inputFiles())) == 2
    )
    assert job.result().count() == 61


def test_small_cdc_batch_does_not_rewrite_large_replica(spark, large_dir, tmp_path):
    accounts_df = load(spark, large_dir, "accounts")
    now = datetime(2024, 1, 1)
    job = CdcReplicationJob(spark, str(tmp_path), accounts_df, ACCOUNT_FEED)
    delete_event = {
        "change_id": 1,
        "account_id": accounts_df.first()[0],
        "op": "D",
        "changed_at": now,
        "received_at": now,
    }
    write_file_and_run_job(spark, job, [delete_event], SCHEMAS["account_changes"])
    assert job.table("rows").version == 1
    assert job.result().count() == accounts_df.count() - 1


def test_emits_finalized_windows_and_quarantines_late_rows(spark, tmp_path):
    window_options = {
        "length": 60 * MINUTE,
        "slide": 60 * MINUTE,
        "lateness": 120 * MINUTE,
    }
    job = SlidingTotalsJob(
        spark,
        str(tmp_path),
        "id",
        "at",
        "arrived",
        ["owner"],
        "amount",
        **window_options,
    )
    noon, one_pm, three_pm, four_pm, five_pm = (
        datetime(1969, 7, 20, hour) for hour in (12, 13, 15, 16, 17)
    )
    write_file_and_run_job(
        spark,
        job,
        [(1, "a", noon, noon, 1), (2, "a", three_pm - MINUTE, three_pm - MINUTE, None)],
    )
    assert job.finished().isEmpty()

    on_time_row = (3, "a", one_pm - MINUTE, three_pm - MINUTE, 10)
    late_row = (4, "a", noon, three_pm, 100)
    write_file_and_run_job(
        spark, job, [on_time_row, late_row, late_row, (5, "a", four_pm, four_pm, 7)]
    )
    assert collect_tuples(job.finished()) == [(noon, one_pm, "a", 2, 11)]
    assert_rows_equal(
        job.still_open(),
        [
            (three_pm - 60 * MINUTE, three_pm, "a", 1, None),
            (four_pm, five_pm, "a", 1, 7),
        ],
    )
    assert collect_tuples(job.set_aside()) == [late_row]


def test_late_file_does_not_update_finalized_windows_or_lose_rows(spark, tmp_path):
    window_options = {
        "length": 60 * MINUTE,
        "slide": 60 * MINUTE,
        "lateness": 120 * MINUTE,
    }
    job = SlidingTotalsJob(
        spark,
        str(tmp_path / "out"),
        "id",
        "at",
        "arrived",
        ["owner"],
        "amount",
        **window_options,
    )
    first_row, late_row, on_time_row, last_row = (
        (hour, "a", datetime(2024, 1, 1, hour), datetime(2024, 1, 1, hour), hour)
        for hour in (1, 2, 7, 9)
    )
    for rows in ([first_row, last_row], [first_row, late_row, on_time_row]):
        create_df(spark, rows, ENTRIES_SCHEMA).write.mode("append").parquet(
            str(tmp_path / "feed")
        )
        totals_df = run_file_stream(job, str(tmp_path / "feed"), ENTRIES_SCHEMA)
    assert_rows_equal(totals_df.select("total"), [(1,), (7,), (9,)])
    assert collect_tuples(job.set_aside()) == [late_row]


def test_batch_is_scanned_once_for_windows_and_once_for_late_rows(spark, tmp_path):
    window_options = {
        "length": 60 * MINUTE,
        "slide": 60 * MINUTE,
        "lateness": 120 * MINUTE,
    }
    job = SlidingTotalsJob(
        spark,
        str(tmp_path),
        "id",
        "at",
        "arrived",
        ["owner"],
        "amount",
        **window_options,
    )
    timestamps = [datetime(2024, 1, 1) + minutes * MINUTE for minutes in range(2000)]
    rows = [
        (row_id, "a", ts if row_id % 50 else ts - 121 * MINUTE, ts, 1)
        for row_id, ts in enumerate(timestamps)
    ]
    write_file_and_run_job(spark, job, rows[:1000])
    with finished_tasks(spark) as tasks:
        write_file_and_run_job(spark, job, rows[1000:])
    assert_rows_equal(job.set_aside(), rows[::50])
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 2100


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_quarantines_invalid_and_late_rows_once_despite_duplicates_and_restart(
    spark, tmp_path, broadcast_limit
):
    window_options = {
        "length": 60 * MINUTE,
        "slide": 60 * MINUTE,
        "lateness": 120 * MINUTE,
    }
    job = SlidingTotalsJob(
        spark,
        str(tmp_path),
        "id",
        "at",
        "arrived",
        ["owner"],
        "amount",
        **window_options,
    )
    january = datetime(2024, 1, 1)
    march = datetime(2024, 3, 1)
    first_batch = [
        (9, None, None, january, None),
        (5, "a", january, None, 1),
        (1, "", january, march, 1),
    ]
    later_batch = [
        (7, "a", march, january, 1),
        (None, "a", None, march, 1),
        (3, None, None, None, None),
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_dirs_before = set(checkpoint_dir.glob("scratch-*"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for rows in (first_batch, [], [(2, "a", march, march, 1)]):
            write_file_and_run_job(spark, job, rows)
        with stopped_at_commit(1):
            write_file_and_run_job(spark, job, first_batch + later_batch * 2)
        write_file_and_run_job(spark, job, first_batch)
    assert_rows_equal(job.set_aside(), first_batch + later_batch)
    assert_rows_equal(job.result(), [(march, march + 60 * MINUTE, "a", 1, 1)])
    assert set(checkpoint_dir.glob("scratch-*")) == scratch_dirs_before


def test_large_feed_is_sorted_in_small_shuffle_partitions(spark, tmp_path):
    window_options = {
        "length": 60 * MINUTE,
        "slide": 60 * MINUTE,
        "lateness": 120 * MINUTE,
    }
    job = SlidingTotalsJob(
        spark,
        str(tmp_path / "out"),
        "id",
        "at",
        "arrived",
        ["owner"],
        "amount",
        **window_options,
    )
    rng = Random(1)
    schema = f"{ENTRIES_SCHEMA}, padding binary"
    timestamps = [
        datetime(2024, 1, 1) + minutes * MINUTE
        for minutes in rng.sample(range(1200), 1200)
    ]
    rows = [
        (row_id, "a", ts, ts, 1, rng.randbytes(75_000))
        for row_id, ts in enumerate(timestamps)
    ]
    pq.write_table(
        create_arrow_table(rows, schema), tmp_path / "feed.parquet", row_group_size=100
    )
    with finished_tasks(spark) as tasks:
        totals_df = run_file_stream(job, str(tmp_path / "feed.parquet"), schema)
    assert_rows_equal(totals_df.select("entry_count"), [(60,)] * 20)
    assert (
        max(task["Shuffle Read Metrics"]["Local Bytes Read"] for task in tasks)
        < 24 << 20
    )


def test_large_session_merge_uses_more_shuffle_partitions_than_configured(
    spark, tmp_path
):
    job = SessionizationJob(
        spark,
        str(tmp_path),
        key="id",
        by=["owner"],
        time="at",
        amount="amount",
        gap=30 * MINUTE,
    )
    rng = Random(1)
    days = [datetime(2024, 1, day, 12) for day in range(1, 21)]
    sessions = [(rng.randbytes(500).hex(), day) for day in days for _ in range(1000)]
    with settings(spark, {SHUFFLE_PARTITIONS: "1"}), finished_tasks(spark) as tasks:
        for batch_id in (0, 1):
            rows = [
                (2 * i + batch_id, owner, day + batch_id * MINUTE, day, 1)
                for i, (owner, day) in enumerate(sessions)
            ]
            write_file_and_run_job(spark, job, rows)
    assert collect_tuples(job.result().groupBy("entry_count").count()) == [
        (2, len(sessions))
    ]
    assert max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    ) < 0.6 * len(sessions)
