"""Streaming results are independent of input batching, arrival order and restarts."""

import json
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from jotflow.plans import streams
from jotflow.plans.statements import load_statement
from jotflow.sources.store import AppendTable
from jotflow.sources.tables import Tables
from jotflow.streaming.log_copies import (
    LogArchive,
    NoteDedup,
    RecentNoteDedup,
    Subscribers,
)
from jotflow.streaming.monitors import OverdueWriteMonitor, PublishBurstMonitor
from jotflow.streaming.notebooks import (
    InboxWatcher,
    LogSubscriber,
    WatchTasksToNotebooks,
)
from tests.helpers import (
    ROUTES,
    SimulatedCrash,
    assert_matches_statement,
    timestamp_at,
    add_table_file,
    make_record,
    collect_sorted_rows,
    sql,
    stop,
    write_tables,
)

SECONDS_PER_DAY = 86_400
STREAMED_TABLES = {
    "watch_inbox_tasks": ["task_polls"],
    "watch_tasks_to_notebooks": ["task_polls"],
    "stream_notebooks": ["topic_log"],
    "stream_group_fanout": ["topic_log"],
    "stream_log_archive": ["topic_log"],
    "stream_latest_per_key": ["topic_log"],
    "stream_route_counts": ["topic_log"],
    "stream_consumer_lag": ["topic_log", "commits"],
    "stream_overdue_writes": ["topic_log", "attempts"],
    "stream_publish_bursts": ["receipts"],
}


def run_in_three_sessions(
    spark, query, source_dir, streamed_tables, landing_dir, settings
):
    """Run the query three times, adding a third of the rows before each run.

    Polls arrive in order; other streamed tables are shuffled. The second run simulates a crash
    between its last write and its checkpoint commit.
    """
    for name in ("task_lists", "routes", "consumer_groups"):
        add_table_file(landing_dir, name, sql(source_dir, f"FROM {name}"))
    for session in range(3):
        for name in streamed_tables:
            rows = sql(
                source_dir,
                f"FROM {name} ORDER BY {'fetched_at, poll_id' if name == 'task_polls' else 'ALL'}",
            )
            if name != "task_polls":
                rows = rows.take(random.Random(0).sample(range(len(rows)), len(rows)))
            add_table_file(
                landing_dir,
                name,
                rows[len(rows) * session // 3 : len(rows) * (session + 1) // 3],
            )
        result = query(spark, str(landing_dir), settings)
        if session == 1:
            commit_files = list(Path(settings.output).glob("**/checkpoint/commits/*1*"))
            assert commit_files
            for file in commit_files:
                file.unlink()
    return result


def make_poll(poll_id, *task_ids):
    return (
        poll_id,
        "inbox",
        timestamp_at(poll_id),
        json.dumps(
            {
                "items": [
                    {"id": task_id, "title": f"poll {poll_id}"} for task_id in task_ids
                ]
            }
        ),
    )


@pytest.fixture
def tables(spark, tmp_path):
    return Tables(
        spark,
        write_tables(
            tmp_path / "data",
            routes=ROUTES,
            task_lists=[("inbox", 1, "Kafka Inbox", 0)],
        ),
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_handles_late_and_duplicate_rows_across_restarts(
    spark, awkward_dir, tmp_path, settings, name
):
    result = run_in_three_sessions(
        spark,
        getattr(streams, name),
        awkward_dir,
        STREAMED_TABLES[name],
        tmp_path,
        settings,
    )
    assert_matches_statement(result, awkward_dir, name)


def test_dedup_emits_one_source_record_per_note(spark, awkward_dir, tmp_path, settings):
    result = run_in_three_sessions(
        spark,
        streams.stream_dedup_notes,
        awkward_dir,
        ["topic_log"],
        tmp_path,
        settings,
    )
    records = collect_sorted_rows(
        sql(awkward_dir, load_statement("log_notes")), *result.columns
    )
    assert set(collect_sorted_rows(result)) <= set(records)
    assert collect_sorted_rows(result, "note_key") == sorted(
        {row[:1] for row in records}
    )


@pytest.mark.parametrize("batch_bytes", [1, None])
def test_bounded_dedup_expires_state_after_retention_and_keeps_late_notes(
    spark, tables, settings, batch_bytes
):
    files = [
        [("a", 0), ("c", 0)],
        [("b", 12), ("c", 7)],
        [("a", 13), ("ahead", 900)],
        [("late", -40), ("b", 12.5)],
    ]
    for file_index, notes in enumerate(files):
        rows = [
            make_record(
                2 * file_index + n, {"id": note_id}, seconds=day * SECONDS_PER_DAY
            )
            for n, (note_id, day) in enumerate(notes)
        ]
        add_table_file(tables.data_dir, "topic_log", rows * 2)
        time.sleep(0.02)
    job = RecentNoteDedup(spark, settings).run(tables.stream("topic_log", batch_bytes))
    emitted_rows = collect_sorted_rows(job.notes.read(), "record_offset", "note_id")
    assert emitted_rows == [
        (0, "a"),
        (1, "c"),
        (2, "b"),
        (4, "a"),
        (5, "ahead"),
        (6, "late"),
    ]


def test_bounded_dedup_emits_all_backfilled_notes(
    spark, sample_dir, tmp_path, settings
):
    for part in range(3):
        add_table_file(
            tmp_path,
            "topic_log",
            sql(sample_dir, f"FROM topic_log WHERE partition_no % 3 = {part}"),
        )
    deduped_df = streams.stream_dedup_bounded_state(
        spark, str(tmp_path), replace(settings, batch_bytes=1)
    )
    assert set(collect_sorted_rows(deduped_df, "note_key")) == set(
        collect_sorted_rows(sql(sample_dir, load_statement("log_notes")), "note_key")
    )


@pytest.mark.parametrize("name", ["watch_inbox_tasks", "watch_tasks_to_notebooks"])
def test_first_seen_tasks_are_independent_of_file_and_batch_boundaries(
    spark, sample_dir, tmp_path, settings, name
):
    for table in ("task_lists", "routes"):
        add_table_file(tmp_path, table, sql(sample_dir, f"FROM {table}"))
    for part in range(2):
        add_table_file(
            tmp_path,
            "task_polls",
            sql(sample_dir, f"FROM task_polls WHERE poll_id % 2 = {part}"),
        )
    result = getattr(streams, name)(
        spark, str(tmp_path), replace(settings, batch_bytes=1)
    )
    assert_matches_statement(result, sample_dir, name)


def test_default_poll_intervals_for_producer_and_consumer(spark, tables):
    assert InboxWatcher(spark, tables["task_lists"]).poll_seconds == 300
    assert LogSubscriber(spark, tables["routes"]).poll_seconds == 1


def test_batch_size_limit_splits_run_into_multiple_batches(spark, tables, settings):
    for offset in range(2):
        add_table_file(
            tables.data_dir,
            "topic_log",
            [make_record(0, "x"), make_record(offset, "x")],
        )
    archive = LogArchive(spark, settings).run(tables.stream("topic_log", batch_bytes=1))
    assert len(archive.records.numbers()) > 1
    assert collect_sorted_rows(archive.records.read(), "record_offset") == [(0,), (1,)]


def test_existing_output_without_checkpoint_raises(spark, tables, settings):
    LogArchive(spark, settings).run(tables.stream("topic_log"))
    shutil.rmtree(Path(settings.output, "checkpoint"))
    with pytest.raises(FileNotFoundError):
        LogArchive(spark, settings).run(tables.stream("topic_log"))


def test_failed_write_is_retried(spark, tables, settings):
    add_table_file(
        tables.data_dir, "topic_log", [make_record(0, {}), make_record(1, {})]
    )
    job = LogSubscriber(spark, tables["routes"], replace(settings, retries=1))
    attempted_batches = []

    def fail_once(df, batch):
        attempted_batches.append(batch)
        if len(attempted_batches) == 1:
            raise SimulatedCrash
        AppendTable.append(job.deliveries, df, batch)

    job.deliveries.append = fail_once
    job.run(tables.stream("topic_log"))
    assert (attempted_batches, job.counts["written"], job.entries().count()) == (
        [0, 0],
        2,
        2,
    )


def test_watcher_does_not_republish_after_crash(spark, tables, settings):
    add_table_file(tables.data_dir, "task_polls", [make_poll(1, "a")])
    crashing_watcher = InboxWatcher(spark, tables["task_lists"], settings)
    crashing_watcher.handled.append = stop
    with pytest.raises(SimulatedCrash):
        crashing_watcher.run(tables.stream("task_polls"))

    add_table_file(tables.data_dir, "task_polls", [make_poll(2, "a", "b")])
    published_df = streams.watch_inbox_tasks(spark, tables.data_dir, settings)
    assert collect_sorted_rows(published_df, "task_id", "poll_id", "title") == [
        ("a", 1, "poll 1"),
        ("b", 2, "poll 2"),
    ]


def test_processed_ids_survive_compaction(spark, tables, settings, monkeypatch):
    monkeypatch.setattr(InboxWatcher, "fold_every", 1)
    for poll_id, task_ids in enumerate(["a", "b", "abc"]):
        add_table_file(tables.data_dir, "task_polls", [make_poll(poll_id, *task_ids)])
        watcher = InboxWatcher(spark, tables["task_lists"], settings).run(
            tables.stream("task_polls")
        )
    assert (collect_sorted_rows(watcher.known.read()), watcher.counts["published"]) == (
        [("a",), ("b",)],
        1,
    )


def test_overdue_flags_are_corrected_and_on_time_records_emit_no_changes(
    spark, tables, settings
):
    def append_and_run(offsets, writes):
        add_table_file(
            tables.data_dir,
            "topic_log",
            [make_record(offset, "x") for offset in offsets],
        )
        add_table_file(
            tables.data_dir,
            "attempts",
            [
                (s, "g", 1, "notes", 0, n, timestamp_at(s), True, True, None)
                for n, s in writes
            ],
        )
        return OverdueWriteMonitor(spark, settings).run(
            tables.stream("topic_log"), tables.stream("attempts")
        )

    assert collect_sorted_rows(
        append_and_run([0, 1], [(2, 10)]).overdue(), "record_offset", "settled_at"
    ) == [(0, None), (1, None)]
    job = append_and_run([0, 2, 3], [(0, 300), (1, 302), (3, 20)])
    assert collect_sorted_rows(job.overdue(), "record_offset", "settled_at") == [
        (1, timestamp_at(302))
    ]
    assert collect_sorted_rows(job.missed.changes.read(1, 1), "record_offset") == [
        (0,),
        (1,),
    ]
    assert job.early.read().isEmpty()


def test_run_without_new_input_writes_nothing(spark, tables, settings):
    add_table_file(
        tables.data_dir,
        "topic_log",
        [make_record(0, b"\xff", b""), make_record(1, None, seconds=SECONDS_PER_DAY)],
    )
    for _ in range(2):
        archive = LogArchive(spark, settings).run(tables.stream("topic_log"))
    partition_dirs = Path(archive.records.folder.path).glob("*/log_date=*")
    assert sorted(f"{path.parent.name}/{path.name}" for path in partition_dirs) == [
        "batch=0/log_date=2025-03-29",
        "batch=0/log_date=2025-03-30",
    ]
    assert archive.records.numbers() == [0]
    assert collect_sorted_rows(
        archive.records.read().drop("log_date", "batch")
    ) == collect_sorted_rows(tables["topic_log"])


def test_subscriber_offsets_advance_independently(spark, tables, settings):
    add_table_file(tables.data_dir, "topic_log", [make_record(0, "x")])
    subscribers = Subscribers(spark, ["fast", "slow"], settings).run(
        tables.stream("topic_log")
    )
    add_table_file(tables.data_dir, "topic_log", [make_record(1, "x")])
    subscribers.mirrors["fast"].run(tables.stream("topic_log"))
    assert collect_sorted_rows(
        subscribers.positions(), "subscriber", "next_offset"
    ) == [("fast", 2), ("slow", 1)]


def test_late_receipt_merges_adjacent_bursts(spark, tables, settings):
    def append_and_run(*seconds):
        add_table_file(
            tables.data_dir,
            "receipts",
            [
                (s, 1, "notes", 0, s, None, "all", None, timestamp_at(s), None)
                for s in seconds
            ],
        )
        bursts_df = (
            PublishBurstMonitor(spark, settings)
            .run(tables.stream("receipts"))
            .bursts.read()
        )
        return collect_sorted_rows(bursts_df, "started_at", "ended_at", "sends")

    assert append_and_run(0, 600, 901) == [
        (timestamp_at(0), timestamp_at(0), 1),
        (timestamp_at(600), timestamp_at(600), 1),
        (timestamp_at(901), timestamp_at(901), 1),
    ]
    assert append_and_run(300, -1) == [
        (timestamp_at(-1), timestamp_at(600), 4),
        (timestamp_at(901), timestamp_at(901), 1),
    ]


def test_watch_mode_runs_producer_and_consumer_until_stopped(spark, tables, settings):
    job = WatchTasksToNotebooks(
        spark,
        *tables.read("task_lists", "routes"),
        replace(settings, watch=True, poll_seconds=1),
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, tables.stream("task_polls"))
        try:
            for poll_id, task_ids in enumerate(["a", "ab"], start=1):
                add_table_file(
                    tables.data_dir, "task_polls", [make_poll(poll_id, *task_ids)]
                )
                deadline = time.monotonic() + 120
                while (
                    job.consumer.counts["written"] < poll_id
                    and not future.done()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.2)
        finally:
            job.stop()
        future.result()
    assert collect_sorted_rows(job.consumer.entries(), "note_id") == [("a",), ("b",)]
    assert spark.streams.active == []


def test_stateful_stream_uses_rocksdb_without_changing_session_config(
    spark, tables, settings
):
    add_table_file(
        tables.data_dir,
        "topic_log",
        [make_record(0, {"id": "a"}), make_record(1, {"id": "a"})],
    )
    job = NoteDedup(spark, settings).run(tables.stream("topic_log"))
    assert collect_sorted_rows(job.notes.read(), "note_id") == [("a",)]
    assert (
        "RocksDBStateStoreProvider"
        in Path(settings.output, "checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
