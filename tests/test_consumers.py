"""Tests for batch consumer reruns and crash recovery. The malformed message is synthetic test data."""

import os

import pytest

from jotflow.jobs.consumer import (
    GroupConsumers,
    IdempotentConsumer,
    LogConsumer,
    LossRepair,
)
from jotflow.operators.routing import process_records
from jotflow.session import session_setting
from jotflow.sources.tables import Tables
from tests.helpers import (
    ROUTES,
    SimulatedCrash,
    timestamp_at,
    make_df,
    add_table_file,
    make_record,
    collect_sorted_rows,
    stop,
)

LOG_RECORDS = [
    make_record(0, {"id": "a", "title": "first"}),
    make_record(1, {"id": "a", "title": "resent"}),
    make_record(2, {"title": "no id"}),
    make_record(3, {"id": "old"}),
    make_record(4, {}, key="scratch"),
    make_record(5, "{broken", key="k"),
]


@pytest.fixture
def inputs(spark):
    existing_entries = [(1, "inbox.md", "old", timestamp_at(-9), "mentions a")]
    return (
        make_df(spark, "topic_log", LOG_RECORDS * 2),
        make_df(spark, "routes", ROUTES),
        make_df(spark, "notebook_entries", existing_entries),
    )


def test_writes_or_dead_letters_every_record_and_commits_offsets(
    spark, settings, inputs
):
    consumer = LogConsumer(spark, settings).run(*inputs)
    assert consumer.counts == {"written": 4, "unroutable": 1, "quarantined": 1}
    assert collect_sorted_rows(
        consumer.set_aside(),
        "record_offset",
        "outcome",
        "reason",
        "msg_key",
        "msg_value",
    ) == [
        (4, "unroutable", None, b"scratch", b"{}"),
        (5, "quarantined", "bad_json", b"k", b"{broken"),
    ]
    existing_entries_df = consumer.entries().filter("entry_id = 1")
    assert collect_sorted_rows(existing_entries_df, "destination", "entry_text") == [
        ("inbox.md", "mentions a")
    ]
    assert collect_sorted_rows(consumer.progress.read()) == [("notes", 0, 6)]
    rerun_consumer = LogConsumer(spark, settings).run(*inputs)
    assert (rerun_consumer.counts.total(), rerun_consumer.entries().count()) == (0, 5)


def test_crash_between_write_and_offset_commit_creates_no_duplicates(
    spark, settings, inputs
):
    log_df, routes_df, _ = inputs
    failing_consumer = LogConsumer(spark, settings)
    failing_consumer.progress.replace = stop
    with pytest.raises(SimulatedCrash):
        failing_consumer.run(log_df.filter("record_offset < 2"), routes_df)
    resumed_consumer = LogConsumer(spark, settings).run(log_df, routes_df)
    assert collect_sorted_rows(
        resumed_consumer.entries(), "record_offset", "batch"
    ) == [(0, 0), (1, 0), (2, 1), (3, 1)]


def test_resumed_consumer_writes_late_records_and_imports_existing_entries(
    spark, settings, inputs
):
    log_df, routes_df, existing_entries_df = inputs
    LogConsumer(spark, settings).run(log_df.filter("record_offset > 1"), routes_df)
    resumed_consumer = LogConsumer(spark, settings).run(
        log_df, routes_df, existing_entries_df
    )
    assert resumed_consumer.counts == {"written": 2, "unroutable": 0, "quarantined": 0}
    assert collect_sorted_rows(resumed_consumer.entries(), "record_offset") == [
        (None,),
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_does_not_reread_consumed_files(spark, settings, inputs, tmp_path):
    for rows in (LOG_RECORDS[2:], LOG_RECORDS, []):
        add_table_file(tmp_path, "topic_log", rows)
        consumer = LogConsumer(spark, settings).run_on_files(
            Tables(spark, tmp_path)["topic_log"], inputs[1]
        )
        for file in (tmp_path / "topic_log.parquet").iterdir():
            file_stat = file.stat()
            file.write_bytes(bytes(file_stat.st_size))
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert collect_sorted_rows(consumer.entries(), "record_offset", "batch") == [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_idempotent_consumer_replays_full_log_without_duplicates(
    spark, settings, inputs
):
    consumer = IdempotentConsumer(spark, settings).run(*inputs)
    assert collect_sorted_rows(consumer.new_entries(), "record_offset") == [(0,), (2,)]
    assert IdempotentConsumer(spark, settings).run(*inputs).counts.total() == 0


def test_consumer_groups_resume_from_committed_offsets(spark, settings, inputs):
    log_df, routes_df, _ = inputs
    groups_df = make_df(
        spark,
        "consumer_groups",
        [
            (group_id, "notes", "latest", False, timestamp_at(0))
            for group_id in ("new", "saved")
        ],
    )
    commits_df = make_df(spark, "commits", [("saved", "notes", 0, 3, timestamp_at(9))])
    columns = "group_id", "start_offset", "written", "skipped", "next_offset"

    def run_consumers(records_df):
        return collect_sorted_rows(
            GroupConsumers(spark, settings).run(
                groups_df, commits_df, records_df, routes_df
            ),
            *columns,
        )

    assert run_consumers(log_df.filter("record_offset < 3")) == [
        ("new", 1, 2, 0, 3),
        ("saved", 3, 0, 0, 3),
    ]
    assert run_consumers(log_df) == [("new", 3, 1, 2, 6), ("saved", 3, 1, 2, 6)]
    assert run_consumers(log_df) == [("new", 6, 0, 0, 6), ("saved", 6, 0, 0, 6)]


def test_loss_repair_is_idempotent(spark, settings, awkward_dir):
    tables = Tables(spark, awkward_dir).read("topic_log", "attempts", "routes")
    repair = LossRepair(spark, settings).run(*tables)
    assert min(repair.counts.values()) > 0
    assert repair.set_aside().filter("reason IS NULL").isEmpty()
    assert LossRepair(spark, settings).run(*tables).counts.total() == 0


def test_notebook_file_count_depends_on_data_size_not_task_count(spark, settings):
    log_df = make_df(
        spark,
        "topic_log",
        [make_record(offset, {"title": f"note {offset}"}) for offset in range(400)],
    )
    deliveries_df = process_records(
        log_df.repartition(8), make_df(spark, "routes", ROUTES), settings.now()
    )
    consumer = LogConsumer(spark, settings)
    consumer.append(deliveries_df, 0)
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k"
    ):
        consumer.append(deliveries_df, 1)
    default_file_count, small_partition_file_count = (
        len(consumer.deliveries.read(batch_id, batch_id).inputFiles())
        for batch_id in (0, 1)
    )
    assert (default_file_count, consumer.counts["written"]) == (
        1,
        800,
    ) and small_partition_file_count > 2
