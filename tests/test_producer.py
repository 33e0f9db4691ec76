"""Tests for idempotency and crash recovery of the producer and the task table."""

import json
from dataclasses import replace

import pytest

from jotflow.jobs.end_to_end import TasksToNotebooks
from jotflow.jobs.producer import Producer
from jotflow.jobs.task_sync import TaskMerger
from jotflow.operators.decoding import decode_notes
from jotflow.operators.polls import TASK_FIELDS
from jotflow.sources.tables import Tables
from tests.helpers import (
    ROUTES,
    SimulatedCrash,
    assert_matches_statement,
    make_df,
    collect_sorted_rows,
    stop,
    make_task,
)

TASKS = [
    make_task("beans", "Sow beans #garden"),
    make_task("doodle", "Doodle #scratch"),
    make_task("empty", "#garden"),
    make_task("long", "x" * 600),
    make_task("done", "Old", status="completed"),
]


@pytest.fixture
def settings(settings):
    return replace(settings, list_name="Inbox", topic="jots", max_message_bytes=500)


@pytest.fixture
def lists(spark):
    return make_df(
        spark, "task_lists", [("inbox", 1, "Inbox", 0), ("typo", 2, "inbox ", 0)]
    )


def get_published_ids(producer):
    return [
        task_id
        for (task_id,) in collect_sorted_rows(
            decode_notes(producer.topic.read()), "note_id"
        )
    ]


def test_run_publishes_messages_completes_tasks_and_reports_outcomes(
    spark, settings, lists
):
    producer = Producer(spark, settings).run(lists, make_df(spark, "tasks", TASKS * 2))
    assert producer.counts == {
        "published": 2,
        "skipped": 1,
        "rejected": 1,
        "accounts_without_inbox": 1,
    }
    assert collect_sorted_rows(producer.topic.read(), "topic", "msg_key") == [
        ("jots", b"garden"),
        ("jots", b"scratch"),
    ]
    assert collect_sorted_rows(
        producer.tasks.read().filter("status <> 'completed'"), "task_id"
    ) == [("long",)]
    assert collect_sorted_rows(producer.no_inbox.read()) == [(2, 1, "typo", "inbox ")]
    [(reason, message)] = collect_sorted_rows(
        producer.handled.read().filter("outcome = 'rejected'"), "reason", "msg_value"
    )
    assert (reason, json.loads(message)["title"]) == ("oversized", "x" * 600)


def test_reruns_publish_only_unpublished_tasks(spark, settings, lists):
    first_run = Producer(spark, settings).run(lists, make_df(spark, "tasks", TASKS))
    statuses = collect_sorted_rows(first_run.tasks.read(), "task_id", "status")
    for tasks_df in (make_df(spark, "tasks", TASKS), first_run.tasks.read()):
        rerun = Producer(spark, settings).run(lists, tasks_df)
        assert rerun.counts["published"] == 0
        assert collect_sorted_rows(rerun.tasks.read(), "task_id", "status") == statuses

    higher_limit_run = Producer(spark, replace(settings, max_message_bytes=5000)).run(
        lists, first_run.tasks.read()
    )
    assert get_published_ids(higher_limit_run) == ["beans", "doodle", "long"]
    assert collect_sorted_rows(
        higher_limit_run.tasks.read().select("status").distinct()
    ) == [("completed",)]


def test_skipped_task_is_published_once_after_edits(spark, settings, lists):
    for title in ("#garden", "Sow beans #garden", "Sow more beans #garden"):
        producer = Producer(spark, settings).run(
            lists, make_df(spark, "tasks", [make_task("beans", title)])
        )
    assert collect_sorted_rows(decode_notes(producer.topic.read()), "title") == [
        ("Sow beans",)
    ]
    assert collect_sorted_rows(producer.tasks.read(), "status", "outcome") == [
        ("completed", "published")
    ]


@pytest.mark.parametrize(
    "table, write", [("topic", "append"), ("handled", "append"), ("tasks", "replace")]
)
def test_crash_at_any_write_causes_no_data_loss_or_duplicates(
    spark, settings, lists, table, write
):
    failing_producer = Producer(spark, settings)
    setattr(getattr(failing_producer, table), write, stop)
    with pytest.raises(SimulatedCrash):
        failing_producer.run(lists, make_df(spark, "tasks", TASKS))
    assert failing_producer.tasks.read().isEmpty()

    resumed_producer = Producer(spark, settings).run(
        lists, make_df(spark, "tasks", [*TASKS, make_task("new", "Meanwhile")])
    )
    assert get_published_ids(resumed_producer) == ["beans", "doodle", "new"]
    assert collect_sorted_rows(
        resumed_producer.tasks.read().filter("status <> 'completed'"), "task_id"
    ) == [("long",)]


def test_pipeline_recovers_from_crash_between_producer_and_consumer(
    spark, settings, lists
):
    routes_df = make_df(spark, "routes", ROUTES)
    failing_job = TasksToNotebooks(spark, settings)
    failing_job.consumer.run = stop
    with pytest.raises(SimulatedCrash):
        failing_job.run(lists, make_df(spark, "tasks", TASKS), routes_df)

    tasks_df = make_df(
        spark,
        "tasks",
        [*TASKS, make_task("asters", "Plant asters #plants", seconds=-5)],
    )
    resumed_job = TasksToNotebooks(spark, settings).run(lists, tasks_df, routes_df)
    assert [
        resumed_job.counts[name] for name in ("published", "written", "unroutable")
    ] == [1, 2, 1]
    rerun = TasksToNotebooks(spark, settings).run(lists, tasks_df, routes_df)
    assert collect_sorted_rows(rerun.numbered_entries(), "entry_no", "note_id") == [
        (1, "beans"),
        (2, "asters"),
    ]


def test_poll_merge_is_order_independent_and_idempotent(spark, settings, awkward_dir):
    tasks_df, polls_df = Tables(spark, awkward_dir).read("tasks", "task_polls")
    for predicate in ("poll_id >= 40", "poll_id < 40", "poll_id BETWEEN 20 AND 60"):
        merger = TaskMerger(spark, settings).run(tasks_df, polls_df.filter(predicate))
    assert_matches_statement(
        merger.tasks.read().select(*TASK_FIELDS, "merge_result"),
        awkward_dir,
        "merge_task_updates",
    )
