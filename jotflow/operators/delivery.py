"""End-to-end delivery audits: which records and tasks were written to a notebook, duplicated or lost."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from jotflow.functions.records import (
    ARRIVAL_ORDER,
    GROUP_PARTITION_KEY,
    GROUP_RECORD_KEY,
    PARTITION_KEY,
    RECORD_KEY,
)
from jotflow.functions.text import without_hashtags
from jotflow.functions.times import micros_between
from jotflow.operators.attempts import last_committed_offset, is_intentional_skip
from jotflow.operators.decoding import decode_notes
from jotflow.operators.duplicates import with_entry_key
from jotflow.operators.inbox import filter_inbox_tasks, is_empty_task, task_text
from jotflow.operators.offsets import deduplicate_records
from jotflow.operators.ordered import Ordered, Lag
from jotflow.operators.relational import first_per_key
from jotflow.operators.routing import process_records, route_by_category
from jotflow.operators.skew import join_lookup
from jotflow.session import materialize

VERDICTS = ("written", "duplicated", "skipped", "pending", "lost")


def delivery_audit(log: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return a delivery verdict for each consumer group and each record in the topics it consumes.

    A record is lost if the group has committed past its offset without writing or intentionally
    skipping it.
    """
    attempt_stats = (
        attempts.select(
            "attempt_id",
            *GROUP_RECORD_KEY,
            "was_written",
            is_intentional_skip().alias("was_skipped"),
        )
        .distinct()
        .groupBy(GROUP_RECORD_KEY)
        .agg(
            count("*").alias("tries"),
            count_if("was_written").alias("writes"),
            F.max("was_skipped").alias("skipped"),
        )
    )
    positions = (
        attempts.filter("was_committed")
        .groupBy(GROUP_PARTITION_KEY)
        .agg(last_committed_offset().alias("position"))
    )
    assigned_partitions = materialize(
        attempts.select("group_id", "topic")
        .distinct()
        .join(log.select(PARTITION_KEY).distinct(), "topic")
        .join(positions, GROUP_PARTITION_KEY, "left")
    )
    verdict = """CASE WHEN writes >= 2 THEN 'duplicated' WHEN writes = 1 THEN 'written'
                      WHEN (record_offset < position) IS NOT TRUE THEN 'pending'
                      WHEN skipped THEN 'skipped' ELSE 'lost' END AS verdict"""
    return (
        join_lookup(
            log.select(RECORD_KEY),
            assigned_partitions,
            PARTITION_KEY,
            spread_by="record_offset",
        )
        .dropDuplicates(GROUP_RECORD_KEY)
        .join(attempt_stats, GROUP_RECORD_KEY, "left")
        .selectExpr(
            *GROUP_RECORD_KEY,
            "coalesce(tries, 0) AS tries",
            "coalesce(writes, 0) AS writes",
            verdict,
        )
    )


def delivery_guarantees(audit: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each consumer group's commit mode, verdict counts and observed delivery guarantee."""
    guarantee = """CASE WHEN lost = 0 AND duplicated = 0 THEN 'exactly_once' WHEN lost = 0 THEN 'at_least_once'
                        WHEN duplicated = 0 THEN 'at_most_once' ELSE 'none' END AS guarantee"""
    return (
        audit.groupBy("group_id")
        .agg(
            *(
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            ),
            expr("sum(greatest(writes - 1, 0)) AS extra_writes"),
        )
        .join(groups, "group_id", "left")
        .selectExpr(
            "group_id",
            "auto_commit",
            *VERDICTS,
            "extra_writes",
            "try_divide(lost, written + duplicated + lost) AS loss_rate",
            guarantee,
        )
    )


def redelivery_gaps(deliveries: DataFrame, dedup_window: timedelta) -> DataFrame:
    """Count redeliveries per topic, and how many fall outside a subscriber's deduplication window."""
    arrivals = Ordered(
        deliveries.distinct(),
        RECORD_KEY,
        ["delivered_at", "delivery_id"],
        like=deliveries,
    )
    gap_micros = micros_between("before", "delivered_at")
    return (
        arrivals.add(before=Lag("delivered_at"))
        .rows()
        .groupBy("topic")
        .agg(
            count_if(gap_micros.isNull()).alias("records"),
            count(gap_micros).alias("redeliveries"),
            count_if(gap_micros > dedup_window // timedelta(microseconds=1)).alias(
                "forgotten"
            ),
            F.max(gap_micros).alias("longest_gap_micros"),
        )
    )


def redeliver_lost_records(
    log: DataFrame, attempts: DataFrame, routes: DataFrame, run_time: datetime
) -> DataFrame:
    """Redeliver each group's lost records, deduplicating notes per notebook and excluding those already written."""
    lost_keys = materialize(
        delivery_audit(log, attempts)
        .filter("verdict = 'lost'")
        .select(GROUP_RECORD_KEY)
    )
    lost_records = deduplicate_records(
        join_lookup(
            log,
            lost_keys.select(RECORD_KEY),
            RECORD_KEY,
            "left_semi",
            spread_by="record_offset",
        )
    )
    candidates = with_entry_key(process_records(lost_records, routes, run_time)).join(
        lost_keys, RECORD_KEY
    )

    dedup_key = ["group_id", "entry_key"]
    # Only writes by groups with lost records can make a redelivery redundant, so decode only those records.
    affected_groups = lost_keys.select("group_id").distinct()
    written = join_lookup(
        attempts.filter("was_written"),
        affected_groups,
        ["group_id"],
        "left_semi",
        spread_by="attempt_id",
    )
    written = materialize(written.select(GROUP_RECORD_KEY).distinct())
    written_records = deduplicate_records(
        join_lookup(
            log,
            written.select(RECORD_KEY),
            RECORD_KEY,
            "left_semi",
            spread_by="record_offset",
        )
    )
    notes = with_entry_key(
        route_by_category(decode_notes(written_records), routes).select(
            *RECORD_KEY, "destination", "note_id"
        )
    )
    existing_keys = notes.join(written, RECORD_KEY).select(dedup_key).distinct()
    return first_per_key(candidates, dedup_key, ARRIVAL_ORDER).join(
        existing_keys, dedup_key, "left_anti"
    )


def trace_completed_tasks(
    task_lists: DataFrame,
    tasks: DataFrame,
    log: DataFrame,
    attempts: DataFrame,
    list_name: str,
) -> DataFrame:
    """Trace each completed inbox task through the log to its notebook writes and report its delivery status."""
    completed_tasks = (
        filter_inbox_tasks(tasks.filter("status = 'completed'"), task_lists, list_name)
        .select(
            "task_id", is_empty_task(without_hashtags(task_text())).alias("is_empty")
        )
        .dropDuplicates(["task_id"])
    )
    write_stats = (
        attempts.filter("was_written")
        .groupBy(RECORD_KEY)
        .agg(
            count_distinct("attempt_id").alias("writes"),
            F.min("attempted_at").alias("written_at"),
        )
    )
    traces = (
        decode_notes(log)
        .select(*ARRIVAL_ORDER, "note_id")
        .dropDuplicates(RECORD_KEY)
        .join(write_stats, RECORD_KEY, "left")
        .groupBy(col("note_id").alias("task_id"))
        .agg(
            count("*").alias("copies"),
            F.min("record_ts").alias("first_stored_at"),
            F.sum("writes").alias("writes"),
            F.min("written_at").alias("first_written_at"),
        )
    )
    status = """CASE WHEN writes > 0 THEN 'written' WHEN copies > 0 THEN 'not_written'
                   WHEN is_empty THEN 'empty' ELSE 'not_in_log' END AS fate"""
    return (
        completed_tasks.join(traces, "task_id", "left")
        .fillna(0)
        .selectExpr(*traces.columns, status)
    )
