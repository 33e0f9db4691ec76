"""Time-based retention, size-based retention and log compaction.

Policies are evaluated on a narrow projection. ``select_retained_records`` then joins back to the
full records, so that message payloads are shuffled only once.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from jotflow.functions.records import (
    LOG_COLUMNS,
    PARTITION_KEY,
    RECORD_KEY,
    record_size,
)
from jotflow.operators.offsets import deduplicate_records, build_offset_bitmaps
from jotflow.operators.ordered import Ordered, running_sum
from jotflow.operators.skew import join_lookup
from jotflow.session import materialize

DEFAULT_RETENTION_MS = 604_800_000

# Reasons the log cleaner may remove a record: compaction, time-based retention or size-based retention.
REMOVAL_REASONS = ("compacted", "expired", "trimmed")


def with_retention_policy(log: DataFrame, topics: DataFrame) -> DataFrame:
    """Add the topic's is_compacted and size_limit, and the record's expires_at. Null means unlimited.

    Topics missing from ``topics`` default to seven-day retention with no size limit.
    """
    policies = topics.selectExpr(
        "topic",
        "cleanup_policy = 'compact' AS is_compacted",
        "retention_ms",
        "if(retention_bytes >= 0, retention_bytes, NULL) AS size_limit",
    )
    retention_sql = f"coalesce(retention_ms, {DEFAULT_RETENTION_MS})"
    expiry_sql = f"timestamp_micros(try_add(unix_micros(record_ts), try_multiply({retention_sql}, 1000)))"
    return join_lookup(
        log, policies, ["topic"], "left", spread_by="record_offset"
    ).selectExpr(
        *LOG_COLUMNS,
        "is_compacted IS TRUE AS is_compacted",
        "size_limit",
        f"if({retention_sql} >= 0, {expiry_sql}, NULL) AS expires_at",
    )


def is_expired(run_time: datetime) -> Column:
    """Return whether a record from ``with_retention_policy`` expired strictly before ``run_time``."""
    return coalesce(col("expires_at") < lit(run_time), lit(False))


def evaluate_size_retention(log: DataFrame, topics: DataFrame) -> DataFrame:
    """Mark each record 'kept' or 'trimmed', with its size_bytes and its bytes_from_end within the partition."""
    record_sizes = (
        with_retention_policy(log, topics)
        .select(*RECORD_KEY, "size_limit", record_size().alias("size_bytes"))
        .distinct()
    )
    return _with_bytes_from_end(record_sizes, col("size_bytes")).selectExpr(
        *RECORD_KEY,
        "size_bytes",
        "bytes_from_end",
        "if(bytes_from_end > size_limit, 'trimmed', 'kept') AS fate",
    )


def get_latest_offsets_per_key(log: DataFrame) -> DataFrame:
    """Return the highest offset per partition and key, with the number of superseded records as ``replaced``.

    Records with a null key supersede nothing and are all retained.
    """
    latest_offsets = (
        build_offset_bitmaps(
            log.filter("msg_key IS NOT NULL"),
            ["msg_key"],
            F.max("record_offset").alias("highest"),
        )
        .groupBy(*PARTITION_KEY, "msg_key")
        .agg(
            F.max("highest").alias("record_offset"),
            (F.sum("records") - 1).alias("replaced"),
        )
        .drop("msg_key")
    )
    return latest_offsets.unionByName(
        log.filter("msg_key IS NULL")
        .selectExpr(*RECORD_KEY, "0L AS replaced")
        .distinct()
    )


def evaluate_retention_policy(
    log: DataFrame, topics: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each record's size_bytes and status under its topic's policy: 'kept' or one of ``REMOVAL_REASONS``.

    Compacted topics ignore time and size limits. For other topics, only unexpired records count
    towards the size limit.
    """
    log_with_policy = with_retention_policy(log, topics)
    compacted_topic_records = log_with_policy.filter("is_compacted")
    compaction_decisions = (
        compacted_topic_records.select(*RECORD_KEY, record_size().alias("size_bytes"))
        .dropDuplicates(RECORD_KEY)
        .join(get_latest_offsets_per_key(compacted_topic_records), RECORD_KEY, "left")
        .selectExpr(
            *RECORD_KEY,
            "size_bytes",
            "if(replaced IS NULL, 'compacted', 'kept') AS fate",
        )
    )
    record_sizes = (
        log_with_policy.filter("NOT is_compacted")
        .select(
            *RECORD_KEY,
            "size_limit",
            record_size().alias("size_bytes"),
            is_expired(run_time).alias("expired"),
        )
        .distinct()
    )
    status_sql = "CASE WHEN expired THEN 'expired' WHEN bytes_from_end > size_limit THEN 'trimmed' ELSE 'kept' END AS fate"
    cumulative_sizes = _with_bytes_from_end(
        record_sizes, expr("if(expired, 0, size_bytes)")
    )
    return compaction_decisions.unionByName(
        cumulative_sizes.selectExpr(*RECORD_KEY, "size_bytes", status_sql)
    )


def select_retained_records(log: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the full, deduplicated records listed in ``decisions``, joined with its remaining columns."""
    return deduplicate_records(log.select(LOG_COLUMNS)).join(decisions, RECORD_KEY)


def _with_bytes_from_end(records: DataFrame, size: Column) -> DataFrame:
    """Add bytes_from_end, the running sum of ``size`` in descending offset order within each partition.

    The records are materialized first, since computing their sizes reads every message payload.
    """
    return (
        Ordered(materialize(records), PARTITION_KEY, ["~record_offset"])
        .add(bytes_from_end=running_sum(size))
        .rows()
    )
