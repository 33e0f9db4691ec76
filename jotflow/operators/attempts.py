"""Derive committed offsets, sessions, write outages and poison records from consumer attempts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    max_by,
    min_by,
    struct,
)

from jotflow.functions.records import (
    GROUP_PARTITION_KEY,
    GROUP_RECORD_KEY,
    NO_OFFSET,
    RECORD_KEY,
)
from jotflow.functions.times import micros_between
from jotflow.operators.decoding import validate
from jotflow.operators.offsets import filter_by_partitions, with_tail_count
from jotflow.operators.ordered import Ordered, Lag, running_sum
from jotflow.operators.relational import first_per_key
from jotflow.operators.skew import join_lookup
from jotflow.session import materialize

ATTEMPT_ORDER = ["attempted_at", "attempt_id"]


def is_intentional_skip() -> Column:
    """Return whether an attempt skipped its record as malformed or unroutable. Never null."""
    return expr("err IN ('bad_record', 'no_route') AND err IS NOT NULL")


def committed_offsets(attempts: DataFrame) -> DataFrame:
    """Return the latest committed offset and the rewind count for each consumer group and partition."""
    commits = attempts.filter("was_committed").select(*GROUP_RECORD_KEY, *ATTEMPT_ORDER)
    commit_stats = (
        Ordered(commits.distinct(), GROUP_PARTITION_KEY, ATTEMPT_ORDER, like=commits)
        .add(offset_before=Lag("record_offset"))
        .rows()
        .groupBy(GROUP_PARTITION_KEY)
        .agg(
            last_committed_offset().alias("committed_offset"),
            F.max("attempted_at").alias("committed_at"),
            count("*").alias("commit_count"),
            expr("count_if(record_offset < offset_before) AS rewinds"),
        )
    )
    all_partitions = (
        attempts.select(GROUP_PARTITION_KEY)
        .distinct()
        .join(commit_stats, GROUP_PARTITION_KEY, "left")
    )
    return all_partitions.fillna(
        {"committed_offset": NO_OFFSET, "commit_count": 0, "rewinds": 0}
    )


def last_committed_offset() -> Column:
    """Aggregate commits into the next offset to read, using the latest commit even if its offset is not the highest."""
    return max_by("record_offset", struct(*ATTEMPT_ORDER)) + 1


def consumer_sessions(attempts: DataFrame) -> DataFrame:
    """Count processed, skipped, failed and redelivered attempts per session (the lifetime of a consumer process)."""
    session_key = ["group_id", "session_id"]
    totals = (
        attempts.select(
            *session_key,
            *ATTEMPT_ORDER,
            expr("was_written AND was_committed AS is_processed"),
            (~col("was_written") & is_intentional_skip()).alias("is_skipped"),
        )
        .distinct()
        .groupBy(session_key)
        .agg(
            F.min("attempted_at").alias("started_at"),
            F.max("attempted_at").alias("ended_at"),
            count("*").alias("tries"),
            count_if("is_processed").alias("processed"),
            count_if("is_skipped").alias("skipped"),
            expr("count_if(NOT is_processed AND NOT is_skipped) AS failed"),
        )
    )
    record_attempts = attempts.select(*GROUP_RECORD_KEY, *ATTEMPT_ORDER, "session_id")
    first_attempts = first_per_key(record_attempts, GROUP_RECORD_KEY, ATTEMPT_ORDER)
    return (
        totals.join(
            first_attempts.groupBy(session_key).agg(count("*").alias("first_tries")),
            session_key,
            "left",
        )
        .withColumn("redelivered", expr("tries - coalesce(first_tries, 0)"))
        .drop("first_tries")
    )


def partition_handovers(attempts: DataFrame) -> DataFrame:
    """Return each partition reassignment between sessions of a consumer group, caused by a restart or rebalance.

    ``pause_micros`` is the gap between the sessions' attempts, and ``offsets_repeated`` is how far the new one rewound.
    """
    record_attempts = attempts.select(*GROUP_RECORD_KEY, *ATTEMPT_ORDER, "session_id")
    return (
        Ordered(
            record_attempts.distinct(),
            GROUP_PARTITION_KEY,
            ATTEMPT_ORDER,
            like=record_attempts,
        )
        .add(before=Lag(struct("session_id", "attempted_at", "record_offset")))
        .rows()
        .filter("before.session_id <> session_id")
        .select(
            *GROUP_PARTITION_KEY,
            "attempt_id",
            col("before.session_id").alias("from_session"),
            col("session_id").alias("to_session"),
            col("attempted_at").alias("resumed_at"),
            micros_between("before.attempted_at", "attempted_at").alias("pause_micros"),
            expr(
                "greatest(before.record_offset + 1 - record_offset, 0) AS offsets_repeated"
            ),
        )
    )


def write_outages(attempts: DataFrame) -> DataFrame:
    """Return each group's runs of consecutive failed writes, with the recovery time and never-written record count."""
    writes = attempts.filter("was_written OR err = 'write_failed'").select(
        *GROUP_RECORD_KEY, *ATTEMPT_ORDER, "was_written"
    )
    # Numbering rows by the count of prior successes groups an outage's failures with the success that ends it.
    outage_attempts = materialize(
        Ordered(writes.distinct(), ["group_id"], ATTEMPT_ORDER, like=writes)
        .add(
            successes=running_sum(expr("int(was_written)")),
            follows_success=Lag("was_written"),
        )
        .rows()
        .filter("NOT was_written OR NOT follows_success")
        .withColumn("outage_no", expr("successes - int(was_written)"))
    )
    outage_key = ["group_id", "outage_no"]
    unwritten_counts = (
        outage_attempts.filter("NOT was_written")
        .select("outage_no", *GROUP_RECORD_KEY)
        .distinct()
        .join(
            writes.filter("was_written").select(GROUP_RECORD_KEY).distinct(),
            GROUP_RECORD_KEY,
            "left_anti",
        )
        .groupBy(outage_key)
        .agg(count("*").alias("never_written"))
    )
    outages = outage_attempts.groupBy(outage_key).agg(
        min_by("attempt_id", struct(*ATTEMPT_ORDER)).alias("first_attempt_id"),
        F.min("attempted_at").alias("started_at"),
        expr("max(if(was_written, NULL, attempted_at)) AS ended_at"),
        expr("count_if(NOT was_written) AS failures"),
        expr("max(if(was_written, attempted_at, NULL)) AS recovered_at"),
    )
    return (
        outages.join(unwritten_counts, outage_key, "left")
        .fillna(0, ["never_written"])
        .drop("outage_no")
    )


def poison_records(attempts: DataFrame, log: DataFrame) -> DataFrame:
    """Return records that crashed a group at least twice, whether they still block it, and the resulting backlog."""
    max_committed = (
        attempts.filter("was_committed")
        .groupBy(GROUP_PARTITION_KEY)
        .agg(F.max("record_offset").alias("furthest"))
    )
    crashed_attempts = attempts.filter("err = 'crash'")
    repeated_crashes = (
        crashed_attempts.groupBy(GROUP_RECORD_KEY)
        .agg(
            count_distinct("attempt_id").alias("crashes"),
            F.min("attempted_at").alias("first_crash_at"),
            F.max("attempted_at").alias("last_crash_at"),
        )
        .filter("crashes >= 2")
    )
    poison_df = materialize(
        join_lookup(
            repeated_crashes,
            max_committed,
            GROUP_PARTITION_KEY,
            "left",
            spread_by="record_offset",
            like=crashed_attempts,
        ).selectExpr(
            "* EXCEPT (furthest)",
            "(furthest >= record_offset) IS NOT TRUE AS blocking",
            "record_offset + 1 AS behind",
        )
    )
    poison_log = join_lookup(
        log,
        poison_df.select(RECORD_KEY),
        RECORD_KEY,
        "left_semi",
        spread_by="record_offset",
    )
    reasons = validate(poison_log).select(*RECORD_KEY, "reason").distinct()
    blocked_log = filter_by_partitions(log, poison_df.filter("blocking"))
    return (
        with_tail_count(poison_df, blocked_log, "behind", "waiting", like=log)
        .join(reasons, RECORD_KEY, "left")
        .selectExpr(
            *repeated_crashes.columns,
            "reason",
            "blocking",
            "if(blocking, waiting, 0) AS records_behind",
        )
    )
