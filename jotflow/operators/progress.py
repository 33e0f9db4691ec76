"""Consumer group offsets, lag and backlog."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, max_by, when

from jotflow.functions.records import (
    GROUP_PARTITION_KEY,
    GROUP_RECORD_KEY,
    PARTITION_KEY,
    RECORD_KEY,
)
from jotflow.operators.offsets import (
    deduplicate_records,
    filter_by_partitions,
    partition_bounds,
    with_high_offset_at,
    with_tail_totals,
)
from jotflow.operators.ordered import Ordered, row_number, running_min, running_sum
from jotflow.operators.retention import with_retention_policy
from jotflow.operators.skew import join_lookup
from jotflow.session import materialize


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the most recent committed_offset per group and partition, even if an earlier one was higher."""
    return commits.groupBy(GROUP_PARTITION_KEY).agg(
        max_by("committed_offset", "seen_at").alias("committed_offset")
    )


def get_group_positions(
    groups: DataFrame, committed_offsets: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Return the offset bounds and committed_offset (null if none) for each group and partition of its topic.

    Args:
        committed_offsets: One committed_offset per group and partition, as returned by ``get_latest_commits``.
        bounds: Offset bounds, as returned by ``partition_bounds`` or stored by the log cleaner.
    """
    valid_offsets = committed_offsets.filter("committed_offset >= 0").select(
        *GROUP_PARTITION_KEY, "committed_offset"
    )
    return groups.join(bounds, "topic").join(valid_offsets, GROUP_PARTITION_KEY, "left")


def compute_partition_lag(
    groups: DataFrame, committed_offsets: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Add offset_lag to the result of ``get_group_positions``. Expired offsets do not count towards lag."""
    lag = expr("greatest(high_offset - greatest(low_offset, committed_offset), 0)")
    return get_group_positions(groups, committed_offsets, bounds).withColumn(
        "offset_lag", lag
    )


def compute_consumer_lag(
    groups: DataFrame, commits: DataFrame, log: DataFrame
) -> DataFrame:
    """Return each group's lag per partition, with its total across partitions as group_lag."""
    return compute_partition_lag(
        groups, get_latest_commits(commits), partition_bounds(log)
    ).select(
        *GROUP_PARTITION_KEY,
        "committed_offset",
        "low_offset",
        "high_offset",
        "offset_lag",
        F.sum("offset_lag").over(Window.partitionBy("group_id")).alias("group_lag"),
    )


def compute_group_lag(
    groups: DataFrame, committed_offsets: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Return one row per group with its total lag and the partition with the highest lag."""
    lagging_groups = (
        compute_partition_lag(groups, committed_offsets, bounds)
        .filter("offset_lag > 0")
        .groupBy("group_id")
        .agg(
            F.sum("offset_lag").alias("total_lag"),
            count("*").cast("int").alias("partitions_behind"),
            F.max("offset_lag").alias("worst_lag"),
            expr(
                "min_by(partition_no, struct(-offset_lag, partition_no)) AS worst_partition"
            ),
        )
    )
    all_groups = groups.select("group_id", "topic").join(
        lagging_groups, "group_id", "left"
    )
    return all_groups.fillna(0, ["total_lag", "partitions_behind", "worst_lag"])


def start_offsets(
    groups: DataFrame, committed_offsets: DataFrame, log: DataFrame
) -> DataFrame:
    """Resolve the start offset per group and partition, with the rule applied: 'saved', 'latest' or 'earliest'.

    The committed offset is used if it is within the partition's bounds. Otherwise, a group whose
    offset reset policy is 'latest' starts at the partition's end offset as of its join time.
    """
    rule_sql = """CASE WHEN committed_offset BETWEEN low_offset AND high_offset THEN 'saved'
                   WHEN offset_reset = 'latest' THEN 'latest' ELSE 'earliest' END"""
    offset_sql = """CASE start_rule WHEN 'saved' THEN committed_offset
                   WHEN 'latest' THEN coalesce(end_at_joining, low_offset) ELSE low_offset END"""
    positions = materialize(
        get_group_positions(
            groups, committed_offsets, partition_bounds(log)
        ).withColumn("start_rule", expr(rule_sql))
    )
    filtered_log = filter_by_partitions(log, positions.filter("start_rule = 'latest'"))
    with_end_offsets = with_high_offset_at(
        positions, filtered_log, "joined_at", "end_at_joining", like=log
    )
    return materialize(
        with_end_offsets.selectExpr(
            *GROUP_PARTITION_KEY, "start_rule", f"{offset_sql} AS start_offset"
        )
    )


def get_unread_records(log: DataFrame, starting_offsets: DataFrame) -> DataFrame:
    """Return the deduplicated records that at least one group has not yet read."""
    min_offsets = starting_offsets.groupBy(PARTITION_KEY).agg(
        F.min("start_offset").alias("wanted_from")
    )
    joined = join_lookup(log, min_offsets, PARTITION_KEY, spread_by="record_offset")
    return deduplicate_records(
        joined.filter("record_offset >= wanted_from").drop("wanted_from")
    )


def get_records_from_offsets(
    log: DataFrame, starting_offsets: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return one row per group and record at or after the group's start_offset for that partition."""
    group_offsets = starting_offsets.select(*GROUP_PARTITION_KEY, "start_offset")
    joined = join_lookup(
        log, group_offsets, PARTITION_KEY, spread_by="record_offset", like=like
    )
    return joined.filter("record_offset >= start_offset").drop("start_offset")


def get_pending_records(
    groups: DataFrame, commits: DataFrame, log: DataFrame
) -> DataFrame:
    """Return each group's backlog, numbered in offset order within each partition."""
    backlog = (
        get_records_from_offsets(log, _get_backlog_start_offsets(groups, commits, log))
        .select(*GROUP_RECORD_KEY, "record_ts")
        .distinct()
    )
    return (
        Ordered(materialize(backlog), GROUP_PARTITION_KEY, ["record_offset"])
        .add(queue_no=row_number())
        .rows()
    )


def compute_unread_expiry_risk(
    groups: DataFrame,
    commits: DataFrame,
    log: DataFrame,
    topics: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Count each group's pending records that have expired under time-based retention or will within 24 hours."""
    deadline = col("deadline")
    records = with_retention_policy(log, topics).selectExpr(
        *RECORD_KEY, "if(is_compacted, NULL, expires_at) AS deadline"
    )
    is_unexpired = deadline >= lit(run_time)
    count_conditions = {
        "pending": isnull("probe"),
        "expired": ~is_unexpired,
        "expiring": is_unexpired & (deadline < lit(run_time + timedelta(hours=24))),
    }
    partition_totals = with_tail_totals(
        _get_backlog_start_offsets(groups, commits, log),
        records,
        "start_offset",
        like=log,
        **{
            name: running_sum(condition.cast("int"))
            for name, condition in count_conditions.items()
        },
        next_deadline=running_min(when(is_unexpired, deadline)),
    )
    group_totals = partition_totals.groupBy("group_id").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        F.min("next_deadline").alias("next_deadline"),
    )
    return (
        groups.select("group_id", "topic")
        .join(group_totals, "group_id", "left")
        .fillna(0)
    )


def _get_backlog_start_offsets(
    groups: DataFrame, commits: DataFrame, log: DataFrame
) -> DataFrame:
    positions = get_group_positions(
        groups, get_latest_commits(commits), partition_bounds(log)
    )
    starting_offsets = positions.withColumn(
        "start_offset", coalesce("committed_offset", "low_offset")
    )
    return materialize(
        starting_offsets.filter("start_offset < high_offset").select(
            *GROUP_PARTITION_KEY, "start_offset"
        )
    )
