"""Compute offset bounds for log partitions and aggregate the records from a given offset or time onward."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    desc,
    expr,
    shiftright,
    struct,
    zeroifnull,
)

from jotflow.functions.records import PARTITION_KEY, RECORD_KEY, record_size
from jotflow.functions.times import utc_date
from jotflow.operators.ordered import (
    Ordered,
    Lag,
    RunningAggregate,
    running_max,
    running_min,
    running_sum,
)
from jotflow.operators.skew import join_lookup
from jotflow.session import materialize


def deduplicate_records(log: DataFrame) -> DataFrame:
    """Deduplicate records ingested more than once. Duplicates are identical, and a full-row distinct avoids a sort."""
    return log.distinct()


def build_offset_bitmaps(
    records: DataFrame, group_by: Sequence[str] = (), *aggregates: Column
) -> DataFrame:
    """Build offset bitmaps to count distinct records without shuffling one row per record.

    Each block of 64 offsets in a partition becomes one row, indexed by ``word``, whose ``bits`` mark the
    offsets present, so duplicates collapse before the shuffle. Sum ``records`` to get exact counts.

    Args:
        group_by: Additional grouping columns.
        aggregates: Additional aggregates. They must be insensitive to duplicate rows, like min and max.
    """
    return (
        records.groupBy(
            *PARTITION_KEY, *group_by, expr("shiftright(record_offset, 6) AS word")
        )
        .agg(
            expr("bit_or(shiftleft(1L, int(record_offset & 63))) AS bits"), *aggregates
        )
        .withColumn("records", bit_count("bits").cast("bigint"))
    )


def exclude_by_bitmaps(log: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the records whose offsets are not set in the given bitmaps from ``build_offset_bitmaps``."""
    lookup = bitmaps.select(*PARTITION_KEY, "word", "bits")
    joined = join_lookup(
        _with_bitmap_index(log),
        lookup,
        [*PARTITION_KEY, "word"],
        "left",
        spread_by="record_offset",
    )
    return joined.filter(
        "bit_get(bits, int(record_offset & 63)) IS DISTINCT FROM 1"
    ).select(log.columns)


def count_records(log: DataFrame) -> int:
    """Return the exact number of distinct records."""
    return build_offset_bitmaps(log).agg(zeroifnull(F.sum("records"))).first()[0]


def partition_bounds(log: DataFrame) -> DataFrame:
    """Return the low_offset and high_offset (the next offset to be written) of each non-empty partition."""
    return log.groupBy(PARTITION_KEY).agg(
        F.min("record_offset").alias("low_offset"),
        (F.max("record_offset") + 1).alias("high_offset"),
    )


def log_bounds(log: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the bounds, record count and offset gaps of every partition, including declared but empty ones."""
    bitmaps = build_offset_bitmaps(
        log,
        [],
        F.min("record_offset").alias("lowest"),
        F.max("record_offset").alias("highest"),
    )
    max_bitmap_gap = """if(records = highest - lowest + 1, 0,
                         array_max(transform(split(btrim(bin(bits), '0'), '1'), zeros -> length(zeros))))"""
    partition_stats = (
        Ordered(bitmaps, PARTITION_KEY, ["word"], like=_with_bitmap_index(log))
        .add(highest_before=Lag("highest"))
        .rows()
        .groupBy(PARTITION_KEY)
        .agg(
            F.min("lowest").alias("low_offset"),
            (F.max("highest") + 1).alias("high_offset"),
            F.sum("records").alias("records"),
            expr(
                f"max(greatest({max_bitmap_gap}, lowest - highest_before - 1)) AS longest_hole"
            ),
        )
    )
    declared_partitions = topics.filter("partition_count > 0").selectExpr(
        "topic", "explode(sequence(0, partition_count - 1)) AS partition_no"
    )
    return partition_stats.join(declared_partitions, PARTITION_KEY, "full").selectExpr(
        *PARTITION_KEY,
        "low_offset",
        "high_offset",
        "coalesce(records, 0) AS records",
        "coalesce(high_offset - low_offset - records, 0) AS missing_offsets",
        "coalesce(longest_hole, 0) AS longest_hole",
    )


def filter_by_partitions(log: DataFrame, partitions: DataFrame) -> DataFrame:
    """Filter the log to records in the given partitions."""
    return join_lookup(
        log,
        partitions.select(PARTITION_KEY).distinct(),
        PARTITION_KEY,
        "left_semi",
        spread_by="record_offset",
    )


def with_high_offset_at(
    probes: DataFrame,
    records: DataFrame,
    time_column: str,
    output_column: str,
    like: DataFrame,
) -> DataFrame:
    """Add the high offset of each probe's partition as of ``time_column``, or null if no record was stored by then.

    This is an as-of join. Probes and records are unioned and sorted, so the cost scales with the sum of their
    sizes rather than the product. ``like`` is the raw log, which is sampled to balance the work across tasks.
    """
    arrivals = records.groupBy(*PARTITION_KEY, "record_ts").agg(
        F.max("record_offset").alias("record_offset")
    )
    merged = _merged(probes, arrivals, like, time_column, "record_ts", "record_ts")
    probe_results = (
        merged.add(highest=running_max("record_offset"))
        .rows()
        .filter("probe IS NOT NULL")
    )
    return probe_results.select("probe.*", (col("highest") + 1).alias(output_column))


def with_tail_totals(
    probes: DataFrame,
    records: DataFrame,
    offset_column: str,
    like: DataFrame,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the distinct records at or after each probe's ``offset_column`` in its partition.

    As in ``with_high_offset_at``, the probes are unioned with the records rather than joined to them.
    """
    descending = _merged(
        probes,
        records.distinct(),
        like,
        offset_column,
        "record_offset",
        "~record_offset",
    )
    return (
        descending.add(**aggregates)
        .rows()
        .filter("probe IS NOT NULL")
        .select("probe.*", *aggregates)
    )


def with_tail_count(
    probes: DataFrame,
    records: DataFrame,
    offset_column: str,
    output_column: str,
    like: DataFrame,
) -> DataFrame:
    """Add the number of records at or after each probe's ``offset_column`` in its partition.

    This is a count-only version of ``with_tail_totals`` that needs only the output of ``build_offset_bitmaps``.
    """
    indexed_probes = probes.withColumn("word", shiftright(offset_column, 6))
    descending = _merged(
        indexed_probes,
        build_offset_bitmaps(records),
        _with_bitmap_index(like),
        "word",
        "word",
        "~word",
    )
    # The running total includes the probe's entire bitmap word, so subtract that word's offsets below the probe.
    nearest_bitmap = running_min(expr("if(probe IS NULL, struct(word, bits), NULL)"))
    aggregated = descending.add(total=running_sum("records"), nearest=nearest_bitmap)
    count_below = f"if(nearest.word = word, bit_count(nearest.bits & ~shiftleft(-1L, int(probe.{offset_column} & 63))), 0)"
    return (
        aggregated.rows()
        .filter("probe IS NOT NULL")
        .selectExpr("probe.*", f"total - {count_below} AS {output_column}")
        .drop("word")
    )


def replay_offsets_by_day(log: DataFrame) -> DataFrame:
    """Return the start offset and read volume needed to replay everything since each log date, per partition.

    Timestamps can be out of order. A record is replayed for a date if it or any earlier record in its partition
    was stored on or after that date, so it is assigned the running maximum date up to its offset.
    """
    records = materialize(
        log.select(
            *RECORD_KEY,
            utc_date("record_ts").alias("stored_on"),
            record_size().alias("size"),
        )
    )
    dated_records = (
        Ordered(records.distinct(), PARTITION_KEY, ["record_offset"], like=records)
        .add(log_date=running_max("stored_on"))
        .rows()
        .select(*RECORD_KEY, "log_date", "size")
    )
    # The collected array has one element per day, regardless of the record count.
    log_dates = (
        log.select(utc_date("record_ts").alias("day"))
        .distinct()
        .agg(collect_list("day"))
        .scalar()
    )
    end_offsets = (
        partition_bounds(log)
        .withColumn("calendar", log_dates)
        .selectExpr(
            *PARTITION_KEY,
            "high_offset AS record_offset",
            "explode_outer(calendar) AS log_date",
        )
    )
    replay_window = Window.partitionBy(PARTITION_KEY).orderBy(desc("log_date"))
    return (
        dated_records.unionByName(end_offsets, allowMissingColumns=True)
        .groupBy(*PARTITION_KEY, "log_date")
        .agg(
            F.min("record_offset").alias("lowest"),
            count("size").alias("records"),
            F.sum("size").alias("size"),
        )
        .select(
            *PARTITION_KEY,
            "log_date",
            F.min("lowest").over(replay_window).alias("start_offset"),
            F.sum("records").over(replay_window).alias("records_to_read"),
            zeroifnull(F.sum("size").over(replay_window)).alias("bytes_to_read"),
        )
    )


def _with_bitmap_index(log: DataFrame) -> DataFrame:
    return log.withColumn("word", shiftright("record_offset", 6))


def _merged(
    probes: DataFrame,
    records: DataFrame,
    like: DataFrame,
    probe_column: str,
    record_column: str,
    order_by: str,
) -> Ordered:
    """Union records and probes, ordered per partition. Probes are packed into ``probe`` and sort last on ties."""
    packed_probes = probes.select(
        *PARTITION_KEY,
        col(probe_column).alias(record_column),
        struct("*").alias("probe"),
    )
    sample_source = like.select(*PARTITION_KEY, record_column).unionByName(
        packed_probes, allowMissingColumns=True
    )
    merged = records.unionByName(packed_probes, allowMissingColumns=True)
    return Ordered(
        merged, PARTITION_KEY, [order_by, "probe IS NOT NULL"], like=sample_source
    )
