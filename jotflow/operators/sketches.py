"""Approximate aggregations using mergeable sketches, for frequently monitored metrics that need not be exact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from jotflow.functions.records import (
    ARRIVAL_ORDER,
    GROUP_RECORD_KEY,
    RECORD_KEY,
    record_size,
)
from jotflow.functions.times import micros_between, utc_date
from jotflow.operators.relational import with_computed_columns

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# The error in frequent key counts is less than 0.2% of the row count.
_MAX_TRACKED_KEYS = 2_048
_SKETCH_MERGE_GROUPS = 256

# Allocating 16 bits per entry and setting 6 gives a false positive rate of about 0.5%.
_BLOOM_ENTRIES_PER_WORD = 4
_BLOOM_BITS_PER_ENTRY = 6


def estimate_distinct_notes(routed_notes: DataFrame) -> DataFrame:
    """Estimate the distinct note ID count per notebook and day, and across all days as period 'all'."""
    daily_sketches = (
        _filter_routed_with_id(routed_notes)
        .groupBy("destination", utc_date("record_ts").alias("day"))
        .agg(hll_sketch_agg("note_id", _HLL_PRECISION).alias("sketch"))
    )
    return (
        daily_sketches.selectExpr(
            "destination", "sketch", "explode(array(string(day), 'all')) AS period"
        )
        .groupBy("destination", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_notes"))
    )


def estimate_hot_keys(log: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return keys whose estimated share of keyed rows is at least ``min_share``, in one pass without shuffling keys."""
    # Spark cannot merge zero sketches, so add an uncounted null row to avoid failing on an empty log.
    keys = log.select(F.hex("msg_key").alias("key_hex")).union(
        log.sparkSession.sql("SELECT string(NULL)")
    )
    merged_sketch = (
        keys.withColumn("merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(key_hex, {_MAX_TRACKED_KEYS}) AS sketch"),
            count("key_hex").alias("keyed"),
        )
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS}) AS sketch"),
            F.sum("keyed").alias("keyed_rows"),
        )
    )
    top_keys = expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_KEYS})")
    return (
        merged_sketch.select(
            inline(top_keys).alias("key_hex", "row_estimate"), "keyed_rows"
        )
        .filter("key_hex IS NOT NULL")
        .filter(col("row_estimate") >= col("keyed_rows") * min_share)
    )


def estimate_write_delays(log: DataFrame, attempts: DataFrame) -> DataFrame:
    """Estimate per-group quantiles of the latency from a record's arrival to its first write."""
    first_writes = (
        attempts.filter("was_written")
        .groupBy(GROUP_RECORD_KEY)
        .agg(F.min("attempted_at").alias("written_at"))
    )
    return (
        first_writes.join(
            log.select(ARRIVAL_ORDER).dropDuplicates(RECORD_KEY), RECORD_KEY
        )
        .withColumn("delay", micros_between("record_ts", "written_at"))
        .groupBy("group_id")
        .agg(
            count("*").alias("records"),
            *_approx_quantile_columns("delay", (50, 95, 99), "micros"),
        )
    )


def estimate_record_sizes(log: DataFrame) -> DataFrame:
    """Return approximate record size quantiles per topic, with the exact row count and maximum size."""
    return (
        log.select("topic", record_size().alias("size"))
        .groupBy("topic")
        .agg(
            count("*").alias("row_count"),
            F.max("size").alias("max_bytes"),
            *_approx_quantile_columns("size", (50, 90, 99), "bytes"),
        )
    )


def flag_maybe_written(routed_notes: DataFrame, entries: DataFrame) -> DataFrame:
    """Flag each (destination, note_id) pair with ``maybe_written``, allowing false positives but no false negatives.

    Existing notebook entries are added to a blocked Bloom filter. It is stored as a table of 64-bit words,
    so it can grow with the notebooks and be joined like any other table once it is too large to broadcast.
    """
    written_entries = entries.filter("note_id IS NOT NULL")
    num_words = written_entries.count() // _BLOOM_ENTRIES_PER_WORD + 1
    word_index = pmod(xxhash64("destination", "note_id"), lit(num_words)).alias("word")
    bit_template = (
        "shiftleft(1L, int(shiftright(xxhash64(1, note_id, destination), {}) & 63))"
    )
    bitmask = expr(
        " | ".join(bit_template.format(6 * i) for i in range(_BLOOM_BITS_PER_ENTRY))
    )

    bloom_filter = written_entries.groupBy(word_index).agg(
        bit_or(bitmask).alias("bits")
    )
    incoming = (
        _filter_routed_with_id(routed_notes)
        .select("destination", "note_id")
        .distinct()
        .select("*", word_index)
    )
    return incoming.join(bloom_filter, "word", "left").select(
        "destination",
        "note_id",
        col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias("maybe_written"),
    )


def _approx_quantile_columns(
    column: str, percentiles: tuple[int, ...], unit: str
) -> list[Column]:
    estimates = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return [
        estimates[i].alias(f"p{percentile}_{unit}")
        for i, percentile in enumerate(percentiles)
    ]


def _filter_routed_with_id(routed_notes: DataFrame) -> DataFrame:
    return with_computed_columns(routed_notes, note_id=col("note_id")).filter(
        "note_id IS NOT NULL AND destination IS NOT NULL"
    )
