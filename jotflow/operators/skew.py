"""Utilities for mitigating data skew, especially in joins on hot keys.

Spark's built-in skew join handling is not sufficient here. It does not apply when one side ends in
an aggregation, it measures input size and so misses keys that fan out, and a downstream aggregation
on a superset of the join keys would inherit the hot partition. Salting hot keys addresses all three.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16
_SLICES_PER_TASK = 8


def get_max_slices(spark: SparkSession) -> int:
    """Return the maximum number of slices per table, which also bounds the sample used to plan them."""
    return int(spark.conf.get("spark.jotflow.maxSlices", str(MAX_SLICES)))


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of slices needed for hash partitioning to distribute a table evenly across tasks."""
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(num_tasks * _SLICES_PER_TASK, get_max_slices(spark))


def sample_for_slicing(df: DataFrame, row_count: int, num_slices: int) -> DataFrame:
    """Sample enough rows to plan ``num_slices`` slices, however large ``row_count`` is."""
    return df.sample(
        min(1.0, num_slices * SAMPLES_PER_SLICE / max(row_count, 1)), seed=0
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key. Broadcast it if small enough, otherwise salt the hot keys.

    Args:
        how: "inner", "left", "left_semi" or "left_anti".
        spread_by: A column of ``df`` that varies within a join key, used to derive the salt.
        like: A cheaper DataFrame with a similar key distribution, sampled instead of ``df``.
    """
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    salt_count = _estimate_salt_count(df if like is None else like, join_keys)
    # Include the input partition ID in the salt so that even identical rows are distributed.
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(spread_by, spark_partition_id()), salt_count)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the size is within ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate starts from the size of the files read and takes no credit for filters or
    aggregations. Materialize a table first to have its real size count.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _estimate_salt_count(df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Estimate how many slices each row's key would fill, rounded up to a power of two. Most keys get 1."""
    key_hash = xxhash64(*join_keys)
    sample = sample_for_slicing(df, df.count(), get_slice_count(df.sparkSession))
    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in (
        sample.groupBy(key_hash)
        .count()
        .filter(col("count") > SAMPLES_PER_SLICE)
        .collect()
    ):
        hashes_by_salt_count[
            1 << math.ceil(math.log2(count / SAMPLES_PER_SLICE))
        ].append(hash_value)
    return coalesce(
        *(when(key_hash.isin(hashes), n) for n, hashes in hashes_by_salt_count.items()),
        lit(1),
    )
