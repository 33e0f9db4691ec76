"""Tests that skew-aware windows and joins match native Spark and distribute a hot key holding a third of the rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from jotflow.operators.ordered import (
    Ordered,
    Lag,
    row_number,
    running_max,
    running_min,
    running_sum,
)
from jotflow.operators.skew import (
    MAX_SLICES,
    can_broadcast,
    join_lookup,
    get_slice_count,
)
from jotflow.session import materialize, session_setting
from tests.helpers import collect_sorted_rows

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a third of its rows on key 0, sparse offsets and identical timestamps."""
    return materialize(
        spark.range(ROW_COUNT).selectExpr(
            "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN id % 500 END AS key",
            "id * id * id AS offset",
            "TIMESTAMP '2025-03-10 00:00:00.000001' AS time",
            "if(id % 7 = 0, NULL, hash(id) % 1000) AS value",
        )
    )


@pytest.fixture
def many_tasks(spark):
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        yield


def get_max_partition_share(df):
    partition_sizes = [
        row["count"]
        for row in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("slices", [1, 2, 7, 2000, MAX_SLICES])
def test_ordered_matches_native_window_functions(skewed, slices):
    ordered = Ordered(skewed, ["key"], ["time", "~offset"], slices=slices).add(
        n=row_number(),
        total=running_sum("value"),
        high=running_max("value"),
        low=running_min("value"),
        last=Lag("value"),
    )
    window_exprs = (
        "count(*)",
        "sum(zeroifnull(value))",
        "max(value)",
        "min(value)",
        "lag(value)",
    )
    expected_df = skewed.selectExpr(
        "*",
        *(
            f"{expr} OVER (PARTITION BY key ORDER BY offset DESC)"
            for expr in window_exprs
        ),
    )
    assert collect_sorted_rows(ordered.rows()) == collect_sorted_rows(expected_df)


def test_unrepresentative_sample_does_not_change_result(skewed):
    results = [
        collect_sorted_rows(
            Ordered(skewed, ["key"], ["offset"], like=sample_df, slices=64)
            .add(n=row_number())
            .rows()
        )
        for sample_df in (
            skewed,
            skewed.limit(0),
            skewed.withColumn("key", lit(4).cast("bigint")),
        )
    ]
    assert results[0] == results[1] == results[2]


def test_ordered_distributes_hot_key_across_partitions(skewed, as_if_large, many_tasks):
    numbered_df = (
        Ordered(skewed, ["key"], ["time", "offset"]).add(n=row_number()).rows()
    )
    assert get_max_partition_share(numbered_df.filter("n > 0")) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(450).selectExpr("id % 400 AS key", "id AS extra")
    assert collect_sorted_rows(
        join_lookup(skewed, lookup_df, ["key"], how, spread_by="offset")
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_lookup_distributes_hot_key_across_partitions(skewed, as_if_large, many_tasks):
    lookup_df = skewed.groupBy("key").agg(F.max("offset").alias("highest"))
    assert get_max_partition_share(skewed.join(lookup_df, "key")) > 0.3
    assert (
        get_max_partition_share(
            join_lookup(skewed, lookup_df, ["key"], spread_by="offset")
        )
        < 0.1
    )


def test_only_small_tables_are_broadcast(spark):
    assert can_broadcast(spark.range(100))
    assert not can_broadcast(spark.range(10**12))
    assert not can_broadcast(spark.range(10**12).join(spark.range(10**12), "id"))


def test_max_slices_config_overrides_default_limit(spark):
    with session_setting(spark, "spark.sql.shuffle.partitions", "10000"):
        assert get_slice_count(spark) == MAX_SLICES
        with session_setting(spark, "spark.jotflow.maxSlices", "100000"):
            assert get_slice_count(spark) == 80_000
