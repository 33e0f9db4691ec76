"""Sessionize each producer's receipts into send bursts, splitting wherever the gap exceeds a threshold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from jotflow.functions.times import micros_between, period_start


def aggregate_send_spans(receipts: DataFrame, gap_micros: int) -> DataFrame:
    """Aggregate deduplicated receipts by producer and time bucket.

    Each bucket is ``gap_micros`` wide, so its receipts always belong to the same burst.
    """
    return (
        receipts.groupBy(
            "producer_id", period_start("sent_at", gap_micros).alias("slot")
        )
        .agg(
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
            count("*").alias("sends"),
            count("err").alias("failed"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each producer's spans that overlap or are at most ``gap_micros`` apart.

    There is at most one time bucket and one burst per ``gap_micros`` of elapsed time, so window
    partitions stay small even when receipts are heavily skewed towards one producer.
    """
    producer_window = Window.partitionBy("producer_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        producer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap", micros_between(prev_max_end, "started_at") > gap_micros
        )
        .withColumn("burst_no", count_if("after_gap").over(producer_window))
        .groupBy("producer_id", "burst_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("sends").alias("sends"),
            F.sum("failed").alias("failed"),
        )
        .drop("burst_no")
    )
