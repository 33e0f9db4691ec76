"""Reports on producer delivery receipts and reconciliation against the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnotnull, isnull, sha2, when

from jotflow.functions.records import ARRIVAL_ORDER, PARTITION_KEY, RECORD_KEY
from jotflow.functions.times import micros_between, utc_date
from jotflow.operators.offsets import partition_bounds
from jotflow.operators.ordered import Ordered, running_sum
from jotflow.operators.relational import first_per_key
from jotflow.operators.skew import join_lookup
from jotflow.session import materialize


def build_delivery_report(receipts: DataFrame) -> DataFrame:
    """Count failed, confirmed and unconfirmed sends per partition. An unknown partition is reported as -1."""
    confirmed_offset = expr("if(err IS NULL, record_offset, NULL)")
    stats_by_error = (
        receipts.selectExpr(
            "receipt_id",
            "topic",
            "coalesce(partition_no, -1) AS partition_no",
            "record_offset",
            "err",
        )
        .distinct()
        .groupBy(*PARTITION_KEY, "err")
        .agg(
            count("*").alias("receipts"),
            count(confirmed_offset).alias("with_offset"),
            F.min(confirmed_offset).alias("lowest"),
            F.max(confirmed_offset).alias("highest"),
        )
    )
    return stats_by_error.groupBy(PARTITION_KEY).agg(
        F.sum("receipts").alias("sends"),
        expr("sum(if(err IS NULL, 0, receipts)) AS failed"),
        F.sum("with_offset").alias("confirmed"),
        expr("sum(if(err IS NULL, receipts - with_offset, 0)) AS unconfirmed"),
        F.min("lowest").alias("min_offset"),
        F.max("highest").alias("max_offset"),
        expr("min_by(err, struct(err IS NULL, -receipts, err)) AS top_error"),
    )


def build_acks_level_report(receipts: DataFrame) -> DataFrame:
    """Return the failure rate and the mean, median and p99 acknowledgment latency per acks level and day.

    The percentiles are exact. They are computed from a cumulative latency histogram, because
    Spark's exact percentile would hold a whole day's values in one task.
    """

    def percentile(percent: int) -> Column:
        return expr(
            f"min(if(reached >= (waits * {percent} + 99) DIV 100, wait, NULL)) AS p{percent}_micros"
        )

    group_cols = ["acks", "send_date"]
    latency = micros_between("sent_at", "reported_at")
    histogram = materialize(
        receipts.select(
            "receipt_id",
            "acks",
            utc_date("sent_at").alias("send_date"),
            isnotnull("err").alias("failed"),
            when(isnull("err") & (latency >= 0), latency).alias("wait"),
        )
        .distinct()
        .groupBy(*group_cols, "wait")
        .agg(
            count("*").alias("receipts"),
            count_if("failed").alias("failures"),
            count("wait").alias("waited"),
        )
    )
    totals = materialize(
        histogram.groupBy(group_cols).agg(F.sum("waited").alias("waits"))
    )
    cumulative = (
        Ordered(histogram, group_cols, ["wait"])
        .add(reached=running_sum("waited"))
        .rows()
    )
    return (
        join_lookup(cumulative, totals, group_cols, spread_by="wait", like=histogram)
        .groupBy(group_cols)
        .agg(
            F.sum("receipts").alias("sends"),
            expr("sum(failures) / sum(receipts) AS failure_rate"),
            F.sum("waited").alias("waits"),
            expr(
                "try_divide(double(sum(CAST(wait AS decimal(19)) * waited)), sum(waited)) AS mean_micros"
            ),
            percentile(50),
            percentile(99),
        )
    )


def reconcile_receipts(receipts: DataFrame, log: DataFrame) -> DataFrame:
    """Classify each receipt against the log as failed, unconfirmed, stored, other_record, expired or missing."""
    is_confirmed = expr(
        "err IS NULL AND partition_no IS NOT NULL AND record_offset IS NOT NULL"
    )
    # Exclude receipts without a partition or offset from the joins, where their null keys would skew to one task.
    failed_or_unconfirmed = receipts.filter(~is_confirmed).selectExpr(
        "receipt_id",
        "topic",
        "acks",
        "if(err IS NULL, 'unconfirmed', 'failed') AS verdict",
    )
    log_records = log.selectExpr(
        *RECORD_KEY, "msg_key AS stored_key", "record_ts"
    ).distinct()
    status_sql = """CASE WHEN record_ts IS NULL THEN if(record_offset < low_offset, 'expired', 'missing')
                      WHEN msg_key <=> stored_key THEN 'stored' ELSE 'other_record' END AS verdict"""
    confirmed = receipts.filter(is_confirmed)
    with_bounds = join_lookup(
        confirmed,
        materialize(partition_bounds(log)),
        PARTITION_KEY,
        "left",
        spread_by="receipt_id",
    )
    reconciled = join_lookup(
        with_bounds,
        log_records,
        RECORD_KEY,
        "left",
        spread_by="receipt_id",
        like=confirmed,
    ).selectExpr(
        "receipt_id",
        "topic",
        "acks",
        status_sql,
        "if(msg_key <=> stored_key, record_ts, NULL) AS stored_at",
    )
    return reconciled.unionByName(
        failed_or_unconfirmed, allowMissingColumns=True
    ).distinct()


def locate_messages(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Add each sent message's first partition and offset in the log and its copy count (null and 0 if not found)."""
    digest = sha2("msg_value", 256).alias("digest")
    first_occurrences = first_per_key(
        log.select(*ARRIVAL_ORDER, digest),
        ["topic", "digest"],
        ARRIVAL_ORDER,
        count("*").alias("copies"),
    )
    joined = messages.select("*", digest).join(
        first_occurrences.drop("record_ts"), ["topic", "digest"], "left"
    )
    return joined.fillna(0, ["copies"]).drop("digest")
