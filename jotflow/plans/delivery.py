"""Queries that audit delivery from producers to the log and from the log to notebooks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from jotflow.operators import delivery, receipts
from jotflow.plans import AS_OF_CAPTURE
from jotflow.settings import Settings
from jotflow.sources.tables import Tables


def delivery_report(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Count acknowledged, failed and unacknowledged sends per partition, and report their assigned offsets."""
    return receipts.build_delivery_report(Tables(spark, data_dir)["receipts"])


def acks_level_report(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Compare daily send failure rates and producer latency across acks levels."""
    return receipts.build_acks_level_report(Tables(spark, data_dir)["receipts"])


def reconcile_receipts(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Reconcile every receipt against the log to detect sends that were acknowledged but not stored."""
    return receipts.reconcile_receipts(
        *Tables(spark, data_dir).read("receipts", "topic_log")
    )


def delivery_audit(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Classify each record as written once, duplicated, skipped, pending or lost, per consumer group that writes."""
    return delivery.delivery_audit(
        *Tables(spark, data_dir).read("topic_log", "attempts")
    )


def delivery_guarantee_report(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Report each consumer group's observed delivery guarantee alongside its commit mode."""
    return delivery.delivery_guarantees(
        delivery_audit(spark, data_dir), Tables(spark, data_dir)["consumer_groups"]
    )


def trace_completed_tasks(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Trace each completed inbox task to its notebook write to detect silent data loss."""
    inputs = Tables(spark, data_dir).read(
        "task_lists", "tasks", "topic_log", "attempts"
    )
    return delivery.trace_completed_tasks(*inputs, settings.list_name)


def redelivery_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Count redelivered records per topic, and how many a seven-day deduplication window would miss."""
    return delivery.redelivery_gaps(
        Tables(spark, data_dir)["log_deliveries"], timedelta(days=7)
    )
