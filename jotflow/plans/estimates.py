"""Approximate queries that trade accuracy for lower cost."""

from pyspark.sql import DataFrame, SparkSession

from jotflow.operators import sketches
from jotflow.operators.decoding import decode_notes
from jotflow.operators.routing import route_by_category
from jotflow.plans import AS_OF_CAPTURE
from jotflow.settings import Settings
from jotflow.sources.tables import Tables


def approx_distinct_notes(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Estimate the number of distinct notes routed to each notebook, per day and overall."""
    log, routes = Tables(spark, data_dir).read("topic_log", "routes")
    return sketches.estimate_distinct_notes(
        route_by_category(decode_notes(log), routes)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Find the log's hot keys, including all with at least 1% of the keyed rows and none with less than 0.5%."""
    return sketches.estimate_hot_keys(Tables(spark, data_dir)["topic_log"])


def approx_write_delay(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Estimate the latency from log arrival to notebook write for each consumer group."""
    return sketches.estimate_write_delays(
        *Tables(spark, data_dir).read("topic_log", "attempts")
    )


def approx_record_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Estimate each topic's record size distribution to help choose size limits."""
    return sketches.estimate_record_sizes(Tables(spark, data_dir)["topic_log"])


def approx_written_check(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Check the log's notes against a sketch of the notebooks. Only possible duplicates need an exact check."""
    log, routes, entries = Tables(spark, data_dir).read(
        "topic_log", "routes", "notebook_entries"
    )
    return sketches.flag_maybe_written(
        route_by_category(decode_notes(log), routes), entries
    )
