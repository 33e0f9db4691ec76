"""Kafka source and sink. Requires Spark's ``spark-sql-kafka-0-10`` connector on the classpath."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jotflow.settings import Settings


def build_reader_options(settings: Settings) -> dict[str, str]:
    """Build Kafka reader options that start from ``start_offsets``, falling back to ``offset_reset``."""
    offsets = dict(enumerate(settings.start_offsets))
    starting_offsets = (
        json.dumps({settings.topic: offsets}) if offsets else settings.offset_reset
    )
    options = _build_connection_options(settings) | {
        "subscribe": settings.topic,
        "startingOffsets": starting_offsets,
    }
    if settings.batch_bytes is not None:
        # The connector limits batches by record count, so assume every record has the maximum size.
        options["maxOffsetsPerTrigger"] = str(
            max(settings.batch_bytes // settings.max_message_bytes, 1)
        )
    return options


def build_writer_options(settings: Settings) -> dict[str, str]:
    # Producer idempotence requires acks=all.
    idempotent = str(settings.acks == "all").lower()
    return _build_connection_options(settings) | {
        "kafka.acks": settings.acks,
        "kafka.enable.idempotence": idempotent,
    }


def to_topic_log(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic_log schema expected by all log operators."""
    return records.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("record_ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def subscribe(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the topic as a stream. The job's checkpoint takes precedence over any configured starting offsets."""
    return to_topic_log(
        spark.readStream.load(format="kafka", **build_reader_options(settings))
    )


def snapshot(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read all records currently in the topic as a batch DataFrame."""
    return to_topic_log(
        spark.read.load(
            format="kafka",
            **build_reader_options(settings) | {"startingOffsets": "earliest"}
        )
    )


def send(messages: DataFrame, settings: Settings) -> None:
    """Publish messages with at-least-once delivery: a retried task resends its partition."""
    records = messages.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )
    records.write.save(format="kafka", mode="append", **build_writer_options(settings))


def _build_connection_options(settings: Settings) -> dict[str, str]:
    if not settings.brokers:
        raise ValueError("The setting 'brokers' is needed to reach a live topic")
    return {"kafka.bootstrap.servers": settings.brokers}
