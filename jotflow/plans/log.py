"""Queries for inspecting and maintaining the topic log."""

from pyspark.sql import DataFrame, SparkSession

from jotflow.functions.records import RECORD_KEY
from jotflow.jobs.log_upkeep import (
    AgeRetentionJob,
    LogCompactionJob,
    KeyBucketingJob,
    LogCleaner,
    SizeLimitJob,
    SizeRetentionJob,
)
from jotflow.operators import offsets, partitioning, payloads
from jotflow.plans import AS_OF_CAPTURE
from jotflow.settings import PRODUCER_POLL_SECONDS, Settings
from jotflow.sources.tables import Tables


def log_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Report each partition's first available offset, next offset to be written and offset gaps."""
    return offsets.log_bounds(*Tables(spark, data_dir).read("topic_log", "topics"))


def replay_offsets_by_day(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Return the seek offset that replays everything since each day, and the replay volume, per partition."""
    return offsets.replay_offsets_by_day(Tables(spark, data_dir)["topic_log"])


def partition_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Count records, keys and bytes per partition to identify hot partitions and the keys causing the skew."""
    return partitioning.partition_distribution(Tables(spark, data_dir)["topic_log"])


def key_affinity_audit(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Check whether each key in a topic maps to a single partition, as required for per-category ordering."""
    return partitioning.key_affinity_audit(Tables(spark, data_dir)["topic_log"])


def ordering_audit(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Find records whose producer sequence number decreases as the offset increases, within a partition or key."""
    return partitioning.find_out_of_order_notes(Tables(spark, data_dir)["topic_log"])


def payload_field_profile(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Profile the JSON fields observed in payloads, including their types and when they were first seen."""
    return payloads.profile_json_fields(Tables(spark, data_dir)["topic_log"])


def late_notes(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Find notes whose event time is more than one polling interval before or after their arrival in the log."""
    return payloads.find_late_notes(
        Tables(spark, data_dir)["topic_log"],
        settings.poll_seconds or PRODUCER_POLL_SECONDS,
    )


def split_oversized(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Store records over the message size limit separately, and return whether each record was accepted."""
    records = SizeLimitJob(spark, settings).run(Tables(spark, data_dir)["topic_log"])
    return records.selectExpr(
        *RECORD_KEY, "size_bytes", "verdict = 'accepted' AS accepted"
    )


def partition_by_key(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Write the log to three buckets by message key, and return each record's bucket."""
    records = KeyBucketingJob(spark, settings).run(Tables(spark, data_dir)["topic_log"])
    return records.selectExpr(*RECORD_KEY, "hex(msg_key) AS key_hex", "bucket_no")


def retention_by_age(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Expire records past their topic's retention period, consumed or not, and return the retained records."""
    records = AgeRetentionJob(spark, settings).run(
        *Tables(spark, data_dir).read("topic_log", "topics")
    )
    return records.select(*RECORD_KEY, "record_ts", "expires_at")


def retention_by_size(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Trim each partition to its topic's size limit, oldest records first, and return the retained records."""
    records = SizeRetentionJob(spark, settings).run(
        *Tables(spark, data_dir).read("topic_log", "topics")
    )
    return records.select(*RECORD_KEY, "size_bytes", "bytes_from_end")


def latest_per_key(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Compact every topic to the latest record per key in each partition, and return those records."""
    records = LogCompactionJob(spark, settings).run(
        Tables(spark, data_dir)["topic_log"]
    )
    return records.selectExpr(
        *RECORD_KEY,
        "hex(msg_key) AS key_hex",
        "md5(msg_value) AS value_md5",
        "replaced"
    )


def clean_topics(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Apply each topic's cleanup policy, and return the reclaimed space and new offset bounds per partition."""
    log, topics = Tables(spark, data_dir).read("topic_log", "topics")
    return LogCleaner(spark, settings).take_in(log).run(topics).bounds()
