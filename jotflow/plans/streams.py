"""Streaming jobs. Each processes the available input, or keeps running in watch mode, and returns its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jotflow.functions.records import PARTITION_KEY, RECORD_KEY
from jotflow.operators.decoding import decode_notes
from jotflow.plans import AS_OF_CAPTURE
from jotflow.settings import Settings
from jotflow.sources import kafka
from jotflow.sources.tables import Tables
from jotflow.streaming.log_copies import (
    LatestPerKey,
    LogArchive,
    NoteDedup,
    RecentNoteDedup,
    Subscribers,
)
from jotflow.streaming.monitors import (
    ConsumerLagMonitor,
    OverdueWriteMonitor,
    PublishBurstMonitor,
    RouteCountMonitor,
)
from jotflow.streaming.notebooks import (
    InboxWatcher,
    LogSubscriber,
    TopicSubscriber,
    TopicToMarkdown,
    WatchTasksToNotebooks,
)


def watch_inbox_tasks(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Publish each new open inbox task in the poll responses once, and return the notes in the topic."""
    tables = Tables(spark, data_dir)
    watcher = InboxWatcher(spark, tables["task_lists"], settings).run(
        tables.stream("task_polls", settings.batch_bytes)
    )
    notes = decode_notes(watcher.topic.read()).withColumnRenamed("note_id", "task_id")
    return notes.join(
        watcher.handled.read().select("task_id", "poll_id"), "task_id", "left"
    ).selectExpr(
        "task_id",
        "poll_id",
        "string(msg_key) AS msg_key",
        "title",
        "content",
        "array_join(tags, ',') AS tags",
        "note_ts",
    )


def stream_notebooks(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Append log records to the notebooks as they arrive, and return each record's outcome."""
    tables = Tables(spark, data_dir)
    log = tables.stream("topic_log", settings.batch_bytes)
    return LogSubscriber(spark, tables["routes"], settings).run(log).outcomes()


def stream_topic_to_markdown(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Append one topic's notes to separate Markdown files per consumer group, and return each note's outcome."""
    tables = Tables(spark, data_dir)
    if settings.group is None:
        groups = tables["consumer_groups"]
    else:
        subscription = map(
            lit, (settings.group, settings.topic, settings.offset_reset, settings.now())
        )
        groups = (
            spark.range(1)
            .select(*subscription)
            .toDF("group_id", "topic", "offset_reset", "joined_at")
        )
    job = TopicToMarkdown(spark, tables["routes"], settings).subscribe(
        groups, tables["topic_log"]
    )
    return job.run(_read_log_stream(spark, data_dir, settings)).outcomes().drop("topic")


def consume_from_broker(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Append records from a live Kafka topic to the notebooks as they arrive, and return each record's outcome."""
    subscriber = TopicSubscriber(spark, Tables(spark, data_dir)["routes"], settings)
    return subscriber.run(kafka.subscribe(spark, settings)).outcomes()


def watch_tasks_to_notebooks(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Run the streaming producer and consumer, and return the notebook entries."""
    tables = Tables(spark, data_dir)
    job = WatchTasksToNotebooks(spark, *tables.read("task_lists", "routes"), settings)
    job.run(tables.stream("task_polls", settings.batch_bytes))
    return job.consumer.entries().selectExpr(
        "note_id AS task_id", "destination", "entry_text"
    )


def stream_dedup_notes(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Deduplicate notes regardless of how late duplicates arrive, and return the emitted notes."""
    job = NoteDedup(spark, settings).run(_read_log_stream(spark, data_dir, settings))
    return job.notes.read().select("note_key", "note_id", *RECORD_KEY, "title")


def stream_dedup_bounded_state(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Deduplicate notes, keeping IDs in state for only seven days, and return the emitted notes."""
    job = RecentNoteDedup(spark, settings).run(
        _read_log_stream(spark, data_dir, settings)
    )
    return job.notes.read().select(
        "note_key", "note_id", *RECORD_KEY, "record_ts", "title"
    )


def stream_group_fanout(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Fan out one log to the subscribers 'first' and 'second', and return their positions per partition."""
    subscribers = Subscribers(spark, ["first", "second"], settings)
    return subscribers.run(_read_log_stream(spark, data_dir, settings)).positions()


def stream_log_archive(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Archive all raw records by date to keep them beyond topic retention, and return totals per date and topic."""
    return (
        LogArchive(spark, settings)
        .run(_read_log_stream(spark, data_dir, settings))
        .daily_totals()
    )


def stream_latest_per_key(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Maintain and return a table of the latest record for each key."""
    latest = (
        LatestPerKey(spark, settings)
        .run(_read_log_stream(spark, data_dir, settings))
        .latest.read()
    )
    return latest.selectExpr(
        *PARTITION_KEY,
        "hex(msg_key) AS key_hex",
        "record_offset",
        "record_ts",
        "md5(msg_value) AS value_md5"
    )


def stream_route_counts(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Maintain and return hourly counts of the notes routed to each notebook."""
    monitor = RouteCountMonitor(spark, Tables(spark, data_dir)["routes"], settings)
    return monitor.run(_read_log_stream(spark, data_dir, settings)).hourly.read()


def stream_consumer_lag(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Update each consumer group's lag from new records and committed offsets, and return it."""
    tables = Tables(spark, data_dir)
    log, commits = (
        tables.stream(name, settings.batch_bytes) for name in ("topic_log", "commits")
    )
    return (
        ConsumerLagMonitor(spark, tables["consumer_groups"], settings)
        .run(log, commits)
        .lag.read()
    )


def stream_overdue_writes(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Match the record and write attempt streams, and return records not written within five minutes."""
    tables = Tables(spark, data_dir)
    log, attempts = (
        tables.stream(name, settings.batch_bytes) for name in ("topic_log", "attempts")
    )
    return OverdueWriteMonitor(spark, settings).run(log, attempts).overdue()


def stream_publish_bursts(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Sessionize each producer's sends into bursts separated by gaps of over five minutes, and return the bursts."""
    receipts = Tables(spark, data_dir).stream("receipts", settings.batch_bytes)
    return PublishBurstMonitor(spark, settings).run(receipts).bursts.read()


def _read_log_stream(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return Tables(spark, data_dir).stream("topic_log", settings.batch_bytes)
