"""Producer queries that turn tasks and poll responses into published messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from jotflow.jobs.producer import BrokerProducer, Producer
from jotflow.jobs.task_sync import ResponseLoader, TaskMerger
from jotflow.operators import inbox
from jotflow.operators.decoding import decode_notes, payload_field
from jotflow.operators.polls import TASK_FIELDS
from jotflow.plans import AS_OF_CAPTURE
from jotflow.settings import Settings
from jotflow.sources.tables import Tables


def select_task_list(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Return each account's inbox: its first list that exactly matches the configured title, or null if none does."""
    inboxes = inbox.choose_inboxes(
        Tables(spark, data_dir)["task_lists"], settings.list_name
    )
    return inboxes.withColumnRenamed("list_id", "inbox_id")


def missing_inboxes(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Find accounts with no inbox, whose tasks are never published, and suggest the likely intended list."""
    return inbox.find_missing_inboxes(
        Tables(spark, data_dir)["task_lists"], settings.list_name
    )


def scan_open_tasks(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Return the tasks in each account's inbox that are neither completed nor hidden."""
    tasks = inbox.open_tasks(
        *Tables(spark, data_dir).read("task_lists", "tasks"), settings.list_name
    )
    return tasks.select(
        "task_id", "account_id", "list_id", "title", "notes", "ingest_ts"
    )


def tag_texts(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Extract each task's hashtags, strip them from its text, and use the first as its category."""
    texts = (
        Tables(spark, data_dir)["tasks"].select("task_id", "title", "notes").distinct()
    )
    tagged = inbox.with_tags(texts, inbox.task_text())
    return tagged.selectExpr(
        "task_id",
        "clean_text",
        "category",
        "array_join(tags, ',') AS tags",
        "size(tags) AS tag_count",
    )


def encode_notes(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Encode each non-empty open inbox task as a message, with its size and whether it exceeds the limit."""
    notes = inbox.build_notes(scan_open_tasks(spark, data_dir, settings)).filter(
        "NOT is_empty"
    )
    return inbox.encode_notes(notes, settings.max_message_bytes).selectExpr(
        "task_id",
        "msg_key",
        "msg_value",
        "size_bytes",
        "outcome = 'rejected' AS oversized",
    )


def producer_run_counts(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Count the open tasks per account that a producer run publishes, skips as empty or rejects as oversized."""
    task_lists, tasks = Tables(spark, data_dir).read("task_lists", "tasks")
    return inbox.producer_counts(
        task_lists, tasks, settings.list_name, settings.max_message_bytes
    )


def publish_inbox_tasks(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Run the one-shot producer, and return the notes in its topic."""
    producer = Producer(spark, settings).run(
        *Tables(spark, data_dir).read("task_lists", "tasks")
    )
    return decode_notes(producer.topic.read()).select(
        col("note_id").alias("task_id"),
        "topic",
        col("msg_key").cast("string"),
        "title",
        "content",
        "category",
        array_join("tags", ",").alias("tags"),
        payload_field("source").alias("source"),
        "note_ts",
    )


def complete_inbox_tasks(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Run the one-shot producer, and return the updated task table. Rejected tasks remain open."""
    producer = Producer(spark, settings).run(
        *Tables(spark, data_dir).read("task_lists", "tasks")
    )
    tasks = producer.tasks.read()
    return tasks.select(
        "task_id",
        "list_id",
        "title",
        "notes",
        "hidden",
        "updated_at",
        "status",
        "outcome",
    )


def publish_to_broker(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Run the one-shot producer against a live broker, and return each message's position in the log."""
    return (
        BrokerProducer(spark, settings)
        .run(*Tables(spark, data_dir).read("task_lists", "tasks"))
        .landings()
    )


def load_task_responses(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Load poll responses as typed task rows, quarantine invalid data, and return each item's validation result."""
    responses = (
        ResponseLoader(spark, settings)
        .run(Tables(spark, data_dir)["task_polls"])
        .responses.read()
    )
    return responses.select(
        "poll_id",
        "item_no",
        "list_id",
        "verdict",
        "task_id",
        "title",
        "notes",
        "status",
        "hidden",
        "updated_at",
    )


def merge_task_updates(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Upsert polled task versions into the task table, ignoring stale updates, and return the table."""
    merger = TaskMerger(spark, settings).run(
        *Tables(spark, data_dir).read("tasks", "task_polls")
    )
    return merger.tasks.read().select(*TASK_FIELDS, "merge_result")
