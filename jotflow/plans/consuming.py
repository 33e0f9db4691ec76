"""Consumer queries that turn log records into notebook entries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from jotflow.functions.records import GROUP_RECORD_KEY, RECORD_KEY
from jotflow.jobs.consumer import (
    GroupConsumers,
    IdempotentConsumer,
    LogConsumer,
    LossRepair,
)
from jotflow.jobs.end_to_end import TasksToNotebooks
from jotflow.jobs.log_upkeep import DeadLetterJob
from jotflow.operators import decoding, duplicates, routing
from jotflow.operators.offsets import deduplicate_records
from jotflow.operators.skew import join_lookup
from jotflow.plans import AS_OF_CAPTURE
from jotflow.session import materialize
from jotflow.settings import Settings
from jotflow.sources.tables import Tables


def dead_letter_records(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Quarantine malformed records and return each with its rejection reason."""
    dead_letters = DeadLetterJob(spark, settings).run(
        Tables(spark, data_dir)["topic_log"]
    )
    return dead_letters.selectExpr(
        *RECORD_KEY, "reason", "bigint(length(msg_value)) AS value_bytes"
    )


def decode_notes(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Decode well-formed records into typed notes, applying defaults and resolving each category and ID."""
    return decoding.decode_notes(
        deduplicate_records(Tables(spark, data_dir)["topic_log"])
    ).selectExpr(
        *RECORD_KEY,
        "note_id",
        "title",
        "content",
        "category",
        "array_join(tags, ',') AS tags",
        "size(tags) AS tag_count",
        "note_ts",
    )


def route_notes(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Return each note's destination notebook and whether it matched an explicit route, the default or none."""
    log, routes = Tables(spark, data_dir).read("topic_log", "routes")
    routed = routing.route_by_category(decoding.decode_notes(log), routes)
    return routed.select(
        *RECORD_KEY, "category", "destination", "route_kind"
    ).distinct()


def consumer_run_counts(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Count the records a consumer processes or skips per topic and day, with skips broken down by reason."""
    return routing.count_consumer_outcomes(
        *Tables(spark, data_dir).read("topic_log", "routes")
    )


def dedup_notes(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Deduplicate notes across topics, returning each first occurrence with its copy count and last-seen time."""
    return duplicates.deduplicate_notes(Tables(spark, data_dir)["topic_log"])


def duplicate_note_groups(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Group records of the same note, linking resends, edits under the same ID and resubmissions under a new ID."""
    return duplicates.duplicate_note_groups(Tables(spark, data_dir)["topic_log"])


def write_notebooks(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Append all unconsumed log records to the existing notebooks and return the appended entries."""
    inputs = Tables(spark, data_dir).read("topic_log", "routes", "notebook_entries")
    entries = LogConsumer(spark, settings).run_on_files(*inputs).new_entries()
    return entries.select(*RECORD_KEY, "destination", "entry_text")


def append_unwritten_notes(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Append only the notes whose ID is not yet in their notebook, and return the appended entries."""
    inputs = Tables(spark, data_dir).read("topic_log", "routes", "notebook_entries")
    entries = IdempotentConsumer(spark, settings).run(*inputs).new_entries()
    return entries.select(*RECORD_KEY, "destination", "note_id", "entry_text")


def resume_consumer_groups(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Write each consumer group's backlog to its own notebooks, and report what it consumed and its final offsets."""
    inputs = Tables(spark, data_dir).read(
        "consumer_groups", "commits", "topic_log", "routes"
    )
    return GroupConsumers(spark, settings).run(*inputs)


def replay_lost_records(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Idempotently replay notes that consumer groups committed but never wrote, and return the recovered entries."""
    inputs = Tables(spark, data_dir).read("topic_log", "attempts", "routes")
    entries = LossRepair(spark, settings).run(*inputs).entries()
    return entries.select(*GROUP_RECORD_KEY, "note_id", "destination", "entry_text")


def tasks_to_notebooks(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Publish the open inbox tasks, consume the messages, and return the sequentially numbered notebook entries."""
    job = TasksToNotebooks(spark, settings).run(
        *Tables(spark, data_dir).read("task_lists", "tasks", "routes")
    )
    return job.numbered_entries().selectExpr(
        "note_id AS task_id", "destination", "entry_no", "entry_text"
    )


def tasks_to_markdown_files(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Publish the open inbox tasks, append their notes to the Markdown notebooks, and read back the new entries."""
    tables = Tables(spark, data_dir)
    job = TasksToNotebooks(spark, replace(settings, markdown=True))
    files = job.consumer.files
    files.start_from(tables.notebook_files(settings.notebooks))
    job.run(*tables.read("task_lists", "tasks", "routes"))
    sizes = materialize(files.sizes())
    entries = join_lookup(
        files.appended(),
        sizes,
        ["notebook"],
        spread_by="start_byte",
        like=files.index.read(),
    )
    return entries.selectExpr(
        "note_id AS task_id",
        "destination",
        "start_byte",
        "entry_text",
        "notebook_bytes",
    )
