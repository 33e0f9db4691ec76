"""The one-shot producer: publish the open inbox tasks, then mark them completed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, when

from jotflow.jobs.base import Job
from jotflow.operators import inbox
from jotflow.operators.decoding import decode_notes
from jotflow.operators.receipts import locate_messages
from jotflow.settings import Settings
from jotflow.sources import kafka
from jotflow.sources.schemas import SCHEMAS
from jotflow.sources.store import AppendTable, SnapshotTable

MESSAGES_SCHEMA = "topic string, record_ts timestamp, msg_key binary, msg_value binary"
HANDLED_TASKS_SCHEMA = (
    "task_id string, account_id bigint, poll_id bigint, reason string, size_bytes bigint,"
    " msg_key string, msg_value string, outcome string"
)
_NO_INBOX = "accounts_without_inbox"


class Publisher(Job):
    """Base class for the one-shot and polling producers.

    Attributes:
        topic: Published messages only. Has no offsets, since those are assigned by the broker.
        handled: The outcome of each task. Rejected tasks also include the reason and the message.
    """

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.topic = AppendTable(
            self.folder / "topics" / settings.topic, MESSAGES_SCHEMA
        )
        self.handled = AppendTable(
            self.folder / "handled", HANDLED_TASKS_SCHEMA, ["outcome"]
        )

    def publish(self, tasks: DataFrame, batch_id: int) -> None:
        """Publish tasks, recording them as handled only after the send succeeds. Task ids must be unique."""
        encoded = inbox.encode_notes(
            inbox.build_notes(tasks), self.settings.max_message_bytes
        )
        classified = encoded.drop(
            "title", "content", "tags", "category", "note_ts"
        ).persist()
        try:
            published = classified.filter("outcome = 'published'").withColumnRenamed(
                "ingest_ts", "record_ts"
            )
            self.send(published.withColumn("topic", lit(self.settings.topic)), batch_id)

            is_rejected = col("outcome") == "rejected"
            rejection_columns = {
                "reason": lit("oversized"),
                "msg_key": col("msg_key"),
                "msg_value": col("msg_value"),
            }
            outcomes = classified.withColumns(
                {
                    name: when(is_rejected, value)
                    for name, value in rejection_columns.items()
                }
            )
            with self.counting(outcomes, "outcome", inbox.OUTCOMES) as df:
                self.handled.append(df, batch_id)
        finally:
            classified.unpersist()

    def send(self, messages: DataFrame, batch_id: int) -> None:
        self.topic.append(messages, batch_id)


class Producer(Publisher):
    """Publishes each open inbox task in an export exactly once, even across reruns and interruptions.

    Attributes:
        tasks: The export with updated statuses and each task's outcome.
        no_inbox: Accounts that have no inbox to publish from.
    """

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.tasks = SnapshotTable(
            self.folder / "tasks", f"{SCHEMAS['tasks']}, outcome string"
        )
        self.no_inbox = SnapshotTable(
            self.folder / "no_inbox",
            "account_id bigint, lists bigint, similar_list_id string, similar_title string",
        )

    def run(self, task_lists: DataFrame, tasks: DataFrame) -> "Producer":
        self._finish_stopped_run()
        missing_inboxes = inbox.find_missing_inboxes(
            task_lists, self.settings.list_name
        )
        with self.counting(
            missing_inboxes.withColumn("kind", lit(_NO_INBOX)), "kind", [_NO_INBOX]
        ) as df:
            self.no_inbox.replace(df)

        # Skipped and rejected tasks are re-evaluated because they may have been edited since the last run.
        published = self.handled.read().filter("outcome = 'published'")
        pending = inbox.open_tasks(task_lists, tasks, self.settings.list_name).join(
            published, "task_id", "left_anti"
        )
        self.publish(
            pending.select("task_id", "account_id", "title", "notes", "ingest_ts"),
            self.handled.next_number(),
        )

        outcomes = (
            self.handled.read()
            .groupBy("task_id")
            .agg(max_by("outcome", "batch").alias("outcome"))
        )
        self.tasks.replace(inbox.complete_tasks(tasks, outcomes))
        return self

    def _finish_stopped_run(self) -> None:
        """Record the tasks an interrupted run published. Reads the topic, since the export may have changed."""
        batch_id = self.topic.last_number()
        if batch_id > self.handled.last_number():
            published = decode_notes(self.topic.read(batch_id, batch_id))
            self.handled.append(
                published.selectExpr("note_id AS task_id", "'published' AS outcome"),
                batch_id,
            )


class BrokerProducer(Producer):
    """A producer that sends messages to a live Kafka broker first, then records them in the topic table."""

    def send(self, messages: DataFrame, batch_id: int) -> None:
        kafka.send(messages, self.settings)
        super().send(messages, batch_id)

    def landings(self) -> DataFrame:
        """Locate each sent message by reading back the live topic, as Spark's Kafka sink returns no offsets."""
        return locate_messages(
            self.topic.read(), kafka.snapshot(self.spark, self.settings)
        )
