"""Long-running streaming producer and consumer jobs."""

from dataclasses import replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from jotflow.functions.records import GROUP_PARTITION_KEY, GROUP_RECORD_KEY, RECORD_KEY
from jotflow.functions.times import utc_date
from jotflow.jobs.consumer import GroupConsumers, NotebookWriter, OffsetConsumer
from jotflow.jobs.producer import Publisher
from jotflow.jobs.task_sync import RESPONSES_SCHEMA
from jotflow.operators.polls import get_first_seen_tasks, parse_responses
from jotflow.operators.progress import start_offsets
from jotflow.operators.routing import process_records
from jotflow.operators.skew import join_lookup
from jotflow.settings import PRODUCER_POLL_SECONDS, Settings
from jotflow.sources.store import DateIndexedTable, SnapshotTable
from jotflow.sources.tables import create_empty_df
from jotflow.streaming.base import StreamGroup, StreamJob


class InboxWatcher(StreamJob, Publisher):
    """Publishes each task in a stream of poll responses once, using the first version seen open in an inbox.

    Each poll cycle ingests all available responses, in as many batches as needed, before selecting the first
    occurrence of each task. The result is therefore independent of file order and batch size.

    Attributes:
        responses: The parsed responses, partitioned by verdict to separate out malformed bodies and items.
        known: A snapshot of processed task IDs, versioned by the last batch covered, so each cycle reads few files.
    """

    poll_seconds = PRODUCER_POLL_SECONDS
    fold_every = 32

    def __init__(
        self,
        spark: SparkSession,
        task_lists: DataFrame,
        settings: Settings = Settings(),
    ):
        super().__init__(spark, replace(settings, watch=False))
        self.task_lists = task_lists
        self.watching = settings.watch
        self.responses = DateIndexedTable(
            self.folder / "responses", f"log_date date, {RESPONSES_SCHEMA}", ["verdict"]
        )
        self.known = SnapshotTable(self.folder / "known", "task_id string")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        responses = parse_responses(
            self.responses.unseen(batch_df, batch_id, ["poll_id"], "fetched_at")
        )
        self.responses.append(
            responses.withColumn("log_date", utc_date("fetched_at")), batch_id
        )

    def run(self, polls: DataFrame) -> Self:
        """Run one poll cycle, or in watch mode repeat after each poll interval until ``stop`` is called."""
        while True:
            super().run(polls)
            if not self.watching or self._stopping.wait(self.poll_seconds):
                return self

    def after_draining(self) -> None:
        # If a cycle was interrupted between publishing and recording its tasks, replay the same responses first.
        self._publish_through(self.topic.last_number())
        self._publish_through(self.responses.last_number())

    def _publish_through(self, last_batch_id: int) -> None:
        first_batch_id = self.handled.next_number()
        if first_batch_id > last_batch_id:
            return
        responses = self.responses.read(first_batch_id, last_batch_id)
        # Semi-join the processed IDs to this cycle's tasks first, so a small cycle never shuffles the full history.
        task_ids = responses.select("task_id").distinct()
        seen = join_lookup(
            self._handled_ids(first_batch_id - 1),
            task_ids,
            ["task_id"],
            "left_semi",
            spread_by="task_id",
        )
        tasks = get_first_seen_tasks(
            responses, self.task_lists, self.settings.list_name
        )
        self.publish(tasks.join(seen, "task_id", "left_anti"), last_batch_id)

    def _handled_ids(self, last_batch_id: int) -> DataFrame:
        snapshot_id = self.known.last_number()
        ids = self.known.read(snapshot_id).union(
            self.handled.read(snapshot_id + 1, last_batch_id).select("task_id")
        )
        if last_batch_id - snapshot_id < self.fold_every:
            return ids
        self.known.replace(ids, last_batch_id)
        return self.known.read(last_batch_id)


class TopicSubscriber(StreamJob, NotebookWriter):
    """Writes notebooks from a source that delivers each message once, such as a topic directory or a live broker."""

    def __init__(
        self, spark: SparkSession, routes: DataFrame, settings: Settings = Settings()
    ):
        super().__init__(spark, settings)
        self.routes = routes

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append(
            process_records(batch_df, self.routes, self.settings.now()), batch_id
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome of each processed record: written, quarantined or unroutable."""
        return self.deliveries.read().select(
            *RECORD_KEY, "outcome", "reason", "destination", "entry_text"
        )


class LogSubscriber(TopicSubscriber):
    """Writes notebooks from a captured log, deduplicating records that may be redelivered at any time."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write(
            self.deliveries.unseen(batch_df, batch_id, RECORD_KEY, "record_ts"),
            batch_id,
        )


class TopicToMarkdown(StreamJob, OffsetConsumer):
    """Consumes one topic for all subscribed groups, each with its own start offsets, progress and Markdown files.

    The topic is read and decoded once for all groups. Within a batch, entry order is preserved per partition.

    Attributes:
        starts: Each group's start offsets for partitions that were non-empty at subscription. Others are read in full.
    """

    reader, reader_schema = GroupConsumers.reader, GroupConsumers.reader_schema

    def __init__(
        self, spark: SparkSession, routes: DataFrame, settings: Settings = Settings()
    ):
        super().__init__(spark, replace(settings, markdown=True))
        self.routes = routes
        self.starts = SnapshotTable(
            self.folder / "starts", f"{self.reader_schema}, start_offset bigint"
        )

    def subscribe(self, groups: DataFrame, log: DataFrame) -> Self:
        """Save each subscribed group's start offsets based on the current log. Restarts reuse the saved offsets."""
        subscribers = groups.filter(self._is_subscribed())
        if not self.starts.numbers():
            empty_commits = create_empty_df(
                self.spark, f"{self.reader_schema}, committed_offset bigint"
            )
            initial_offsets = start_offsets(
                subscribers, empty_commits, log.filter(self._is_subscribed())
            )
            self.starts.replace(
                subscribers.join(initial_offsets, ["group_id", "topic"], "left")
            )
        elif not subscribers.join(
            self.starts.read(0), ["group_id", "topic"], "left_anti"
        ).isEmpty():
            raise ValueError(
                f"{self.folder.path} serves other groups; a new one needs an output folder of its own"
            )
        return self

    def prepare(self, log: DataFrame) -> DataFrame:
        return log.filter(self._is_subscribed())

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        processed = process_records(
            self.deliveries.unseen(batch_df, batch_id, RECORD_KEY, "record_ts"),
            self.routes,
            self.settings.now(),
        )
        initial_offsets = self.starts.read(0)
        subscribers = initial_offsets.select("group_id", "topic").distinct()
        per_group = join_lookup(
            processed, subscribers, ["topic"], spread_by="record_offset", like=batch_df
        )
        with_offsets = join_lookup(
            per_group,
            initial_offsets,
            GROUP_PARTITION_KEY,
            "left",
            spread_by="record_offset",
        )
        self.append(
            with_offsets.filter("(record_offset < start_offset) IS NOT TRUE"), batch_id
        )
        self.save_progress(through=batch_id)

    def outcomes(self) -> DataFrame:
        """Return the outcome of each record per group, with the entry text as written to the group's files."""
        entries = self.files.appended().select(
            *GROUP_RECORD_KEY, "destination", "start_byte", "entry_text"
        )
        return (
            self.deliveries.read()
            .select(*GROUP_RECORD_KEY, "outcome")
            .join(entries, GROUP_RECORD_KEY, "left")
        )

    def _is_subscribed(self) -> Column:
        return col("topic") == self.settings.topic


class WatchTasksToNotebooks(StreamGroup):
    """Runs a polling producer and a subscriber. They share only the topic directory and checkpoint independently."""

    def __init__(
        self,
        spark: SparkSession,
        task_lists: DataFrame,
        routes: DataFrame,
        settings: Settings = Settings(),
    ):
        super().__init__(spark, settings)
        self.producer = InboxWatcher(spark, task_lists, self.settings_for("producer"))
        self.consumer = TopicSubscriber(
            spark, routes, replace(self.settings_for("consumer"), poll_seconds=None)
        )
        self.members = [self.producer, self.consumer]

    def run(self, polls: DataFrame) -> "WatchTasksToNotebooks":
        return self.run_members(
            polls, self.producer.topic.stream(self.settings.batch_bytes)
        )
