"""Batch consumers that append notes to notebooks, each with its own strategy for detecting new records."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from jotflow.functions.markdown import notebook_folder
from jotflow.functions.records import (
    ARRIVAL_ORDER,
    GROUP_PARTITION_KEY,
    PARTITION_KEY,
    RECORD_KEY,
    byte_length,
)
from jotflow.functions.times import utc_date
from jotflow.jobs.base import Job
from jotflow.jobs.notebook_files import NotebookFileStore
from jotflow.operators.delivery import redeliver_lost_records
from jotflow.operators.duplicates import with_entry_key
from jotflow.operators.notebooks import ENTRY_ORDER
from jotflow.operators.progress import (
    get_latest_commits,
    get_records_from_offsets,
    start_offsets,
    get_unread_records,
)
from jotflow.operators.relational import first_per_key
from jotflow.operators.routing import OUTCOMES, process_records
from jotflow.settings import Settings
from jotflow.sources.store import AppendTable, DateIndexedTable, SnapshotTable

DELIVERIES_SCHEMA = (
    "group_id string, topic string, partition_no int, record_offset bigint, record_ts timestamp, log_date date,"
    " entry_id bigint, destination string, note_id string, written_at timestamp, entry_text string,"
    " reason string, msg_key binary, msg_value binary, outcome string, notebook string"
)

# Sort order within a batch: log position, or timestamp and id if there is none. Existing entries keep their order.
_FILE_ORDER = [
    *RECORD_KEY,
    "record_ts",
    "written_at",
    "if(topic IS NULL, NULL, note_id)",
    "entry_id",
]


class NotebookWriter(Job):
    """Stores notebooks in a single table partitioned by outcome and notebook.

    Entries, quarantined records and unroutable records are committed in one write, so the log is
    decoded only once and an interruption cannot persist one outcome without the others.
    """

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.deliveries = DateIndexedTable(
            self.folder / "notebooks", DELIVERIES_SCHEMA, ["outcome", "notebook"]
        )

    @cached_property
    def files(self) -> NotebookFileStore:
        """The Markdown notebook files, current as of the last ``write_files`` call."""
        return NotebookFileStore(self.folder / "markdown")

    def entries(self) -> DataFrame:
        """Return all notebook entries. Entries that predate this job have a null topic."""
        return self.deliveries.read().filter("outcome = 'written'")

    def new_entries(self) -> DataFrame:
        return self.entries().filter("topic IS NOT NULL")

    def set_aside(self) -> DataFrame:
        """Return quarantined and unroutable records with their raw bytes."""
        return self.deliveries.read().filter("outcome <> 'written'")

    def start_from(self, entries: DataFrame) -> None:
        """Seed the notebooks with entries that predate this job, skipping any already stored."""
        if self.deliveries.numbers():
            entries = entries.join(
                self.entries().filter("topic IS NULL"), ENTRY_ORDER, "left_anti"
            )
            if entries.isEmpty():
                return
        self.deliveries.append(
            self._filed(entries.withColumn("outcome", lit("written")))
        )

    def append(self, deliveries: DataFrame, batch_id: int | None = None) -> None:
        """Append ``process_records`` output unless the batch exists. Each entry_id hashes the entry's source key."""
        batch_id = self.deliveries.next_number() if batch_id is None else batch_id
        if not self.deliveries.has(batch_id):
            source_key = [
                name
                for name in ("group_id", *ARRIVAL_ORDER, "note_id")
                if name in deliveries.columns
            ]
            derived_columns = {
                "log_date": utc_date("record_ts"),
                "entry_id": xxhash64(*source_key),
            }
            with self.counting(
                self._filed(deliveries).withColumns(derived_columns),
                "outcome",
                OUTCOMES,
            ) as observed:
                self.deliveries.append(observed, batch_id)
        if self.settings.markdown:
            self.write_files(batch_id)

    def write_files(self, through: int | None = None) -> None:
        """Append pending batches to the Markdown files, up to and including ``through`` (default: the latest)."""
        through = self.deliveries.last_number() if through is None else through
        for batch_id in filter(
            self.deliveries.has, range(max(self.files.last_step, 0), through + 1)
        ):
            self.files.append(
                self.deliveries.read(batch_id, batch_id).filter("outcome = 'written'"),
                _FILE_ORDER,
                batch_id + 1,
            )

    @staticmethod
    def _filed(df: DataFrame) -> DataFrame:
        """Add the ``notebook`` partition column and rebalance to avoid writing one file per task per notebook.

        Unlike repartitioning, rebalancing splits a skewed notebook across as many tasks as its size requires.
        """
        destination = col("destination")
        notebook = when(destination.isNull(), "none").otherwise(
            notebook_folder(destination)
        )
        return df.withColumn("notebook", notebook).hint(
            "rebalance", "outcome", "notebook"
        )


class TopicConsumer(NotebookWriter):
    """Consumes a producer's topic folder, writing each batch to the notebooks under the same batch id."""

    def run(self, topic: AppendTable, routes: DataFrame) -> "TopicConsumer":
        for batch_id in sorted(set(topic.numbers()) - set(self.deliveries.numbers())):
            self.append(
                process_records(
                    topic.read(batch_id, batch_id), routes, self.settings.now()
                ),
                batch_id,
            )
        if self.settings.markdown:
            self.write_files()
        return self


class OffsetConsumer(NotebookWriter):
    """A consumer that checkpoints the next offset to read.

    Attributes:
        progress: Offset checkpoint, versioned by the last notebook batch it covers. It is derived from
            the notebooks, so it never gets ahead of a write and catches up after an interruption.
    """

    reader = PARTITION_KEY
    reader_schema = "topic string, partition_no int"

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.progress = SnapshotTable(
            self.folder / "progress", f"{self.reader_schema}, next_offset bigint"
        )

    def save_progress(
        self, base_offsets: DataFrame | None = None, through: int | None = None
    ) -> None:
        """Advance the checkpoint past all stored records, starting from ``base_offsets`` or the saved offsets.

        Streams checkpoint after every batch and pass its id as ``through`` to avoid listing all batches.
        """
        last_written = self.deliveries.last_number() if through is None else through
        last_checkpoint = (
            self.progress.last_number() if through is None else through - 1
        )
        if last_written > last_checkpoint:
            processed = self.deliveries.read(last_checkpoint + 1, last_written).filter(
                "topic IS NOT NULL"
            )
            offsets = processed.selectExpr(
                *self.reader, "record_offset + 1 AS next_offset"
            )
            offsets = offsets.unionByName(
                self.progress.read(last_checkpoint)
                if base_offsets is None
                else base_offsets
            )
            self.progress.replace(
                offsets.groupBy(self.reader).agg(
                    F.max("next_offset").alias("next_offset")
                ),
                last_written,
            )


class LogConsumer(OffsetConsumer):
    """Writes every unprocessed record, including late arrivals. Notes sent more than once are not deduplicated.

    Attributes:
        consumed: Hash of the path, size and modification time of each file that ``run_on_files`` has processed.
    """

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.consumed = AppendTable(self.folder / "consumed", "file bigint")

    def run(
        self,
        log: DataFrame,
        routes: DataFrame,
        existing_entries: DataFrame | None = None,
    ) -> Self:
        if existing_entries is not None:
            self.start_from(existing_entries)
        batch_id = self.deliveries.next_number()
        unread = self.deliveries.unseen(log, batch_id, RECORD_KEY, "record_ts")
        self.append(process_records(unread, routes, self.settings.now()), batch_id)
        self.save_progress()
        return self

    def run_on_files(
        self,
        log: DataFrame,
        routes: DataFrame,
        existing_entries: DataFrame | None = None,
    ) -> Self:
        """Like ``run``, but skip files processed by earlier runs. ``log`` must be a direct, unfiltered file scan."""
        file_hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
        # Spark only prunes files at listing time on literal filters. The hashes are much smaller than the listing.
        consumed_hashes = ", ".join(
            f"{row.file}L" for row in self.consumed.read().collect()
        )
        new_records = (
            log.filter(f"{file_hash_expr} NOT IN ({consumed_hashes})")
            if consumed_hashes
            else log
        )
        self.run(new_records, routes, existing_entries)
        self.consumed.append(
            new_records.selectExpr(f"{file_hash_expr} AS file").distinct()
        )
        return self


class GroupConsumers(OffsetConsumer):
    """Restarts all consumer groups at once. Each gets its own copy of its backlog, tagged with its group_id."""

    reader = GROUP_PARTITION_KEY
    reader_schema = f"group_id string, {OffsetConsumer.reader_schema}"

    def run(
        self, groups: DataFrame, commits: DataFrame, log: DataFrame, routes: DataFrame
    ) -> DataFrame:
        """Consume the backlogs and return this run's counts and offsets per group and partition."""
        self.save_progress()
        checkpoint = self.progress.read()
        committed_offsets = (
            get_latest_commits(commits)
            .join(checkpoint, GROUP_PARTITION_KEY, "full")
            .selectExpr(
                *GROUP_PARTITION_KEY,
                "coalesce(next_offset, committed_offset) AS committed_offset",
            )
        )
        starting_offsets = start_offsets(groups, committed_offsets, log).drop(
            "start_rule"
        )

        # Decode each record once for all groups, and skip records that no group needs.
        deliveries = process_records(
            get_unread_records(log, starting_offsets), routes, self.settings.now()
        )
        batch_id = self.deliveries.next_number()
        self.append(
            get_records_from_offsets(deliveries, starting_offsets, like=log), batch_id
        )

        inactive_offsets = checkpoint.join(
            starting_offsets, GROUP_PARTITION_KEY, "left_anti"
        )
        self.save_progress(
            starting_offsets.withColumnRenamed(
                "start_offset", "next_offset"
            ).unionByName(inactive_offsets)
        )
        return self._summary(starting_offsets, batch_id)

    def _summary(self, starting_offsets: DataFrame, batch_id: int) -> DataFrame:
        totals = (
            self.deliveries.read(batch_id, batch_id)
            .groupBy(GROUP_PARTITION_KEY)
            .agg(
                expr("count_if(outcome = 'written') AS written"),
                expr("count_if(outcome <> 'written') AS skipped"),
                F.sum(byte_length("entry_text")).alias("entry_bytes"),
            )
        )
        return (
            starting_offsets.join(totals, GROUP_PARTITION_KEY, "left")
            .fillna(0)
            .join(self.progress.read(), GROUP_PARTITION_KEY)
        )


class IdempotentConsumer(NotebookWriter):
    """Appends a note only if its id is not already in its notebook, so the whole log can be replayed safely."""

    def run(
        self,
        log: DataFrame,
        routes: DataFrame,
        existing_entries: DataFrame | None = None,
    ) -> "IdempotentConsumer":
        if existing_entries is not None:
            self.start_from(existing_entries)
        deduplicated = first_per_key(
            with_entry_key(process_records(log, routes, self.settings.now())),
            ["entry_key"],
            ARRIVAL_ORDER,
        )
        existing_keys = (
            with_entry_key(self.deliveries.read()).select("entry_key").distinct()
        )
        self.append(deduplicated.join(existing_keys, "entry_key", "left_anti"))
        return self


class LossRepair(NotebookWriter):
    """Backfills notes that consumer groups committed but never wrote, leaving the groups' offsets unchanged."""

    def run(
        self, log: DataFrame, attempts: DataFrame, routes: DataFrame
    ) -> "LossRepair":
        join_key = ["group_id", "entry_key"]
        repaired = with_entry_key(self.deliveries.read()).select(join_key)
        lost_records = redeliver_lost_records(
            log, attempts, routes, self.settings.now()
        ).join(repaired, join_key, "left_anti")
        self.append(
            lost_records.withColumn(
                "reason", expr("if(outcome = 'unroutable', 'no_route', reason)")
            )
        )
        return self
