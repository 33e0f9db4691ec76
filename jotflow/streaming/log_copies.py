"""Streaming jobs that replicate the log: in full, deduplicated by note, or compacted to the latest record per key."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    spark_partition_id,
)

from jotflow.functions.records import (
    ARRIVAL_ORDER,
    LOG_COLUMNS,
    PARTITION_KEY,
    RECORD_KEY,
    byte_length,
    note_key,
)
from jotflow.functions.times import micros_between, utc_date
from jotflow.operators.decoding import decode_notes
from jotflow.operators.relational import first_per_key, last_per_key
from jotflow.settings import Settings
from jotflow.sources.schemas import SCHEMAS
from jotflow.sources.store import AppendTable, DateIndexedTable, KeyedTable
from jotflow.streaming.base import StatefulStreamJob, StreamGroup, StreamJob

LOG_SCHEMA = SCHEMAS["topic_log"]
_NOTES_SCHEMA = f"note_key string, note_id string, title string, {LOG_SCHEMA}"


class LogArchive(StreamJob):
    """Archives each raw record exactly once, partitioned by log date."""

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.records = DateIndexedTable(
            self.folder / "records", f"{LOG_SCHEMA}, log_date date", ["log_date"]
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.records.append(
            self.records.unseen(batch_df, batch_id, RECORD_KEY, "record_ts"), batch_id
        )

    def daily_totals(self) -> DataFrame:
        return (
            self.records.read()
            .groupBy("log_date", "topic")
            .agg(
                count("*").alias("records"),
                count_if(isnull("msg_value")).alias("null_values"),
                F.sum(byte_length("msg_key")).alias("key_bytes"),
                F.sum(byte_length("msg_value")).alias("value_bytes"),
                F.min("record_ts").alias("first_ts"),
                F.max("record_ts").alias("last_ts"),
            )
        )


class LogMirror(StreamJob):
    """Replicates the log for one subscriber. Any number of mirrors can consume the same log independently."""

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.records = DateIndexedTable(
            self.folder / "records", f"{LOG_SCHEMA}, log_date date"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.records.append(
            self.records.unseen(batch_df, batch_id, RECORD_KEY, "record_ts"), batch_id
        )

    def positions(self) -> DataFrame:
        """Return the stored record count, total value bytes and next expected offset for each partition."""
        return (
            self.records.read()
            .groupBy(PARTITION_KEY)
            .agg(
                count("*").alias("records"),
                F.sum(byte_length("msg_value")).alias("value_bytes"),
                (F.max("record_offset") + 1).alias("next_offset"),
            )
        )


class Subscribers(StreamGroup):
    """A group of named mirrors of one log. Each mirror can also be run and stopped independently."""

    def __init__(
        self, spark: SparkSession, names: Sequence[str], settings: Settings = Settings()
    ):
        super().__init__(spark, settings)
        self.mirrors = {
            name: LogMirror(spark, self.settings_for(name)) for name in names
        }
        self.members = list(self.mirrors.values())

    def run(self, log: DataFrame) -> "Subscribers":
        return self.run_members(*[log] * len(self.members))

    def positions(self) -> DataFrame:
        dfs = [
            job.positions().select(lit(name).alias("subscriber"), "*")
            for name, job in self.mirrors.items()
        ]
        return reduce(DataFrame.union, dfs)


class NoteDedup(StatefulStreamJob):
    """Deduplicates records by note key, regardless of how late the duplicates arrive.

    Keys are never evicted from the state store, so the cost per batch is independent of how long the
    stream has run. If unbounded state is a problem, use ``RecentNoteDedup``.
    """

    _SALTS = 256

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.notes = AppendTable(self.folder / "notes", _NOTES_SCHEMA)

    def prepare(self, log: DataFrame) -> DataFrame:
        salt = (spark_partition_id() % self._SALTS).alias("salt")
        notes = decode_notes(log).select(
            note_key().alias("note_key"), salt, "note_id", "title", *LOG_COLUMNS
        )
        # Stateful deduplication has no map-side combine, so deduplicate on a salted key first to reduce skew.
        return notes.dropDuplicates(["note_key", "salt"]).dropDuplicates(["note_key"])

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.catch_up(batch_df, self.notes, batch_id)
        self.notes.append(batch_df, batch_id)


class RecentNoteDedup(StreamJob):
    """Drops a record if the same note was already seen with a record timestamp within the retention window.

    All other records are emitted, however late they arrive, so no note is lost. Each batch reads only the
    dates within the retention window of its own dates. Older batches of ``seen`` may be expired; records from
    that period are then emitted without being checked against them.

    Attributes:
        seen: The first and last record timestamps per batch, date and note.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings = Settings(),
        retention: timedelta = timedelta(days=7),
    ):
        super().__init__(spark, settings)
        if retention < timedelta(days=1):
            raise ValueError("The retention must be a day or more")
        self.retention = retention
        self.notes = AppendTable(self.folder / "notes", _NOTES_SCHEMA)
        self.seen = DateIndexedTable(
            self.folder / "seen",
            "note_key string, log_date date, record_ts timestamp, last_ts timestamp",
        )

    def prepare(self, log: DataFrame) -> DataFrame:
        log_date = utc_date("record_ts").alias("log_date")
        return decode_notes(log).select(
            note_key().alias("note_key"), log_date, "note_id", "title", *LOG_COLUMNS
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        last_ts = F.max("record_ts").alias("last_ts")
        daily_notes = first_per_key(
            batch_df, ["note_key", "log_date"], ARRIVAL_ORDER, last_ts
        ).persist()
        try:
            self.seen.append(daily_notes, batch_id)
            day_offsets = range(-self.retention.days - 1, self.retention.days + 2)
            batch_dates = daily_notes.agg(collect_set("log_date")).first()[0]
            dates = {
                day + timedelta(offset) for day in batch_dates for offset in day_offsets
            }
            seen = self.seen.read_days(sorted(dates), batch_id + 1).toDF(
                "seen_key", "day", "start", "end", "batch"
            )
            gap_micros = greatest(
                micros_between("end", "record_ts"), micros_between("record_ts", "start")
            )
            is_already_seen = expr(
                f"note_key = seen_key AND (batch < {batch_id} OR day < log_date)"
            )
            within_retention = gap_micros <= self.retention // timedelta(microseconds=1)
            self.notes.append(
                daily_notes.join(seen, is_already_seen & within_retention, "left_anti"),
                batch_id,
            )
        finally:
            daily_notes.unpersist()


class LatestPerKey(StreamJob):
    """Keeps the highest-offset record per partition and message key, regardless of arrival order."""

    _KEY = [*PARTITION_KEY, "msg_key"]

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.latest = KeyedTable(
            self.folder / "latest", LOG_SCHEMA, self._KEY, newest_by="record_offset"
        )

    def prepare(self, log: DataFrame) -> DataFrame:
        return log.filter("msg_key IS NOT NULL")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.upsert(
            last_per_key(batch_df, self._KEY, ["record_offset"]), batch_id
        )
