"""Log maintenance jobs for partitioning, retention and compaction. None alters a record's bytes, time or offset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    when,
    zeroifnull,
)

from jotflow.functions.records import PARTITION_KEY, RECORD_KEY, record_size
from jotflow.jobs.base import Job
from jotflow.operators import retention
from jotflow.operators.decoding import INVALID_REASONS, validate
from jotflow.operators.offsets import (
    count_records,
    deduplicate_records,
    build_offset_bitmaps,
    exclude_by_bitmaps,
)
from jotflow.operators.partitioning import bucket_id
from jotflow.session import materialize
from jotflow.settings import Settings
from jotflow.sources.schemas import SCHEMAS
from jotflow.sources.store import AppendTable, NumberedFolders, SnapshotTable
from jotflow.sources.tables import create_empty_df

LOG_SCHEMA = SCHEMAS["topic_log"]


class LogRewriteJob(Job):
    """Base class for jobs that write a new snapshot of ``records``: full log records plus a few extra columns."""

    added_columns: str
    partition_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.records = SnapshotTable(
            self.folder / "records",
            f"{LOG_SCHEMA}, {self.added_columns}",
            self.partition_by,
        )

    def report_removed(self, log: DataFrame, metric_name: str) -> None:
        retained_count = self.records.read().count()
        self.report(
            **{"kept": retained_count, metric_name: count_records(log) - retained_count}
        )


class DeadLetterJob(LogRewriteJob):
    """Writes records that fail note validation, each with its rejection reason."""

    added_columns = "reason string"

    def run(self, log: DataFrame) -> DataFrame:
        rejected = deduplicate_records(
            validate(log).filter("reason IS NOT NULL").select(*log.columns, "reason")
        )
        with self.counting(rejected, "reason", INVALID_REASONS) as observed:
            self.records.replace(observed)
        return self.records.read()


class SizeLimitJob(LogRewriteJob):
    """Partitions records into accepted and rejected according to the message size limit."""

    added_columns = "size_bytes bigint, verdict string"
    partition_by = ("verdict",)

    def run(self, log: DataFrame) -> DataFrame:
        status = when(
            record_size() <= self.settings.max_message_bytes, "accepted"
        ).otherwise("rejected")
        classified = deduplicate_records(log).withColumns(
            {"size_bytes": record_size(), "verdict": status}
        )
        with self.counting(classified, "verdict", ("accepted", "rejected")) as observed:
            self.records.replace(observed)
        return self.records.read()


class KeyBucketingJob(LogRewriteJob):
    """Partitions the log by bucket. Multiple tasks write each bucket; each file is sorted by key and log position."""

    added_columns = "bucket_no int"
    partition_by = ("bucket_no",)

    def run(self, log: DataFrame, num_buckets: int = 3) -> DataFrame:
        bucketed = deduplicate_records(log).withColumn(
            "bucket_no", bucket_id(num_buckets)
        )
        self.records.replace(
            bucketed.sortWithinPartitions("bucket_no", "msg_key", *RECORD_KEY)
        )
        return self.records.read()


class AgeRetentionJob(LogRewriteJob):
    """Retains records that are within their topic's retention period."""

    added_columns = "expires_at timestamp"

    def run(self, log: DataFrame, topics: DataFrame) -> DataFrame:
        unexpired = retention.with_retention_policy(log, topics).filter(
            ~retention.is_expired(self.settings.now())
        )
        self.records.replace(deduplicate_records(unexpired))
        self.report_removed(log, "expired")
        return self.records.read()


class SizeRetentionJob(LogRewriteJob):
    """Retains the latest records in each partition, up to the topic's size limit."""

    added_columns = "size_bytes bigint, bytes_from_end bigint"

    def run(self, log: DataFrame, topics: DataFrame) -> DataFrame:
        self.records.replace(
            retention.select_retained_records(
                log,
                retention.evaluate_size_retention(log, topics).filter("fate = 'kept'"),
            )
        )
        self.report_removed(log, "trimmed")
        return self.records.read()


class LogCompactionJob(LogRewriteJob):
    """Retains the latest record for each key in each partition."""

    added_columns = "replaced bigint"

    def run(self, log: DataFrame) -> DataFrame:
        self.records.replace(
            retention.select_retained_records(
                log, retention.get_latest_offsets_per_key(log)
            )
        )
        return self.records.read()


class LogCleaner(Job):
    """Maintains a versioned copy of the log and applies each topic's cleanup policy.

    Each version commits the log and its offset bounds atomically. Bounds are kept even after a
    partition becomes empty, so its offsets never reset. A bitmap of every offset ever ingested
    distinguishes new records from previously removed ones.
    """

    _BOUNDS = (
        "topic string, partition_no int, compacted bigint, expired bigint, trimmed bigint, kept bigint,"
        " bytes_freed bigint, low_offset bigint, high_offset bigint"
    )

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.versions = NumberedFolders(self.folder / "log")
        self._own_versions: set[int] = set()

    def take_in(self, log: DataFrame) -> "LogCleaner":
        """Append records to the stored log, skipping any that were previously ingested."""
        if not self.versions.numbers():
            with self.versions.commit(0) as staging:
                log.write.parquet((staging / "records").path)
            self._own_versions.add(0)
        elif not (
            new_records := exclude_by_bitmaps(
                log, materialize(self._ever_held(self.records()))
            )
        ).isEmpty():
            self._added().append(new_records)
        return self

    def records(self) -> DataFrame:
        return self._current("records", LOG_SCHEMA).union(
            self._added().read().drop("batch")
        )

    def bounds(self) -> DataFrame:
        """Return each partition's offset bounds and its removal counts from the last run."""
        return self._current("bounds", self._BOUNDS)

    def run(self, topics: DataFrame) -> "LogCleaner":
        """Clean the log. With ``drop_superseded``, delete the previous version if this instance wrote it."""
        log = self.records()
        previous_version = self.versions.last_number()
        now = self.settings.now()
        decisions = materialize(retention.evaluate_retention_policy(log, topics, now))
        unexpired = retention.with_retention_policy(log, topics).filter(
            col("is_compacted") | ~retention.is_expired(now)
        )
        with self.versions.commit(previous_version + 1) as staging:
            records_path = (staging / "records").path
            retention.select_retained_records(
                unexpired, decisions.filter("fate = 'kept'").select(RECORD_KEY)
            ).write.parquet(records_path)
            self._new_bounds(
                decisions, self.spark.read.schema(LOG_SCHEMA).parquet(records_path)
            ).write.parquet((staging / "bounds").path)
            self._ever_held(decisions).write.parquet((staging / "held").path)
        self._own_versions.add(previous_version + 1)
        if self.settings.drop_superseded and previous_version in self._own_versions:
            self.versions.child(previous_version).delete()
        totals = (
            zeroifnull(F.sum(name)).alias(name)
            for name in ("kept", *retention.REMOVAL_REASONS, "bytes_freed")
        )
        self.report(**self.bounds().agg(*totals).first().asDict())
        return self

    def _added(self) -> AppendTable:
        return AppendTable(
            self.versions.child(self.versions.last_number()) / "added", LOG_SCHEMA
        )

    def _ever_held(self, records: DataFrame) -> DataFrame:
        stored_bitmaps = self._current(
            "held", "topic string, partition_no int, word bigint, bits bigint"
        )
        all_bitmaps = stored_bitmaps.union(
            build_offset_bitmaps(records).select(stored_bitmaps.columns)
        )
        return all_bitmaps.groupBy(*PARTITION_KEY, "word").agg(
            bit_or("bits").alias("bits")
        )

    def _new_bounds(self, decisions: DataFrame, cleaned_log: DataFrame) -> DataFrame:
        removal_stats = decisions.groupBy(PARTITION_KEY).agg(
            *(
                count_if(col("fate") == reason).alias(reason)
                for reason in retention.REMOVAL_REASONS
            ),
            expr("sum(if(fate = 'kept', 0, size_bytes)) AS bytes_freed"),
            expr("max(record_offset) + 1 AS end_now"),
        )
        retained_stats = cleaned_log.groupBy(PARTITION_KEY).agg(
            count("*").alias("kept"), F.min("record_offset").alias("first_kept")
        )
        return (
            removal_stats.join(retained_stats, PARTITION_KEY, "left")
            .join(
                self.bounds().selectExpr(*PARTITION_KEY, "high_offset AS end_before"),
                PARTITION_KEY,
                "full",
            )
            .withColumn("high_offset", greatest("end_now", "end_before"))
            .withColumn("low_offset", coalesce("first_kept", "high_offset"))
            .drop("end_now", "end_before", "first_kept")
            .fillna(0)
        )

    def _current(self, name: str, schema: str) -> DataFrame:
        folder = self.versions.child(self.versions.last_number()) / name
        return (
            self.spark.read.schema(schema).parquet(folder.path)
            if folder.exists()
            else create_empty_df(self.spark, schema)
        )
