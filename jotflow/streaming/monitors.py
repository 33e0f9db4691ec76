"""Streaming jobs that maintain metrics about the log and its consumers. Late-arriving rows are never dropped."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    shiftright,
    timestamp_micros,
    unix_micros,
)

from jotflow.functions.records import (
    ARRIVAL_ORDER,
    GROUP_PARTITION_KEY,
    PARTITION_KEY,
    RECORD_KEY,
)
from jotflow.functions.times import HOUR, SECOND, period_start, utc_date
from jotflow.operators.attempts import is_intentional_skip
from jotflow.operators.bursts import merge_spans, aggregate_send_spans
from jotflow.operators.decoding import decode_notes
from jotflow.operators.progress import compute_group_lag
from jotflow.operators.routing import route_by_category
from jotflow.settings import Settings
from jotflow.sources.store import DateIndexedTable, KeyedTable, SnapshotTable
from jotflow.streaming.base import StatefulStreamJob, StreamJob


class RouteCountMonitor(StreamJob):
    """Counts the notes routed to each notebook per hour.

    Attributes:
        counted: One narrow row per counted record, used for deduplication.
        hourly: Running hourly counts. Each batch upserts only the affected hours.
    """

    _TOTALS = ("notes", "fallback", "untagged")

    def __init__(
        self, spark: SparkSession, routes: DataFrame, settings: Settings = Settings()
    ):
        super().__init__(spark, settings)
        self.routes = routes
        counts_schema = "hour_start timestamp, destination string, notes bigint, fallback bigint, untagged bigint"
        position_schema = (
            "topic string, partition_no int, record_offset bigint, log_date date"
        )
        self.counted = DateIndexedTable(
            self.folder / "counted", f"{position_schema}, {counts_schema}"
        )
        self.hourly = KeyedTable(
            self.folder / "hourly", counts_schema, ["hour_start", "destination"]
        )

    def prepare(self, log: DataFrame) -> DataFrame:
        return decode_notes(log).selectExpr(
            *ARRIVAL_ORDER, "category", "int(size(tags) = 0) AS untagged"
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        routed = route_by_category(batch_df, self.routes).filter(
            "destination IS NOT NULL"
        )
        new_records = self.counted.unseen(
            routed, batch_id, RECORD_KEY, "record_ts"
        ).withColumns(
            {
                "hour_start": period_start("record_ts", HOUR),
                "notes": lit(1),
                "fallback": expr("int(route_kind = 'fallback')"),
            }
        )
        self.counted.append(new_records, batch_id)
        increments = self.counted.read(batch_id, batch_id)
        affected_hours = increments.agg(collect_set("hour_start")).scalar()
        previous_counts = self.hourly.read(
            array_contains(affected_hours, col("hour_start")), last=batch_id - 1
        )
        grouped = previous_counts.union(
            increments.select(previous_counts.columns)
        ).groupBy(self.hourly.key)
        self.hourly.upsert(
            grouped.agg(*(F.sum(name).alias(name) for name in self._TOTALS)), batch_id
        )


class ConsumerLagMonitor(StatefulStreamJob):
    """Tracks consumer group lag from the record and committed-offset streams.

    State holds one entry per partition for its offset bounds and one per group and partition for the
    latest committed offset, so it does not grow with the number of records.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, groups: DataFrame, settings: Settings = Settings()
    ):
        super().__init__(spark, settings)
        self.groups = groups
        self.offsets = KeyedTable(
            self.folder / "offsets",
            "group_id string, topic string, partition_no int,"
            " low_offset bigint, high_offset bigint, committed_offset bigint",
            GROUP_PARTITION_KEY,
        )
        self.lag = SnapshotTable(
            self.folder / "lag",
            "group_id string, topic string,"
            " total_lag bigint, partitions_behind int, worst_lag bigint, worst_partition int",
        )

    def prepare(self, log: DataFrame, commits: DataFrame) -> DataFrame:
        # Log records have no group_id, so they are aggregated under a null group_id.
        return (
            log.select(RECORD_KEY)
            .unionByName(commits, allowMissingColumns=True)
            .groupBy(GROUP_PARTITION_KEY)
            .agg(
                F.min("record_offset").alias("low_offset"),
                (F.max("record_offset") + 1).alias("high_offset"),
                max_by("committed_offset", "seen_at").alias("committed_offset"),
            )
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.catch_up(batch_df, self.offsets.changes, batch_id)
        self.offsets.upsert(batch_df, batch_id)
        offsets = self.offsets.read()
        bounds = offsets.filter("group_id IS NULL").select(
            *PARTITION_KEY, "low_offset", "high_offset"
        )
        self.lag.replace(
            compute_group_lag(
                self.groups, offsets.filter("group_id IS NOT NULL"), bounds
            ),
            batch_id,
        )


class OverdueWriteMonitor(StreamJob):
    """Flags records that no consumer settled (wrote or intentionally skipped) by their deadline.

    A stream-stream join would need a watermark and could not retract a flag, and per-record state would grow
    with the log. Instead, each batch looks up its records in a ledger table, reading only the relevant dates.

    Attributes:
        ledger: One narrow row per record, plus a correction row whenever an earlier settlement time arrives.
        spans: The offset range per partition and date, used to map an attempt to its record's ledger date.
        early: Buffered settlements whose records have not arrived yet.
        missed: Records with no known settlement at or before their deadline.
    """

    _IS_MISSED = "(settled_at <= due_at) IS NOT TRUE"

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings = Settings(),
        allowed_seconds: int = 300,
    ):
        super().__init__(spark, settings)
        self.allowed_seconds = allowed_seconds
        schema = "topic string, partition_no int, record_offset bigint, due_at timestamp, settled_at timestamp"
        spans_schema = (
            "topic string, partition_no int, log_date date, low bigint, high bigint"
        )
        self.ledger = DateIndexedTable(
            self.folder / "ledger", f"{schema}, log_date date, is_correction boolean"
        )
        self.spans = KeyedTable(
            self.folder / "spans", spans_schema, [*PARTITION_KEY, "log_date"]
        )
        self.early = SnapshotTable(self.folder / "early", schema)
        self.missed = KeyedTable(
            self.folder / "overdue", schema, RECORD_KEY, live=self._IS_MISSED
        )

    def prepare(self, log: DataFrame, attempts: DataFrame) -> DataFrame:
        due_at = timestamp_micros(
            unix_micros("record_ts") + self.allowed_seconds * SECOND
        ).alias("due_at")
        settled_attempts = attempts.filter(col("was_written") | is_intentional_skip())
        settlements = settled_attempts.selectExpr(
            *RECORD_KEY, "attempted_at AS settled_at"
        )
        return log.select(*RECORD_KEY, due_at).unionByName(
            settlements, allowMissingColumns=True
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        events = self._earliest(
            batch_df.unionByName(self.early.read(batch_id - 1))
        ).persist()
        try:
            spans = self.spans.read(last=batch_id - 1)
            prior = self._earliest(
                self.ledger.read_days(self._days_of(events, spans), batch_id)
            )
            merged = events.join(
                prior.toDF(*RECORD_KEY, "known_due", "known_settled"),
                RECORD_KEY,
                "left",
            ).withColumns(
                {
                    "due_at": coalesce("due_at", "known_due"),
                    "is_correction": isnotnull("known_due"),
                }
            )
            is_earlier = "NOT least(settled_at, known_settled) <=> known_settled"
            updates = merged.filter(
                f"if(is_correction, {is_earlier}, due_at IS NOT NULL)"
            )
            self.ledger.append(
                updates.withColumn("log_date", utc_date("due_at")), batch_id
            )
            self.early.replace(merged.filter("due_at IS NULL"), batch_id)
        finally:
            events.unpersist()
        updates = self.ledger.read(batch_id, batch_id)
        self.missed.upsert(
            updates.filter(f"is_correction OR {self._IS_MISSED}"), batch_id
        )
        bounds = updates.groupBy(self.spans.key).agg(
            F.min("record_offset").alias("a"), F.max("record_offset").alias("b")
        )
        merged_bounds = {"low": least("low", "a"), "high": greatest("high", "b")}
        self.spans.upsert(
            bounds.join(spans, self.spans.key, "left").withColumns(merged_bounds),
            batch_id,
        )

    def overdue(self) -> DataFrame:
        """Return records that are past their deadline and were settled late or not at all."""
        return self.missed.read().filter(col("due_at") < lit(self.settings.now()))

    @staticmethod
    def _earliest(df: DataFrame) -> DataFrame:
        return df.groupBy(RECORD_KEY).agg(
            F.min("due_at").alias("due_at"), F.min("settled_at").alias("settled_at")
        )

    @staticmethod
    def _days_of(events: DataFrame, spans: DataFrame) -> list[date]:
        """Return the ledger dates that may contain these records. Offsets are bucketed and looked up by range."""
        offset_buckets = events.groupBy(*PARTITION_KEY, shiftright("record_offset", 16))
        ranges = offset_buckets.agg(
            F.min("record_offset").alias("first"), F.max("record_offset").alias("last")
        )
        overlapping = ranges.join(spans, PARTITION_KEY).filter(
            "first <= high AND last >= low"
        )
        return overlapping.agg(collect_set("log_date")).first()[0]


class PublishBurstMonitor(StreamJob):
    """Sessionizes each producer's receipts into bursts. A late receipt can extend an existing burst or merge two."""

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings = Settings(),
        gap_seconds: int = 300,
    ):
        super().__init__(spark, settings)
        self.gap = gap_seconds * SECOND
        self.receipts = DateIndexedTable(
            self.folder / "receipts",
            "receipt_id bigint, producer_id bigint, sent_at timestamp, err string, log_date date",
        )
        self.bursts = KeyedTable(
            self.folder / "bursts",
            "producer_id bigint, started_at timestamp, ended_at timestamp, sends bigint, failed bigint",
            ["producer_id", "started_at"],
            live="sends > 0",
        )

    def prepare(self, receipts: DataFrame) -> DataFrame:
        return receipts.select("receipt_id", "producer_id", "sent_at", "err")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.receipts.append(
            self.receipts.unseen(batch_df, batch_id, ["receipt_id"], "sent_at"),
            batch_id,
        )
        new_receipts = self.receipts.read(batch_id, batch_id)
        min_sent_micros = new_receipts.agg(unix_micros(F.min("sent_at"))).first()[0]
        is_candidate = col("ended_at") >= timestamp_micros(
            lit(min_sent_micros).cast("bigint") - self.gap
        )
        producers = new_receipts.select("producer_id").distinct()
        candidate_bursts = self.bursts.read(is_candidate, last=batch_id - 1).join(
            producers, "producer_id"
        )
        merged = merge_spans(
            candidate_bursts.unionByName(aggregate_send_spans(new_receipts, self.gap)),
            self.gap,
        )
        # Delete the old key of any burst that now starts earlier or was merged into another.
        tombstones = candidate_bursts.join(
            merged, self.bursts.key, "left_anti"
        ).withColumn("sends", lit(0))
        self.bursts.upsert(merged.unionByName(tombstones), batch_id)
