"""Base classes for streaming jobs: checkpointing, retries and idempotent batch replay."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import ExitStack
from functools import partial
from threading import Event
from time import sleep
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from jotflow.jobs.base import Job, logger
from jotflow.session import session_setting
from jotflow.settings import Settings
from jotflow.sources.store import AppendTable

# RocksDB keeps state on executor disks instead of the heap; changelog checkpointing uploads only the changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(Job, ABC):
    """A streaming query that stores its checkpoint in its output directory.

    Spark commits a batch only after ``write`` returns, and otherwise replays the same rows with
    the same batch ID. The output tables skip batches they have already committed, which gives
    exactly-once semantics.
    """

    output_mode = "append"
    poll_seconds = 1

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.poll_seconds = settings.poll_seconds or self.poll_seconds
        self._stopping = Event()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into a single stream whose micro-batches are passed to ``write``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start the query in the background, resuming from the checkpoint if one exists."""
        checkpoint = self.folder / "checkpoint"
        started_marker = self.folder / "_started"
        if started_marker.exists() and not checkpoint.exists():
            raise FileNotFoundError(
                f"{checkpoint.path} is gone, so new batches would be taken for stored ones"
            )
        checkpoint.create()
        started_marker.create()

        watch_trigger = {"processingTime": f"{self.poll_seconds} seconds"}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.write)
            .trigger(
                **(watch_trigger if self.settings.watch else {"availableNow": True})
            )
        )
        return writer.start(
            outputMode=self.output_mode, checkpointLocation=checkpoint.path
        )

    def run(self, *streams: DataFrame) -> Self:
        """Process available input, or run until ``stop`` in watch mode. Retry failures with exponential backoff."""
        consecutive_failures = 0
        while True:
            query = self.start(*streams)
            try:
                self._follow(query)
                if not self._stopping.is_set():
                    self.after_draining()
                return self
            except (PySparkException, Py4JJavaError, OSError):
                made_progress = any(
                    "addBatch" in progress.durationMs
                    for progress in query.recentProgress
                )
                consecutive_failures = 1 if made_progress else consecutive_failures + 1
                if consecutive_failures > self.settings.retries:
                    raise
                logger.warning(
                    "%s failed and will resume from its saved progress",
                    self.name,
                    exc_info=True,
                )
                self._stopping.wait(2 ** (consecutive_failures - 1))
            finally:
                _stop_between_batches(query)
                logger.info("%s: session ended with %s", self.name, dict(self.counts))

    def stop(self) -> None:
        """Signal ``run`` to return after the current batch. Safe to call from any thread."""
        self._stopping.set()

    def after_batch(self, progress: StreamingQueryProgress) -> None:
        """Hook called by ``run`` once per completed batch."""
        logger.info(
            "%s: batch %d took %d ms",
            self.name,
            progress.batchId,
            progress.batchDuration,
        )

    def after_draining(self) -> None:
        """Hook called by ``run`` after all input is written. Failures are retried like batch failures."""

    def _follow(self, query: StreamingQuery) -> None:
        last_reported_ts, running = "", True
        while running:
            running = not query.awaitTermination(1) and not self._stopping.is_set()
            if (latest := query.lastProgress) and latest.timestamp > last_reported_ts:
                for progress in query.recentProgress:
                    if (
                        last_reported_ts < progress.timestamp <= latest.timestamp
                        and "addBatch" in progress.durationMs
                    ):
                        self.after_batch(progress)
                last_reported_ts = latest.timestamp


class StatefulStreamJob(StreamJob):
    """A job whose ``prepare`` keeps state in Spark's state store."""

    def start(self, *streams: DataFrame) -> StreamingQuery:
        # A query copies the session config at startup, so the caller's config can be restored afterwards.
        with ExitStack() as stack:
            for name, value in _STATE_STORE_CONF.items():
                stack.enter_context(
                    session_setting(self.spark, name, self.spark.conf.get(name, value))
                )
            return super().start(*streams)

    @staticmethod
    def catch_up(batch_df: DataFrame, table: AppendTable, batch_id: int) -> None:
        """Force evaluation of a replayed batch that the table would skip, so the state store still advances."""
        if table.has(batch_id):
            batch_df.write.save(format="noop", mode="append")


class StreamGroup(Job):
    """Streaming jobs that start and stop together, each writing to a subdirectory of one output directory."""

    members: Sequence[StreamJob]

    def run_members(self, *streams: DataFrame) -> Self:
        """Run each job on its stream sequentially, or concurrently in watch mode until any job terminates."""
        runners = [
            partial(job.run, stream)
            for job, stream in zip(self.members, streams, strict=True)
        ]
        if not self.settings.watch:
            for runner in runners:
                runner()
            return self
        with ThreadPoolExecutor(len(runners)) as pool:
            futures = [pool.submit(runner) for runner in runners]
            try:
                wait(futures, return_when=FIRST_COMPLETED)
            finally:
                self.stop()
        for future in futures:
            future.result()
        return self

    def stop(self) -> None:
        for job in self.members:
            job.stop()


def _stop_between_batches(query: StreamingQuery) -> None:
    def get_last_batch_id() -> int | None:
        return progress.batchId if (progress := query.lastProgress) else None

    initial_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_batch_id
    ):
        sleep(0.05)
    query.stop()
