"""Parquet tables stored in numbered folders, so that each write is atomic.

Committed data is never overwritten or deleted, and stays readable if a job is interrupted. A write
that reuses an existing number is skipped, which makes replays idempotent.
"""

import re
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, lit, max_by, struct
from pyspark.sql.types import StructType

from jotflow.functions.times import utc_date
from jotflow.sources.folders import Folder
from jotflow.sources.tables import read_file_stream, create_empty_df


class NumberedFolders:
    """A sequence of subfolders named ``<label>=<number>``."""

    label = "version"

    def __init__(self, folder: Folder):
        self.folder = folder

    def numbers(self) -> list[int]:
        return sorted(map(int, self.folder.suffixes(f"{self.label}=")))

    def last_number(self) -> int:
        """Return the highest committed number, or -1 if there is none."""
        return max(self.numbers(), default=-1)

    def next_number(self) -> int:
        return self.last_number() + 1

    def has(self, number: int) -> bool:
        return self.child(number).exists()

    def child(self, number: int) -> Folder:
        return self.folder / f"{self.label}={number}"

    def commit(self, number: int | None = None) -> AbstractContextManager[Folder]:
        return self.folder.commit(
            f"{self.label}={self.next_number() if number is None else number}"
        )


class _ParquetFolders(NumberedFolders):
    def __init__(self, folder: Folder, schema: str, partition_by: Sequence[str] = ()):
        super().__init__(folder)
        self.schema = schema
        self.partition_by = list(partition_by)

    @cached_property
    def _columns(self) -> list[tuple[str, str]]:
        return [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(self.schema)
        ]

    def _write(self, df: DataFrame, number: int | None) -> None:
        """Cast the DataFrame to the table schema and write it, filling missing columns with null."""
        number = self.next_number() if number is None else number
        if self.has(number):
            return
        df_cols = set(df.columns)
        columns = [
            f"CAST({name if name in df_cols else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in self._columns
        ]
        with self.commit(number) as staging:
            self._fill(staging, df.selectExpr(*columns), number)

    def _fill(self, staging: Folder, df: DataFrame, number: int) -> None:
        df.write.parquet(staging.path, partitionBy=self.partition_by)

    def _read(self, schema: str, base: Folder, folders: Sequence[Folder]) -> DataFrame:
        if not folders:
            return create_empty_df(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(schema).option("basePath", base.path)
        return reader.parquet(*(folder.path for folder in folders))


class AppendTable(_ParquetFolders):
    """An append-only table written in batches. Any Parquet reader sees it as partitioned by ``batch``."""

    label = "batch"

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._write(df, batch_id)

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read the currently committed batches from ``first`` to ``last`` inclusive, with their ``batch`` column."""
        if last is not None:
            return self.read_batches(range(first, last + 1))
        return self._read_present(
            [number for number in self.numbers() if number >= first]
        )

    def read_batches(self, numbers: Iterable[int]) -> DataFrame:
        """Read the given batches, skipping missing ones, without listing the rest of the table."""
        return self._read_present(filter(self.has, numbers))

    def _read_present(self, numbers: Iterable[int]) -> DataFrame:
        return self._read(
            f"{self.schema}, batch bigint",
            self.folder,
            [self.child(number) for number in numbers],
        )

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Read the table as a stream, even if nothing has been written to it yet."""
        self.folder.create()
        spark, path = self.folder.spark, self.folder.path
        return read_file_stream(
            spark,
            path,
            self.schema,
            batch_bytes,
            format="parquet",
            recursiveFileLookup="true",
        )


class DateIndexedTable(AppendTable):
    """An append-only table with an index from each ``log_date`` to the batches that contain it.

    Index entries are empty marker folders named ``_days/<day>/batch=<number>``, created before the batch commits.
    """

    def read_days(self, days: Sequence[date], before_batch_id: int) -> DataFrame:
        """Read rows for the given dates from batches before ``before_batch_id``, pruning batches by the date index."""
        numbers = {
            int(number) for day in days for number in self._day(day).suffixes("batch=")
        }
        df = self.read_batches(
            sorted(number for number in numbers if number < before_batch_id)
        )
        return df.filter(col("log_date").isin(list(days)))

    def unseen(
        self, df: DataFrame, batch_id: int, key: Sequence[str], timestamp_col: str
    ) -> DataFrame:
        """Return distinct rows whose key is not in an earlier batch, adding the timestamp's UTC date as log_date.

        Duplicates share a timestamp, so only the dates in ``df`` need to be scanned. This catches arbitrarily
        late duplicates without unbounded state or a watermark that would drop late rows.
        """
        dated = df.withColumn("log_date", utc_date(timestamp_col))
        deduplicated = dated.distinct()
        if batch_id == 0:
            return deduplicated
        days = dated.agg(collect_set("log_date")).first()[0]
        return deduplicated.join(self.read_days(days, batch_id), list(key), "left_anti")

    def _fill(self, staging: Folder, df: DataFrame, number: int) -> None:
        observation = Observation()
        super()._fill(
            staging,
            df.observe(
                observation, collect_set("log_date").cast("string").alias("days")
            ),
            number,
        )
        for day in re.findall(r"[-+0-9]+", observation.get["days"]):
            (self._day(day) / f"batch={number}").create()

    def _day(self, day: date | str) -> Folder:
        return self.folder / "_days" / str(day)


class SnapshotTable(_ParquetFolders):
    """A table stored as full snapshots. The highest version is current; earlier ones are kept only as history."""

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        self._write(df, version)

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        if not self.numbers():
            self.replace(df)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest. Version -1 is empty."""
        version = self.last_number() if version is None else version
        return self._read(
            self.schema,
            self.child(version),
            [self.child(version)] if version >= 0 else [],
        )


class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost scales with the size of the update.

    Upserts append to a change log, and reads select the latest row per key. Changes are periodically
    compacted into a snapshot, so a read never has to merge more than ``fold_every`` change batches.

    Args:
        newest_by: Ordering column used to select the latest row per key. Defaults to the batch number.
        live: SQL predicate for active rows. An upserted row that fails it is a tombstone and deletes its key.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        newest_by: str = "batch",
        live: str = "true",
        fold_every: int = 32,
    ):
        self.changes = AppendTable(folder / "changes", schema)
        self.folded = SnapshotTable(folder / "folded", f"{schema}, batch bigint")
        self.key = list(key)
        self.newest_by = newest_by
        self.live = live
        self.fold_every = fold_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows, which must have unique keys. The first batch drops tombstones, as there is nothing to delete."""
        self.changes.append(df.filter(self.live) if batch_id == 0 else df, batch_id)
        if (batch_id + 1) % self.fold_every == 0:
            self.folded.replace(self._winners(lit(True), batch_id), batch_id)

    def read(
        self, predicate: Column | None = None, last: int | None = None
    ) -> DataFrame:
        """Read the table as of batch ``last``, defaulting to the latest batch.

        ``predicate`` is applied before merging, so once true for a key it must hold for all later versions.
        """
        last = self.changes.last_number() if last is None else last
        return self._winners(lit(True) if predicate is None else predicate, last).drop(
            "batch"
        )

    def _winners(self, predicate: Column, last: int) -> DataFrame:
        candidate_versions = range(
            (last + 1) // self.fold_every * self.fold_every - 1, -1, -self.fold_every
        )
        base_version = next(filter(self.folded.has, candidate_versions), -1)
        df = (
            self.folded.read(base_version)
            .unionByName(self.changes.read(base_version + 1, last))
            .filter(predicate)
        )
        if last > 0:
            latest_row = max_by(struct(*df.columns), self.newest_by).alias("winner")
            df = df.groupBy(self.key).agg(latest_row).select("winner.*")
        return df.filter(self.live)
