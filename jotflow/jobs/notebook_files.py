"""Append-only Markdown notebook storage. Appends create new files, so existing bytes are never rewritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from jotflow.functions.markdown import notebook_folder
from jotflow.operators.notebooks import with_entry_offsets
from jotflow.operators.skew import join_lookup
from jotflow.sources.folders import Folder
from jotflow.sources.markdown_files import (
    get_notebook_sizes,
    read_entries,
    write_markdown,
)
from jotflow.sources.store import AppendTable, SnapshotTable

_INDEX_SCHEMA = (
    "group_id string, topic string, partition_no int, record_offset bigint, note_id string,"
    " destination string, notebook string, file_start bigint, start_byte bigint, entry_bytes bigint"
)


class NotebookFileStore:
    """Appends text in numbered, idempotent batches. Retrying an interrupted batch writes the same files.

    Attributes:
        root: Contains one folder per notebook, nested under a consumer group folder if the entries have a group.
        index: The location of each entry.
        ends: The length of each notebook in bytes. The table version is the last committed batch id.
    """

    def __init__(self, folder: Folder):
        self.root = folder / "notebooks"
        self.index = AppendTable(folder / "index", _INDEX_SCHEMA)
        self.ends = SnapshotTable(folder / "ends", "notebook string, end_byte bigint")
        self.last_step = self.ends.last_number()

    def start_from(self, files: DataFrame) -> None:
        """Seed the store with notebook_files rows as batch 0. Must precede any append; repeat calls are no-ops."""
        if self.last_step >= 0 and not self.ends.has(0):
            raise ValueError(
                f"{self.root.path} has entries already, so no text can be put before them"
            )
        self.append(
            files.withColumn("entry_text", expr("coalesce(file_text, '')")),
            ["part_no", "file_id"],
            0,
        )

    def append(
        self, entries: DataFrame, order_by: Sequence[str], batch_id: int
    ) -> None:
        """Append each entry_text to its destination, skipping committed batches. ``order_by`` must have no ties."""
        if batch_id <= self.last_step:
            return
        group_id = (
            col("group_id")
            if "group_id" in entries.columns
            else lit(None).cast("string")
        )
        path_parts = when(
            group_id.isNotNull(), notebook_folder(group_id)
        ), notebook_folder(col("destination"))
        with_offsets = with_entry_offsets(
            entries.withColumn("notebook", concat_ws("/", *path_parts)),
            order_by,
            within="notebook",
        )
        end_offsets = self.ends.read(self.last_step)
        rebased = join_lookup(
            with_offsets, end_offsets, ["notebook"], "left", spread_by="entry_no"
        )
        rebased = rebased.withColumn(
            "start_byte", expr("start_byte + coalesce(end_byte, 0)")
        )
        self.root.create()
        self.index.append(write_markdown(rebased, self.root), batch_id)
        new_end_offsets = self.index.read(batch_id, batch_id).selectExpr(
            "notebook", "start_byte + entry_bytes AS end_byte"
        )
        self.ends.replace(
            new_end_offsets.union(end_offsets)
            .groupBy("notebook")
            .agg(F.max("end_byte").alias("end_byte")),
            batch_id,
        )
        self.last_step = batch_id

    def appended(self) -> DataFrame:
        """Return the index rows after the seed batch, with each entry_text read back from the files."""
        return read_entries(self.index.read(first=1), self.root)

    def sizes(self) -> DataFrame:
        return get_notebook_sizes(self.root)
