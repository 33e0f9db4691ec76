"""Jobs that import, parse, reroute and deduplicate notebook entries, and export them as Markdown files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from jotflow.functions.markdown import notebook_folder
from jotflow.functions.records import RECORD_KEY
from jotflow.jobs.base import Job
from jotflow.operators.importing import split_into_entries
from jotflow.operators.notebooks import (
    ENTRY_ORDER,
    with_entry_offsets,
    mark_duplicate_entries,
    parse_entries,
    reroute_entries,
)
from jotflow.operators.offsets import deduplicate_records
from jotflow.operators.routing import process_records
from jotflow.settings import Settings
from jotflow.sources.folders import Folder
from jotflow.sources.markdown_files import write_markdown
from jotflow.sources.schemas import SCHEMAS
from jotflow.sources.store import NumberedFolders, SnapshotTable

ENTRIES_SCHEMA = SCHEMAS["notebook_entries"]
ENTRY_COLUMNS = ["entry_id", "destination", "note_id", "written_at", "entry_text"]
_EXPORT_COLUMNS = [
    "destination",
    "notebook",
    "entry_no",
    "start_byte",
    "entry_bytes",
    "md5(entry_text) AS entry_md5",
]


class NotebookImportJob(Job):
    """Splits Markdown notebooks into an entries table for downstream jobs. Each run overwrites the table."""

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        schema = f"{ENTRIES_SCHEMA}, entry_no bigint, start_byte bigint, intact boolean"
        self.entries = SnapshotTable(self.folder / "entries", schema)

    def run(self, files: DataFrame) -> DataFrame:
        extra_columns = {
            "written_at": lit(self.settings.now()),
            "state": expr("if(intact, 'intact', 'damaged')"),
        }
        parsed = parse_entries(split_into_entries(files)).withColumns(extra_columns)
        with self.counting(parsed, "state", ("intact", "damaged")) as df:
            self.entries.replace(df)
        return self.entries.read()


class NoteRecoveryJob(Job):
    """Recovers notes from intact entries. Damaged entries go to a separate partition with their raw text."""

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        fields = "title string, note_ts string, tags array<string>, content string, state string"
        self.notes = SnapshotTable(
            self.folder / "notes", f"{ENTRIES_SCHEMA}, {fields}", ["state"]
        )

    def run(self, entries: DataFrame) -> DataFrame:
        parsed = parse_entries(entries).withColumns(
            {
                "state": expr("if(intact, 'intact', 'damaged')"),
                "entry_text": expr("if(intact, NULL, entry_text)"),
            }
        )
        with self.counting(parsed, "state", ("intact", "damaged")) as df:
            self.notes.replace(df)
        return self.notes.read()


class Refiling(Job):
    """Maintains a snapshot of the notebooks and reroutes its entries when the routes change."""

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        schema = f"{ENTRIES_SCHEMA}, category string, old_destination string, notebook string"
        self.notebooks = SnapshotTable(self.folder / "notebooks", schema, ["notebook"])

    def start_from(self, entries: DataFrame) -> "Refiling":
        """Insert the entries missing from the snapshot. Existing entries keep their current destination."""
        existing = self.notebooks.read()
        new_entries = _filed(entries.select(ENTRY_COLUMNS)).join(
            existing, ENTRY_ORDER, "left_anti"
        )
        if not new_entries.isEmpty():
            self.notebooks.replace(
                existing.unionByName(new_entries, allowMissingColumns=True)
            )
        return self

    def run(self, routes: DataFrame) -> DataFrame:
        rerouted = reroute_entries(self.notebooks.read().select(ENTRY_COLUMNS), routes)
        rerouted = rerouted.withColumn(
            "fate", expr("if(destination = old_destination, 'stayed', 'moved')")
        )
        with self.counting(_filed(rerouted), "fate", ("moved", "stayed")) as df:
            self.notebooks.replace(df)
        return self.notebooks.read()


class NotebookDedupJob(Job):
    """Writes deduplicated entries to the ``fate=kept`` partition and their duplicates to ``fate=removed``."""

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        schema = f"{ENTRIES_SCHEMA}, removed bigint, bytes_removed bigint, fate string, notebook string"
        self.entries = SnapshotTable(
            self.folder / "notebooks", schema, ["fate", "notebook"]
        )

    def run(self, entries: DataFrame) -> DataFrame:
        marked = _filed(mark_duplicate_entries(entries.select(ENTRY_COLUMNS)))
        with self.counting(marked, "fate", ("kept", "removed")) as df:
            self.entries.replace(df)
        return self.entries.read().filter("fate = 'kept'")


class MarkdownExportJob(Job):
    """Exports every notebook as plain Markdown files. Each run commits a new version that replaces the previous one."""

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.versions = NumberedFolders(self.folder / "export")

    def run(
        self, log: DataFrame, routes: DataFrame, existing_entries: DataFrame
    ) -> DataFrame:
        """Export the existing entries followed by those from the log, and return an index of entry locations."""
        log_entries = process_records(
            deduplicate_records(log), routes, self.settings.now()
        ).filter("outcome = 'written'")
        entries = existing_entries.drop("note_id").unionByName(
            log_entries.select("destination", *RECORD_KEY, "entry_text"),
            allowMissingColumns=True,
        )
        # Existing entries have a null topic, so they sort first.
        with_offsets = _filed(
            with_entry_offsets(entries, [*RECORD_KEY, *ENTRY_ORDER])
        ).selectExpr(*_EXPORT_COLUMNS, "entry_text")
        with self.versions.commit() as staging_dir:
            write_markdown(with_offsets, staging_dir / "notebooks").write.parquet(
                (staging_dir / "index").path
            )
        return self.spark.read.schema(with_offsets.drop("entry_text").schema).parquet(
            (self.current() / "index").path
        )

    def current(self) -> Folder:
        """Return the latest export folder. Its ``notebooks`` subfolder contains one folder per notebook."""
        return self.versions.child(self.versions.last_number())


def _filed(entries: DataFrame) -> DataFrame:
    return entries.withColumn("notebook", notebook_folder(col("destination")))
