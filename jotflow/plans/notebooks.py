"""Queries for notebook maintenance and route coverage."""

from pyspark.sql import DataFrame, SparkSession

from jotflow.jobs.notebook_upkeep import (
    MarkdownExportJob,
    NotebookDedupJob,
    NotebookImportJob,
    NoteRecoveryJob,
    Refiling,
)
from jotflow.operators import routing
from jotflow.plans import AS_OF_CAPTURE
from jotflow.settings import Settings
from jotflow.sources.tables import Tables


def import_notebook_files(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Losslessly split the existing Markdown notebooks into entries and return them."""
    entries = NotebookImportJob(spark, settings).run(
        Tables(spark, data_dir).notebook_files(settings.notebooks)
    )
    return entries.select(
        "destination", "entry_no", "start_byte", "entry_text", "intact"
    )


def export_notebook_files(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Export each notebook to Markdown files, and return every entry's number, byte range and digest."""
    inputs = Tables(spark, data_dir).read("topic_log", "routes", "notebook_entries")
    return MarkdownExportJob(spark, settings).run(*inputs).drop("notebook")


def parse_notebook_entries(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Parse Markdown entries into structured notes, quarantine the corrupt entries, and return both."""
    notes = NoteRecoveryJob(spark, settings).run(
        Tables(spark, data_dir)["notebook_entries"]
    )
    return notes.selectExpr(
        "entry_id",
        "destination",
        "state = 'intact' AS intact",
        "title",
        "note_ts",
        "array_join(tags, ',') AS tags",
        "content",
    )


def refile_notebook_entries(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Reroute existing entries using the current routes, and return each entry's old and new destination."""
    entries, routes = Tables(spark, data_dir).read("notebook_entries", "routes")
    rerouted = Refiling(spark, settings).start_from(entries).run(routes)
    return rerouted.selectExpr(
        "entry_id",
        "category",
        "old_destination",
        "destination",
        "destination <> old_destination AS moved",
    )


def dedup_notebook_entries(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Remove duplicate notebook entries caused by redelivery, and return the retained entries."""
    deduplicated = NotebookDedupJob(spark, settings).run(
        Tables(spark, data_dir)["notebook_entries"]
    )
    return deduplicated.select(
        "entry_id", "destination", "note_id", "removed", "bytes_removed"
    )


def route_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Compare routes with actual traffic to find unrouted categories, routes that drop notes and unused routes."""
    return routing.compute_route_coverage(
        *Tables(spark, data_dir).read("topic_log", "routes")
    )


def misrouted_notes(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Find notes routed to the default notebook even though one of their tags has its own notebook."""
    return routing.find_misrouted_notes(
        *Tables(spark, data_dir).read("topic_log", "routes")
    )
