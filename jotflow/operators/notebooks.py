"""Parse, reroute, deduplicate and index the entries in notebooks, which are the system of record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lit, struct, when

from jotflow.functions.markdown import extract_entry_parts, parse_tag_line
from jotflow.functions.records import DEFAULT_CATEGORY, byte_length
from jotflow.operators.ordered import Ordered, row_number, running_sum
from jotflow.operators.routing import route_by_category
from jotflow.operators.skew import join_lookup
from jotflow.session import materialize

ENTRY_ORDER = ["written_at", "entry_id"]


def parse_entries(entries: DataFrame) -> DataFrame:
    """Add an ``intact`` flag and the parsed title, note_ts, tags and content, which are null for malformed entries."""
    parsed = entries.withColumns(extract_entry_parts(col("entry_text"))).withColumn(
        "tags", parse_tag_line(col("tag_line"))
    )
    is_intact = col("note_ts") != ""
    fields = {
        name: when(is_intact, col(name))
        for name in ("title", "note_ts", "tags", "content")
    }
    return parsed.withColumns({"intact": is_intact, **fields}).drop("tag_line")


def reroute_entries(entries: DataFrame, routes: DataFrame) -> DataFrame:
    """Reroute each entry by its first tag. Malformed and unroutable entries keep their current destination."""
    categorized = (
        parse_entries(entries)
        .withColumn(
            "category",
            when(col("intact"), coalesce(get("tags", 0), lit(DEFAULT_CATEGORY))),
        )
        .withColumnRenamed("destination", "old_destination")
    )
    return (
        route_by_category(categorized, routes)
        .withColumn(
            "destination",
            expr("coalesce(if(intact, destination, NULL), old_destination)"),
        )
        .select(*entries.columns, "category", "old_destination")
    )


def mark_duplicate_entries(entries: DataFrame) -> DataFrame:
    """Set ``fate`` to 'kept' or 'removed', and add the count and total bytes of each kept entry's removed duplicates.

    Within a notebook, entries are duplicates if they share a note_id, or have no note_id and identical text.
    """
    keyed = entries.withColumn(
        "note",
        struct(
            "destination",
            "note_id",
            expr("if(note_id IS NULL, sha2(entry_text, 256), NULL) AS text"),
        ),
    )
    size = byte_length("entry_text")
    duplicate_groups = (
        keyed.groupBy("note")
        .agg(
            F.min(struct(*ENTRY_ORDER, size.alias("size"))).alias("first"),
            count("*").alias("copies"),
            F.sum(size).alias("all_bytes"),
        )
        .filter("copies > 1")
    )
    return join_lookup(
        keyed, materialize(duplicate_groups), ["note"], "left", spread_by="entry_id"
    ).selectExpr(
        *entries.columns,
        "if(entry_id <> first.entry_id, 'removed', 'kept') AS fate",
        "if(entry_id = first.entry_id, copies - 1, 0) AS removed",
        "if(entry_id = first.entry_id, all_bytes - first.size, 0) AS bytes_removed",
    )


def number_entries(entries: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add entry_no, each entry's row number within its notebook. Scales to notebooks of any size."""
    return Ordered(entries, ["destination"], order_by).add(entry_no=row_number()).rows()


def with_entry_offsets(
    entries: DataFrame, order_by: Sequence[str], within: str = "destination"
) -> DataFrame:
    """Add each entry's entry_no, start_byte and entry_bytes within its notebook. The input is evaluated only once."""
    entries_with_size = materialize(
        entries.withColumn("entry_bytes", byte_length("entry_text"))
    )
    return (
        Ordered(entries_with_size, [within], order_by)
        .add(entry_no=row_number(), end_byte=running_sum("entry_bytes"))
        .rows()
        .withColumn("start_byte", expr("end_byte - entry_bytes"))
        .drop("end_byte")
    )
