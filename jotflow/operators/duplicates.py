"""Detect, group and remove duplicate notes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from jotflow.functions.records import ARRIVAL_ORDER, RECORD_KEY, note_key
from jotflow.operators.decoding import decode_notes
from jotflow.operators.graph import connected_components, link_within_groups
from jotflow.operators.relational import first_per_key
from jotflow.operators.skew import join_lookup
from jotflow.session import materialize


def deduplicate_notes(log: DataFrame) -> DataFrame:
    """Return the earliest record and copy count of each note. Notes are matched by ID, never by payload."""
    notes = (
        decode_notes(log)
        .select(*ARRIVAL_ORDER, "note_id", "title", "category")
        .distinct()
    )
    aggregates = count("*").alias("copies"), F.max("record_ts").alias("last_ts")
    first_records = first_per_key(
        notes.withColumn("note_key", note_key()),
        ["note_key"],
        ARRIVAL_ORDER,
        *aggregates,
    )
    return first_records.select(
        *RECORD_KEY, "note_id", "title", "category", "copies", "last_ts"
    )


def with_entry_key(deliveries: DataFrame) -> DataFrame:
    """Add ``entry_key``, a deduplication key that uniquely identifies a (notebook, note) pair.

    A record that is not written has no destination, so it is identified by its record key instead.
    """
    is_keyed_by_id = expr("note_id IS NOT NULL AND destination IS NOT NULL")
    return deliveries.withColumn(
        "entry_key",
        struct(
            "destination",
            "note_id",
            when(~is_keyed_by_id, struct(*RECORD_KEY)).alias("place"),
        ),
    )


def duplicate_note_groups(log: DataFrame) -> DataFrame:
    """Group records within a topic that are transitively linked by matching IDs or matching title and content.

    Only records in groups of two or more are returned, each with its group's first record and size.
    """
    # ID and text hashes are the nodes of a graph, and a record that has both is an edge between them.
    text_hash = unhex(sha2(to_json(struct("topic", "title", "content")), 256))
    id_hash = unhex(sha2(to_json(struct("topic", "note_id")), 256))
    records = materialize(
        decode_notes(log)
        .select(
            *ARRIVAL_ORDER,
            "note_id",
            when(~col("title").isin("", "Untitled"), text_hash).alias("bucket"),
        )
        .distinct()
        .withColumn(
            "node", when(isnotnull("note_id"), id_hash).otherwise(col("bucket"))
        )
    ).filter("node IS NOT NULL")
    components = connected_components(
        link_within_groups(
            records.filter("bucket IS NOT NULL").select("bucket", "node")
        )
    )
    labeled = join_lookup(
        records, components, ["node"], "left", spread_by="record_offset"
    )
    labeled = materialize(
        labeled.selectExpr(
            *ARRIVAL_ORDER, "note_id", "coalesce(component, node) AS component"
        )
    )
    duplicate_groups = (
        labeled.groupBy("component")
        .agg(
            F.min(struct("record_ts", "partition_no", "record_offset")).alias("first"),
            count("*").alias("group_size"),
            count_distinct("note_id").alias("group_ids"),
        )
        .filter("group_size >= 2")
    )
    return join_lookup(
        labeled, duplicate_groups, ["component"], spread_by="record_offset"
    ).selectExpr(
        *RECORD_KEY,
        "first.partition_no AS first_partition",
        "first.record_offset AS first_offset",
        "group_size",
        "group_ids",
    )
