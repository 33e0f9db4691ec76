"""Profiling reports on the payloads producers send, since topics do not enforce a schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    inline,
    is_valid_utf8,
    map_entries,
    transform_values,
    try_variant_get,
)

from jotflow.functions.json_text import ROOT, is_json, json_type
from jotflow.functions.records import RECORD_KEY
from jotflow.functions.times import SECOND, micros_between, parse_stamp
from jotflow.operators.decoding import decode_notes, value_text
from jotflow.operators.offsets import build_offset_bitmaps
from jotflow.operators.relational import with_computed_columns, with_parsed_json


def profile_json_fields(log: DataFrame) -> DataFrame:
    """Return record and topic counts and first and last seen times per top-level field name and JSON type."""
    payload = value_text()
    fields = try_variant_get("parsed", ROOT, "map<string, variant>")
    field_types = map_entries(
        transform_values(fields, lambda name, value: json_type(value))
    )
    # Most records share a schema, so aggregate by schema before exploding it into fields.
    record_schemas = (
        with_parsed_json(log, payload)
        .filter(is_valid_utf8(payload) & is_json(payload, col("parsed")))
        .select(*RECORD_KEY, "record_ts", field_types.alias("shape"))
    )
    time_range_aggs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    return (
        build_offset_bitmaps(
            record_schemas,
            ["shape"],
            F.min("record_ts").alias("first_seen"),
            F.max("record_ts").alias("last_seen"),
        )
        .select("*", inline("shape").alias("field_name", "json_type"))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("records").alias("records"),
            count_distinct("topic").alias("topics"),
            *time_range_aggs
        )
    )


def find_late_notes(log: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return notes logged more than ``tolerance_seconds`` after ('late') or before ('ahead') their event time."""
    return (
        with_computed_columns(decode_notes(log), stamped_at=parse_stamp(col("note_ts")))
        .withColumn("delay_micros", micros_between("stamped_at", "record_ts"))
        .filter(F.abs("delay_micros") > tolerance_seconds * SECOND)
        .selectExpr(
            *RECORD_KEY,
            "stamped_at",
            "delay_micros",
            "if(delay_micros > 0, 'late', 'ahead') AS kind"
        )
        .distinct()
    )
