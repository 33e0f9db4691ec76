"""Decode message bytes into typed notes. All transformations are row-wise and support batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    is_valid_utf8,
    isnull,
    length,
    lit,
    nullif,
    try_variant_get,
    when,
)

from jotflow.functions.json_text import (
    ROOT,
    is_json,
    is_object,
    string_at,
    strings_at,
    type_at,
)
from jotflow.functions.records import DEFAULT_CATEGORY
from jotflow.operators.relational import with_computed_columns, with_parsed_json

# Validation failure reasons, in the order they are checked.
INVALID_REASONS = ("null_value", "bad_utf8", "bad_json", "not_object", "bad_field")

_TEXT_FIELDS = {
    "title": "title",
    "content": "content",
    "category": "category",
    "note_ts": "timestamp",
}


def value_text() -> Column:
    return col("msg_value").cast("string")


def payload_field(name: str, data_type: str = "string") -> Column:
    """Extract a top-level field from a validated record's payload and cast it to a Spark type."""
    return try_variant_get("parsed", f"{ROOT}.{name}", data_type)


def payload_field_type(name: str) -> Column:
    """Return the type of a top-level payload field, as reported by ``type_at``."""
    return type_at(col("parsed"), f"{ROOT}.{name}")


def validate(records: DataFrame) -> DataFrame:
    """Add ``reason``: the record's first validation failure, or null for a valid note.

    Also adds the payload fields extracted during validation. Each is null unless it has the expected type.
    """
    value = value_text()
    key = col("msg_key").cast("string")
    parsed = col("parsed")
    text_fields = {
        column: string_at(parsed, f"{ROOT}.{name}")
        for column, name in _TEXT_FIELDS.items()
    }

    def has_invalid_type(column: str, *allowed_types: str) -> Column:
        """Check a field's type only if extraction failed. A missing field yields null and passes validation."""
        return when(
            isnull(column),
            ~payload_field_type(_TEXT_FIELDS.get(column, column)).isin(*allowed_types),
        )

    has_invalid_field = (
        has_invalid_type("title", "STRING")
        | has_invalid_type("content", "STRING")
        | has_invalid_type("category", "VOID")
        | has_invalid_type("note_ts", "VOID")
        | has_invalid_type("tags", "VOID")
        | expr("size(tags) > 0 AND get(sort_array(tags), 0) IS NULL")
    )
    reason = (
        when(value.isNull(), "null_value")
        .when(~is_valid_utf8(value) | ~is_valid_utf8(key), "bad_utf8")
        .when(~is_json(value, parsed), "bad_json")
        .when(~is_object(value), "not_object")
        .when(has_invalid_field, "bad_field")
    )
    extracted = with_computed_columns(
        with_parsed_json(records, value),
        **text_fields,
        tags=strings_at(parsed, f"{ROOT}.tags"),
    )
    return with_computed_columns(extracted, reason=reason)


def decode(records: DataFrame) -> DataFrame:
    """Add ``reason`` and the note fields. The note fields are all null for a malformed record."""
    is_valid = isnull("reason")
    return validate(records).withColumns(
        {name: when(is_valid, value) for name, value in _note_fields().items()}
    )


def decode_notes(records: DataFrame) -> DataFrame:
    """Filter to valid records and add note_id, title, content, category, tags and note_ts."""
    return validate(records).filter("reason IS NULL").withColumns(_note_fields())


def _note_fields() -> dict[str, Column]:
    def get_non_empty_id(name: str) -> Column:
        return nullif(string_at(col("parsed"), f"{ROOT}.{name}"), lit(""))

    # Fall back to the message key only if the category is missing. A null or empty category is preserved.
    fallback_category = when(
        length("msg_key") > 0, col("msg_key").cast("string")
    ).otherwise(DEFAULT_CATEGORY)
    return {
        "note_id": coalesce(get_non_empty_id("google_task_id"), get_non_empty_id("id")),
        "title": expr("coalesce(title, 'Untitled')"),
        "content": expr("coalesce(content, '')"),
        "category": coalesce(
            "category", when(payload_field_type("category").isNull(), fallback_category)
        ),
        "tags": expr("coalesce(tags, array())"),
        "note_ts": col("note_ts"),
    }
