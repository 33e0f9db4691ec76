"""Strict JSON parsing and ASCII-only JSON serialization.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
parsed as the first element of an array, with the input's hash appended as a sentinel. The sentinel
ends up as the second element only if the input was exactly one JSON value.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    replace,
    schema_of_variant,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from jotflow.functions.json_repair import within_limits

# JSON path of the input value in the result of parse_with_sentinel.
ROOT = "$[0]"

_UNPAIRED_SURROGATE = r"(?i)\\ud(?:[89ab]..(?!\\ud[c-f])|[c-f](?<![^\\]\\ud[89ab].{6}))"


def parse_with_sentinel(text: Column) -> Column:
    """Parse text into a variant with the value at ``ROOT``. Validate the result with ``is_json``."""
    return _try_parse_wrapped(text, xxhash64(text))


def reparse_with_repair(text: Column, parsed: Column) -> Column:
    """Repair a ``parse_with_sentinel`` result with ``within_limits``. The UDF only sees rejected or corrupted text."""
    has_unpaired_surrogate = (
        text.contains("\\ud") | text.contains("\\uD")
    ) & text.rlike(_UNPAIRED_SURROGATE)
    text_to_repair = when(
        parsed.isNull() | has_unpaired_surrogate, try_validate_utf8(text)
    )
    repaired = arrow_udf(_repair_json_batch, StringType())(text_to_repair)
    return coalesce(_try_parse_wrapped(repaired, xxhash64(text)), parsed)


def is_json(text: Column, parsed: Column) -> Column:
    """Check whether the text is exactly one RFC 8259 value. Never returns null."""
    return try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(xxhash64(text))


def is_object(text: Column) -> Column:
    """Check whether the text is a JSON object. Assumes valid JSON."""
    return btrim(substring_index(text, "{", 1), lit(" \t\r\n")) == ""


def type_at(value: Column, path: str) -> Column:
    """Return the Spark type name at a path: 'VOID' for a JSON null, or null if the path is missing."""
    return schema_of_variant(try_variant_get(value, path, "variant"))


def string_at(value: Column, path: str) -> Column:
    """Return the string at a path, or null for other types. Any value casts to string, but only strings to binary."""
    return try_variant_get(value, path, "binary").cast("string")


def strings_at(value: Column, path: str) -> Column:
    """Return the array at a path, with non-string elements replaced by null."""
    return try_variant_get(value, path, "array<binary>").cast("array<string>")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant: string, number, boolean, null, array or object."""
    type_name = lower(substring_index(schema_of_variant(value), "<", 1))
    is_json_type_name = type_name.isin("string", "boolean", "array", "object")
    return (
        when(is_json_type_name, type_name)
        .when(type_name == "void", "null")
        .otherwise("number")
    )


def to_ascii_json_object(**members: Column) -> Column:
    """Serialize a JSON object as printable ASCII, with one space after each colon and comma.

    Each member must be JSON text from ``to_ascii_json_string`` or ``to_ascii_json_array``.
    """
    parts = [concat(lit(f'"{name}": '), value) for name, value in members.items()]
    return concat(lit("{"), concat_ws(", ", *parts), lit("}"))


def to_ascii_json_string(text: Column) -> Column:
    """Serialize text as a quoted JSON string."""
    return btrim(_to_ascii_json(array(text)), lit("[]"))


def to_ascii_json_array(items: Column) -> Column:
    """Serialize an array of strings as a JSON array. The strings must not contain commas."""
    return replace(_to_ascii_json(items), lit(","), lit(", "))


def normalize_escapes(text: Column) -> Column:
    r"""Lowercase the hex digits of every \uXXXX escape, and escape the DEL character."""
    tokens = regexp_extract_all(text, lit(r"[^\\]+|\\u....|\\."), 0)
    normalized = transform(
        tokens,
        lambda token: when(token.startswith("\\u"), lower(token)).otherwise(token),
    )
    escaped = when(text.contains("\\u"), array_join(normalized, "")).otherwise(text)
    return replace(escaped, lit("\x7f"), lit("\\u007f"))


def _to_ascii_json(items: Column) -> Column:
    return to_json(items, {"writeNonAsciiCharacterAsCodePoint": "true"})


def _try_parse_wrapped(text: Column, sentinel: Column) -> Column:
    return try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )


def _repair_json_batch(texts: pa.Array) -> pa.Array:
    repaired = pa.array(map(within_limits, texts.drop_null().to_pylist()), texts.type)
    return pc.replace_with_mask(texts, texts.is_valid(), repaired)
