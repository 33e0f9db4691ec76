"""Parse raw task service responses and upsert them into the task table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    is_variant_null,
    lit,
    posexplode,
    transform,
    try_variant_get,
    when,
)

from jotflow.functions.json_text import ROOT, is_json, is_object, string_at, type_at
from jotflow.functions.times import parse_service_time
from jotflow.operators.inbox import filter_inbox_tasks, is_open
from jotflow.operators.relational import (
    first_per_key,
    last_per_key,
    with_computed_columns,
    with_parsed_json,
)

TASK_FIELDS = ["task_id", "list_id", "title", "notes", "status", "hidden", "updated_at"]
POLL_ORDER = ["fetched_at", "poll_id", "item_no"]
PARSE_STATUSES = ("ok", "bad_item", "bad_body")

# Expected types of the item fields that may be missing or null.
_OPTIONAL_FIELD_TYPES = {
    "title": "STRING",
    "notes": "STRING",
    "status": "STRING",
    "hidden": "BOOLEAN",
}


def parse_responses(polls: DataFrame) -> DataFrame:
    """Parse each response into one row per item (verdict 'ok' or 'bad_item'), or one 'bad_body' row with item_no -1.

    Task fields are set only on 'ok' rows. Invalid items keep their JSON in raw_item. raw_body is set
    only on a poll's first invalid row, to avoid duplicating a large body for every invalid item.
    """
    body = col("body")
    parsed = col("parsed")
    item = col("item")
    items_field = try_variant_get(parsed, f"{ROOT}.items", "variant")
    is_valid_body = (
        is_json(body, parsed)
        & is_object(body)
        & type_at(parsed, f"{ROOT}.error").isNull()
        & (
            col("items").isNotNull()
            | items_field.isNull()
            | is_variant_null(items_field)
        )
    )
    responses = with_parsed_json(polls, body)
    responses = with_computed_columns(
        responses, items=try_variant_get(parsed, f"{ROOT}.items", "array<variant>")
    )
    responses = with_computed_columns(
        responses, readable=is_valid_body, sound=transform("items", _is_valid_task)
    )
    exploded_items = (
        with_computed_columns(responses, first_bad=array_position("sound", False) - 1)
        .select(
            "*",
            posexplode(expr("if(readable, items, array(NULL))")).alias("place", "item"),
        )
        .withColumn(
            "verdict",
            expr("if(readable, if(get(sound, place), 'ok', 'bad_item'), 'bad_body')"),
        )
    )
    fields = {
        "task_id": try_variant_get(item, "$.id", "string"),
        **{
            name: try_variant_get(item, f"$.{name}", data_type)
            for name, data_type in _OPTIONAL_FIELD_TYPES.items()
        },
        "updated_at": parse_service_time(try_variant_get(item, "$.updated", "string")),
    }
    return exploded_items.select(
        "poll_id",
        expr("if(readable, place, -1) AS item_no"),
        "list_id",
        "verdict",
        *(
            when(col("verdict") == "ok", value).alias(name)
            for name, value in fields.items()
        ),
        "fetched_at",
        expr("if(verdict = 'bad_item', to_json(item), NULL) AS raw_item"),
        expr("if(NOT readable OR place = first_bad, body, NULL) AS raw_body"),
    )


def get_first_seen_tasks(
    responses: DataFrame, task_lists: DataFrame, list_name: str
) -> DataFrame:
    """Return each task as first seen open in an inbox, with that poll's fetch time as ingest_ts."""
    open_tasks = filter_inbox_tasks(
        responses.filter("verdict = 'ok'").filter(is_open()), task_lists, list_name
    )
    open_tasks = open_tasks.select(
        "task_id", *POLL_ORDER, "account_id", "title", "notes"
    )
    return first_per_key(open_tasks, ["task_id"], POLL_ORDER).withColumnRenamed(
        "fetched_at", "ingest_ts"
    )


def export_to_task_versions(tasks: DataFrame) -> DataFrame:
    """Convert the task export to the initial state for ``merge_versions``, which also deduplicates it."""
    return tasks.select(*TASK_FIELDS).withColumn("merge_result", lit("kept"))


def merge_versions(existing_versions: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert polled tasks, keeping the latest version of each. Ties prefer the exported row, then the latest polled.

    The selected row retains its ``POLL_ORDER`` columns, so the merge is idempotent and polls can be
    applied in any order. merge_result is relative to the export: 'kept', 'updated' or 'inserted'.
    """
    polled_versions = responses.filter("verdict = 'ok'").select(
        *TASK_FIELDS, *POLL_ORDER
    )
    all_versions = existing_versions.unionByName(
        polled_versions, allowMissingColumns=True
    )
    latest_versions = last_per_key(
        all_versions.withColumn("is_export", expr("merge_result <=> 'kept'")),
        ["task_id"],
        ["updated_at", "is_export", *POLL_ORDER],
        expr("bool_or(merge_result IN ('kept', 'updated')) AS was_exported"),
    )
    result_sql = "CASE WHEN is_export THEN 'kept' WHEN was_exported THEN 'updated' ELSE 'inserted' END AS merge_result"
    return latest_versions.selectExpr(*TASK_FIELDS, result_sql, *POLL_ORDER)


def _is_valid_task(item: Column) -> Column:
    is_valid = coalesce(string_at(item, "$.id") != "", lit(False))
    for name, data_type in _OPTIONAL_FIELD_TYPES.items():
        is_valid &= coalesce(type_at(item, f"$.{name}"), lit("VOID")).isin(
            data_type, "VOID"
        )
    return is_valid
