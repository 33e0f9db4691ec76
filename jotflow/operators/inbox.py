"""Producer transformations that convert inbox tasks into messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from jotflow.functions.json_text import (
    to_ascii_json_object,
    to_ascii_json_string,
    to_ascii_json_array,
    normalize_escapes,
)
from jotflow.functions.records import DEFAULT_CATEGORY, byte_length, record_size
from jotflow.functions.text import hashtags, or_empty, strip, without_hashtags
from jotflow.functions.times import format_timestamp
from jotflow.operators.relational import with_computed_columns
from jotflow.operators.skew import join_lookup

# The value of a published note's "source" field.
NOTE_SOURCE = "google_tasks"

# Possible producer outcomes for an open task.
OUTCOMES = ("published", "skipped", "rejected")


def is_open() -> Column:
    """Check whether a task is neither completed nor hidden. Nulls count as not completed and not hidden."""
    return expr("status IS DISTINCT FROM 'completed' AND hidden IS NOT TRUE")


def task_text() -> Column:
    """Concatenate a task's title and notes, separated by a space."""
    return concat(or_empty("title"), lit(" "), or_empty("notes"))


def is_empty_task(clean_text: Column) -> Column:
    """Check whether a task has no content. Notes that contain only tags still count as content."""
    return (strip(or_empty("notes")) == "") & (clean_text == "")


def choose_inboxes(task_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the list_id of each account's first list titled exactly ``list_name``, or null if it has none."""
    candidate = when(col("title") == list_name, struct("list_position", "list_id"))
    return task_lists.groupBy("account_id").agg(
        F.min(candidate)["list_id"].alias("list_id")
    )


def find_missing_inboxes(task_lists: DataFrame, list_name: str) -> DataFrame:
    """Return accounts without an inbox, each with its first list whose title differs only in case or whitespace."""

    def normalize_title(title: Column) -> Column:
        return lower(regexp_replace(title, r"(?U)\s+", ""))

    title = col("title")
    near_match = when(
        normalize_title(title) == normalize_title(lit(list_name)),
        struct("list_position", "list_id", "title"),
    )
    return (
        task_lists.groupBy("account_id")
        .agg(
            count("*").alias("lists"),
            count_if(title == list_name).alias("exact"),
            F.min(near_match).alias("similar"),
        )
        .filter("exact = 0")
        .selectExpr(
            "account_id",
            "lists",
            "similar.list_id AS similar_list_id",
            "similar.title AS similar_title",
        )
    )


def filter_inbox_tasks(
    tasks: DataFrame, task_lists: DataFrame, list_name: str
) -> DataFrame:
    """Filter to tasks that belong to an inbox list and add the inbox's account_id."""
    inboxes = choose_inboxes(task_lists.filter(col("title") == list_name), list_name)
    return join_lookup(tasks, inboxes, ["list_id"], spread_by="task_id")


def open_tasks(task_lists: DataFrame, tasks: DataFrame, list_name: str) -> DataFrame:
    """Return the open tasks from all inboxes, deduplicated by task_id."""
    return filter_inbox_tasks(
        tasks.filter(is_open()), task_lists, list_name
    ).dropDuplicates(["task_id"])


def with_tags(df: DataFrame, text: Column) -> DataFrame:
    """Add the text's hashtags as ``tags``, the first tag as ``category``, and the tag-free ``clean_text``."""
    return df.withColumn("tags", hashtags(text)).withColumns(
        {"category": get("tags", 0), "clean_text": without_hashtags(text)}
    )


def build_notes(tasks: DataFrame) -> DataFrame:
    """Convert each task into note fields, using ingest_ts as the timestamp. Other columns pass through."""
    tagged = with_computed_columns(
        tasks, tags=hashtags(task_text()), clean_text=without_hashtags(task_text())
    )
    clean_text = col("clean_text")
    fields = _note_fields(col("tags"), clean_text) | {
        "is_empty": is_empty_task(clean_text)
    }
    return tagged.withColumns(fields).drop("notes", "clean_text")


def encode_notes(notes: DataFrame, max_bytes: int) -> DataFrame:
    """Serialize each note to msg_key and msg_value strings, and add size_bytes and the producer outcome."""
    raw_json = _serialize_note(
        *map(col, ("title", "content", "category", "tags", "note_ts"))
    )
    serialized = notes.withColumns({"msg_key": col("category"), "draft": raw_json})
    encoded = with_computed_columns(
        serialized, msg_value=normalize_escapes(col("draft"))
    )
    outcome = _outcome(col("is_empty"), record_size() > max_bytes)
    return encoded.withColumns({"size_bytes": record_size(), "outcome": outcome}).drop(
        "draft", "is_empty"
    )


def complete_tasks(tasks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Mark open tasks that were published or skipped as completed. Expects one outcome per task_id."""
    return (
        tasks.dropDuplicates(["task_id"])
        .drop("outcome")
        .join(outcomes, "task_id", "left")
        .withColumn(
            "outcome", coalesce(when(is_open(), col("outcome")), lit("untouched"))
        )
        .withColumn(
            "status",
            expr("if(outcome IN ('published', 'skipped'), 'completed', status)"),
        )
    )


def producer_counts(
    task_lists: DataFrame, tasks: DataFrame, list_name: str, max_bytes: int
) -> DataFrame:
    """Return each account's inbox and the outcome counts that a producer run would yield for its open tasks."""
    tags = hashtags(task_text())
    clean_text = without_hashtags(task_text())
    fields = _note_fields(tags, clean_text)
    size = byte_length(fields["category"]) + byte_length(
        normalize_escapes(_serialize_note(**fields))
    )
    # Text appears at most five times per message and escaping expands it at most 6x, so only long tasks need encoding.
    size_upper_bound = (
        30 * (byte_length("title") + byte_length("notes") + byte_length("task_id"))
        + 256
    )
    outcome = _outcome(
        is_empty_task(clean_text), (size_upper_bound > max_bytes) & (size > max_bytes)
    )
    counts = (
        filter_inbox_tasks(tasks.filter(is_open()), task_lists, list_name)
        .select(
            "task_id",
            "account_id",
            outcome.alias("outcome"),
            (F.size(tags) == 0).alias("is_untagged"),
        )
        .distinct()
        .groupBy("account_id")
        .agg(
            count("*").alias("open_tasks"),
            *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES),
            expr("count_if(outcome = 'published' AND is_untagged) AS untagged"),
        )
    )
    accounts = choose_inboxes(task_lists, list_name).withColumnRenamed(
        "list_id", "inbox_id"
    )
    return accounts.join(counts, "account_id", "left").fillna(0)


def _note_fields(tags: Column, clean_text: Column) -> dict[str, Column]:
    return {
        "title": when(clean_text == "", "Untitled").otherwise(clean_text),
        "content": strip(or_empty("notes")),
        "category": coalesce(get(tags, 0), lit(DEFAULT_CATEGORY)),
        "tags": tags,
        "note_ts": format_timestamp("ingest_ts"),
    }


def _serialize_note(
    title: Column, content: Column, category: Column, tags: Column, note_ts: Column
) -> Column:
    """Serialize a note to JSON. Apply ``normalize_escapes`` to the result to get the wire format."""
    return to_ascii_json_object(
        title=to_ascii_json_string(title),
        content=to_ascii_json_string(content),
        category=to_ascii_json_string(category),
        tags=to_ascii_json_array(tags),
        source=to_ascii_json_string(lit(NOTE_SOURCE)),
        timestamp=to_ascii_json_string(note_ts),
        google_task_id=to_ascii_json_string(col("task_id")),
    )


def _outcome(is_empty: Column, is_oversized: Column) -> Column:
    return (
        when(is_empty, "skipped").when(is_oversized, "rejected").otherwise("published")
    )
