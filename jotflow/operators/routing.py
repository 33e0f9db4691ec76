"""Consumer logic that routes notes and renders notebook entries, plus routing reports."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from jotflow.functions.markdown import render_entry
from jotflow.functions.records import DEFAULT_CATEGORY, RECORD_KEY
from jotflow.functions.times import utc_date
from jotflow.operators.decoding import decode, decode_notes
from jotflow.operators.offsets import build_offset_bitmaps
from jotflow.operators.relational import first_per_key
from jotflow.session import materialize

# Possible outcomes of processing a record.
OUTCOMES = ("written", "unroutable", "quarantined")


def route_by_category(notes: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the ``destination`` for each category, and a ``route_kind`` of matched, fallback or unroutable.

    Only categories without a route fall back to the default. A route without a destination makes its notes unroutable.
    """
    category_routes = routes.selectExpr(
        "category", "nullif(destination, '') AS own_destination", "true AS has_route"
    )
    default_destination = (
        routes.filter(col("category") == DEFAULT_CATEGORY)
        .selectExpr("nullif(destination, '')")
        .scalar()
    )
    route_kind_sql = "CASE WHEN destination IS NULL THEN 'unroutable' WHEN has_route THEN 'matched' ELSE 'fallback' END"
    return (
        notes.join(category_routes, "category", "left")
        .withColumn(
            "destination",
            when(col("has_route"), col("own_destination")).otherwise(
                default_destination
            ),
        )
        .withColumn("route_kind", expr(route_kind_sql))
        .drop("own_destination", "has_route")
    )


def get_explicit_routes(routes: DataFrame) -> DataFrame:
    """Return the routes that map a category to a notebook, excluding the default route."""
    return routes.filter(
        (col("category") != DEFAULT_CATEGORY) & (col("destination") != "")
    )


def entry_text(run_time: datetime) -> Column:
    """Render a decoded note as a Markdown entry. A missing timestamp defaults to the run time, to the minute."""
    default_timestamp = run_time.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M")
    timestamp = when(col("note_ts") != "", col("note_ts")).otherwise(default_timestamp)
    return render_entry(col("title"), col("content"), col("tags"), timestamp)


def process_records(
    records: DataFrame, routes: DataFrame, run_time: datetime
) -> DataFrame:
    """Decode, route and render records, returning one row per record with its ``outcome``.

    Written records have a destination and entry_text instead of the raw key and value. All others
    keep the raw key and value, and quarantined records also have a reason.
    """
    is_written = expr("outcome = 'written'")
    outcome_sql = """CASE WHEN reason IS NOT NULL THEN 'quarantined'
                      WHEN destination IS NULL THEN 'unroutable' ELSE 'written' END"""
    return (
        route_by_category(decode(records), routes)
        .withColumn("outcome", expr(outcome_sql))
        .select(
            *(name for name in records.columns if name not in ("msg_key", "msg_value")),
            "outcome",
            "reason",
            "note_id",
            when(is_written, col("destination")).alias("destination"),
            when(is_written, entry_text(run_time)).alias("entry_text"),
            when(is_written, lit(run_time)).alias("written_at"),
            when(~is_written, col("msg_key")).alias("msg_key"),
            when(~is_written, col("msg_value")).alias("msg_value"),
        )
    )


def count_consumer_outcomes(log: DataFrame, routes: DataFrame) -> DataFrame:
    """Count the records that a consumer processes and skips, per topic and day."""
    classified = route_by_category(decode(log), routes).withColumns(
        {
            "log_date": utc_date("record_ts"),
            "kind": expr("if(reason IS NULL, route_kind, 'malformed')"),
        }
    )

    def count_records(*kinds: str) -> Column:
        return F.sum(when(col("kind").isin(*kinds), col("records")).otherwise(0))

    return (
        build_offset_bitmaps(classified, ["log_date", "kind"])
        .groupBy("topic", "log_date")
        .agg(
            F.sum("records").alias("records"),
            count_records("malformed").alias("malformed"),
            count_records("unroutable").alias("unroutable"),
            count_records("matched", "fallback").alias("processed"),
            count_records("fallback").alias("fallback"),
        )
    )


def compute_route_coverage(log: DataFrame, routes: DataFrame) -> DataFrame:
    """Return traffic and coverage (routed, dropped, unused or no_route) for each category in the log or routes."""
    notes = decode_notes(log).filter("category IS NOT NULL")
    traffic = materialize(
        build_offset_bitmaps(notes, ["category"], F.max("record_ts").alias("last_seen"))
        .groupBy("category")
        .agg(
            F.sum("records").alias("notes"),
            count_distinct("topic").alias("topics"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    coverage_sql = """CASE WHEN has_route IS NULL THEN 'no_route' WHEN notes IS NULL THEN 'unused'
                       WHEN destination <> '' THEN 'routed' ELSE 'dropped' END"""
    return traffic.join(
        routes.withColumn("has_route", lit(True)), "category", "full"
    ).select(
        "category",
        expr(coverage_sql).alias("coverage"),
        zeroifnull("notes").alias("notes"),
        zeroifnull("topics").alias("topics"),
        "last_seen",
        zeroifnull(col("notes") / traffic.agg(F.sum("notes")).scalar()).alias(
            "note_share"
        ),
    )


def find_misrouted_notes(log: DataFrame, routes: DataFrame) -> DataFrame:
    """Return notes that use the default route but have a tag with an explicit route, with the first such tag."""
    tag_routes = get_explicit_routes(routes).selectExpr(
        "category AS better_tag", "destination AS better_destination"
    )
    candidates = (
        route_by_category(decode_notes(log), routes)
        .filter("route_kind = 'fallback'")
        .select(
            *RECORD_KEY, "category", posexplode("tags").alias("place", "better_tag")
        )
        .join(tag_routes, "better_tag")
    )
    return first_per_key(candidates, RECORD_KEY, ["place"]).selectExpr(
        *RECORD_KEY,
        "category",
        "better_tag",
        "place + 1 AS tag_no",
        "better_destination",
    )
