"""Split Markdown notebooks back into entries.

Notebooks are processed line by line, with running aggregates providing context from preceding lines.
This distributes a notebook of any size across many tasks and makes the result independent of file boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    left,
    length,
    lit,
    posexplode,
    replace,
    sort_array,
    split,
    struct,
    when,
)

from jotflow.functions.records import byte_length
from jotflow.operators.ordered import Ordered, Lag, running_max, running_sum
from jotflow.operators.skew import join_lookup
from jotflow.session import materialize

_LINE_KEY = ["destination", "line_no"]


def split_into_entries(files: DataFrame) -> DataFrame:
    """Split notebook_files rows into each notebook's entries, with entry_no, start_byte, entry_text and entry_id.

    Each timestamp line is matched to a heading after the previous timestamp: the last one preceded by a horizontal
    rule and a blank line, or otherwise the last one. An entry starts at the line ending before a matched heading.
    Every byte is preserved, and entry IDs are unique and increase within a notebook.
    """
    lines = materialize(_assign_headings(materialize(_split_into_lines(files))))
    boundaries = lines.filter("heading_no IS NOT NULL").selectExpr(
        "destination", "heading_no AS line_no", "true AS is_cut"
    )
    entries = (
        Ordered(
            lines.drop("heading_no").join(boundaries, _LINE_KEY, "left"),
            ["destination"],
            ["line_no"],
            like=lines,
        )
        .add(cuts=running_sum(expr("int(is_cut AND start_byte > 0)")))
        .rows()
        .groupBy("destination", (col("cuts") + 1).alias("entry_no"))
        .agg(
            F.min("start_byte").alias("start_byte"),
            _concat_ordered("text", "line_no").alias("entry_text"),
        )
    )
    sizes = materialize(
        files.groupBy("destination").agg(F.sum(byte_length("file_text")).alias("size"))
    )
    cumulative_sizes = Ordered(
        sizes.withColumn("shelf", lit(0)), ["shelf"], ["destination"]
    ).add(end=running_sum("size"))
    first_ids = materialize(
        cumulative_sizes.rows().selectExpr("destination", "end - size AS first_id")
    )
    joined = join_lookup(
        entries, first_ids, ["destination"], spread_by="entry_no", like=lines
    )
    return joined.selectExpr(*entries.columns, "first_id + start_byte AS entry_id")


def _split_into_lines(files: DataFrame) -> DataFrame:
    """Split files into lines numbered per notebook, keeping line endings. Only file-boundary lines are shuffled."""
    non_empty_files = files.filter("file_text <> ''")
    newline_count = byte_length("file_text") - byte_length(
        replace("file_text", lit("\n"))
    )
    fragments = (
        Ordered(
            non_empty_files.withColumn("feeds", newline_count),
            ["destination"],
            ["part_no", "file_id"],
            like=files,
        )
        .add(last_line=running_sum("feeds"))
        .rows()
        .select("*", posexplode(split("file_text", "\n")).alias("place", "body"))
        .withColumn("line_no", expr("last_line - feeds + place"))
        .withColumn("text", expr(r"if(place < feeds, body || '\n', body)"))
    )
    at_file_boundary = expr("place = 0 OR place = feeds")
    boundary_lines = (
        fragments.filter(at_file_boundary)
        .groupBy(_LINE_KEY)
        .agg(_concat_ordered("text", "part_no", "file_id").alias("text"))
    )
    return (
        fragments.filter(~at_file_boundary)
        .select(*_LINE_KEY, "text")
        .union(boundary_lines)
    )


def _assign_headings(lines: DataFrame) -> DataFrame:
    """Move each line ending to the start of the next line, and assign each timestamp line its heading_no."""
    text, body = col("text"), col("body")
    ending = (
        when(text.endswith("\r\n"), "\r\n")
        .when(text.endswith("\n"), "\n")
        .otherwise("")
    )
    line_parts = lines.withColumn("ending", ending).withColumn(
        "body", left(text, length(text) - length("ending"))
    )
    is_timestamp = body.rlike(r"\A\*[0-9]{4}-[0-9]{2}-[0-9]{2}") & body.endswith("*")
    is_heading, follows_rule = body.startswith("## "), expr(
        "rule = line_no - 2 AND blank = line_no - 1"
    )

    def last_matching_line_no(condition: Column) -> Column:
        return running_max(when(condition, col("line_no")))

    return (
        Ordered(
            line_parts.withColumn("is_stamp", is_timestamp),
            ["destination"],
            ["line_no"],
            like=lines,
        )
        .add(
            before=Lag(struct("ending", "is_stamp")),
            end_byte=running_sum(byte_length(text)),
            rule=last_matching_line_no(body == "---"),
            blank=last_matching_line_no(body == ""),
        )
        .add(
            heading=last_matching_line_no(is_heading),
            preferred=last_matching_line_no(is_heading & follows_rule),
            since=last_matching_line_no(expr("before.is_stamp IS NOT FALSE")),
        )
        .rows()
        .selectExpr(
            *_LINE_KEY,
            "concat_ws('', before.ending, body) AS text",
            "end_byte - octet_length(concat_ws('', before.ending, body, ending)) AS start_byte",
            "CASE WHEN NOT is_stamp THEN NULL WHEN preferred >= since THEN preferred"
            " WHEN heading >= since THEN heading END AS heading_no",
        )
    )


def _concat_ordered(text_column: str, *order_by: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(*order_by, text_column)))[text_column], ""
    )
