"""Render and parse Markdown notebook entries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_extract,
    size,
    split,
    substr,
    substring,
    substring_index,
    translate,
    url_encode,
    when,
)

from jotflow.functions.text import strip

_ENTRY = (
    r"(?s)\A\n## (.*?)\n\n\*([^\n]+)\*\n\n(?:Tags: (#[^\n]*)\n\n)?(?:(.+)\n\n)?---\n\z"
)
_ENTRY_PARTS = ("title", "note_ts", "tag_line", "content")
_TAG_SEPARATOR = ", #"


def render_entry(
    title: Column, content: Column, tags: Column, timestamp: Column
) -> Column:
    """Render an entry as a heading, italic timestamp, optional tag line, body and closing horizontal rule.

    The body is omitted if it is empty or only repeats the title. Nothing is escaped or stripped.
    """
    tag_line = concat(lit("Tags: #"), array_join(tags, _TAG_SEPARATOR))
    return concat_ws(
        "\n\n",
        concat(lit("\n## "), title),
        concat(lit("*"), timestamp, lit("*")),
        when(size(tags) > 0, tag_line),
        when((content != "") & (strip(content) != strip(title)), content),
        lit("---\n"),
    )


def extract_entry_parts(text: Column) -> dict[str, Column]:
    """Extract title, note_ts, tag_line and content from an entry. A malformed entry yields an empty note_ts."""
    # Skip text without a closing rule, where the regex would backtrack at every line of a long input.
    terminated_text = when(text.endswith("\n\n---\n"), text).otherwise("")
    return {
        name: regexp_extract(terminated_text, _ENTRY, group)
        for group, name in enumerate(_ENTRY_PARTS, start=1)
    }


def parse_tag_line(tag_line: Column) -> Column:
    """Split a tag_line from ``extract_entry_parts`` into tags, exactly as written."""
    return when(
        tag_line != "", split(substr(tag_line, lit(2)), _TAG_SEPARATOR)
    ).otherwise(array())


def notebook_folder(destination: Column) -> Column:
    """Build a filesystem-safe folder name that is unique per destination."""
    slug = translate(
        url_encode(substring_index(destination, "/", -1)), "%*+._", "-----"
    )
    return concat_ws("-", substring(slug, 1, 48), md5(destination))
