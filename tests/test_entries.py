"""Tests for routing, rendering and parsing entries. The malformed entries are synthetic."""

import random

from jotflow.functions.markdown import notebook_folder
from jotflow.operators.notebooks import parse_entries
from jotflow.operators.routing import process_records, route_by_category
from tests.helpers import (
    ROUTES,
    timestamp_at,
    apply_column_function,
    make_df,
    make_record,
    collect_sorted_rows,
)


def enumerate_parses(text):
    """Yield every valid parse of an entry, ordered by shortest title, then tagged before untagged."""
    if not text.startswith("\n## "):
        return
    for title_end in range(4, len(text)):
        timestamp, _, rest = text[title_end + 3 :].partition("\n")
        if (
            text.startswith("\n\n*", title_end)
            and len(timestamp) > 1
            and timestamp.endswith("*")
            and rest.startswith("\n")
        ):
            line, _, after_line = rest[1:].partition("\n")
            has_tag_line = line.startswith("Tags: #") and after_line.startswith("\n")
            tagged_parses = (
                [(line[7:].split(", #"), after_line[1:])] if has_tag_line else []
            )
            for tags, tail in [*tagged_parses, ([], rest[1:])]:
                if tail == "---\n" or (tail.endswith("\n\n---\n") and len(tail) > 6):
                    yield text[4:title_end], timestamp[:-1], tags, tail[:-6]


def test_renders_notes_as_markdown_entries(spark):
    notes = [
        {"title": "T", "content": "B", "tags": ["a", "b"], "timestamp": "X"},
        {"title": " Same", "content": "Same\x1f", "timestamp": ""},
        {"title": "T", "content": " ", "tags": []},
    ]
    log_df = make_df(
        spark,
        "topic_log",
        [make_record(offset, note) for offset, note in enumerate(notes)],
    )
    assert collect_sorted_rows(
        process_records(log_df, make_df(spark, "routes", ROUTES), timestamp_at(90)),
        "record_offset",
        "entry_text",
    ) == [
        (0, "\n## T\n\n*X*\n\nTags: #a, #b\n\nB\n\n---\n"),
        (1, "\n##  Same\n\n*2025-03-29 00:01*\n\n---\n"),
        (2, "\n## T\n\n*2025-03-29 00:01*\n\n \n\n---\n"),
    ]


def test_only_unmatched_categories_use_default_route(spark):
    notes_df = make_df(
        spark, "category string", [(None,), ("Garden",), ("garden",), ("scratch",)]
    )
    assert collect_sorted_rows(
        route_by_category(notes_df, make_df(spark, "routes", ROUTES))
    ) == [
        (None, "inbox.md", "fallback"),
        ("Garden", "inbox.md", "fallback"),
        ("garden", "home/garden.md", "matched"),
        ("scratch", None, "unroutable"),
    ]
    without_default_df = route_by_category(
        notes_df, make_df(spark, "routes", ROUTES[1:])
    )
    assert collect_sorted_rows(
        without_default_df.filter("route_kind <> 'unroutable'"), "category"
    ) == [("garden",)]


def test_parse_entries_matches_brute_force_parser(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "",
        "\n",
        "\r",
        "*s*",
        "*s*",
        "**",
        "***",
        "Tags: #",
        "Tags: #x, #y,z",
        "---",
        "\n## b",
    ]
    texts = [
        "\n## "
        + "\n\n".join(rng.choices(fragments, k=rng.randint(1, 6)))
        + rng.choice(["\n\n---\n"] * 9 + [""])
        for _ in range(5000)
    ]
    parsed_df = parse_entries(
        make_df(spark, "entry_id int, entry_text string", list(enumerate(texts)))
    )
    expected = [
        (n, *next(enumerate_parses(text), [None] * 4)) for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            parsed_df, "entry_id", "title", "note_ts", "tags", "content"
        )
        == expected
    )


def test_folder_names_are_short_sanitized_and_unique(spark):
    destinations = [
        "a/b.md",
        "c/b.md",
        "A/B.md",
        "..",
        "../../x",
        "",
        "_x",
        "идеи.md",
        "a=b:c*",
        "x" * 500,
        "x" * 501,
    ]
    names = apply_column_function(spark, destinations, notebook_folder)
    assert len({name.lower() for name in names}) == len(destinations)
    assert all(
        len(name) < 100 and name.isascii() and name.replace("-", "").isalnum()
        for name in names
    )
