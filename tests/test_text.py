"""Tests for hashtag parsing, note building and the wire format. The unusual characters are synthetic test data."""

import json
import random
import unicodedata
from itertools import takewhile

import pytest

from jotflow.functions.text import WHITE_SPACE, hashtags, strip, without_hashtags
from jotflow.operators import inbox
from tests.helpers import apply_column_function, make_df, collect_sorted_rows, make_task

ALPHABET = '###  aZ9_-,[]/"\\\\u0FİΣß読²\u0301\u200b🌱𝒜\x00\x08\x7f' + WHITE_SPACE


def generate_random_texts(count):
    rng = random.Random(0)
    return [
        "".join(
            rng.choices(
                ALPHABET, [3] * 30 + [1] * (len(ALPHABET) - 30), k=rng.randrange(25)
            )
        )
        for _ in range(count)
    ]


def scan_for_tags(text):
    """Return the cleaned text and its hashtags using a character-by-character reference parser."""
    clean_text, tags = "", []
    while text:
        tag = "".join(
            takewhile(
                lambda c: c == "_" or unicodedata.category(c)[0] in "LN", text[1:]
            )
        )
        if text[0] == "#" and tag:
            clean_text = clean_text.rstrip()
            tags = [*tags, tag.lower()]
            text = text[1 + len(tag) :]
        else:
            clean_text, text = clean_text + text[0], text[1:]
    return clean_text.strip(), tags


def test_extracts_and_removes_hashtags(spark):
    cases = {
        "Sow beans #Garden #soon": ("Sow beans", ["garden", "soon"]),
        "Sow #garden beans": ("Sow beans", ["garden"]),
        "#one #one": ("", ["one", "one"]),
        "Tune to F# ": ("Tune to F#", []),
        "see page#12": ("see page", ["12"]),
        "Fix #x-ray": ("Fix-ray", ["x"]),
        "Tee #KÜCHE": ("Tee", ["küche"]),
    }
    assert list(
        zip(
            apply_column_function(spark, cases, without_hashtags),
            apply_column_function(spark, cases, hashtags),
        )
    ) == list(cases.values())


def test_hashtag_parsing_matches_reference_implementation(spark):
    texts = generate_random_texts(3000)
    actual = zip(
        apply_column_function(spark, texts, without_hashtags),
        apply_column_function(spark, texts, hashtags),
    )
    assert list(actual) == [scan_for_tags(text) for text in texts]
    assert apply_column_function(spark, texts, strip) == [
        text.strip() for text in texts
    ]


def test_hashtag_removal_preserves_long_whitespace_run(spark):
    text = "a" + " " * 1_000_000 + "b"
    assert apply_column_function(spark, [f"{text} #end"], without_hashtags) == [text]


def test_builds_notes_from_tasks(spark):
    tasks = [
        make_task("a", "Song #Music", "verse #draft "),
        make_task("b", "Plain"),
        make_task("c", "#a", "#b"),
        make_task("d", "#a", "  "),
    ]
    messages_df = inbox.encode_notes(
        inbox.build_notes(make_df(spark, "tasks", tasks)), 1000
    )
    assert collect_sorted_rows(
        messages_df, "task_id", "title", "content", "msg_key", "outcome"
    ) == [
        ("a", "Song verse", "verse #draft", "music", "published"),
        ("b", "Plain", "", "_default", "published"),
        ("c", "Untitled", "#b", "a", "published"),
        ("d", "Untitled", "", "a", "skipped"),
    ]


def test_encoded_messages_match_json_dumps(spark):
    texts = generate_random_texts(2000)
    tasks = [
        make_task(f"{n}{text}", text, texts[n - 1], seconds=1.5)
        for n, text in enumerate(texts)
    ]
    expected = []
    for task_id, _, title, notes, *_ in tasks:
        clean_text, tags = scan_for_tags(f"{title} {notes}")
        note = {
            "title": clean_text or "Untitled",
            "content": notes.strip(),
            "category": [*tags, "_default"][0],
            "tags": tags,
        }
        metadata = {
            "source": inbox.NOTE_SOURCE,
            "timestamp": "2025-03-29T00:00:01.500000+00:00",
            "google_task_id": task_id,
        }
        expected.append((task_id, json.dumps(note | metadata)))
    messages_df = inbox.encode_notes(
        inbox.build_notes(make_df(spark, "tasks", tasks)), 1000
    )
    assert collect_sorted_rows(messages_df, "task_id", "msg_value") == sorted(expected)


@pytest.mark.parametrize(
    "title, notes", [("#" + "İ" * 50, None), (None, "#" + "ü" * 50), ("x", "\x01" * 50)]
)
def test_message_size_limit_is_inclusive(spark, title, notes):
    tasks_df = make_df(spark, "tasks", [make_task("a", f"x {title or ''}", notes)])
    task_lists_df = make_df(spark, "task_lists", [("inbox", 1, "Inbox", 0)])
    [(size,)] = collect_sorted_rows(
        inbox.encode_notes(inbox.build_notes(tasks_df), 0), "size_bytes"
    )
    for limit, expected_counts in ((size, (1, 0)), (size - 1, (0, 1))):
        assert collect_sorted_rows(
            inbox.producer_counts(task_lists_df, tasks_df, "Inbox", limit),
            "published",
            "rejected",
        ) == [expected_counts]
