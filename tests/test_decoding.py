"""Tests for strict parsing of messages, responses and timestamps. All malformed inputs are synthetic."""

import json
import random
from datetime import datetime

from jotflow.functions.times import parse_service_time, parse_stamp
from jotflow.operators.decoding import decode_notes, validate
from jotflow.operators.partitioning import find_out_of_order_notes
from jotflow.operators.payloads import profile_json_fields
from jotflow.operators.polls import parse_responses
from tests.helpers import (
    timestamp_at,
    apply_column_function,
    make_df,
    make_record,
    collect_sorted_rows,
)


def make_log_df(spark, values, key=None):
    return make_df(
        spark,
        "topic_log",
        [make_record(offset, value, key) for offset, value in enumerate(values)],
    )


def get_rejection_reasons(spark, values, key=None):
    return [
        reason
        for _, reason in collect_sorted_rows(
            validate(make_log_df(spark, values, key)), "record_offset", "reason"
        )
    ]


def get_reference_reason(text):
    try:
        note = json.loads(text, parse_constant=int)
    except ValueError:
        return "bad_json"
    if not isinstance(note, dict):
        return "not_object"
    tags = [] if note.get("tags") is None else note["tags"]
    field_values = [
        note.get("title", ""),
        note.get("content", ""),
        *(tags if isinstance(tags, list) else [None]),
    ]
    field_values += [
        note[name] for name in ("category", "timestamp") if note.get(name) is not None
    ]
    return (
        None if all(isinstance(value, str) for value in field_values) else "bad_field"
    )


def test_validate_assigns_expected_rejection_reasons(spark):
    cases = {
        "null_value": [None],
        "bad_utf8": [b'{"a": "\xfc"}', b'{"a": "\xc0\x80"}', b'{"a": "\xed\xa0\x80"}'],
        "bad_json": [
            *[
                "",
                " ",
                "{",
                "{'a': 1}",
                "{} x",
                "{},{}",
                "{}{}",
                "{}]",
                "{},0] x",
                '{"a": 1,}',
                "\ufeff{}",
                "{}\x0c",
            ],
            *[
                '{"a": NaN}',
                '{"a": 01}',
                '{"a": 1.}',
                '{"a": "\t"}',
                '{"a": "\\x"}',
                "{/**/}",
                "{}\x00",
            ],
        ],
        "not_object": ["17", '"{}"', "null", " [{}]", "true"],
        "bad_field": [
            *[
                '{"title": null}',
                '{"title": 5}',
                '{"content": {}}',
                '{"category": []}',
                '{"timestamp": true}',
            ],
            *[
                '{"tags": "a"}',
                '{"tags": [null]}',
                '{"tags": ["a", 1]}',
                '{"tags": [["a"]]}',
                '{"tags": {}}',
            ],
            '{"title": "a", "title": 1}',
        ],
        None: [
            *[
                "{}",
                " \r\n\t{} \n",
                '{"Title": 5}',
                '{"a": {"title": 5}}',
                '{"category": null, "tags": null}',
            ],
            *[
                '{"title": 1, "title": "a"}',
                '{"id": {"a": 1, "a": 2}}',
                '{"a": 1e999, "b": ' + "9" * 60 + "}",
            ],
        ],
    }
    expected = {value: reason for reason, values in cases.items() for value in values}
    assert dict(zip(expected, get_rejection_reasons(spark, expected))) == expected
    assert get_rejection_reasons(spark, ["{}", "{", None], key=b"\xff") == [
        "bad_utf8",
        "bad_utf8",
        "null_value",
    ]


def test_rejection_reasons_match_json_module_on_fuzzed_messages(spark):
    rng = random.Random(0)
    fragments = [
        "",
        "",
        *'{}[]",:\\ 0-.e',
        "null",
        "true",
        '"title"',
        '"tags":[',
        '"content":1,',
    ]
    values = []
    for _ in range(20_000):
        text = '{"title":"a\\n","tags":["b","c"],"category":null,"n":[-1.5e3,{"x":0}]}'
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.choice([0, 1, 3]) :]
            )
        values.append(text)
    assert get_rejection_reasons(spark, values) == [
        get_reference_reason(value) for value in values
    ]


def test_decodes_valid_json_exceeding_parser_limits(spark):
    nested = '[{"a":' * 30_000 + "1" + "}]" * 30_000
    extra_fields = [
        f'"n": {"9" * 5000}',
        f'"n": {"[" * 999}{"]" * 999}',
        f'"n": {nested}',
        f'"{"n" * 50_001}": 1',
    ]
    extra_fields.append(f'"n": "{"x" * 20_000_001}"')
    values = [
        f'{{"title": "kept", {field}, "items": [{{"id": "a"}}]}}'
        for field in extra_fields
    ]
    assert collect_sorted_rows(decode_notes(make_log_df(spark, values)), "title") == [
        ("kept",)
    ] * len(values)
    polls_df = make_df(
        spark,
        "task_polls",
        [(n, "inbox", timestamp_at(0), body) for n, body in enumerate(values)],
    )
    assert collect_sorted_rows(parse_responses(polls_df), "verdict", "task_id") == [
        ("ok", "a")
    ] * len(values)
    malformed = [
        nested.replace("1", "1 2"),
        nested.replace("1", "01"),
        nested[:-1],
        nested + "]",
        nested.replace("1}]", "1]}"),
    ]
    assert set(get_rejection_reasons(spark, malformed)) == {"bad_json"}
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_ids_with_different_unpaired_surrogates_remain_distinct(spark):
    ids = ["\\ud800", "\\ud801", "\\udc00x", "?"]
    notes_df = decode_notes(
        make_log_df(spark, [f'{{"id": "{note_id}"}}' for note_id in ids])
    )
    assert collect_sorted_rows(notes_df, "record_offset", "note_id") == list(
        enumerate(ids)
    )


def test_decode_notes_applies_defaults_and_resolves_ids(spark):
    values = [
        "{}",
        '{"title": "", "category": null, "id": "b", "google_task_id": ""}',
        '{"category": "", "id": 5, "tags": ["x", ""], "timestamp": ""}',
        '{"\\u0074itle": "old", "title": "\\ud83c\\udf31", "id": "b", "google_task_id": "a"}',
    ]
    notes_df = decode_notes(make_log_df(spark, values, key="key"))
    assert collect_sorted_rows(
        notes_df,
        "record_offset",
        "note_id",
        "title",
        "content",
        "category",
        "tags",
        "note_ts",
    ) == [
        (0, None, "Untitled", "", "key", [], None),
        (1, "b", "", "", None, [], None),
        (2, None, "Untitled", "", "", ["x", ""], ""),
        (3, "a", "🌱", "", "key", [], None),
    ]


def test_only_plain_64_bit_integers_are_sequence_numbers(spark):
    numbers = [str(2**63 - 1), "1.0", "1e0", '"1"', str(-(2**63) - 1), str(-(2**63))]
    out_of_order_df = find_out_of_order_notes(
        make_log_df(spark, [f'{{"seq": {number}}}' for number in numbers])
    )
    assert collect_sorted_rows(
        out_of_order_df, "record_offset", "seq", "previous_seq"
    ) == [(5, -(2**63), 2**63 - 1)]


def test_profile_counts_last_value_of_duplicate_json_key(spark):
    profile_df = profile_json_fields(
        make_log_df(
            spark,
            [
                '{"a": 1, "\\u0061": null, "": {"b": 1}, "A": 1e400}',
                "[1]",
                '{"a": 1} x',
            ],
        )
    )
    assert collect_sorted_rows(profile_df, "field_name", "json_type", "records") == [
        ("", "object", 1),
        ("A", "number", 1),
        ("a", "null", 1),
    ]


def test_response_with_multiple_invalid_items_is_quarantined_once(spark):
    bodies = [
        '{"items": [{"id": 1, "id": "a"}, 7, null]}',
        '{"items": []},',
        '{"items": 1, "items": []}',
    ]
    polls_df = make_df(
        spark,
        "task_polls",
        [(n, "inbox", timestamp_at(0), body) for n, body in enumerate(bodies)],
    )
    assert collect_sorted_rows(
        parse_responses(polls_df),
        "poll_id",
        "item_no",
        "verdict",
        "task_id",
        "raw_item",
        "raw_body",
    ) == [
        (0, 0, "ok", "a", None, None),
        (0, 1, "bad_item", None, "7", bodies[0]),
        (0, 2, "bad_item", None, "null", None),
        (1, -1, "bad_body", None, None, bodies[1]),
    ]


def test_timestamp_parsing(spark):
    valid_timestamps = [
        "2025-03-10T08:05:00Z",
        "2025-03-10T08:05:00.5+02:00",
        "2024-02-29T23:59:59.123456-00:30",
        "2025-03-10T08:05:00+23:59",
    ]
    invalid_timestamps = [
        *[
            "",
            "2025-03-10T08:05:00",
            "2025-03-10 08:05:00Z",
            "2025-02-29T08:05:00Z",
            "2025-03-10T24:00:00Z",
        ],
        *[
            "2025-03-10T08:05:60Z",
            "2025-03-10T08:05:00.1234567Z",
            "2025-03-10T08:05:00Z\n",
            "2025-03-10T08:05:00+0200",
            None,
        ],
    ]
    assert apply_column_function(spark, valid_timestamps, parse_stamp) == [
        datetime.fromisoformat(text) for text in valid_timestamps
    ]
    assert set(apply_column_function(spark, invalid_timestamps, parse_stamp)) == {None}
    service_times = [
        "2025-03-29T00:00:01.250Z",
        "2025-03-29T00:00:01Z",
        "2025-02-30T08:00:00.000Z",
    ]
    assert apply_column_function(spark, service_times, parse_service_time) == [
        timestamp_at(1.25),
        None,
        None,
    ]
