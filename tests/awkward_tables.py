"""Small edge-case tables with frequent ties, nulls, duplicates, gaps and dangling references.

All data is synthetic, including the deliberately malformed messages and entries.
"""

import json
import random
from datetime import timedelta, timezone

from tests.helpers import timestamp_at

SECONDS_PER_DAY = 86_400
TAGS = [
    "garden",
    "Garden",
    "gardn",
    "gardens",
    "warden",
    "plants",
    "plant",
    "scratch",
    "private",
    "読書",
    "q2",
    "_default",
]
TEXTS = [
    "",
    " ",
    "Water the beds",
    "Water the beds\u00a0",
    'say "hi" \\ \\u00FC',
    "🌱 Grün\x7f",
    "F# a#b",
    "x\n\n*y*\n\nz",
]
CATEGORIES = [
    "garden",
    "Garden",
    "plants",
    "scratch",
    "private",
    "_default",
    "other",
    "",
    None,
]
NOTE_IDS = [f"t{n}" for n in range(25)]
TOPICS = ["plain", "compacted", "small", "endless", "undeclared"]
KEYS = [None, b"", b"garden", b"GARDEN", b"_default", "読書".encode(), b"\x80"]
OFFSETS = [*range(3, 14), 62, 63, 64, 65, 127, 128, 700, *range(2**33, 2**33 + 5)]
GROUPS = [f"g{n}" for n in range(9)]
MALFORMED_VALUES = [
    None,
    b"",
    b"\xff{}",
    b"{",
    b"{} x",
    b"[1]",
    b"null",
    b'{"title": null}',
    b'{"tags": ["a", 1]}',
]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    pick = rng.choice

    def random_ts():
        """Pick from a small set of timestamps at or near the retention, lateness and burst-gap boundaries."""
        return timestamp_at(
            pick(
                [
                    -6 * SECONDS_PER_DAY,
                    -5 * SECONDS_PER_DAY,
                    -4 * SECONDS_PER_DAY,
                    0,
                    SECONDS_PER_DAY,
                    2 * SECONDS_PER_DAY - 600,
                ]
            )
            + pick([-1e-6, 0, 0, 300, 600, 600.000001])
        )

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    def sample_fields(fields):
        return {name: value for name, value in fields.items() if rng.random() < 0.75}

    def make_text():
        return pick(TEXTS) + "".join(
            pick([" ", "\u3000", ""]) + "#" + tag
            for tag in rng.choices(TAGS, k=pick([0, 0, 1, 3]))
        )

    def make_message():
        if rng.random() < 0.12:
            return pick(MALFORMED_VALUES)
        iso_ts = (
            random_ts()
            .astimezone(timezone(timedelta(minutes=pick([0, -210, 120]))))
            .isoformat()
        )
        fields = {
            "title": pick([*TEXTS, "Untitled", *(f"note {n}" for n in range(20))]),
            "content": pick(TEXTS[:4]),
            "category": pick(CATEGORIES),
            "tags": pick([None, [], [""], rng.choices(TAGS, k=3)]),
            "timestamp": pick(
                [iso_ts, iso_ts, "", None, "2025-02-30T08:00:00Z", "2025-03-10 07:51"]
            ),
            pick(["google_task_id", "id"]): pick([*NOTE_IDS, "", 7]),
            "seq": pick([*range(-2, 6), "3", 2.5]),
        }
        return json.dumps(
            sample_fields(fields), ensure_ascii=pick([True, False])
        ).encode()

    def make_task_item():
        updated = random_ts().strftime("%Y-%m-%dT%H:%M:%S.000Z")
        fields = {
            "title": pick([make_text(), make_text(), make_text(), None, 5]),
            "notes": pick([make_text(), None]),
            "status": pick(["needsAction", "completed", None]),
            "hidden": pick([True, False, False, None, "no"]),
            "updated": pick(
                [updated, updated, "yesterday", "2025-02-30T08:00:00.000Z"]
            ),
        }
        return pick(
            [
                None,
                3,
                {"id": ""},
                *[{"id": f"t{rng.randrange(50, 110)}"} | sample_fields(fields)] * 12,
            ]
        )

    def make_response_body():
        valid_body = json.dumps(
            {"items": [make_task_item() for _ in range(rng.randrange(7))]}
        )
        return pick(
            [
                None,
                "",
                "<html>",
                valid_body[:-1],
                "[]",
                "{}",
                '{"items": null}',
                '{"items": {}}',
                '{"error": null}',
                *[valid_body] * 20,
            ]
        )

    def make_entry():
        tag_line = pick(["", "Tags: #\n\n", f"Tags: #{pick(TAGS)}, #{pick(TAGS)}\n\n"])
        full_entry = (
            f"\n## {pick(TEXTS)}\n\n*stamp*\n\n{tag_line}"
            + pick(["", "\n\n", "body\r\n\n"])
            + "---\n"
        )
        return pick(
            [full_entry, full_entry, full_entry, full_entry[:-3], full_entry + "\n", ""]
        )

    def make_position():
        return pick(TOPICS), pick([0, 0, 1, 5]), pick(OFFSETS)

    def make_receipt(n):
        topic, partition, offset = make_position()
        position = topic, pick([partition] * 5 + [None]), pick([offset] * 5 + [None, 0])
        error = pick([None] * 5 + ["timeout", "Timeout", ""])
        timestamps = random_ts(), pick([random_ts(), random_ts(), None])
        return (
            n,
            pick([1, 1, 2, 3]),
            *position,
            pick(KEYS),
            pick(["all", "1", "0"]),
            error,
            *timestamps,
        )

    def make_attempt(n):
        topic, partition, offset = pick(
            [make_position(), ("plain", 0, pick(OFFSETS[-3:])), ("gone", 0, 1)]
        )
        error = pick(
            [
                None,
                None,
                "bad_record",
                "no_route",
                "write_failed",
                "write_failed",
                "crash",
                "crash",
            ]
        )
        flags = rng.random() < 0.4, rng.random() < 0.25
        return (
            n,
            pick([*GROUPS[:3], "stranger"]),
            rng.randrange(3),
            topic,
            partition,
            offset,
            random_ts(),
            *flags,
            error,
        )

    list_ids = [f"l{n}" for n in range(12)]
    titles = [
        "Kafka Inbox",
        "Kafka Inbox",
        "Kafka Inbox",
        "kafka  inbox",
        "Other",
        None,
    ]
    group_topics = dict(
        zip(
            [*GROUPS, "stranger"],
            [*TOPICS, "plain", "plain", "small", "empty", "plain"],
        )
    )
    commit_keys = [
        (group, pick([topic] * 9 + TOPICS), pick([0, 0, 1]), random_ts())
        for group, topic in [*group_topics.items()] * 18
    ]
    return {
        "task_lists": [
            (list_id, rng.randrange(7), pick(titles), rng.randrange(2))
            for list_id in list_ids
        ],
        "tasks": add_duplicates(
            [
                (
                    f"t{n}",
                    pick([*list_ids, "unknown"]),
                    pick([make_text(), make_text(), None]),
                    pick([make_text(), None]),
                )
                + (
                    pick(["needsAction", "completed"]),
                    pick([None, None, False, True]),
                    random_ts(),
                    random_ts(),
                )
                for n in range(90)
            ]
        ),
        "task_polls": add_duplicates(
            [(n, pick(list_ids), random_ts(), make_response_body()) for n in range(80)]
        ),
        "topics": [
            ("plain", 3, None, None, None),
            ("compacted", 1, "compact", 1, 10),
            ("small", 2, "delete", 2 * SECONDS_PER_DAY * 1000, 400),
            ("endless", 0, "delete", -1, -1),
            ("empty", 2, "delete", 0, 0),
        ],
        "topic_log": add_duplicates(
            [
                (*pos, random_ts(), pick(KEYS), make_message())
                for pos in sorted({make_position() for _ in range(400)})
            ]
        ),
        "receipts": add_duplicates([make_receipt(n) for n in range(200)]),
        "consumer_groups": [
            (
                group,
                group_topics[group],
                pick(["earliest", "latest", "latest", "none"]),
                pick([True, False]),
                random_ts(),
            )
            for group in GROUPS
        ],
        "attempts": add_duplicates([make_attempt(n) for n in range(500)]),
        "commits": add_duplicates(
            [
                (
                    *group_partition,
                    pick([-1001, -1001, 0, 9, 9, 64, 2**33 + 5, 2**40]),
                    seen_at,
                )
                for *group_partition, seen_at in sorted(set(commit_keys))
            ]
        ),
        "routes": [
            ("_default", "inbox.md"),
            ("garden", "home/garden.md"),
            ("plants", "home/garden.md"),
            ("読書", "../本 棚.md"),
            ("unused", "unused.md"),
            ("scratch", ""),
            ("private", None),
        ],
        "notebook_entries": [
            (
                n,
                pick(["inbox.md", "home/garden.md", "Home/Garden.md", ""]),
                pick([*NOTE_IDS[:6], None, None, ""]),
                random_ts(),
                make_entry(),
            )
            for n in rng.sample(range(1000), 120)
        ],
    }
