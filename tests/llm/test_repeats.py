import hashlib
import random
import re
from collections import Counter

import pytest

from jotflow.llm import queries
from jotflow.llm.repeats import remove_repeated_substrings
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    LONG_TEXT,
    get_texts_by_id,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    with_edge_case_rows,
)


def brute_force_repeats(rows, window):
    texts = {doc_id: text.encode() for doc_id, text in get_texts_by_id(rows).items()}
    window_counts = Counter(
        text[start : start + window]
        for text in texts.values()
        for start in range(len(text) - window + 1)
    )
    expected = []
    for doc_id, text in texts.items():
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                repeat_mask[start : start + window] = b"x" * window
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(text, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return expected


def test_overlapping_repeats_boundaries_and_edge_cases(spark):
    passage = generate_prose(30, "passage").replace("é", "e")
    texts = [
        f"<{passage[:40]}>",
        f"[{passage[:40]}]",
        f"({passage[60:99]})",
        passage[60:99],
        passage[99:140],
    ]
    rows = with_edge_case_rows(
        [*texts, "a" * 40, "b" * 41, "né" * 50, LONG_TEXT[500_000:500_100]]
    )
    actual = collect_sorted_rows(
        remove_repeated_substrings(make_documents_df(spark, rows), window=40)
    )
    assert actual == brute_force_repeats(rows, 40)
    assert [row[3].decode() for row in actual if row[0] >= 0] == [
        "<>",
        "[]",
        *texts[2:],
        "a" * 40,
        "",
        "",
        "",
    ]


@pytest.mark.parametrize("window, letters", [(5, "abcdefgh"), (100, "ab")])
def test_skewed_buckets_match_brute_force(spark, as_if_large, window, letters):
    rng = random.Random(window)

    def generate_noise(max_length):
        return "".join(rng.choices(letters, k=rng.randint(0, max_length)))

    passage = "".join(rng.choices("cdefgh", k=window * 9 // 10))
    texts = [
        generate_noise(2 * window) + passage + generate_noise(2 * window)
        for _ in range(150)
    ]
    rows = list(enumerate([*texts, *[texts[0]] * 70]))
    result_df = remove_repeated_substrings(
        make_documents_df(spark, rows), window=window, tile_stretches=16
    )
    assert collect_sorted_rows(result_df) == brute_force_repeats(rows, window)


def test_sample_documents(spark, sample_dir):
    small_sample_dir = sample_dir.replace("sf0.01", "sf0.001")
    assert collect_sorted_rows(queries.repeated_passages(spark, small_sample_dir)) == [
        (
            doc_id,
            size,
            size - len(deduplicated_bytes),
            len(spans),
            hashlib.sha256(deduplicated_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduplicated_bytes in brute_force_repeats(
            read_sample_rows(small_sample_dir), 400
        )
    ]


def test_repeat_length_is_measured_in_bytes_not_words(spark, tmp_path):
    # The passages are synthetic test data.
    short_passage, long_passage = (
        generate_prose(120, size).replace("é", "e")[:size] for size in (399, 400)
    )
    assert len(short_passage.split()) > 50
    texts = [
        f"<{short_passage}>",
        f"[{short_passage}]",
        f"<{long_passage}>",
        f"[{long_passage}]",
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (0, 401, 0, 0, texts[0]),
        (1, 401, 0, 0, texts[1]),
        (2, 402, 400, 1, "<>"),
        (3, 402, 400, 1, "[]"),
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, str(tmp_path))) == [
        (*counts, hashlib.sha256(deduplicated_text.encode()).hexdigest())
        for *counts, deduplicated_text in expected
    ]


def test_empty_input(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
