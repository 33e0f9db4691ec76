import random
from collections import Counter, defaultdict
from itertools import chain

import pytest

from jotflow.llm import queries
from jotflow.llm.line_dedup import remove_similar_lines
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    ascii_lower,
    get_texts_by_id,
    make_documents_df,
    read_sample_rows,
    split_words,
)


def brute_force_line_dedup(rows, threshold_percent):
    """Deduplicate lines by the Jaccard similarity of their word sets to every earlier line."""
    inverted_index = defaultdict(list)
    set_sizes = []
    expected = []
    for doc_id, text in get_texts_by_id(rows).items():
        lines, removed_indices = text.split("\n"), []
        for line_index, line in enumerate(lines):
            words = set(split_words(ascii_lower(line)))
            overlap_counts = Counter(
                chain.from_iterable(inverted_index[word] for word in words)
            )
            if any(
                100 * overlap
                >= threshold_percent * (len(words) + set_sizes[candidate_id] - overlap)
                for candidate_id, overlap in overlap_counts.items()
            ):
                removed_indices.append(line_index)
            for word in words:
                inverted_index[word].append(len(set_sizes))
            set_sizes.append(len(words))
        deduplicated_text = "\n".join(
            line
            for line_index, line in enumerate(lines)
            if line_index not in removed_indices
        )
        expected.append((doc_id, len(lines), removed_indices, deduplicated_text))
    return expected


def test_removes_later_duplicate_even_if_earlier_match_is_removed(spark):
    long_line = " ".join(f"w{i}" for i in range(200_000))
    rows = [
        (1, "a b c d\n\nA B C D e\nx y"),
        (2, "b c d e\n\ny x x\na b c f"),
        (3, f"{long_line}\n{long_line[900:]}"),
    ]
    edge_case_rows = EDGE_CASE_ROWS[:-1]
    assert collect_sorted_rows(
        remove_similar_lines(make_documents_df(spark, rows + edge_case_rows))
    ) == [
        *brute_force_line_dedup(edge_case_rows, 80),
        (1, 4, [2], "a b c d\n\nx y"),
        (2, 4, [0, 2], "\na b c f"),
        (3, 2, [1], long_line),
    ]


def test_skewed_blocks_match_brute_force(spark, as_if_large):
    rng = random.Random(0)

    def generate_line():
        vocab_size = rng.choice([8, 16, 70, 300])
        num_words = rng.randint(vocab_size // 2, vocab_size * 7 // 8)
        return " ".join(
            f"w{vocab_size}-{i}" for i in rng.sample(range(vocab_size), num_words)
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(6))) for doc_id in range(100)
    ]
    result_df = remove_similar_lines(
        make_documents_df(spark, rows), threshold=0.75, counter_bits=11, tile_lines=16
    )
    assert collect_sorted_rows(result_df) == brute_force_line_dedup(rows, 75)


@pytest.mark.parametrize("percent", [50, 80])
def test_finds_single_match_at_threshold_among_frequent_words(spark, percent):
    rng, lines = random.Random(percent), []
    for num_shared in [*range(1, 40)] * 6:
        num_unshared = num_shared * 100 // percent - num_shared
        words = [f"w{i}" for i in rng.sample(range(300), num_shared + num_unshared)]
        split_index = rng.randint(0, num_unshared)
        lines += [
            " ".join(words[: num_shared + split_index]),
            " ".join(words[:num_shared] + words[num_shared + split_index :]),
        ]
    rows = list(enumerate(lines))
    result_df = remove_similar_lines(
        make_documents_df(spark, rows), threshold=percent / 100, tile_lines=4
    )
    assert collect_sorted_rows(result_df) == brute_force_line_dedup(rows, percent)


def test_sample_documents(spark, sample_dir):
    small_sample_dir = sample_dir.replace("sf0.01", "sf0.001")
    result_df = queries.texts_without_similar_lines(spark, small_sample_dir).drop(
        "n_removed"
    )
    assert collect_sorted_rows(result_df) == brute_force_line_dedup(
        read_sample_rows(small_sample_dir), 80
    )


def test_empty_input(spark):
    assert remove_similar_lines(make_documents_df(spark, [])).collect() == []
