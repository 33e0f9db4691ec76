import random
from itertools import combinations

import numpy as np
import pytest

from jotflow.llm import queries, statements
from jotflow.llm.arrays import mix64
from jotflow.llm.near_dedup import find_near_duplicates, compute_similarity_sketches
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    LONG_TEXT,
    ascii_lower,
    get_texts_by_id,
    make_documents_df,
    split_words,
    run_reference_sql,
    with_edge_case_rows,
    generate_words,
)


def brute_force_near_dedup(rows, threshold_percent):
    shingle_sets = {}
    for doc_id, text in get_texts_by_id(rows).items():
        words = split_words(ascii_lower(text))
        shingle_sets[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    component_labels = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_label, max_label = sorted((component_labels[a], component_labels[b]))
            component_labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_labels.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in component_labels.items()
    ]


def apply_random_edits(base_words, num_edits, seed):
    rng = random.Random(seed)
    edited_words = list(base_words)
    for index in rng.sample(range(len(base_words)), num_edits):
        edited_words[index] = f"edit{rng.randrange(3)}"
    return " ".join(edited_words)


def test_transitive_matches_thresholds_short_texts_and_edge_cases(spark):
    unique_words = [f"w{i}" for i in range(400)]
    chained_texts = [
        " ".join(unique_words[start : start + 104])
        for start in (160, 152, 168, 144, 176)
    ]
    borderline_texts = [
        " ".join(unique_words[:24]),
        " ".join(unique_words[:21]),
        " ".join(unique_words[50:73]),
        " ".join(unique_words[50:70]),
    ]
    short_texts = ["One two", "one\tTWO\n", "one two three", "É", "é"]
    rows = with_edge_case_rows(
        [*chained_texts, *borderline_texts, *short_texts, LONG_TEXT[2000:]]
    )
    actual = collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, rows), threshold=0.85)
    )
    assert actual == brute_force_near_dedup(rows, 85)
    assert [row[2] for row in actual if row[0] >= 0] == [
        0,
        0,
        0,
        0,
        0,
        5,
        5,
        7,
        8,
        9,
        9,
        11,
        12,
        13,
        -6,
    ]


def test_skewed_blocks_match_brute_force(spark, as_if_large):
    base_words = generate_words(150, "base")
    near_duplicates = [apply_random_edits(base_words, 1 + i % 3, i) for i in range(120)]
    shared_prefix = generate_words(60, "passage")
    prefixed_texts = [
        " ".join(shared_prefix + generate_words(16, i // 2) + [f"end{i}"])
        for i in range(80)
    ]
    rows = list(
        enumerate([*near_duplicates[::-1], *prefixed_texts, *[prefixed_texts[5]] * 50])
    )
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), threshold=0.85, tile_documents=4
    )
    assert collect_sorted_rows(result_df) == brute_force_near_dedup(rows, 85)


@pytest.mark.parametrize("size", [1, 4, 2000])
def test_sketches_fill_every_bin_and_estimate_similarity(size):
    elements = mix64(np.arange(4 * size, dtype=np.uint64))
    hashes = np.concatenate([elements[: 3 * size], elements[size:]])
    doc_indices = np.repeat([0, 1], 3 * size)
    first_sketch, second_sketch, empty_sketch = compute_similarity_sketches(
        hashes, doc_indices, 3, 1024
    )
    assert not (first_sketch == empty_sketch).any()
    assert (first_sketch == second_sketch).mean() == pytest.approx(0.5, abs=0.06)


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, statements.NEAR_DUPLICATE_COMPONENTS)
    assert collect_sorted_rows(
        queries.near_duplicate_components(spark, sample_dir)
    ) == collect_sorted_rows(expected)


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
