import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from jotflow.llm import queries
from jotflow.llm.chunks import tokenizer_path
from jotflow.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from jotflow.session import session_setting
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.helpers import (
    get_texts_by_id,
    make_documents_df,
    read_sample_rows,
    with_edge_case_rows,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
CHUNKS_SCHEMA = "doc_id bigint, piece int, length bigint, offset string"


def compute_expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    for doc_id, text in get_texts_by_id(rows).items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def count_sequences(packed_df, capacity):
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(remaining_capacities, length)
        bisect.insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def test_splits_only_long_documents_with_remainder_in_first_chunk(spark):
    rows = with_edge_case_rows(
        [" a" * 62, " a" * 63, " a" * 64, " a" * 127, "an end <|endoftext|> within"]
    )
    chunks = collect_sorted_rows(
        split_into_pieces(
            make_documents_df(spark, rows), tokenizer_path(TOKENIZER_FILE), capacity=64
        )
    )
    assert chunks == list(compute_expected_chunks(rows, 64))
    lengths = [
        (doc_id, length) for doc_id, _, _, length, _ in chunks if 0 <= doc_id < 4
    ]
    assert lengths == [(0, 63), (1, 64), (2, 1), (2, 64), (3, 64), (3, 64)]


def test_assigns_chunk_to_best_fit_sequence(spark):
    chunks_df = make_df(
        spark,
        CHUNKS_SCHEMA,
        [(n, 0, length, "clash") for n, length in enumerate([6, 7, 8, 3, 2, 4, 10])],
    )
    sequences = defaultdict(list)
    for sequence_id, _, length in collect_sorted_rows(
        pack_pieces(chunks_df, 10), "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append(length)
    assert sorted(sequences.values()) == [[6, 4], [7, 3], [8, 2], [10]]


def test_packs_skewed_lengths_across_range_partitions(spark, as_if_large):
    rng = random.Random(0)
    lengths = [*[30] * 1000, *[1] * 500, *(rng.randint(1, 100) for _ in range(1500))]
    chunks_df = make_df(
        spark,
        CHUNKS_SCHEMA,
        [(i // 3, i % 3, length, None) for i, length in enumerate(lengths)],
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        packed_df = pack_pieces(chunks_df, 100)
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "length"
    ) == collect_sorted_rows(chunks_df.drop("offset"))
    assert count_sequences(packed_df, 100) <= 1.02 * best_fit_decreasing(lengths, 100)


def test_assembled_sequences_split_back_into_original_chunks(spark):
    rows = list(
        enumerate([None, "one two three", "four five", "six seven eight nine ten " * 2])
    )
    packed_df = pack_pieces(
        split_into_pieces(
            make_documents_df(spark, rows), tokenizer_path(TOKENIZER_FILE), capacity=8
        ),
        8,
    )
    actual = []
    for _, length, ids, doc_ids, offsets in collect_sorted_rows(
        assemble_sequences(packed_df)
    ):
        assert len(ids) == 4 * length <= 4 * 8
        actual += zip(
            doc_ids,
            (
                chunk.tobytes()
                for chunk in np.split(np.frombuffer(ids, "<u4"), offsets[1:])
            ),
        )
    assert sorted(actual) == sorted(
        (doc_id, ids) for doc_id, *_, ids in compute_expected_chunks(rows, 8)
    )
    assert assemble_sequences(packed_df.limit(0)).collect() == []


def test_rejects_oversized_chunk(spark):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack_pieces(make_df(spark, CHUNKS_SCHEMA, [(1, 0, 11, None)]), 10)


def test_sample_documents(spark, sample_dir):
    packed_df = queries.packed_pieces(spark, sample_dir)
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in compute_expected_chunks(read_sample_rows(sample_dir), 2048)
    ]
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == expected
    assert count_sequences(packed_df, 2048) <= 1.005 * best_fit_decreasing(
        [chunk[3] for chunk in expected], 2048
    )


def test_empty_input(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                make_documents_df(spark, []), tokenizer_path(TOKENIZER_FILE)
            )
        ).collect()
        == []
    )
