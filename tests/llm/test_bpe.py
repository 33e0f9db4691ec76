import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jotflow.llm import queries
from jotflow.llm.bpe import BacktrackingEncoder, decode_ids, encode_texts
from jotflow.llm.chunks import tokenizer_path
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.helpers import make_documents_df, read_sample_rows, with_edge_case_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"the The ing a aa 's 'LL 12 3 . ,, ! </w> <| <|endoftext|> <|startoftext|> ΣΑΣ İ ß 日本 да 🙂 ’ ½".split(),
    *[
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u200b",
        "e\u0301",
        "\u0301",
        "\x00",
    ],
]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_tokenizers_library(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(4000)
    ]
    rows = with_edge_case_rows(
        [
            *random_texts,
            "a" * 20_001,
            "".join(rng.choices("ehnrt", k=20_000)),
            " " * 5000,
        ]
    )
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                pack_token_ids(ids),
                tokenizer.decode(ids, skip_special_tokens=False),
            )
        )
    encoded_df = encode_texts(
        make_documents_df(spark, rows), tokenizer_path(name), round_trip=True
    )
    assert sorted(collect_sorted_rows(encoded_df), key=repr) == sorted(
        expected, key=repr
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILES[1]))
    ids = tokenizer.encode("to 🙂").ids
    ids_df = make_df(
        spark,
        "doc_id bigint, ids binary",
        [(1, None), (2, pack_token_ids([*ids, 99_999])), (3, pack_token_ids([127]))],
    )
    assert collect_sorted_rows(
        decode_ids(ids_df, tokenizer_path(TOKENIZER_FILES[1]))
    ) == [(1, ""), (2, "to 🙂"), (3, "\ufffd")]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=25),
    st.text("ab", min_size=1, max_size=40),
)
def test_backtracking_encoder_matches_sequential_merges(index_pairs, word):
    vocab, merges = ["a", "b"], []
    for index_pair in index_pairs:
        left, right = (vocab[index % len(vocab)] for index in index_pair)
        if left + right not in vocab and len(left + right) < 30:
            vocab.append(left + right)
            merges.append([left, right])
    merged = " " + "  ".join(word) + " "
    for left, right in merges:
        merged = merged.replace(f" {left}  {right} ", f" {left}{right} ")
    encoder = BacktrackingEncoder(
        {token: token_id for token_id, token in enumerate(vocab)}, merges, None
    )
    assert [vocab[token_id] for token_id in encoder.encode(word)] == merged.split()


def test_rejects_tokenizer_without_pre_tokenizer(spark, tmp_path):
    config = json.loads(
        Path(tokenizer_path(TOKENIZER_FILES[1])).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(json.dumps(config | {"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="splits words"):
        encode_texts(make_documents_df(spark, []), str(tmp_path / "other.json"))


def test_sample_documents(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILES[0]))
    expected = []
    for doc_id, text, *_ in read_sample_rows(sample_dir):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = (
            pack_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(output).hexdigest() for output in outputs),
            )
        )
    assert collect_sorted_rows(queries.token_round_trip(spark, sample_dir)) == sorted(
        expected
    )


def test_empty_input(spark):
    assert (
        encode_texts(
            make_documents_df(spark, []), tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )
