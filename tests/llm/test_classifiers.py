import random
from itertools import pairwise, product

import numpy as np
import pytest

from jotflow.llm import queries
from jotflow.llm.learning import sample_labelled_texts
from jotflow.llm.quality_crf import QualityModel, forward_backward
from jotflow.llm.toxicity import SubsequenceKernel, ToxicityModel
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    with_edge_case_rows,
    generate_words,
)

LABELS_SCHEMA = "doc_id bigint, label int"

# The insults and junk text in these tests are synthetic test data.
INSULTS = ["nincompoop", "dimwit", "blockhead"]


def generate_junk_text(num_words, seed):
    return " ".join(f"{word.upper()}$$$" for word in generate_words(num_words, seed))


def make_sentence_with(word, seed):
    words = generate_words(10, seed)
    words.insert(random.Random(seed).randrange(10), word)
    return " ".join(words) + "."


def test_forward_backward_matches_brute_force():
    chain_lengths = np.array([4, 0, 1, 3])
    transition_penalty = 0.8
    emissions = np.random.default_rng(0).normal(0, 2, chain_lengths.sum())
    marginals = []
    expected_switches = 0
    log_partition = 0
    for chain in np.split(emissions, np.cumsum(chain_lengths)[:-1]):
        labellings = np.array(list(product([0, 1], repeat=len(chain))))
        switch_counts = np.array(
            [sum(a != b for a, b in pairwise(labels)) for labels in labellings]
        )
        weights = np.exp(labellings @ chain - transition_penalty * switch_counts)
        marginals += list(weights @ labellings / weights.sum())
        expected_switches += weights @ switch_counts / weights.sum()
        log_partition += np.log(weights.sum())
    actual = forward_backward(emissions, chain_lengths, transition_penalty)
    assert [*actual[0], *actual[1:]] == pytest.approx(
        [*marginals, expected_switches, log_partition]
    )


def test_quality_score_is_weighted_by_line_length(spark):
    training_rows = [
        (
            n,
            (
                generate_prose(60, n)
                if n % 2
                else f"{generate_junk_text(20, n)}\n{generate_junk_text(9, -n)}"
            ),
        )
        for n in range(200)
    ]
    model = QualityModel.train(
        make_documents_df(spark, training_rows),
        make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(200)]),
    )
    junk_text = "\n".join(generate_junk_text(18, seed) for seed in range(12))
    rows = with_edge_case_rows(
        [
            generate_prose(90, "new"),
            f"\n{generate_junk_text(30, 'new')}",
            f"{generate_prose(324, 'new')}\n{junk_text}",
        ]
    )
    actual = collect_sorted_rows(model.score(make_documents_df(spark, rows)))
    scores = {doc_id: score for doc_id, score, _ in actual}
    assert len(actual) == len(rows)
    assert [scores[doc_id] for doc_id in (0, 1, 2, -1, -2, -3, -6)] == pytest.approx(
        [1, 0, 0.5, 0, 0, 0, 1], abs=0.1
    )
    assert [bad_lines for doc_id, _, bad_lines in actual if doc_id in (0, 1)] == [
        [],
        [1],
    ]


def test_subsequence_kernel_matches_brute_force():
    def compute_raw_kernel(left, right):
        left, right = (
            [
                (word[i] + word[j], 0.5 ** (j - i - 1))
                for j in range(len(word))
                for i in range(j)
            ]
            for word in (f"^{left}$", f"^{right}$")
        )
        return sum(
            a * b
            for (left_pair, a), (right_pair, b) in product(left, right)
            if left_pair == right_pair
        )

    landmarks = ["banana", "né", "x"]
    words = ["bandana", "banana", "éné", "q", "日本"]
    expected = [
        [
            compute_raw_kernel(a, b) ** 2
            / compute_raw_kernel(a, a)
            / compute_raw_kernel(b, b)
            for b in landmarks
        ]
        for a in words
    ]
    kernel = SubsequenceKernel(landmarks, decay=0.5, power=2)
    assert kernel.matrix(words) == pytest.approx(np.array(expected), abs=1e-5)


def test_detects_obfuscated_insults(spark):
    training_rows = [
        (n, make_sentence_with(INSULTS[n % 3] if n % 4 == 0 else "fine", n))
        for n in range(400)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)]
    )
    model = ToxicityModel.train(make_documents_df(spark, training_rows), labels_df)
    obfuscated_insults = [
        "DIMWIT",
        "d.i.m.w.i.t",
        "d i m w i t",
        "dimmwit",
        "blockxhead",
        "blckhead",
        "ninc0mpoop",
    ]
    texts = [
        *(make_sentence_with(word, word) for word in obfuscated_insults),
        generate_prose(200, "clean"),
        f"{LONG_TEXT} Dimwit.",
    ]
    actual = collect_sorted_rows(
        model.score(make_documents_df(spark, with_edge_case_rows(texts)))
    )
    assert len(actual) == len(texts) + len(EDGE_CASE_ROWS)
    assert [doc_id for doc_id, score, _ in actual[:-1] if score >= 0.3] == list(
        range(len(obfuscated_insults))
    )
    assert [score for doc_id, score, _ in actual if doc_id in (-1, -2, -3)] == [0, 0, 0]
    assert actual[-1][2] == 1


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs_df = make_documents_df(
        spark, with_edge_case_rows([f"text {i:05}" for i in range(50)])
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [
            *((n, 0) for n in range(1, 50)),
            (1, 1),
            (0, None),
            (None, 1),
            (-4, 7),
            (-6, 1),
        ],
    )
    texts, is_positive = sample_labelled_texts(
        docs_df, labels_df, max_rows=100, max_bytes=1000
    )
    assert (len(texts), texts.filter(is_positive).to_pylist()) == (49, ["text 00001"])
    assert (
        len(sample_labelled_texts(docs_df, labels_df, max_rows=100, max_bytes=75)[0])
        == 7
    )
    assert (
        len(sample_labelled_texts(docs_df, labels_df, max_rows=5, max_bytes=10**7)[0])
        == 5
    )


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_empty_training_set_and_empty_input(spark, kind):
    model = kind.train(make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert model.score(make_documents_df(spark, [])).collect() == []
    scores_df = model.score(make_documents_df(spark, [(1, "Some words."), (2, None)]))
    assert collect_sorted_rows(scores_df, "doc_id", "score") == [(1, 0.5), (2, 0)]


@pytest.mark.parametrize(
    "query, column, least",
    [(queries.quality_scores, 1, 0.97), (queries.toxicity_scores, 2, 0.93)],
)
def test_held_out_accuracy_on_sample_documents(spark, sample_dir, query, column, least):
    predictions = dict(
        collect_sorted_rows(
            query(spark, sample_dir).filter("held_out"), "doc_id", "predicted"
        )
    )
    is_correct = [
        predictions[row[0]] == row[column]
        for row in read_sample_rows(sample_dir, "labels")
        if row[0] in predictions
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= least
