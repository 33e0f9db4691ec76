from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from jotflow.llm import queries
from jotflow.llm.outliers import fit_mcd
from jotflow.llm.quality_rules import apply_quality_rules
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    get_texts_by_id,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    split_words,
    with_edge_case_rows,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_base_counts_at_thresholds_and_on_edge_cases(spark):
    def make_text_with_repeat(num_filler_words):
        return " ".join(
            [*"abcdefghi", *map(str, range(num_filler_words)), *"abcdefghi"]
        )

    texts = [
        generate_prose(19, 1),
        generate_prose(20, 1),
        make_text_with_repeat(42),
        make_text_with_repeat(41),
        "x " * 8,
        "x " * 9,
        "<é>\n \n<é>\n \n<é>\r\n🙂\u00a0#",
    ]
    rows = with_edge_case_rows(texts)
    result_df = apply_quality_rules(make_documents_df(spark, rows))
    actual = collect_sorted_rows(result_df, *BASE_COLUMNS)
    assert actual == [
        compute_base_counts(*row) for row in get_texts_by_id(rows).items()
    ]
    assert [row[-1] for row in actual if 0 <= row[0] < 4] == [True, False, False, True]
    assert result_df.filter(
        "kept IS NULL OR (kept AND base_failed) OR base_failed <> (distance IS NULL)"
    ).isEmpty()


def test_detects_outliers_per_source_with_language_fallback(spark, as_if_large):
    def generate_table_text(seed):
        return generate_prose(100, seed).replace(" ", " | ")

    rows = [(i, generate_prose(100 + i, i), "en", "news") for i in range(160)]
    rows += [(200 + i, generate_table_text(i), "en", "tables") for i in range(50)]
    rows += [(300 + i, generate_table_text(i), "en", "news") for i in range(20)]
    rows += [
        (400, generate_prose(100, 0), "en", "tables"),
        (401, generate_table_text(0), "en", "tiny"),
        (402, generate_prose(100, 0), None, None),
    ]
    rejected_df = apply_quality_rules(make_documents_df(spark, rows)).filter("NOT kept")
    assert collect_sorted_rows(rejected_df, "doc_id") == [
        (doc_id,) for doc_id in (*range(300, 320), 400, 401)
    ]


def test_mcd_estimate_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([50, -20], [[400, 360], [360, 400]], 4000)
    points = np.concatenate([inliers, rng.normal([150, -120], 15, (2000, 2))])
    points_df = spark.createDataFrame(
        pa.table({"scope": ["all"] * len(points), "point": points.tolist()})
    )
    (estimate,) = fit_mcd(points_df, 2, support=0.6).collect()
    whitening = np.array([[estimate.whitening[0], 0], estimate.whitening[1:]])
    covariance = np.linalg.inv(whitening.T @ whitening)
    assert estimate.center == pytest.approx([50, -20], abs=2)
    assert covariance[0, 1] / np.sqrt(
        covariance[0, 0] * covariance[1, 1]
    ) == pytest.approx(0.9, abs=0.02)


def test_sample_documents_match_quality_labels(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert collect_sorted_rows(result_df, *BASE_COLUMNS) == [
        compute_base_counts(*row)
        for row in get_texts_by_id(read_sample_rows(sample_dir)).items()
    ]
    predictions = dict(
        collect_sorted_rows(result_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    is_correct = [
        predictions[doc_id] == label
        for doc_id, label, _ in read_sample_rows(sample_dir, "labels")
        if doc_id in predictions
    ]
    assert np.mean(is_correct) > 0.99


def test_empty_input(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []
