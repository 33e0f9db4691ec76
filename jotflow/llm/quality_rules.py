"""Quality rules: two fixed thresholds, plus robust outlier detection per language and source."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    sqrt,
    to_json,
    when,
)

from jotflow.llm.arrays import (
    TokenizedTexts,
    count_bytes,
    factorize,
    factorize_rows,
    sizes_to_row_indices,
    row_sums,
    sorted_unique_pairs,
    split_lines,
)
from jotflow.llm.corpus import deduplicate_by_id, select_texts
from jotflow.llm.outliers import chi_square_quantile, fit_mcd, squared_distance
from jotflow.llm.tasks import Columns, map_texts, save
from jotflow.operators.skew import join_lookup

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_letterless_words",
    "n_stutters",
)

# Numerator, denominator, and minimum spread of the ratio after the arcsine transform. Most documents have no
# symbols or repeats at all, so without this floor a single occurrence would make a document an outlier.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.05),
    ("n_capitals", "word_chars", 0.12),
    ("n_punctuation", "word_chars", 0.10),
    ("n_letterless_words", "n_words", 0.12),
    ("n_stutters", "n_words", 0.08),
    ("n_repeat_words", "n_words", 0.25),
    ("n_dup_lines", "n_lines", 0.35),
)
_LOG_WORD_LENGTH_SPREAD = 0.2
_DIMENSIONS = len(_RATIO_FEATURES) + 1

_SYMBOLS = b"#*$%&|<>"
_LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))


def apply_quality_rules(
    docs: DataFrame,
    support: float = 0.6,
    false_positive_rate: float = 1e-4,
    min_group_size: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``distance`` and ``kept`` for each document.

    A document fails the base rules if it has under 20 words or over 30% of them lie in repeated 8-word
    windows. The remaining documents are converted to feature vectors and rejected if their Mahalanobis
    ``distance`` from the minimum covariance determinant (MCD) estimate for their ``lang`` and ``source`` is
    too large.

    Null and empty texts fail the base rules and have a null distance. A null language or source is a regular
    grouping value, and identical feature vectors get identical results. Document ids are handled by
    ``corpus.deduplicate_by_id``. Empty input returns an empty DataFrame.

    Args:
        support: Fraction of each group used to fit the estimate. The rest can be outliers without biasing it.
        false_positive_rate: Fraction of normally distributed points that would be rejected.
        min_group_size: Smaller groups fall back to the estimate for their language, and smaller languages to
            the estimate for the corpus.
    """
    schema = "doc_id bigint, lang string, source string, " + ", ".join(
        f"{name} bigint" for name in STATISTICS
    )
    stats = map_texts(
        select_texts(deduplicate_by_id(docs), "lang", "source"),
        _compute_statistics,
        schema,
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    features = save(
        stats.select(
            "doc_id",
            *STATISTICS,
            base_failed.alias("base_failed"),
            when(~base_failed, _feature_vector()).alias("point"),
            to_json(array("lang", "source")).alias("origin"),
            to_json(array("lang")).alias("language"),
        )
    )
    estimates = _fit_estimates_by_lang_source(
        features.filter("NOT base_failed"), support, min_group_size
    )
    scored = join_lookup(
        features, estimates, ["origin"], "left", spread_by="doc_id"
    ).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        F.round(sqrt(squared_distance(_DIMENSIONS)), 6).alias("distance"),
    )
    max_distance = chi_square_quantile(1 - false_positive_rate, _DIMENSIONS) ** 0.5
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("distance") <= max_distance)
    )


def _fit_estimates_by_lang_source(
    features: DataFrame, support: float, min_group_size: int
) -> DataFrame:
    """Fit an MCD estimate for each language and source pair, using the narrowest scope with enough documents."""
    corpus_scope = lit("[]")
    origin_counts = features.groupBy("origin", "language").agg(
        count("*").alias("in_origin")
    )
    language_counts = origin_counts.groupBy("language").agg(
        F.sum("in_origin").alias("in_language")
    )
    scope = (
        when(col("in_origin") >= min_group_size, col("origin"))
        .when(col("in_language") >= min_group_size, col("language"))
        .otherwise(corpus_scope)
    )
    scopes = save(
        origin_counts.join(language_counts, "language").select(
            "origin", scope.alias("scope")
        )
    )
    points = features.select(
        explode(array("origin", "language", corpus_scope)).alias("scope"), "point"
    )
    training_points = join_lookup(
        points,
        scopes.select("scope").distinct(),
        ["scope"],
        "left_semi",
        spread_by="point",
    )
    return save(
        scopes.join(fit_mcd(save(training_points), _DIMENSIONS, support), "scope").drop(
            "scope"
        )
    )


def _feature_vector() -> Column:
    scaled_ratios = (
        asin(sqrt(col(num) / col(denom))) / spread
        for num, denom, spread in _RATIO_FEATURES
    )
    return array(
        *scaled_ratios,
        log(col("word_chars") / col("n_words")) / _LOG_WORD_LENGTH_SPREAD,
    )


def _compute_statistics(batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(batch["text"])
    symbols, capitals, punctuation, letters = count_bytes(
        words.vocabulary,
        _SYMBOLS,
        string.ascii_uppercase.encode(),
        string.punctuation.encode(),
        _LETTERS,
    )
    n_lines, n_distinct_lines = _count_lines(batch["text"])
    return {
        **{name: batch[name] for name in ("doc_id", "lang", "source")},
        "n_words": words.sizes,
        "word_chars": words.totals(pc.utf8_length(words.vocabulary).to_numpy()),
        "n_symbols": words.totals(symbols),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": words.totals(capitals),
        "n_punctuation": words.totals(punctuation),
        "n_letterless_words": words.totals(letters == 0),
        "n_stutters": words.stutters(),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines, line_counts = split_lines(texts)
    is_non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    doc_indices = sizes_to_row_indices(line_counts)[is_non_blank]
    distinct_line_docs, _ = sorted_unique_pairs(
        doc_indices, factorize(lines)[is_non_blank]
    )
    return np.bincount(doc_indices, minlength=len(texts)), np.bincount(
        distinct_line_docs, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts, ngrams = words.windows(REPEAT_WINDOW)
    ngram_codes = factorize_rows(
        np.column_stack([words.owners[starts].astype(ngrams.dtype), ngrams])
    )
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return row_sums(is_repeated, words.offsets)
