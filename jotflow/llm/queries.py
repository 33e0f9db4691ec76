"""Queries that run the corpus operators on a data directory's ``documents`` and ``labels`` with production settings.

Large outputs such as token ids are returned as digests, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from jotflow.llm.bpe import encode_texts
from jotflow.llm.chunks import tokenizer_path
from jotflow.llm.corpus import read_documents, read_labels
from jotflow.llm.exact_dedup import mark_exact_duplicates, without_white_space
from jotflow.llm.line_dedup import remove_similar_lines
from jotflow.llm.near_dedup import find_near_duplicates
from jotflow.llm.packing import split_into_pieces, pack_pieces
from jotflow.llm.quality_crf import QualityModel
from jotflow.llm.quality_rules import apply_quality_rules
from jotflow.llm.repeats import remove_repeated_substrings
from jotflow.llm.secrets import find_secrets
from jotflow.llm.toxicity import ToxicityModel


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The 25% ``held_out`` split is excluded from training."""
    docs = read_documents(spark, data_dir)
    model = QualityModel.train(docs, _read_training_labels(spark, data_dir, "quality"))
    return _select_predictions(
        model.score(docs), 0.7, size("bad_lines").alias("n_bad_lines")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    tokenizer_file = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    encoded = encode_texts(
        read_documents(spark, data_dir), tokenizer_file, round_trip=True
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repeats, and flag outliers per language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_quality_rules(read_documents(spark, data_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def texts_without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that share at least 80% of their words with an earlier line in the corpus."""
    cleaned = remove_similar_lines(read_documents(spark, data_dir), threshold=0.8)
    n_removed = size("removed_lines").cast("bigint").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents that share at least 85% of their 5-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir), threshold=0.85)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The 25% ``held_out`` split is excluded from training."""
    docs = read_documents(spark, data_dir)
    model = ToxicityModel.train(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(model.score(docs), 0.3, col("n_toxic_sentences"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and mark one per group to keep."""
    digest = sha2(without_white_space(col("text")), 256)
    marked = mark_exact_duplicates(
        read_documents(spark, data_dir).withColumn("text_sha256", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plaintext secrets in each document, and list the spans of both plaintext and encoded secrets."""
    plaintext_spans = F.filter("spans", lambda span: size(span["layers"]) == 0)
    count_cols = (
        expr(f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in ("assign", "access", "hex")
    )
    findings = find_secrets(
        read_documents(spark, data_dir), whole_matches=True
    ).withColumn("plain", plaintext_spans)
    digest = sha2(_format_spans("plain"), 256).alias("base_sha256")
    return findings.select(
        "doc_id", *count_cols, digest, _format_spans("spans").alias("spans")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack their pieces into sequences of up to 2,048 tokens."""
    pieces = split_into_pieces(
        read_documents(spark, data_dir),
        tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400 bytes or more, returning removal counts and a digest of each cleaned text."""
    return remove_repeated_substrings(
        read_documents(spark, data_dir), window=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_labels(spark, data_dir)
        .filter(~_is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(
    scores: DataFrame, threshold: float, detail_col: Column
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, detail_col
    )


def _format_spans(spans_col: str) -> Column:
    return array_join(
        transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
