"""Pipeline from raw documents to packed training sequences: quality filter, exact and near dedup, redact, pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but
the last return only the ``documents`` columns. See each stage's operator for how null, empty and long texts are
handled. Every stage drops rows with a null id and deduplicates by id, except redaction, which preserves all
rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from jotflow.llm.chunks import tokenizer_path
from jotflow.llm.corpus import (
    DOCUMENT_COLUMNS,
    deduplicate_by_id,
    read_documents,
    exclude_by_id,
)
from jotflow.llm.exact_dedup import mark_exact_duplicates
from jotflow.llm.near_dedup import find_near_duplicates
from jotflow.llm.packing import split_into_pieces, pack_pieces
from jotflow.llm.quality_rules import apply_quality_rules
from jotflow.llm.secrets import redact_secrets
from jotflow.llm.tasks import save


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return exclude_by_id(docs, apply_quality_rules(docs).filter("NOT kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the longest (the first on ties)."""
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return exclude_by_id(docs, mark_exact_duplicates(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity threshold on 5-word shingles)."""
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return exclude_by_id(
        docs, find_near_duplicates(docs, threshold=0.8).filter("NOT kept")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets, then recompute ``n_chars``."""
    return redact_secrets(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized pieces and pack them into 2,048-token sequences."""
    pieces = pack_pieces(split_into_pieces(docs, tokenizer_path("byte_bpe_50k.json")))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("secret_scans", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
