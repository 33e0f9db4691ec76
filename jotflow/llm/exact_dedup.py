"""Exact deduplication using only built-in Spark functions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    md5,
    replace,
    struct,
)

from jotflow.llm.corpus import deduplicate_by_id, join_by_id
from jotflow.llm.tasks import save
from jotflow.operators.skew import join_lookup


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace, treating null as an empty string."""
    # Six replacements on the UTF-8 bytes are cheaper than one regex, which has to decode the text.
    return reduce(
        lambda acc, char: replace(acc, lit(char)),
        " \t\n\v\f\r",
        coalesce(text, lit("")),
    )


def mark_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = md5,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every document, overwriting any columns with these names.

    Documents are duplicates if their normalized texts are equal. Each group keeps the document with the
    longest original text, breaking ties by smallest id. Groups are keyed by a 128-bit ``digest`` and
    verified by comparing bytes, so a hash collision never merges different texts.

    Null and empty texts form one group. Null and duplicate ids are handled by ``corpus.deduplicate_by_id``.
    Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    normalized = docs.select(
        "doc_id",
        coalesce(length("text"), lit(0)).alias("length"),
        coalesce(normalize(col("text")), lit("")).alias("content"),
    ).withColumn("hash", digest(col("content")))
    marked = join_by_id(
        docs.drop("keep_id", "group_size", "kept"),
        _find_duplicate_members(normalized),
        "left",
    )
    return marked.withColumns(
        {
            "keep_id": coalesce("keep_id", "doc_id"),
            "group_size": coalesce("group_size", lit(1)),
        }
    ).withColumn("kept", col("keep_id") == col("doc_id"))


def _find_duplicate_members(normalized: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` and ``group_size`` for each document that has a duplicate."""
    hashes = save(normalized.select("doc_id", "hash"))
    groups = (
        _group_by_content(normalized)
        .drop("content")
        .join(hashes.groupBy("hash").count().filter("count > 1"), "hash")
    )
    groups = save(groups.withColumn("collided", col("group_size") < col("count")))

    # For groups without a hash collision, the hash alone is a sufficient join key.
    members = join_lookup(
        hashes, groups.filter("NOT collided"), ["hash"], spread_by="doc_id"
    )
    members = members.select("doc_id", "keep_id", "group_size")
    colliding_hashes = groups.filter("collided").select("hash")
    if colliding_hashes.isEmpty():
        return members
    colliding_docs = save(
        join_lookup(
            normalized,
            colliding_hashes,
            ["hash"],
            "left_semi",
            spread_by="doc_id",
            like=hashes,
        )
    )
    content_matches = join_lookup(
        colliding_docs,
        save(_group_by_content(colliding_docs)),
        ["hash", "content"],
        spread_by="doc_id",
    )
    return members.unionByName(content_matches.select(members.columns))


def _group_by_content(normalized: DataFrame) -> DataFrame:
    """Return the groups of byte-identical duplicates. Each input partition shuffles only one row per group."""
    keep_id = F.min(struct(-col("length"), "doc_id"))["doc_id"]
    groups = normalized.groupBy("hash", "content").agg(
        keep_id.alias("keep_id"), count("*").alias("group_size")
    )
    return groups.filter("group_size > 1")
