"""Corpus table readers and shared handling of nulls, invalid UTF-8 and duplicate ids.

Operators accept any DataFrame with an integer ``doc_id`` and a string ``text``. Each one first selects the
columns it needs, so extra input columns cannot collide with its internal column names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in DOCUMENT_COLUMNS.items()
    )
    return spark.read.schema(schema).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns. Null text becomes empty and invalid UTF-8 becomes U+FFFD."""
    text = coalesce(make_valid_utf8(col("text").cast("string")), lit(""))
    return docs.select(col("doc_id").cast("bigint"), text.alias("text"), *extra_columns)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Rows with a null id are dropped, since results could not reference them. Among rows that share an id,
    the one whose text sorts last is kept. The duplicate check reads only the id column.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_with_id
    canonical_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    return (
        docs_with_id.groupBy("doc_id").agg(canonical_row.alias("row")).select("row.*")
    )


def join_by_id(docs: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents to a narrow table on ``doc_id``.

    The table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting and spilling texts.
    """
    return docs.join(table.hint("shuffle_hash"), "doc_id", how)


def exclude_by_id(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose id is not in ``excluded``."""
    return join_by_id(docs, excluded.select("doc_id"), "left_anti")
