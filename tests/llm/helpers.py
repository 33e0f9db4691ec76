"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from jotflow.llm.corpus import DOCUMENT_COLUMNS
from tests.helpers import make_arrow_table

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = "count kept score hash row member block tile size length ids spans others point scope keep_id _salt".split()


def generate_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(word_count, seed):
    """Generate ``word_count`` words of text, with nine words per sentence and three sentences per line."""
    words = generate_words(word_count, seed)
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, word_count, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


LONG_TEXT = generate_prose(200_000, "long")

# Null, empty and whitespace-only texts, a duplicate row, an ID with conflicting texts, a null ID and a very long text.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\r\n"),
    (-4, generate_prose(60, "repeated")),
    (-4, generate_prose(60, "repeated")),
    (-5, "A " + generate_prose(60, "lesser")),
    (-5, "B " + generate_prose(60, "greater")),
    (None, generate_prose(60, "nameless")),
    (-6, LONG_TEXT),
]


def with_edge_case_rows(texts):
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def get_texts_by_id(rows):
    """Map each non-null document ID to its lexicographically greatest text, ordered by ID."""
    return dict(
        sorted(
            ((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
        )
    )


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows, adding ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in DOCUMENT_COLUMNS.items())
    table = make_arrow_table(schema, [(*row, None, None, None) for row in rows])
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["clash"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def read_sample_rows(data_dir, name="documents"):
    return list(zip(*pq.read_table(f"{data_dir}/{name}.parquet").to_pydict().values()))


def run_reference_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(statement).to_arrow_table()
