"""Helpers for building small test tables and comparing results."""

import json
import uuid
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jotflow.plans.statements import load_statement
from jotflow.sources.schemas import SCHEMAS

START_TIME = datetime(2025, 3, 29, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

ROUTES = [
    ("_default", "inbox.md"),
    ("garden", "home/garden.md"),
    ("plants", "home/garden.md"),
    ("scratch", ""),
]


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


def timestamp_at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples. ``schema`` is an input table name or a DDL string."""
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_record(offset, value, key=None, seconds=None, topic="notes", partition=0):
    """Build a topic_log row. A dict value is serialized as JSON."""
    value = json.dumps(value) if isinstance(value, dict) else value
    key, value = (
        part.encode() if isinstance(part, str) else part for part in (key, value)
    )
    return (
        topic,
        partition,
        offset,
        timestamp_at(offset if seconds is None else seconds),
        key,
        value,
    )


def make_task(
    task_id, title, notes=None, status="needsAction", seconds=0, list_id="inbox"
):
    return (
        task_id,
        list_id,
        title,
        notes,
        status,
        None,
        timestamp_at(seconds),
        timestamp_at(seconds),
    )


def add_table_file(data_dir, name, table):
    """Atomically add a Parquet file to a table's directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table if isinstance(table, pa.Table) else make_arrow_table(name, table),
        table_dir / "_landing",
    )
    (table_dir / "_landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        add_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def collect_sorted_rows(result, *columns):
    """Collect a DataFrame or Arrow table as a sorted list of tuples."""
    result = result.select(list(columns)) if columns else result
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, dict)
        ],
    )


def apply_column_function(spark, texts, function):
    """Apply a column function to each text and return the results in input order."""
    df = make_df(spark, "n int, text string", list(enumerate(texts)))
    return [
        value
        for _, value in collect_sorted_rows(
            df.select("n", function(df.text).alias("value"))
        )
    ]


def sql(data_dir, query):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_statement(result, data_dir, name):
    expected = sql(data_dir, load_statement(name))
    assert result.columns == expected.column_names
    rows = collect_sorted_rows(result)
    expected_rows = collect_sorted_rows(expected)
    if "double" in dict(result.dtypes).values():
        assert rows == [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in expected_rows
        ]
    else:
        assert (
            Counter(rows) - Counter(expected_rows),
            Counter(expected_rows) - Counter(rows),
        ) == ({}, {})


def stop(*arguments, **keywords):
    raise SimulatedCrash
