"""Tests comparing each exact query with its reference SQL statement."""

import pytest
from pyspark.sql import DataFrameWriter

from jotflow.cli import discover_queries
from jotflow.plans.statements import has_statement
from tests.helpers import assert_matches_statement, write_tables

QUERIES = discover_queries()
EXACT_QUERIES = [name for name in QUERIES if has_statement(name)]
OFFLINE_QUERIES = [name for name in QUERIES if "broker" not in name]
REPRESENTATIVE_QUERIES = [
    "producer_run_counts",
    "replay_lost_records",
    "dedup_notebook_entries",
    "log_bounds",
    "delivery_audit",
    "nearest_routed_tag",
    "stream_route_counts",
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_on_sample_data_and_avoids_slow_operators(
    spark, sample_dir, capsys, monkeypatch, name
):
    def explain_and_write(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    result_df = QUERIES[name](spark, sample_dir)
    assert_matches_statement(result_df, sample_dir, name)
    result_df.explain()
    plans = capsys.readouterr().out
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plans
    ]


@pytest.mark.parametrize(
    "name",
    [
        (
            name
            if name in REPRESENTATIVE_QUERIES
            else pytest.param(name, marks=pytest.mark.exhaustive)
        )
        for name in EXACT_QUERIES
    ],
)
def test_query_matches_sql_on_edge_cases_with_large_data_plans(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_statement(QUERIES[name](spark, awkward_dir), awkward_dir, name)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", OFFLINE_QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
