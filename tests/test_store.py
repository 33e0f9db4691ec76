"""Tests for output table storage and shared folder resolution."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from jotflow import Tables
from jotflow.jobs.consumer import LogConsumer
from jotflow.jobs.producer import Producer
from jotflow.session import get_shared_folder
from jotflow.sources.folders import Folder
from jotflow.sources.store import (
    AppendTable,
    DateIndexedTable,
    KeyedTable,
    SnapshotTable,
)
from tests.helpers import timestamp_at, make_df, collect_sorted_rows, stop


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


def test_append_is_idempotent_per_batch(spark, folder):
    table = AppendTable(folder, "id bigint, label string")
    for df, batch_id in (
        (spark.range(2), 0),
        (spark.range(5), 0),
        (spark.range(1), None),
    ):
        table.append(df, batch_id)
    assert collect_sorted_rows(table.read()) == [
        (0, None, 0),
        (0, None, 1),
        (1, None, 0),
    ]
    assert collect_sorted_rows(spark.read.parquet(folder.path)) == collect_sorted_rows(
        table.read()
    )


def test_deduplication_reads_only_matching_dates_without_listing_all_batches(
    spark, folder
):
    table = DateIndexedTable(folder, "id int, time timestamp, log_date date")
    table.numbers = stop

    def get_new_records(batch_id, *ids):
        df = make_df(
            spark,
            "id int, time timestamp",
            [(n, timestamp_at(n * 43_200)) for n in ids],
        )
        return table.unseen(df, batch_id, ["id"], "time")

    for batch_id in range(10):
        table.append(get_new_records(batch_id, batch_id), batch_id)
    new_records_df = get_new_records(10, 4, 30)
    assert {Path(file).parent.name for file in new_records_df.inputFiles()} == {
        "batch=4",
        "batch=5",
    }
    assert collect_sorted_rows(new_records_df, "id") == [(30,)]


def test_failed_write_keeps_previous_version_without_partial_output(spark, folder):
    table = SnapshotTable(folder, "id bigint")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).select(expr("if(id < 99, id, raise_error('stop')) AS id"))
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert [path.name for path in Path(folder.path).glob("[!_]*")] == ["version=0"]


@pytest.mark.parametrize(
    "newest_by, expected",
    [("batch", [("a", 1), ("b", 7)]), ("value", [("a", 9), ("b", 7)])],
)
def test_compaction_preserves_upserts(spark, folder, newest_by, expected):
    table = KeyedTable(
        folder, "key string, value int", ["key"], newest_by, fold_every=2
    )
    for batch_id, row in enumerate([("a", 2), ("b", 7), ("a", 9), ("a", 3), ("a", 1)]):
        for _ in range(2):
            table.upsert(make_df(spark, "key string, value int", [row]), batch_id)
    assert table.folded.numbers() == [1, 3]
    assert collect_sorted_rows(table.read(), "key", "value") == expected


def test_deleted_keys_are_excluded_from_reads_and_compaction(spark, folder):
    table = KeyedTable(
        folder, "key string, value int", ["key"], live="value > 0", fold_every=3
    )
    for batch_id, row in enumerate([("a", 1), ("b", 1), ("a", 0), ("b", None)]):
        table.upsert(make_df(spark, "key string, value int", [row]), batch_id)
    assert collect_sorted_rows(table.folded.read(), "key") == [("b",)]
    assert collect_sorted_rows(table.read()) == []


def test_job_rejects_output_folder_owned_by_another_job(spark, settings):
    Producer(spark, settings)
    with pytest.raises(ValueError, match="belongs to the job Producer"):
        LogConsumer(spark, settings)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_stub_session(master, conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_reads_tables_from_json_exports(spark, tmp_path):
    (tmp_path / "routes.json").write_text('{"category": "garden", "unknown": 1}\n')
    assert collect_sorted_rows(Tables(spark, tmp_path, "json")["routes"]) == [
        ("garden", None)
    ]
