"""Log and notebook maintenance jobs preserve record contents, recover from crashes and are idempotent."""

import hashlib
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from jotflow.functions.records import LOG_COLUMNS
from jotflow.jobs import log_upkeep
from jotflow.jobs.notebook_upkeep import (
    ENTRY_COLUMNS,
    MarkdownExportJob,
    NotebookDedupJob,
    NoteRecoveryJob,
    Refiling,
)
from jotflow.session import session_setting
from jotflow.sources.tables import Tables
from tests.helpers import (
    SimulatedCrash,
    make_df,
    make_record,
    collect_sorted_rows,
    stop,
)


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.mark.parametrize(
    "job, others, label",
    [
        (log_upkeep.AgeRetentionJob, ["topics"], "expired"),
        (log_upkeep.SizeRetentionJob, ["topics"], "trimmed"),
        (log_upkeep.LogCompactionJob, [], None),
        (log_upkeep.DeadLetterJob, [], None),
    ],
)
def test_rewrites_keep_records_intact_and_are_idempotent(
    spark, settings, tables, job, others, label
):
    log_rows = set(collect_sorted_rows(tables["topic_log"]))
    first_job = job(spark, settings)
    retained_df = first_job.run(*tables.read("topic_log", *others)).select(LOG_COLUMNS)
    assert set(collect_sorted_rows(retained_df)) < log_rows
    assert (
        label is None or first_job.counts[label] == len(log_rows) - retained_df.count()
    )
    assert collect_sorted_rows(
        job(spark, settings).run(retained_df, *tables.read(*others)), *LOG_COLUMNS
    ) == collect_sorted_rows(retained_df)


def test_bucketing_depends_only_on_key_and_uses_all_buckets(
    spark, settings, sample_dir
):
    log_df = Tables(spark, sample_dir)["topic_log"]
    bucketed_df = log_upkeep.KeyBucketingJob(spark, settings).run(log_df)
    assert collect_sorted_rows(bucketed_df, *LOG_COLUMNS) == collect_sorted_rows(
        log_df.distinct()
    )

    assignments = collect_sorted_rows(bucketed_df, "msg_key", "bucket_no")
    keyed_assignments = {
        (key, bucket) for key, bucket in assignments if key is not None
    }
    assert len(keyed_assignments) == len(dict(keyed_assignments))
    for bucket_counts in (
        Counter(dict(keyed_assignments).values()),
        Counter(bucket for key, bucket in assignments if key is None),
    ):
        assert (
            sorted(bucket_counts) == [0, 1, 2]
            and min(bucket_counts.values()) >= 0.15 * bucket_counts.total()
        )
    bucketed_subset_df = log_upkeep.KeyBucketingJob(spark, settings).run(
        log_df.filter("topic = 'notes.inbound' AND msg_key IS NOT NULL")
    )
    assert (
        set(collect_sorted_rows(bucketed_subset_df, "msg_key", "bucket_no"))
        <= keyed_assignments
    )


def test_cleaner_replaces_log_and_bounds_atomically(spark, settings, tables):
    log_df, topics_df = tables.read("topic_log", "topics")
    topics_df = topics_df.replace(400, 0, "retention_bytes")
    crashing_cleaner = log_upkeep.LogCleaner(spark, settings).take_in(log_df)
    crashing_cleaner._new_bounds = stop
    with pytest.raises(SimulatedCrash):
        crashing_cleaner.run(topics_df)
    assert collect_sorted_rows(crashing_cleaner.records()) == collect_sorted_rows(
        log_df
    )

    cleaner = log_upkeep.LogCleaner(spark, settings).run(topics_df)
    bounds_columns = "topic", "partition_no", "kept", "low_offset", "high_offset"
    cleaned_state = collect_sorted_rows(cleaner.records()), collect_sorted_rows(
        cleaner.bounds(), *bounds_columns
    )
    assert set(cleaned_state[0]) < set(collect_sorted_rows(log_df))
    assert any(
        retained_count == 0 and low == high
        for _, _, retained_count, low, high in cleaned_state[1]
    )

    rerun_cleaner = (
        log_upkeep.LogCleaner(spark, settings).take_in(log_df).run(topics_df)
    )
    assert (
        collect_sorted_rows(rerun_cleaner.records()),
        collect_sorted_rows(rerun_cleaner.bounds(), *bounds_columns),
    ) == cleaned_state
    assert rerun_cleaner.counts.total() == rerun_cleaner.counts["kept"]


def test_cleaner_reclaims_space_and_ingests_only_unseen_records(spark, settings):
    expired_rows = [
        make_record(n, random.Random(n).randbytes(10_000), seconds=-(10**6))
        for n in range(0, 100, 2)
    ]
    log_rows = [*expired_rows, make_record(100, "kept")]
    topics_df = make_df(spark, "topics", [])
    first_job = log_upkeep.LogCleaner(spark, replace(settings, drop_superseded=True))
    first_job.take_in(make_df(spark, "topic_log", log_rows)).run(topics_df)
    assert (
        sum(file.stat().st_size for file in Path(settings.output).glob("**/*.parquet"))
        < 50_000
    )

    extended_log_df = make_df(
        spark,
        "topic_log",
        [*log_rows, make_record(63, "late"), make_record(101, "new")],
    )
    second_job = (
        log_upkeep.LogCleaner(spark, settings).take_in(extended_log_df).run(topics_df)
    )
    assert collect_sorted_rows(second_job.records(), "record_offset") == [
        (63,),
        (100,),
        (101,),
    ]
    assert (first_job.counts["expired"], second_job.counts["expired"]) == (50, 0)


def test_refiling_preserves_content_and_is_idempotent(spark, settings, tables):
    entries_df, routes_df = tables.read("notebook_entries", "routes")
    first_job = Refiling(spark, settings)
    second_job = Refiling(spark, settings)
    preserved_columns = "entry_id", "note_id", "written_at", "entry_text"
    first_job.start_from(entries_df.filter("entry_id < 500"))
    for job in (first_job, second_job):
        assert collect_sorted_rows(
            job.start_from(entries_df).run(routes_df), *preserved_columns
        ) == collect_sorted_rows(entries_df, *preserved_columns)
    assert first_job.counts["moved"] > 0 == second_job.counts["moved"]


def test_dedup_retains_removed_duplicates_in_storage(spark, settings, tables):
    first_job = NotebookDedupJob(spark, settings)
    deduped_df = first_job.run(tables["notebook_entries"])
    assert collect_sorted_rows(
        first_job.entries.read(), *ENTRY_COLUMNS
    ) == collect_sorted_rows(tables["notebook_entries"])
    second_job = NotebookDedupJob(spark, settings)
    second_job.run(deduped_df)
    assert first_job.counts["removed"] > 0 == second_job.counts["removed"]


def test_recovery_preserves_text_of_damaged_entries(spark, settings, tables):
    damaged_df = (
        NoteRecoveryJob(spark, settings)
        .run(tables["notebook_entries"])
        .filter("state = 'damaged'")
    )
    assert (
        set()
        < set(collect_sorted_rows(damaged_df, *ENTRY_COLUMNS))
        < set(collect_sorted_rows(tables["notebook_entries"]))
    )


def test_exported_files_match_index_offsets_and_checksums(
    spark, settings, tables, as_if_large
):
    log_df, routes_df, entries_df = tables.read(
        "topic_log", "routes", "notebook_entries"
    )
    export_job = MarkdownExportJob(spark, settings)
    export_job.run(
        log_df,
        routes_df,
        entries_df.withColumn("destination", entries_df.destination.substr(1, 2)),
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        index = collect_sorted_rows(
            export_job.run(log_df, routes_df, entries_df),
            "notebook",
            "start_byte",
            "entry_bytes",
            "entry_md5",
        )

    notebook_dirs = Path(export_job.current().path, "notebooks").glob("[!_]*")
    notebooks = {
        path.name: b"".join(file.read_bytes() for file in sorted(path.iterdir()))
        for path in notebook_dirs
    }
    assert {name: len(content) for name, content in notebooks.items()} == {
        name: start + size for name, start, size, _ in index
    }
    assert all(
        hashlib.md5(notebooks[name][start : start + size]).hexdigest() == md5
        for name, start, size, md5 in index
    )
