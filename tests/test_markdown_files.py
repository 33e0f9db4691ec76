"""Byte-level tests for exporting tasks and topics to Markdown and reimporting them. The notebooks are synthetic."""

import random
import re
from collections import defaultdict
from dataclasses import replace
from itertools import accumulate, pairwise
from pathlib import Path

import pytest

from jotflow.jobs.consumer import LogConsumer
from jotflow.jobs.notebook_upkeep import NotebookDedupJob, NotebookImportJob
from jotflow.plans import consuming, notebooks, streams
from jotflow.sources.folders import Folder
from jotflow.sources.markdown_files import read_entries, write_markdown
from jotflow.sources.tables import Tables
from tests.helpers import (
    ROUTES,
    SimulatedCrash,
    assert_matches_statement,
    make_df,
    add_table_file,
    make_record,
    collect_sorted_rows,
    sql,
    stop,
    make_task,
    write_tables,
)


def read_part_files(folder):
    return {
        path: path.read_bytes() for path in sorted(Path(folder).glob("**/part-*.md"))
    }


def read_notebook_texts(folder):
    texts = defaultdict(str)
    for path, content in read_part_files(folder).items():
        texts[path.parent] += content.decode()
    return sorted(texts.values())


def make_entry(title, timestamp="2025-03-31 00:00", tag_line=""):
    return f"\n## {title}\n\n*{timestamp}*\n\n{tag_line}---\n"


def split_notebooks_by_line(files):
    """Split each notebook into its expected entries by scanning it line by line."""
    texts, expected = defaultdict(bytes), []
    for _, destination, _, text in sorted(files, key=lambda file: (file[2], file[0])):
        texts[destination] += (text or "").encode()
    for destination, text in sorted(texts.items()):
        parts = re.split(rb"(\r?\n)", text)
        lines = parts[::2]
        line_ends = [0, *list(accumulate(map(len, parts)))[::2]]
        boundaries, headings = {0, len(text)}, []
        for line_no, line in enumerate(lines):
            if line.startswith(b"## "):
                headings.append(
                    (
                        lines[max(line_no - 2, 0) : line_no] == [b"---", b""],
                        line_ends[line_no],
                    )
                )
            elif re.fullmatch(rb"(?s)\*\d{4}-\d\d-\d\d.*\*", line):
                boundaries.add(max(headings, default=(False, 0))[1])
                headings = []
        spans = enumerate(pairwise(sorted(boundaries)), start=1)
        expected += [
            (destination, entry_no, start, text[start:end].decode())
            for entry_no, (start, end) in spans
        ]
    return expected


def test_tasks_are_appended_to_existing_text_and_reruns_only_add_files(
    spark, settings, tmp_path
):
    existing_files = [
        (2, "home/garden.md", 7, "mid-line é"),
        (1, "home/garden.md", 3, "# Garden\r\n"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        routes=ROUTES,
        task_lists=[("inbox", 1, settings.list_name, 0)],
        tasks=[make_task("a", "Sow #garden"), make_task("b", "Call")],
        notebook_files=[*existing_files, (3, "../a b%.md", 0, "Left")],
    )
    timestamp = "2025-03-29T00:00:00.000000+00:00"
    call_entry = make_entry("Call", timestamp)
    sow_entry, dig_entry = make_entry(
        "Sow", timestamp, "Tags: #garden\n\n"
    ), make_entry("Dig", timestamp, "Tags: #plants\n\n")
    assert collect_sorted_rows(
        consuming.tasks_to_markdown_files(spark, data_dir, settings)
    ) == [
        ("a", "home/garden.md", 21, sow_entry, 21 + len(sow_entry)),
        ("b", "inbox.md", 0, call_entry, len(call_entry)),
    ]
    files_before = read_part_files(settings.output)
    add_table_file(data_dir, "tasks", [make_task("c", "Dig #plants")])
    consuming.tasks_to_markdown_files(spark, data_dir, settings)
    assert [
        content.decode()
        for _, content in read_part_files(settings.output).items()
        - files_before.items()
    ] == [dig_entry]
    assert read_notebook_texts(settings.output) == [
        call_entry,
        f"# Garden\r\nmid-line é{sow_entry}{dig_entry}",
        "Left",
    ]

    import_settings = replace(
        settings,
        output=None,
        notebooks=f"{settings.output}/consumer/markdown/notebooks",
    )
    imported_df = notebooks.import_notebook_files(spark, data_dir, import_settings)
    assert collect_sorted_rows(
        imported_df, "destination", "entry_no", "entry_text", "intact"
    ) == [
        ("../a b%.md", 1, "Left", False),
        ("home/garden.md", 1, "# Garden\r\nmid-line é", False),
        ("home/garden.md", 2, sow_entry, True),
        ("home/garden.md", 3, dig_entry, True),
        ("inbox.md", 1, call_entry, True),
    ]


def test_consumer_entries_can_be_exported_after_crash_and_deduplicated(spark, settings):
    log_df = make_df(
        spark,
        "topic_log",
        [make_record(n, {"id": "same", "title": str(n)}) for n in (2, 10, 1)],
    )
    failing_consumer = LogConsumer(spark, settings).run(
        log_df, make_df(spark, "routes", ROUTES)
    )
    failing_consumer.files.ends.replace = stop
    with pytest.raises(SimulatedCrash):
        failing_consumer.write_files()
    LogConsumer(spark, settings).write_files()
    assert read_notebook_texts(settings.output) == [
        make_entry(1) + make_entry(2) + make_entry(10)
    ]
    assert collect_sorted_rows(
        NotebookDedupJob(spark).run(failing_consumer.entries()), "removed"
    ) == [(2,)]


def test_large_notebook_is_split_by_byte_offset_regardless_of_partitioning(
    spark, tmp_path
):
    schema = "destination string, notebook string, start_byte bigint, entry_bytes bigint, entry_text string"
    entries_df = make_df(
        spark, schema, [("a.md", "a", 3 * n, 3, f"é{n}") for n in range(6)]
    )
    folder = Folder(spark, tmp_path)
    for num_partitions in (1, 4):
        index_df = spark.createDataFrame(
            write_markdown(
                entries_df.repartition(num_partitions), folder, file_bytes=7
            ).toArrow()
        )
        assert [content.decode() for content in read_part_files(tmp_path).values()] == [
            "é0é1é2",
            "é3é4",
            "é5",
        ]
    assert collect_sorted_rows(
        read_entries(index_df, folder).drop("file_start")
    ) == collect_sorted_rows(entries_df)


def test_group_starting_at_latest_offset_consumes_records_added_between_runs(
    spark, settings, tmp_path
):
    settings = replace(settings, topic="notes", group="new", offset_reset="latest")
    data_dir = write_tables(
        tmp_path / "data",
        routes=ROUTES,
        topic_log=[make_record(0, {"title": "before"})],
    )
    assert (
        collect_sorted_rows(streams.stream_topic_to_markdown(spark, data_dir, settings))
        == []
    )
    new_records = [
        make_record(2, {"title": "b"}),
        make_record(1, {"title": "a"}),
        make_record(0, "{", partition=1),
    ]
    add_table_file(
        data_dir,
        "topic_log",
        [*new_records, *new_records, make_record(3, {}, topic="other")],
    )
    assert collect_sorted_rows(
        streams.stream_topic_to_markdown(spark, data_dir, settings)
    ) == [
        ("new", 0, 1, "written", "inbox.md", 0, make_entry("a")),
        ("new", 0, 2, "written", "inbox.md", len(make_entry("a")), make_entry("b")),
        ("new", 1, 0, "quarantined", None, None, None),
    ]
    assert read_notebook_texts(settings.output) == [make_entry("a") + make_entry("b")]
    with pytest.raises(ValueError, match="serves other groups"):
        streams.stream_topic_to_markdown(
            spark, data_dir, replace(settings, group="other")
        )


def test_each_sample_consumer_group_writes_separate_files(spark, sample_dir, settings):
    result_df = streams.stream_topic_to_markdown(spark, sample_dir, settings)
    assert_matches_statement(
        result_df.drop("start_byte"), sample_dir, "subscribed_records"
    )
    texts = defaultdict(str)
    written_df = result_df.filter("outcome = 'written'")
    for *notebook_key, start_byte, text in collect_sorted_rows(
        written_df, "group_id", "destination", "start_byte", "entry_text"
    ):
        assert start_byte == len(texts[*notebook_key].encode())
        texts[*notebook_key] += text
    assert read_notebook_texts(settings.output) == sorted(texts.values())


def test_import_is_independent_of_file_boundaries(spark, settings, as_if_large):
    rng, files = random.Random(0), []
    lines = [
        "## é",
        "## b",
        "*2025-03-10*",
        "*2025-03-10 x*\r",
        "*2025-3-10*",
        "---",
        "---\n",
        "",
        "text\r## no",
    ]
    for destination in "abcdef":
        text = "".join(
            rng.choice(lines) + rng.choice(["\n", "\r\n"]) for _ in range(150)
        )
        text = (
            rng.choice(["", "\n", "\n## a\n*2025-03-10*\n"])
            + text
            + rng.choice(["", "## z\n*2025-03-10*"])
        )
        boundaries = sorted(rng.choices(range(len(text)), k=rng.choice([3, 300])))
        for start, end in pairwise([0, *boundaries, len(text)]):
            files.append(
                (len(files), destination, len(files) // 2, text[start:end] or None)
            )
    job = NotebookImportJob(spark, settings)
    entries_df = job.run(
        make_df(spark, "notebook_files", [*files, (-1, "empty", 0, "")])
    )
    assert collect_sorted_rows(
        entries_df, "destination", "entry_no", "start_byte", "entry_text"
    ) == split_notebooks_by_line(files)
    sorted_by_id = collect_sorted_rows(
        entries_df, "entry_id", "destination", "entry_no"
    )
    assert [row[1:] for row in sorted_by_id] == collect_sorted_rows(
        entries_df, "destination", "entry_no"
    )


def test_imports_sample_notebooks(spark, sample_dir):
    expected = split_notebooks_by_line(
        collect_sorted_rows(sql(sample_dir, "FROM notebook_files"))
    )
    assert (
        collect_sorted_rows(
            notebooks.import_notebook_files(spark, sample_dir).drop("intact")
        )
        == expected
    )


def test_reads_each_file_in_plain_folder_as_notebook(spark, tmp_path):
    (tmp_path / "my notes" / "home").mkdir(parents=True)
    (tmp_path / "my notes" / "home" / "a+b 100%.md").write_text("Text")
    files_df = Tables(spark, tmp_path).notebook_files(str(tmp_path / "my notes"))
    assert collect_sorted_rows(files_df, "destination", "file_text") == [
        ("home/a+b 100%.md", "Text")
    ]
