"""Read and write notebooks as plain files containing exactly the bytes of their entries.

A notebook is a folder of part files named by starting byte offset, so concatenating them in name order
reconstructs it. Spark's text writer appends a line separator to every row, but a truncated or manually
edited entry may not end in one. The files are therefore written directly from Spark tasks using Arrow.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    validate_utf8,
)

from jotflow.session import ship_library
from jotflow.sources.folders import Folder

TARGET_FILE_BYTES = 64 << 20

# Metadata folder alongside the notebooks, with one small file per notebook storing its destination.
_NAMES_DIR = "_names"


def write_markdown(
    entries: DataFrame, folder: Folder, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return the entries with file_start instead of entry_text. Evaluating the result writes the Markdown files.

    Requires the columns destination, notebook (the folder name) and start_byte. Entries that start in the same
    ``file_bytes``-sized range of a notebook go to one file, which is staged and renamed once complete. File
    boundaries depend only on the entries, so task retries and reruns are idempotent.
    """
    ship_library(entries.sparkSession)
    bucketed = entries.withColumn("file_start", expr(f"start_byte DIV {file_bytes}"))
    partitioned = bucketed.repartition("notebook", "file_start").sortWithinPartitions(
        "notebook", "start_byte"
    )
    return partitioned.mapInArrow(
        partial(_write_files, root=folder.uri()), bucketed.drop("entry_text").schema
    )


def read_entries(index: DataFrame, folder: Folder) -> DataFrame:
    """Add entry_text to the output of ``write_markdown`` by reading each entry's byte range. Requires entry_bytes."""
    ship_library(index.sparkSession)
    schema = index.withColumn("entry_text", lit("")).schema
    sorted_index = index.sortWithinPartitions("notebook", "file_start", "start_byte")
    return sorted_index.mapInArrow(partial(_read_ranges, root=folder.uri()), schema)


def get_notebook_sizes(folder: Folder) -> DataFrame:
    """Return the total file size of each ``notebook`` as notebook_bytes."""
    sizes = _files(folder).select(
        regexp_replace("name", "/[^/]*$", "").alias("notebook"), "length"
    )
    return sizes.groupBy("notebook").agg(F.sum("length").alias("notebook_bytes"))


def read_markdown(folder: Folder) -> DataFrame:
    """Read a folder of ``.md`` files into the notebook_files schema. Invalid UTF-8 causes an error.

    In folders written by this library, each subfolder is a notebook. Otherwise, each file is a notebook.
    """
    files = _files(folder).withColumn(
        "file_text", validate_utf8(col("content").cast("string"))
    )
    if not (folder / _NAMES_DIR).exists():
        return files.selectExpr(
            "0L AS file_id", "name AS destination", "0 AS part_no", "file_text"
        )
    names = _files(folder / _NAMES_DIR).selectExpr(
        "name AS notebook", "string(content) AS destination"
    )
    parts = files.withColumn(
        "notebook", regexp_replace("name", r"/part-\d+\.md$", ".md")
    ).join(names, "notebook")
    byte_offset = (
        regexp_extract("name", r"(\d+)\.md$", 1).cast("bigint").alias("file_id")
    )
    return parts.select(
        byte_offset, "destination", lit(0).alias("part_no"), "file_text"
    )


def _files(folder: Folder) -> DataFrame:
    """Recursively load the length and content of ``.md`` files, with their relative path as ``name``."""
    files = folder.spark.read.load(
        folder.path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.md"
    )
    return files.withColumn("name", substr("path", lit(len(folder.full_path()) + 2)))


def _group_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], list[pa.RecordBatch]]]:
    def split_batches() -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            run_ends = (
                pc.run_end_encode(batch[name]).run_ends.to_pylist()
                for name in ("notebook", "file_start")
            )
            for start, end in pairwise(sorted({0}.union(*run_ends))):
                yield (
                    batch["notebook"][start].as_py(),
                    batch["file_start"][start].as_py(),
                ), batch[start:end]

    return (
        (file_key, [chunk for _, chunk in group])
        for file_key, group in groupby(split_batches(), itemgetter(0))
    )


def _format_part_path(notebook: str, file_start: int) -> str:
    return f"{notebook}/part-{file_start:019d}.md"


def _write_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(root)

    def write_atomically(relative_path: str, text_arrays: Iterable[pa.Array]) -> None:
        staging_path = f"{base_path}/_drafts/{uuid.uuid4().hex}"
        target_path = f"{base_path}/{relative_path}"
        for path in (staging_path, target_path):
            fs.create_dir(path.rpartition("/")[0])
        with fs.open_output_stream(staging_path, compression=None) as output:
            for text_array in text_arrays:
                output.write(b"".join(text_array.cast(pa.large_binary()).to_pylist()))
        fs.move(staging_path, target_path)

    for (notebook, _), chunks in _group_batches_by_file(batches):
        file_start = chunks[0]["start_byte"][0]
        if file_start.as_py() == 0:
            write_atomically(
                f"{_NAMES_DIR}/{notebook}.md", [chunks[0]["destination"][:1]]
            )
        write_atomically(
            _format_part_path(notebook, file_start.as_py()),
            (chunk["entry_text"] for chunk in chunks),
        )
        for chunk in chunks:
            metadata = chunk.drop_columns(["entry_text", "file_start"])
            yield metadata.append_column(
                "file_start", pa.repeat(file_start, len(chunk))
            )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(root)
    for (notebook, file_start), chunks in _group_batches_by_file(batches):
        with fs.open_input_file(
            f"{base_path}/{_format_part_path(notebook, file_start)}"
        ) as source:
            content = source.read()
        for chunk in chunks:
            ranges = zip(
                pc.subtract(chunk["start_byte"], file_start).to_pylist(),
                chunk["entry_bytes"].to_pylist(),
            )
            texts = [content[start : start + size] for start, size in ranges]
            yield chunk.append_column("entry_text", pa.array(texts, pa.string()))
