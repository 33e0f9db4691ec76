"""Spark session setup and shared storage for intermediate job results."""

import io
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from jotflow.sources.folders import Folder

DEFAULT_SPARK_CONF = {
    "spark.app.name": "jotflow",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow coalescing the partitions of small cached results, to avoid writing many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs have more stages than the default codegen cache holds, so streams would recompile them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SOURCE_ARCHIVE_NAME = "jotflow-sources.zip"
_ship_library_lock = Lock()


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's default config. The library also runs in any other session."""
    return SparkSession.builder.config(
        conf=SparkConf().setAll((DEFAULT_SPARK_CONF | (overrides or {})).items())
    ).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_temp_folder().name


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder and return its path. It is deleted on application exit."""
    return Folder(spark, get_shared_folder(spark)).scratch(prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in a scratch folder and read it back.

    This computes it once, truncates its lineage, tolerates executor loss, and gives Spark accurate size statistics.
    """
    path = create_scratch_folder(df.sparkSession, "rows")
    df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this library's source files to the executors once, so it need not be installed on them."""
    with _ship_library_lock:
        if not any(
            path.endswith(_SOURCE_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            archive = io.BytesIO()
            with zipfile.ZipFile(archive, "w") as zip_file:
                for name, source in _iter_source_files(files(__package__), __package__):
                    zip_file.writestr(name, source.read_bytes())
            folder = Folder(spark, create_scratch_folder(spark, "library"))
            spark.sparkContext.addPyFile(
                folder.write_file(_SOURCE_ARCHIVE_NAME, archive.getvalue())
            )


def _iter_source_files(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for child in folder.iterdir():
        if child.is_dir():
            yield from _iter_source_files(child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{prefix}/{child.name}", child


@cache
def _get_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="jotflow-", ignore_cleanup_errors=True)
