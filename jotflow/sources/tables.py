"""Batch and streaming readers for the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from jotflow.sources.folders import Folder
from jotflow.sources.markdown_files import read_markdown
from jotflow.sources.schemas import SCHEMAS


class Tables:
    """Reader for tables stored in a data folder as ``<name>.<file_format>``, either one file or a folder of files."""

    def __init__(
        self, spark: SparkSession, data_dir: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.file_format = file_format

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.load(
            f"{self.data_dir}/{name}.{self.file_format}",
            self.file_format,
            SCHEMAS[name],
        )

    def read(self, *names: str) -> list[DataFrame]:
        return [self[name] for name in names]

    def notebook_files(self, folder: str | None) -> DataFrame:
        """Read existing notebooks from Markdown files in ``folder`` if given, or else from the notebook_files table."""
        return (
            read_markdown(Folder(self.spark, folder))
            if folder
            else self["notebook_files"]
        )

    def stream(self, name: str, batch_bytes: int | None = None) -> DataFrame:
        """Read a table as a stream: existing files first, then new files as they are added to its folder."""
        # The file stream source requires a folder or a glob. A glob also matches single-file tables.
        path = f"{self.data_dir}/{{{name}.{self.file_format}}}"
        return read_file_stream(
            self.spark, path, SCHEMAS[name], batch_bytes, format=self.file_format
        )


def read_file_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None, **options: str
) -> DataFrame:
    if batch_bytes is not None:
        options["maxBytesPerTrigger"] = str(batch_bytes)
    # The default maxFileAge would skip files more than a week older than the newest file.
    return spark.readStream.load(path, schema=schema, maxFileAge="36500d", **options)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) WHERE false"
    )
