"""Base class for jobs that write to an output folder."""

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from jotflow.session import create_scratch_folder
from jotflow.settings import Settings
from jotflow.sources.folders import Folder

logger = logging.getLogger("jotflow")


class Job:
    """A job that owns one output folder. A new instance with the same ``settings.output`` resumes from its state.

    Attributes:
        counts: Metrics accumulated by this instance, such as the number of records written.
    """

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        self.spark = spark
        self.settings = settings
        self.name = type(self).__name__
        self.folder = Folder(
            spark, settings.output or create_scratch_folder(spark, self.name)
        )
        self.counts: Counter[str] = Counter()
        self._claim_folder()

    def settings_for(self, subfolder: str) -> Settings:
        """Return the settings for a child job that writes to a subfolder."""
        return replace(self.settings, output=(self.folder / subfolder).path)

    @contextmanager
    def counting(
        self, df: DataFrame, column: str, values: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield an observed DataFrame and report its row counts by value. It must be written once inside the block."""
        observation = Observation()
        yield df.observe(
            observation,
            *(count_if(col(column) == value).alias(value) for value in values),
        )
        self.report(**observation.get)

    def report(self, **counts: int) -> None:
        self.counts.update(counts)
        logger.info(
            "%s: %s",
            self.name,
            ", ".join(f"{count} {name}" for name, count in counts.items()),
        )

    def _claim_folder(self) -> None:
        """Enforce one job per folder. Batch ids are per job, so a job would mistake another's batches for its own."""
        owners = self.folder.suffixes("_job-")
        if not owners:
            (self.folder / f"_job-{self.name}").create()
        elif owners != [self.name]:
            raise ValueError(
                f"{self.folder.path} belongs to the job {owners[0]}, not to {self.name}"
            )
