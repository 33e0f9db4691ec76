"""Jobs that load the task service's responses."""

from pyspark.sql import DataFrame, SparkSession

from jotflow.jobs.base import Job
from jotflow.operators.polls import (
    PARSE_STATUSES,
    export_to_task_versions,
    merge_versions,
    parse_responses,
)
from jotflow.settings import Settings
from jotflow.sources.store import AppendTable, SnapshotTable

_TASK_SCHEMA = "task_id string, list_id string, title string, notes string, status string, hidden boolean, updated_at timestamp"
_POLL_METADATA_SCHEMA = "fetched_at timestamp, poll_id bigint, item_no int"
RESPONSES_SCHEMA = f"{_POLL_METADATA_SCHEMA}, {_TASK_SCHEMA}, raw_item string, raw_body string, verdict string"


class ResponseLoader(Job):
    """Writes typed task rows to the ``verdict=ok`` partition, and invalid bodies and items to separate partitions."""

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.responses = SnapshotTable(
            self.folder / "responses", RESPONSES_SCHEMA, ["verdict"]
        )

    def run(self, polls: DataFrame) -> "ResponseLoader":
        with self.counting(
            parse_responses(polls.dropDuplicates(["poll_id"])),
            "verdict",
            PARSE_STATUSES,
        ) as df:
            self.responses.replace(df)
        return self


class TaskMerger(Job):
    """Upserts polled tasks into a snapshot of the task export. Polls may arrive out of order.

    Attributes:
        responses: The parsed responses from each run, with invalid bodies and items in separate partitions.
    """

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.responses = AppendTable(
            self.folder / "responses", RESPONSES_SCHEMA, ["verdict"]
        )
        self.tasks = SnapshotTable(
            self.folder / "tasks",
            f"{_TASK_SCHEMA}, merge_result string, {_POLL_METADATA_SCHEMA}",
        )

    def run(self, tasks: DataFrame, polls: DataFrame) -> "TaskMerger":
        """Merge polls into the snapshot. The ``tasks`` export is read only on the first run."""
        self.tasks.start_from(export_to_task_versions(tasks))
        batch_id = self.responses.next_number()
        with self.counting(
            parse_responses(polls.dropDuplicates(["poll_id"])),
            "verdict",
            PARSE_STATUSES,
        ) as df:
            self.responses.append(df, batch_id)
        merged = merge_versions(
            self.tasks.read(), self.responses.read(batch_id, batch_id)
        )
        with self.counting(
            merged, "merge_result", ("kept", "updated", "inserted")
        ) as df:
            self.tasks.replace(df)
        return self
