"""End-to-end batch pipeline from open tasks to notebook entries."""

from pyspark.sql import DataFrame, SparkSession

from jotflow.jobs.base import Job
from jotflow.jobs.consumer import TopicConsumer
from jotflow.jobs.producer import Producer
from jotflow.operators.notebooks import number_entries
from jotflow.settings import Settings


class TasksToNotebooks(Job):
    """Runs a producer and a consumer that share only the topic. Each resumes independently after an interruption."""

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.producer = Producer(spark, self.settings_for("producer"))
        self.consumer = TopicConsumer(spark, self.settings_for("consumer"))

    def run(
        self, task_lists: DataFrame, tasks: DataFrame, routes: DataFrame
    ) -> "TasksToNotebooks":
        self.producer.run(task_lists, tasks)
        self.consumer.run(self.producer.topic, routes)
        self.counts = self.producer.counts + self.consumer.counts
        return self

    def numbered_entries(self) -> DataFrame:
        """Return the entries with entry_no assigned in order of run, task read time and task id."""
        return number_entries(
            self.consumer.entries(), ["batch", "record_ts", "note_id"]
        )
