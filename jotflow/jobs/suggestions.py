"""Jobs that suggest categories and themes for the notes in the default notebook."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from jotflow.jobs.base import Job, logger
from jotflow.operators.themes import (
    cluster_unrouted,
    describe_clusters,
    suggest_categories,
)
from jotflow.settings import Settings
from jotflow.sources.store import SnapshotTable


class CategorySuggestionJob(Job):
    """Stores a suggested category for each untagged task.

    Attributes:
        holdout_accuracy: Accuracy on the holdout set in the last run, or None if the set was empty.
    """

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        schema = "task_id string, task_role string, true_category string, suggested string, confidence double"
        self.suggestions = SnapshotTable(self.folder / "suggestions", schema)
        self.holdout_accuracy: float | None = None

    def run(
        self, tasks: DataFrame, routes: DataFrame, holdout_start: datetime
    ) -> DataFrame:
        self.suggestions.replace(suggest_categories(tasks, routes, holdout_start))
        suggestions = self.suggestions.read()
        holdout = suggestions.filter("task_role = 'holdout'")
        self.holdout_accuracy = holdout.agg(
            expr("avg(int(suggested <=> true_category))")
        ).first()[0]
        logger.info("%s: holdout accuracy %s", self.name, self.holdout_accuracy)
        return suggestions


class ThemeDiscoveryJob(Job):
    """Clusters unrouted tasks into themes and stores the cluster assignments.

    Attributes:
        themes: The size and representative words of each theme, to help users name a new notebook.
    """

    def __init__(self, spark: SparkSession, settings: Settings = Settings()):
        super().__init__(spark, settings)
        self.tasks = SnapshotTable(
            self.folder / "tasks",
            "task_id string, first_tag string, cluster_no int, words array<string>",
        )
        self.themes = SnapshotTable(
            self.folder / "themes",
            "cluster_no int, tasks bigint, typical_words array<string>",
        )

    def run(self, tasks: DataFrame, routes: DataFrame) -> DataFrame:
        clustered, n_iterations = cluster_unrouted(
            tasks, routes, features=self.settings.theme_features
        )
        self.report(passes_to_converge=n_iterations)
        self.tasks.replace(clustered)
        self.themes.replace(describe_clusters(self.tasks.read()))
        return self.tasks.read().drop("words")
