"""Hashtag and text analysis for improving note routing."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from jotflow.jobs.suggestions import CategorySuggestionJob, ThemeDiscoveryJob
from jotflow.operators import tags
from jotflow.plans import AS_OF_CAPTURE
from jotflow.settings import Settings
from jotflow.sources.tables import Tables

# Labelled tasks at or after the run time minus this period are held out from training.
HOLDOUT_PERIOD = timedelta(days=4)


def tag_usage(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Return how often and how widely each tag is used, how often it determines routing, and whether it has a route."""
    return tags.compute_tag_usage(
        *Tables(spark, data_dir).read("tasks", "task_lists", "routes")
    )


def tag_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Return co-occurring tag pairs, which suggest categories that should share a notebook."""
    return tags.compute_tag_cooccurrence(Tables(spark, data_dir)["tasks"])


def tag_spelling_families(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Cluster tags by single-character edits, since a misspelt tag silently routes its note to the default notebook."""
    return tags.cluster_spelling_variants(Tables(spark, data_dir)["tasks"])


def nearest_routed_tag(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Suggest a notebook for each tag by traversing the co-occurrence graph to the nearest tag with a route."""
    return tags.find_nearest_routed_tags(
        *Tables(spark, data_dir).read("tasks", "routes")
    )


def suggest_category(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Predict a category for each untagged task, and for the recent labelled tasks held out to measure accuracy."""
    tasks, routes = Tables(spark, data_dir).read("tasks", "routes")
    return CategorySuggestionJob(spark, settings).run(
        tasks, routes, settings.now() - HOLDOUT_PERIOD
    )


def cluster_default_notes(
    spark: SparkSession, data_dir: str, settings: Settings = AS_OF_CAPTURE
) -> DataFrame:
    """Cluster tasks routed to the default notebook into 20 themes, as candidates for new notebooks."""
    return ThemeDiscoveryJob(spark, settings).run(
        *Tables(spark, data_dir).read("tasks", "routes")
    )
