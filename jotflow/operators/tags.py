"""Hashtag analysis: usage, co-occurrence and spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    length,
    posexplode,
    sha2,
    size,
    sort_array,
    unhex,
    when,
)

from jotflow.functions.text import hashtags
from jotflow.operators.graph import (
    connected_components,
    link_within_groups,
    nearest_sources,
)
from jotflow.operators.inbox import task_text
from jotflow.operators.relational import with_computed_columns
from jotflow.operators.routing import get_explicit_routes
from jotflow.operators.skew import join_lookup
from jotflow.session import materialize

# Tags shorter than this are too often one edit apart by chance.
MIN_SPELLING_LENGTH = 5

# Long tag lists and long tags are processed in chunks of this many tags or characters.
_CHUNK_SIZE = 256


def compute_tag_usage(
    tasks: DataFrame, task_lists: DataFrame, routes: DataFrame
) -> DataFrame:
    """Count occurrences, tasks and accounts per tag, and flag whether the tag has a route."""
    enriched = join_lookup(
        tasks,
        task_lists.select("list_id", "account_id"),
        ["list_id"],
        "left",
        spread_by="task_id",
    )
    # Sorting makes a task's duplicate tags adjacent, so only the first of each adds to the task count.
    occurrences = (
        _extract_task_tags(enriched, "account_id", "updated_at")
        .selectExpr(
            "account_id",
            "updated_at",
            "get(tags, 0) AS first_tag",
            "sort_array(tags) AS tags",
        )
        .select("*", posexplode("tags").alias("place", "tag"))
        .withColumn("is_new", expr("tag IS DISTINCT FROM get(tags, place - 1)"))
    )
    return (
        occurrences.groupBy("tag")
        .agg(
            count("*").alias("uses"),
            count_if("is_new").alias("task_count"),
            expr("count_if(is_new AND tag = first_tag) AS first_count"),
            count_distinct("account_id").alias("accounts"),
            F.max("updated_at").alias("last_used"),
        )
        .join(routes.selectExpr("category AS tag", "true AS has_route"), "tag", "left")
        .fillna(False)
    )


def compute_tag_cooccurrence(tasks: DataFrame, piece: int = _CHUNK_SIZE) -> DataFrame:
    """For each co-occurring tag pair, compute the task count, Jaccard similarity and how often tag_a comes first.

    Identical tag lists are aggregated before being exploded. Long lists are split into chunks of ``piece``
    tags and each chunk pair is shuffled independently, so no single list causes a straggler task.
    """
    tag_lists = materialize(
        _extract_task_tags(tasks)
        .groupBy(array_distinct("tags").alias("tags"))
        .agg(count("*").alias("tasks"))
    )
    chunk_pairs = (
        tag_lists.filter("size(tags) >= 2")
        .selectExpr("*", f"explode(sequence(1, size(tags), {piece})) AS i")
        .selectExpr("*", f"explode(sequence(i, size(tags), {piece})) AS j")
        .selectExpr(
            "tasks",
            f"slice(tags, i, {piece}) AS front",
            f"if(i = j, NULL, slice(tags, j, {piece})) AS back",
        )
        .repartition("front", "back")
    )
    tag_pairs = materialize(
        chunk_pairs.selectExpr("*", "posexplode(front) AS (place, earlier)")
        .selectExpr(
            "tasks",
            "earlier",
            f"explode(coalesce(back, slice(front, place + 2, {piece}))) AS later",
        )
        .groupBy(
            least("earlier", "later").alias("tag_a"),
            greatest("earlier", "later").alias("tag_b"),
        )
        .agg(
            F.sum("tasks").alias("together"),
            expr("sum(if(earlier < later, tasks, 0)) AS a_first"),
        )
    )
    totals = materialize(
        tag_lists.select(explode("tags").alias("tag"), "tasks")
        .groupBy("tag")
        .agg(F.sum("tasks"))
    )
    with_total_a = join_lookup(
        tag_pairs, totals.toDF("tag_a", "tasks_a"), ["tag_a"], spread_by="tag_b"
    )
    return (
        join_lookup(
            with_total_a,
            totals.toDF("tag_b", "tasks_b"),
            ["tag_b"],
            spread_by="tag_a",
            like=tag_pairs,
        )
        .withColumn("jaccard", expr("together / (tasks_a + tasks_b - together)"))
        .select(
            "tag_a", "tag_b", "together", "tasks_a", "tasks_b", "jaccard", "a_first"
        )
    )


def cluster_spelling_variants(tasks: DataFrame, piece: int = _CHUNK_SIZE) -> DataFrame:
    """Cluster tags connected by chains of single-character edits, labeling each cluster with its most used tag."""
    tags = materialize(
        _extract_task_tags(tasks)
        .select(explode(array_distinct("tags")).alias("tag"))
        .groupBy("tag")
        .agg(count("*").alias("task_count"))
        .withColumn("node", expr("if(length(tag) > 32, sha2(tag, 256), tag)"))
    )
    patterns = _build_wildcard_patterns(
        tags.filter(length("tag") >= MIN_SPELLING_LENGTH), piece
    )
    components = connected_components(link_within_groups(patterns))
    members = tags.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    clusters = members.groupBy("component").agg(
        expr("min_by(tag, struct(-task_count, tag)) AS family_tag"),
        count("*").alias("family_size"),
    )
    labeled_tags = join_lookup(
        members, clusters, ["component"], spread_by="tag", like=components
    )
    return labeled_tags.select("tag", "task_count", "family_tag", "family_size")


def find_nearest_routed_tags(tasks: DataFrame, routes: DataFrame) -> DataFrame:
    """For each tag, find the nearest tag in the co-occurrence graph that is routed to a notebook."""
    tag_sets = tasks.select(
        sort_array(array_distinct(hashtags(task_text()))).alias("tags")
    ).distinct()
    bucket = when(size("tags") > 1, unhex(sha2(array_join("tags", ","), 256)))
    members = materialize(
        tag_sets.withColumn("bucket", bucket).select(
            "bucket", explode("tags").alias("node")
        )
    )
    explicit_routes = get_explicit_routes(routes)
    nearest = nearest_sources(
        members.filter("bucket IS NOT NULL"),
        explicit_routes.selectExpr("category AS node"),
    )
    return (
        members.select("node")
        .distinct()
        .join(
            nearest.join(
                explicit_routes.withColumnRenamed("category", "source"), "source"
            ),
            "node",
            "left",
        )
        .selectExpr("node AS tag", "hops", "source AS routed_tag", "destination")
    )


def _extract_task_tags(tasks: DataFrame, *columns: str) -> DataFrame:
    return (
        with_computed_columns(tasks, tags=hashtags(task_text()))
        .select("task_id", "tags", *columns)
        .distinct()
    )


def _build_wildcard_patterns(tags: DataFrame, piece: int) -> DataFrame:
    """Build (bucket, node) rows such that two tags share a bucket if and only if their edit distance is 1.

    A bucket is a tag with a wildcard substituted or inserted at one position. Only the chunk
    containing the wildcard is stored verbatim. The rest is hashed once per chunk, which avoids
    quadratic output size for very long tags.
    """
    return (
        tags.selectExpr(
            "node", "tag", "length(tag) AS letters", "explode(array(0, 1)) AS inserted"
        )
        .selectExpr(
            "*", f"explode(sequence(0, letters + inserted - 1, {piece})) AS start"
        )
        .selectExpr(
            "node",
            "inserted",
            f"substr(tag, start + 1, {piece} - inserted) AS part",
            f"""if(letters + inserted <= {piece}, '',
                   sha2(left(tag, start) || '*' || substr(tag, start + {piece} - inserted + 1), 256) || ':') AS rest""",
        )
        .selectExpr("*", "explode(sequence(0, length(part) + inserted - 1)) AS place")
        .selectExpr(
            "rest || left(part, place) || '*' || substr(part, place + 2 - inserted) AS bucket",
            "node",
        )
    )
