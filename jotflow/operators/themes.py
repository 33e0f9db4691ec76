"""Text classification and clustering for untagged and unrouted notes. Tags are stripped from the model input."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    inline,
    isnull,
    lit,
    log1p,
    size,
    sort_array,
    split,
    struct,
    when,
)

from jotflow.functions.text import hashtags, without_hashtags, extract_words
from jotflow.operators.inbox import task_text
from jotflow.operators.ordered import Ordered, row_number
from jotflow.operators.relational import with_computed_columns
from jotflow.operators.routing import get_explicit_routes
from jotflow.operators.skew import join_lookup
from jotflow.session import materialize
from jotflow.settings import Settings

_SMOOTHING = 0.3

# Sum weights as exact decimals so that identical texts get identical scores regardless of summation order.
_WEIGHT_TYPE = "decimal(18, 12)"


def suggest_categories(
    tasks: DataFrame, routes: DataFrame, holdout_from: datetime
) -> DataFrame:
    """Suggest categories for untagged tasks using naive Bayes, trained on tasks whose first tag has a notebook.

    Labeled tasks ingested at or after ``holdout_from`` are excluded from training. Their predictions are
    returned alongside their true_category so that accuracy can be evaluated.
    """
    labels = get_explicit_routes(routes).selectExpr(
        "category AS first_tag", "category AS true_category"
    )
    role = when(isnull("first_tag"), "untagged").when(
        col("ingest_ts") >= lit(holdout_from), "holdout"
    )
    texts = materialize(
        _extract_clean_texts(tasks)
        .join(labels, "first_tag", "left")
        .filter("first_tag IS NULL OR true_category IS NOT NULL")
        .select(
            "task_id",
            role.alias("task_role"),
            "true_category",
            _distinct_words().alias("words"),
        )
    )
    training_df = texts.filter("task_role IS NULL")
    scoring_df = texts.filter("task_role IS NOT NULL")
    columns = "task_id", "task_role", "true_category"
    # The softmax is taken over an array with one score per routed category.
    ranked = sort_array(
        collect_list(struct((-col("score")).alias("cost"), "label"))
    ).alias("ranked")
    predictions = (
        _score_labels(training_df, scoring_df)
        .groupBy("task_id")
        .agg(ranked)
        .selectExpr(
            "task_id",
            "ranked[0].label AS suggested",
            "1 / aggregate(ranked, 0D, (total, other) -> total + exp(ranked[0].cost - other.cost)) AS confidence",
        )
    )
    return scoring_df.select(*columns).join(predictions, "task_id", "left")


def cluster_unrouted(
    tasks: DataFrame,
    routes: DataFrame,
    k: int = 20,
    features: int = Settings.theme_features,
    tolerance: float = 1e-3,
) -> tuple[DataFrame, int]:
    """Assign each unrouted task a cluster_no using cosine k-means on its IDF-weighted words.

    Words are hashed into ``features`` dimensions. Training runs until no centroid moves by more than
    ``tolerance``. Returns the clustered tasks and the number of iterations.
    """
    texts = materialize(
        _extract_clean_texts(tasks)
        .join(routes.selectExpr("category AS first_tag"), "first_tag", "left_anti")
        .select("task_id", "first_tag", _distinct_words().alias("words"))
    )
    if texts.isEmpty():
        return texts.withColumn("cluster_no", lit(0)), 0

    # Deduplicate the training texts so that a heavily repeated text cannot bias all the centroids.
    training_df = _hash_features(
        materialize(texts.select("words").distinct()), features
    )
    idf_weights = IDF(inputCol="present", minDocFreq=2).fit(training_df).idf
    # Weights must be nonzero, or a text could become a zero vector, for which cosine distance is undefined.
    idf_scaler = ElementwiseProduct(
        inputCol="present", outputCol="features", scalingVec=idf_weights + 0.01
    )
    kmeans = KMeans(
        k=k,
        maxIter=2**31 - 1,
        tol=tolerance,
        distanceMeasure="cosine",
        initMode="random",
        seed=0,
    )
    model = kmeans.fit(idf_scaler.transform(training_df))
    predictions = model.transform(idf_scaler.transform(_hash_features(texts, features)))
    return (
        predictions.select(*texts.columns, col("prediction").alias("cluster_no")),
        model.summary.numIter,
    )


def describe_clusters(clustered: DataFrame, top_words: int = 8) -> DataFrame:
    """Return each cluster's task count and top words: those frequent in the cluster and rare elsewhere."""
    word_counts = (
        clustered.select("cluster_no", explode("words").alias("word"))
        .groupBy("cluster_no", "word")
        .count()
    )
    scored = materialize(
        word_counts.withColumn(
            "score", expr("count / sum(count) OVER (PARTITION BY word) * count")
        )
    )
    typical_words = (
        Ordered(scored, ["cluster_no"], ["-score", "word"])
        .add(rank=row_number())
        .rows()
        .filter(col("rank") <= top_words)
        .groupBy("cluster_no")
        .agg(
            sort_array(collect_list(struct("rank", "word")))["word"].alias(
                "typical_words"
            )
        )
    )
    return (
        clustered.groupBy("cluster_no")
        .agg(count("*").alias("tasks"))
        .join(typical_words, "cluster_no")
    )


def _score_labels(training_df: DataFrame, df: DataFrame) -> DataFrame:
    """Compute the unnormalized log-probability of each task in ``df`` under each label.

    The model is a DataFrame, so vocabulary size is unbounded. Each in-vocabulary word contributes the label's
    unseen-word log-probability, plus a weight if the word occurred with that label in training.
    Out-of-vocabulary words are ignored because they would favor rare labels.
    """
    label_words = training_df.select(
        col("true_category").alias("label"), explode("words").alias("word")
    )
    counts = materialize(label_words.groupBy("label", "word").count())
    unseen = f"-ln(uses / {_SMOOTHING}D + {counts.select('word').distinct().count()})"
    labels = training_df.groupBy("true_category").agg(
        count("*").alias("tasks"), F.sum(size("words")).alias("uses")
    )
    priors = labels.selectExpr(
        f"collect_list(struct(true_category AS label, ln(tasks) AS prior, {unseen} AS unseen))"
    )
    weight = log1p(col("count") / _SMOOTHING).cast(_WEIGHT_TYPE).alias("weight")
    model = materialize(
        counts.groupBy("word").agg(
            collect_list(struct("label", weight)).alias("weights")
        )
    )

    matches = join_lookup(
        df.select("task_id", explode("words").alias("word")),
        model,
        ["word"],
        spread_by="task_id",
    )
    gains = (
        matches.select("task_id", inline("weights"))
        .groupBy("task_id", "label")
        .agg(F.sum("weight").alias("gain"))
    )
    return (
        df.select("task_id", priors.scalar().alias("priors"))
        .join(matches.groupBy("task_id").count(), "task_id", "left")
        .select("task_id", "count", inline("priors"))
        .join(gains, ["task_id", "label"], "left")
        .selectExpr(
            "task_id",
            "label",
            "prior + coalesce(count, 0) * unseen + coalesce(double(gain), 0) AS score",
        )
    )


def _extract_clean_texts(tasks: DataFrame) -> DataFrame:
    texts = with_computed_columns(
        tasks.dropDuplicates(["task_id"]),
        first_tag=get(hashtags(task_text()), 0),
        clean_text=without_hashtags(task_text()),
    )
    return texts.filter("clean_text <> ''")


def _distinct_words() -> Column:
    """Return the sorted distinct words of clean_text. Text with no words, such as only emoji, yields ['']."""
    return split(
        array_join(sort_array(array_distinct(extract_words(col("clean_text")))), " "),
        " ",
    )


def _hash_features(texts: DataFrame, features: int) -> DataFrame:
    return HashingTF(
        inputCol="words", outputCol="present", numFeatures=features, binary=True
    ).transform(texts)
