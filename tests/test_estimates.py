"""Tests comparing approximate aggregates and model predictions with exact results and holdout data."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from jotflow.jobs.suggestions import CategorySuggestionJob, ThemeDiscoveryJob
from jotflow.operators import sketches
from jotflow.operators.themes import cluster_unrouted, suggest_categories
from jotflow.plans import estimates, tags
from jotflow.plans.statements import load_statement
from jotflow.sources.tables import Tables
from tests.helpers import (
    ROUTES,
    timestamp_at,
    make_df,
    collect_sorted_rows,
    sql,
    make_task,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(values, quantiles, estimated):
    values = sorted(values)
    for quantile, estimate in zip(quantiles, estimated, strict=True):
        min_rank = math.floor((quantile - 0.005) * len(values))
        max_rank = math.ceil((quantile + 0.005) * len(values))
        assert (
            values[max(min_rank, 1) - 1]
            <= estimate
            <= values[min(max_rank, len(values)) - 1]
        )


def get_routed_ids(data_dir):
    notes = collect_sorted_rows(
        sql(data_dir, load_statement("routed_notes")),
        "destination",
        "note_id",
        "log_date",
    )
    return [note for note in notes if None not in note]


def test_approx_distinct_notes_is_within_tolerance(spark, data_dir):
    exact = defaultdict(set)
    for destination, note_id, day in get_routed_ids(data_dir):
        for period in (str(day), "all"):
            exact[destination, period].add(note_id)
    estimated = {
        (destination, period): n
        for destination, period, n in collect_sorted_rows(
            estimates.approx_distinct_notes(spark, data_dir)
        )
    }
    assert estimated == {
        key: pytest.approx(len(ids), rel=0.05, abs=3) for key, ids in exact.items()
    }


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'rare' WHEN id % 3 = 0 THEN 'A' ELSE string(id) END"
    log_df = spark.range(400_000).selectExpr(
        f"if(id < 300000, binary({key_expr}), NULL) AS msg_key"
    )
    assert collect_sorted_rows(sketches.estimate_hot_keys(log_df)) == [
        ("", pytest.approx(3_000, abs=1_500), 300_000),
        ("41", pytest.approx(98_600, abs=1_500), 300_000),
    ]


def test_write_delay_quantiles_are_within_tolerance(spark, data_dir):
    delays_sql = """SELECT group_id, min(epoch_us(attempted_at) - epoch_us(record_ts)) AS delay
                FROM attempts JOIN topic_log USING (topic, partition_no, record_offset)
                WHERE was_written GROUP BY group_id, topic, partition_no, record_offset"""
    exact = dict(
        collect_sorted_rows(
            sql(
                data_dir,
                f"SELECT group_id, list(delay) FROM ({delays_sql}) GROUP BY ALL",
            )
        )
    )
    for group_id, record_count, *estimated in collect_sorted_rows(
        estimates.approx_write_delay(spark, data_dir)
    ):
        assert record_count == len(exact[group_id])
        assert_quantiles(exact.pop(group_id), (0.5, 0.95, 0.99), estimated)
    assert not exact


def test_record_size_quantiles_are_within_tolerance(spark, data_dir):
    size_expr = (
        "coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0)"
    )
    exact = dict(
        collect_sorted_rows(
            sql(
                data_dir, f"SELECT topic, list({size_expr}) FROM topic_log GROUP BY ALL"
            )
        )
    )
    for topic, record_count, max_size, *estimated in collect_sorted_rows(
        estimates.approx_record_sizes(spark, data_dir)
    ):
        assert (record_count, max_size) == (len(exact[topic]), max(exact[topic]))
        assert_quantiles(exact.pop(topic), (0.5, 0.9, 0.99), estimated)
    assert not exact


def test_written_check_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    written_keys = set(
        collect_sorted_rows(
            sql(data_dir, "SELECT destination, note_id FROM notebook_entries")
        )
    )
    flagged_rows = collect_sorted_rows(estimates.approx_written_check(spark, data_dir))
    assert [row[:2] for row in flagged_rows] == sorted(
        {note[:2] for note in get_routed_ids(data_dir)}
    )
    confusion_matrix = Counter(
        (row[:2] in written_keys, row[2]) for row in flagged_rows
    )
    assert confusion_matrix[True, True] > 0 == confusion_matrix[True, False]
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False] + 5


def test_written_check_false_positive_rate_stays_low_at_scale(spark):
    notes_df = spark.range(400_000).selectExpr(
        "string(id % 3) AS destination", "string(id) AS note_id"
    )
    flagged_df = sketches.flag_maybe_written(
        notes_df, notes_df.filter("note_id % 2 = 0")
    )
    positive_rates = dict(
        collect_sorted_rows(
            flagged_df.groupBy(expr("note_id % 2 = 0")).agg(
                expr("avg(int(maybe_written))")
            )
        )
    )
    assert positive_rates == {True: 1, False: pytest.approx(1 / 200, rel=0.3)}


def test_suggestions_meet_holdout_accuracy_threshold(spark, sample_dir, settings):
    job = CategorySuggestionJob(spark, settings)
    predictions = collect_sorted_rows(
        job.run(
            *Tables(spark, sample_dir).read("tasks", "routes"),
            settings.now() - tags.HOLDOUT_PERIOD,
        )
    )
    expected_sql = f"""SELECT task_id, if(tag_list = [], 'untagged', 'holdout'), tag_list[1]
                   FROM ({load_statement("tagged_tasks")})
                   WHERE clean_text <> '' AND (tag_list = [] OR ingest_ts >= '2025-03-27' AND tag_list[1] IN (
                       SELECT category FROM routes WHERE category <> '_default' AND destination <> ''))"""
    assert [row[:3] for row in predictions] == collect_sorted_rows(
        sql(sample_dir, expected_sql)
    )
    matches = [
        label == suggested
        for _, role, label, suggested, _ in predictions
        if role == "holdout"
    ]
    assert job.holdout_accuracy == pytest.approx(sum(matches) / len(matches))
    assert job.holdout_accuracy >= 0.8
    assert all(0 <= confidence <= 1 for *_, confidence in predictions)


@pytest.mark.parametrize(
    "holdout_from, ids, expected",
    [
        (timestamp_at(0), "abcd", (None, None)),
        (timestamp_at(5), "bcd", ("garden", 1.0)),
    ],
)
def test_suggestions_come_from_training_labels_only(spark, holdout_from, ids, expected):
    tasks = [
        make_task("a", "beans #garden"),
        make_task("b", "asters #plants", seconds=5),
        make_task("c", "asters"),
        make_task("d", "🌱"),
    ]
    predictions_df = suggest_categories(
        make_df(spark, "tasks", tasks), make_df(spark, "routes", ROUTES), holdout_from
    )
    assert collect_sorted_rows(
        predictions_df, "task_id", "suggested", "confidence"
    ) == [(task_id, *expected) for task_id in ids]


def test_tasks_with_same_tag_tend_to_share_a_cluster(spark, sample_dir, settings):
    def count_matching_pairs(values):
        return sum(math.comb(count, 2) for count in Counter(values).values())

    job = ThemeDiscoveryJob(spark, settings)
    assignments = collect_sorted_rows(
        job.run(*Tables(spark, sample_dir).read("tasks", "routes"))
    )
    unrouted_sql = f"FROM ({load_statement('tag_texts')}) ANTI JOIN routes USING (category) WHERE clean_text <> ''"
    assert [row[:2] for row in assignments] == collect_sorted_rows(
        sql(sample_dir, unrouted_sql), "task_id", "category"
    )

    assert job.counts["passes_to_converge"] > 1
    sizes = Counter(cluster for *_, cluster in assignments)
    assert set(sizes) <= set(range(20)) and max(sizes.values()) <= len(assignments) / 2
    tagged = [(tag, cluster) for _, tag, cluster in assignments if tag is not None]
    assert count_matching_pairs(tagged) / count_matching_pairs(
        tag for tag, _ in tagged
    ) >= 2 * count_matching_pairs(sizes.elements()) / math.comb(len(assignments), 2)
    assert [
        (cluster, size, len(words))
        for cluster, size, words in collect_sorted_rows(job.themes.read())
    ] == [(cluster, size, 8) for cluster, size in sorted(sizes.items())]


def test_clusters_identical_and_emoji_only_texts(spark):
    tasks = [
        make_task("a", "🌱"),
        make_task("b", "🌱 #other"),
        make_task("c", "same words"),
        make_task("d", "same words"),
    ]
    clustered_df, _ = cluster_unrouted(
        make_df(spark, "tasks", tasks), make_df(spark, "routes", ROUTES), features=256
    )
    assignments = dict(collect_sorted_rows(clustered_df, "task_id", "cluster_no"))
    assert assignments["a"] == assignments["b"] != assignments["c"] == assignments["d"]
