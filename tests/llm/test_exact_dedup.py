import pytest
from pyspark.sql.functions import length, md5

from jotflow.llm import queries, statements
from jotflow.llm.exact_dedup import mark_exact_duplicates
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import make_documents_df, run_reference_sql, with_edge_case_rows

TEXTS = ["ab c", "a b\tc\n", "a\vb\fc\r", "Abc", "ab\u00a0c", "éé", "é é"]
EXPECTED_GROUPS = [
    *[(-6, -6, 1), (-5, -5, 1), (-4, -4, 1), (-3, -3, 3), (-2, -3, 3), (-1, -3, 3)],
    *[(0, 1, 3), (1, 1, 3), (2, 1, 3), (3, 3, 1), (4, 4, 1), (5, 6, 2), (6, 6, 2)],
]


@pytest.mark.parametrize(
    "digest", [md5, lambda content: length(content) % 2], ids=["md5", "colliding"]
)
def test_keeps_longest_text_then_lowest_id_regardless_of_hash(
    spark, as_if_large, digest
):
    marked_df = mark_exact_duplicates(
        make_documents_df(spark, with_edge_case_rows(TEXTS)), digest=digest
    )
    assert collect_sorted_rows(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [(*row, row[0] == row[1]) for row in EXPECTED_GROUPS]


def test_sample_documents_match_reference_sql(spark, sample_dir):
    assert collect_sorted_rows(
        queries.exact_duplicates(spark, sample_dir)
    ) == collect_sorted_rows(run_reference_sql(sample_dir, statements.EXACT_DUPLICATES))


def test_empty_input(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).collect() == []
