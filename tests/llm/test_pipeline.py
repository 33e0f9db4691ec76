import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from jotflow.llm.chunks import tokenizer_path
from jotflow.llm.corpus import DOCUMENT_COLUMNS
from jotflow.session import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import EDGE_CASE_ROWS, make_documents_df, generate_prose

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_texts = [generate_prose(150, seed) for seed in range(12)]
    # The password is a dummy value for this test.
    text_with_secret = generate_prose(150, "leak") + " password=not-a-real-one"
    rejected_texts = [
        "Too short.",
        generate_prose(150, "junk").replace(" ", "### "),
        clean_texts[0].replace(" ", "", 9),
        clean_texts[1] + " More.",
    ]
    make_documents_df(
        spark, list(enumerate([*clean_texts, text_with_secret, *rejected_texts]))
    ).write.parquet(str(tmp_path / "documents.parquet"))
    chunks = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids"
    )
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    decoded_texts = [
        (doc_id, tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()))
        for doc_id, ids in chunks
    ]
    assert decoded_texts == list(
        enumerate(
            [*clean_texts, text_with_secret.replace("not-a-real-one", "[REDACTED]")]
        )
    )


@pytest.mark.parametrize(
    "name, staying",
    [
        ("quality_rules", {-4, -5, -6}),
        ("exact_dedup", {-3, -4, -5, -6}),
        ("near_dedup", {-1, -2, -3, -4, -5, -6}),
        ("secret_scans", {None, -1, -2, -3, -4, -5, -6}),
        ("best_fit_packing", {-1, -2, -3, -4, -5, -6}),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, name, staying):
    result_df = materialize(
        STAGES[name](spark, make_documents_df(spark, EDGE_CASE_ROWS), "")
    )
    assert {doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")} == staying
    assert name == "best_fit_packing" or result_df.dtypes == list(
        DOCUMENT_COLUMNS.items()
    )
    assert STAGES[name](spark, make_documents_df(spark, []), "").collect() == []
