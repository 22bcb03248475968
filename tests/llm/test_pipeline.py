from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_arrow_table, values

QUESTION = generate_text(100, 15)
FOOTER = generate_text(101, 60)
ARTICLE = generate_text(102, 3000)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(6)}
    texts |= {10: "12 + 30", 11: None, 20: ARTICLE, 21: ARTICLE, 22: f"{ARTICLE} malo"}
    texts |= {
        30: f"{generate_text(30, 200)}.{FOOTER}",
        31: f"{generate_text(31, 200)}!{FOOTER}",
        32: FOOTER,
    }
    texts |= {40: f"{generate_text(40, 200)} {QUESTION.upper()}"}
    rows = [
        (doc_id, text, "south", "ab"[doc_id % 2], len(text or ""))
        for doc_id, text in texts.items()
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )
    benchmark = create_arrow_table("item_id bigint, text string", [(1, QUESTION)])
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_is_applied_and_rerun_resumes_from_checkpoints(
    spark, data, tmp_path
):
    mixed_df = corpus_pipeline.run(spark, data, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [[doc_id for (doc_id,) in values(df, "doc_id")] for df in stage_dfs] == [
        [*range(6), 20, 21, 22, 30, 31, 32, 40],
        [*range(6), 20, 30, 31, 32, 40],
        [*range(6), 20, 30, 31, 40],
        [*range(6), 20, 30, 31],
    ]
    text_without_footer = f"{generate_text(30, 200)}."
    assert (30, text_without_footer, "south", "a", len(text_without_footer)) in values(
        stage_dfs[-1]
    )
    assert set(values(mixed_df.drop("copy"))) <= set(values(stage_dfs[-1]))
    assert values(mixed_df.filter("doc_id = 20"), "copy") == [(0,), (1,)]

    with patch.object(corpus_pipeline, "store", side_effect=AssertionError):
        assert values(corpus_pipeline.run(spark, data, str(tmp_path))) == values(
            mixed_df
        )


EXPECTED_EDGE_CASE_IDS = {
    "language_id": [None, None, 9001, 9001, 9001, 9004, 9005],
    "simhash_near_dedup": [None, None, 9000, 9001, 9001, 9004, 9005],
    "suffix_array_dedup": [None, None, 9000, 9001, 9002, 9003, 9004, 9005],
    "benchmark_decontamination": [
        None,
        None,
        9000,
        9001,
        9001,
        9001,
        9002,
        9003,
        9004,
        9005,
    ],
    "source_mixing": [*[None] * 4, *[9001] * 6, 9004, 9004, 9005],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, data, name, stage):
    docs = create_documents_df(spark, make_edge_case_rows())
    result_df = stage(spark, docs, data)
    assert result_df.drop("copy").dtypes == docs.dtypes
    assert [
        doc_id for (doc_id,) in values(result_df, "doc_id")
    ] == EXPECTED_EDGE_CASE_IDS[name]
    assert stage(spark, create_documents_df(spark, []), data).count() == 0
