"""End-to-end tests for the report jobs and the corpus pipeline."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from bankfolio.llm import jobs
from bankfolio.sources.scratch import materialize
from bankfolio.sql_specs import sql_for
from tests.comparison import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, prose
from tests.tables import create_df, collect_sorted_rows

TABLES = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
JOBS = [
    jobs.exact_copies,
    jobs.formatted_conversations,
    jobs.license_findings,
    jobs.quality_scores,
    jobs.shard_assignments,
    jobs.benchmark_overlap,
    jobs.token_digests,
    jobs.page_texts,
    jobs.near_copies,
    jobs.secret_findings,
    corpus_pipeline.run,
]


def write_corpus(spark, data_dir, **rows_by_table: list[tuple]) -> str:
    for table, schema in TABLES.items():
        create_df(spark, rows_by_table.get(table, []), schema).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"))


@pytest.mark.parametrize("job", [job for job in JOBS if sql_for(job)])
def test_reports_match_reference_sql(spark, medium_bank, job):
    assert_matches_sql(job(spark, medium_bank), sql_for(job), medium_bank)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_each_stage_removes_exactly_the_expected_documents(spark, tmp_path):
    clean_rows = [(i, prose(80 + i, i)) for i in range(60)]
    # Generate synthetic low-quality documents by deliberately corrupting clean text.
    low_quality_rows = [
        (100 + i, prose(90, 100 + i).replace(" ", "### ")) for i in range(30)
    ]
    injected_rows = [
        (200, clean_rows[1][1]),
        (201, clean_rows[2][1] + " and more"),
        (202, prose(90, 500)),
    ]
    rows = [
        *clean_rows,
        *low_quality_rows,
        *injected_rows,
        (3, clean_rows[3][1] + " under the same id"),
        *EDGE_CASE_DOCUMENTS,
    ]
    labels = [
        (doc_id, int((doc_id, text) not in low_quality_rows)) for doc_id, text in rows
    ]
    data_dir = write_corpus(
        spark, tmp_path, labels=labels, benchmark=[(0, prose(12, 500))]
    )

    docs = documents(spark, rows)
    input_columns = docs.columns
    remaining_ids = collect_sorted_rows(docs, "doc_id")
    removed_ids_by_stage = [range(100, 130), [1, 9001, 9006, None], [3, 201], [202], []]
    for (name, stage), doc_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=True
    ):
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, data_dir))
        for doc_id in doc_ids:
            remaining_ids.remove((doc_id,))
        assert collect_sorted_rows(docs, "doc_id") == remaining_ids, name
    assert collect_sorted_rows(docs.filter(col("n_tokens") == 0), "doc_id") == [
        (9002,),
        (9003,),
    ]
