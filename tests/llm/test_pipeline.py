"""Tests that the packed output reflects every pipeline stage. The PII and insult are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from dbvitals.llm import jobs
from dbvitals.llm.surrogates import generate_surrogate
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.rows import values
from tests.sessions import killing_tasks, get_physical_plan, list_scratch_dirs


def write_tables(spark, data_dir, doc_rows, label_rows, benchmark_rows):
    tables = {
        "documents": documents(spark, doc_rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": spark.createDataFrame(label_rows, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_rows, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))


def test_packs_only_clean_deduplicated_documents_with_pii_replaced(spark, tmp_path):
    random = Random(1)
    benchmark_text, *texts = (" ".join(prose(random, 120)) for _ in range(241))
    clean_rows = list(enumerate(texts[:200]))
    toxic_rows = [(n, f"{texts[n]} zorkwit zorkwit") for n in range(200, 238)]
    overlapping_rows = [
        (300, texts[0]),
        (301, f"{texts[1]} more"),
        (302, f"{texts[238]} {benchmark_text[:200]}"),
    ]
    pii_row = (303, f"{texts[239]} jo@example.com")
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(230)]
    rows = [*clean_rows, *toxic_rows, *overlapping_rows, pii_row, *EDGE_CASE_ROWS]
    write_tables(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    dirs_before = list_scratch_dirs(spark)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert len(list_scratch_dirs(spark) - dirs_before) == 1

    surrogate = generate_surrogate(
        "email", "jo@example.com", 0, jobs.get_surrogate_key(spark)
    )
    expected_rows = [
        *clean_rows,
        (303, f"{texts[239]} {surrogate}"),
        *EDGE_CASE_ROWS[2:6],
    ]
    expected_df = jobs.packing_manifest(documents(spark, expected_rows))
    assert values(packed_df, *packed_df.columns) == values(
        expected_df, *packed_df.columns
    )


def test_deduplication_does_not_shuffle_text(spark, tmp_path):
    documents(spark, [(1, "a b c"), (2, "A B C"), (3, "d e f")]).write.parquet(
        f"{tmp_path}/docs"
    )
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, "unused")
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and values(
        deduplicated_df, "doc_id"
    ) == [1, 3]


def test_pii_replacement_preserves_schema_and_updates_length(spark):
    docs_df = documents(spark, [(1, "at 1.2.3.4"), (2, None)]).selectExpr(
        "*", "0L AS n_chars"
    )
    replaced_df = corpus_pipeline.replace_personal_data(spark, docs_df, "unused")
    [(text, length), null_row] = values(replaced_df, "text", "n_chars", by="doc_id")
    assert (
        replaced_df.dtypes == docs_df.dtypes
        and length == len(text) > 10
        and null_row == (None, None)
    )


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.thorough
@pytest.mark.parametrize("job", [corpus_pipeline.run, jobs.perplexity_scores])
def test_results_are_unchanged_after_task_loss(spark, data_dir, job):
    baseline_df = job(spark, data_dir)
    expected = values(baseline_df, *baseline_df.columns)
    with killing_tasks(spark) as killed_task_ids:
        assert values(job(spark, data_dir), *baseline_df.columns) == expected
    assert killed_task_ids
