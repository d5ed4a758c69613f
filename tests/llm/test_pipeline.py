from collections import Counter

import pytest

import corpus_pipeline
from martwright.storage.scratch import spilled
from tests.llm.support import EDGE_CASE_ROWS, add_conflicting_columns, documents

COPY, NEAR_COPY, JUNK = 10_001, 10_002, 10_003


@pytest.fixture(scope="module")
def results(spark, small_sample) -> dict:
    """Return the input, with synthetic duplicate, junk and edge-case rows injected, and each stage's output."""
    docs = spark.read.parquet(f"{small_sample}/documents.parquet")
    high_quality_df = docs.join(
        spark.read.parquet(f"{small_sample}/labels.parquet").filter("quality = 1"),
        "doc_id",
    )
    text = high_quality_df.orderBy("n_chars").tail(1)[0].text
    injected_rows = [
        (COPY, text),
        (NEAR_COPY, f"{text} more"),
        (JUNK, text.replace(" ", "### ")),
    ]
    injected_rows += [
        (doc_id and doc_id + 20_000, edge_case_text)
        for doc_id, edge_case_text in EDGE_CASE_ROWS
    ]
    dfs_by_name = {
        "input": add_conflicting_columns(
            docs.unionByName(documents(spark, injected_rows), allowMissingColumns=True)
        ),
        "good": high_quality_df,
    }
    docs = dfs_by_name["input"]
    for name, stage in corpus_pipeline.STAGES:
        dfs_by_name[name] = docs = spilled(stage(spark, docs, small_sample))
    return dfs_by_name


def ids(df) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_stages_preserve_schema(results):
    assert all(
        results[name].dtypes == results["input"].dtypes
        for name, _ in corpus_pipeline.STAGES[:-1]
    )


def test_each_filter_removes_its_injected_document(results):
    remaining_ids = [
        {COPY, NEAR_COPY, JUNK} & {*ids(results[name])}
        for name, _ in corpus_pipeline.STAGES[:3]
    ]
    assert remaining_ids == [{COPY, NEAR_COPY}, {NEAR_COPY}, set()]


def test_high_quality_documents_pass_the_classifier(results):
    assert len(ids(results["good"]) - ids(results["quality_classifier"])) <= 1


def test_every_copy_in_the_mix_is_packed(results):
    mixed_id_counts = ids(results["source_mixing"])
    assert {*mixed_id_counts} <= {*ids(results["simhash_near_dedup"])} and max(
        mixed_id_counts.values()
    ) == 2
    assert ids(results["best_fit_packing"].filter("piece = 0")) == mixed_id_counts


def test_empty_source_produces_no_sequences(spark, small_sample, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{small_sample}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
