import pytest
from pyspark.sql import functions as F

from martwright.llm import corpus
from martwright.llm.corpus import (
    identity,
    replicate_documents,
    sample_by_id,
    exclude_documents,
)
from tests.llm.support import add_conflicting_columns, documents
from tests.support import assert_rows_equal

IDS = [*range(-70, 200), *range(1 << 40, (1 << 40) + 6400, 64)]


@pytest.mark.parametrize("cells", [3, 1 << 20])
def test_prefilter_collisions_do_not_change_results(spark, monkeypatch, cells):
    monkeypatch.setattr(corpus, "_SIEVE_CELLS", cells)
    rows = [(doc_id, "x" * (doc_id % 3)) for doc_id in IDS]
    rows += [(doc_id, "x" * length) for doc_id in (None, 999) for length in range(3)]
    docs = add_conflicting_columns(documents(spark, rows))
    filtered_df = exclude_documents(docs, docs.filter("text = ''").select(identity()))
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), [row for row in rows if row[1]]
    )
    replicated_df = replicate_documents(
        docs, docs.select(identity(), F.length("text").alias("copies"))
    )
    assert_rows_equal(
        replicated_df.select("doc_id", "text"), [row for row in rows for _ in row[1]]
    )


def test_sample_by_id_selects_rows_with_smallest_hashes(spark):
    ids_df = spark.range(5000).toDF("doc_id")
    smallest_hash_rows = sorted(
        ids_df.selectExpr("xxhash64(doc_id)", "doc_id").collect()
    )[:20]
    assert_rows_equal(
        sample_by_id(ids_df.repartition(7), 20), [row[1:] for row in smallest_hash_rows]
    )
