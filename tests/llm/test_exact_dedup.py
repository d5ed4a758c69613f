import hashlib

import duckdb
import pytest

from martwright.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from martwright.llm.queries import exact_dedup
from martwright.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.support import EDGE_CASE_ROWS, add_conflicting_columns, documents
from tests.support import assert_rows_equal

ROWS = [
    *EDGE_CASE_ROWS,
    (20, "ONE"),
    (21, "É"),
    (22, "é"),
    (None, "one"),
    (23, "one "),
    *((100 + n, "a flood of copies") for n in range(40)),
    *((200 + n, f"text {n % 30}") for n in range(45)),
]


def expected_dedup_rows(select_keep_id, fold_case):
    contents = [
        (text or "").encode().lower() if fold_case else (text or "").encode()
        for _, text in ROWS
    ]
    for (doc_id, _), content in zip(ROWS, contents):
        group_ids = [
            other_id
            for (other_id, _), other_content in zip(ROWS, contents)
            if other_content == content
        ]
        keep_id = select_keep_id(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, hashlib.sha256(
            content
        ).hexdigest()


def test_sample_matches_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        assert_rows_equal(
            exact_dedup(spark, sample),
            connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table(),
        )


@pytest.mark.parametrize(
    ("keep", "fold_case", "hash_bits"), [("smallest", False, 128), ("largest", True, 4)]
)
def test_edge_case_rows_and_hash_collisions(
    spark, as_if_huge, keep, fold_case, hash_bits
):
    docs = add_conflicting_columns(documents(spark, ROWS))
    options = {"keep": keep, "fold_case": fold_case, "hash_bits": hash_bits}
    expected_rows = list(
        expected_dedup_rows({"smallest": min, "largest": max}[keep], fold_case)
    )
    assert_rows_equal(find_exact_duplicates(docs, **options), expected_rows)

    deduplicated_df = drop_exact_duplicates(docs, **options)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        {row for row, expected in zip(ROWS, expected_rows) if expected[3]},
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
