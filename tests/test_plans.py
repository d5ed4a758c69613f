"""Tests for the rerun, failure and restart guarantees of the end-to-end jobs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright import jobs
from martwright.cli import main
from martwright.frames import create_literal_df
from martwright.quality.values import QUARANTINE_TABLE
from martwright.star import dimensions
from martwright.star.builder import StarBuilder
from martwright.star.constraints import (
    KeyConstraintError,
    enforce_key_constraints,
    check_key_constraints,
)
from martwright.storage.run_record import RunRecord
from tests.support import collect_sorted_rows, write_source


def test_refresh_cannot_be_resumed_from_another_source(warehouse):
    RunRecord(warehouse, "/one", resume=False)
    with pytest.raises(ValueError, match="/one"):
        RunRecord(warehouse, "/other", resume=True)
    assert RunRecord(warehouse, "/other", resume=False).run == 1


def test_dimension_with_a_null_id_is_not_published(spark, warehouse):
    cleaned_df = create_literal_df(
        spark,
        [(None, "a", "b")],
        "PRODUCT_ID string, PRODUCT_NAME string, PRODUCT_TYPE string",
    )
    with pytest.raises(KeyConstraintError, match="id_not_null"):
        StarBuilder(warehouse, lambda table: cleaned_df).publish_dimension(
            dimensions.PRODUCT
        )
    assert not warehouse.tables("dw")


@pytest.mark.parametrize(
    ("rule", "row"), [("key_unique", (1, "S1")), ("key_not_null", (None, "S1"))]
)
def test_invalid_surrogate_keys_are_errors_and_duplicate_ids_are_warnings(
    spark, rule, row
):
    staff_df = create_literal_df(
        spark, [(1, "S1"), row], "STAFF_REFERENCE_NUMBER bigint, STAFF_ID string"
    )
    violations_df = (
        check_key_constraints(dimensions.STAFF, staff_df)
        .filter("status != 'ok'")
        .drop("table_name")
    )
    assert collect_sorted_rows(violations_df) == [
        ("id_unique", 1, "S1", "warning"),
        (rule, 1, "S1", "error"),
    ]
    with pytest.raises(KeyConstraintError, match=rule):
        enforce_key_constraints(dimensions.STAFF, staff_df)


def test_quarantine_preserves_full_source_rows(spark, tmp_path, warehouse):
    prices = [("O1", None, "free", "2", 4, "a.csv"), ("O2", 1, None, "1", 5, "a.csv")]
    source = write_source(tmp_path / "source", line_item_data_prices=prices)
    jobs.quarantine_unreadable_values(spark, source, warehouse.root)
    row_json = '{"order_id":"O1","line_no":null,"price":"free","quantity":"2","unnamed_0":4,"source_file":"a.csv"}'
    expected = "line_item_data_prices", "price", "free", "bad_price", "a.csv", row_json
    assert collect_sorted_rows(warehouse.read(QUARANTINE_TABLE)) == [expected]


def test_cli_runs_job_with_options(spark, small_sample, tmp_path):
    main(
        [
            "top_products_per_type",
            small_sample,
            "--places",
            "2",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).agg(F.max("position")).first()[0]
        == 2
    )


def test_compact_write_compresses_sequential_keys(spark, warehouse):
    warehouse.write("dw.keys", spark.range(200_000), compact=True)
    assert (
        sum(file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet"))
        < 20_000
    )
