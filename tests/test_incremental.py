"""Tests for crash recovery and idempotency of upserts and streaming jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright import jobs
from martwright.incremental import star
from martwright.star.fact import PRICES, build_fact
from martwright.cleaning.tables import MERCHANTS
from martwright.definitions import list_definitions
from martwright.feeds.layer import RAW_LAYER, FeedLayer
from martwright.incremental.merchants import upsert_merchants
from martwright.incremental.orders import APPLIED_PIECES_TABLE
from martwright.storage.warehouse import Warehouse
from martwright.streaming.landing import UNREADABLE_FILES_TABLE
from tests.awkward import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql_definition,
    assert_rows_equal,
    make_landing_row,
    collect_sorted_rows,
    settings,
    write_source,
)


def append_source_files(folder: Path, part_number: int, **tables) -> str:
    """Add one Parquet part file to each given table's directory and return the source path."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            folder / f"{name}.parquet" / f"{part_number}.parquet",
        )
    return str(folder)


def simulate_crash_after_first_publish(monkeypatch, job, *args) -> None:
    """Run a job and make it fail after it publishes its first rows but before it checkpoints its progress."""
    original_publish = Warehouse.publish

    def publish_then_fail(self, *tables):
        original_publish(self, *tables)
        if any(table.versions for table in tables):
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Warehouse, "publish", publish_then_fail)
        job(*args)


@pytest.mark.parametrize(
    "name", [name for name in list_definitions() if name.startswith("stream_")]
)
def test_stream_resumes_and_ingests_new_files(
    spark, tmp_path, output, monkeypatch, name
):
    job = getattr(jobs, name)
    tables = make_edge_case_tables()
    source = append_source_files(
        tmp_path / "source", 1, **{table: rows[::2] for table, rows in tables.items()}
    )
    simulate_crash_after_first_publish(monkeypatch, job, spark, source, output)
    append_source_files(
        tmp_path / "source",
        2,
        **{table: rows[1::2] + rows[:9] for table, rows in tables.items()},
    )
    assert_matches_sql_definition(job(spark, source, output), name, source)


def test_landing_stream_resumes_and_keeps_latest_readable_file(
    spark, tmp_path, warehouse, monkeypatch
):
    first_batch = [
        make_landing_row("x/a.csv", "n\n1\n", day=5),
        make_landing_row("x/b.csv", "n\n2\n"),
        make_landing_row("x/c.csv", ""),
    ]
    second_batch = [
        make_landing_row("x/a.old.csv", "n\n3\n", day=4),
        make_landing_row("x/a.bad.json", "[", day=9),
    ]
    second_batch.append(make_landing_row("x/b.v2.csv", "n\n4\n5\n"))
    source = append_source_files(tmp_path / "source", 1, landing_files=first_batch)
    simulate_crash_after_first_publish(
        monkeypatch, jobs.stream_landing_ingest, spark, source, warehouse.root
    )
    tables_df = jobs.stream_landing_ingest(
        spark,
        append_source_files(tmp_path / "source", 2, landing_files=second_batch),
        warehouse.root,
    )
    stored_df = (
        FeedLayer(warehouse, RAW_LAYER)
        .read()
        .rows.selectExpr("table_name", "cells[0].number")
    )
    assert collect_sorted_rows(tables_df.select("source_file", "row_count")) == [
        ("a.csv", 1),
        ("b.v2.csv", 2),
    ]
    assert collect_sorted_rows(stored_df) == [("a", 1.0), ("b", 4.0), ("b", 5.0)]
    assert collect_sorted_rows(
        warehouse.read(UNREADABLE_FILES_TABLE).select("file_path")
    ) == [("x/a.bad.json",), ("x/c.csv",)]


def test_landing_stream_ingests_new_files_from_filesystem_directory(
    spark, tmp_path, output
):
    folder = tmp_path / "landing" / "x"
    folder.mkdir(parents=True)
    for name, content in [("a 1.csv", "n\n1\n"), ("b.json", '[{"n": 2}, {"n": 3}]')]:
        (folder / name).write_text(content)
        tables_df = jobs.stream_landing_ingest(spark, str(folder.parent), output)
    assert collect_sorted_rows(tables_df.drop("modified_at")) == [
        ("x_staging", "a_1", "a 1.csv", 1),
        ("x_staging", "b", "b.json", 2),
    ]


def test_single_file_is_streamed_exactly_once_in_multiple_batches(
    spark, awkward, warehouse
):
    for _ in range(2):
        jobs.stream_clean_lines(spark, awkward, warehouse.root)
        assert len(warehouse.find("live.order_lines").versions) == 3
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_order_merge_resumes_from_first_unapplied_fragment(
    spark, awkward, warehouse, monkeypatch
):
    simulate_crash_after_first_publish(
        monkeypatch, jobs.merge_order_deliveries, spark, awkward, warehouse.root
    )
    assert collect_sorted_rows(
        warehouse.read(APPLIED_PIECES_TABLE).select("piece")
    ) == [("orders1",)]
    for _ in range(2):
        merged_df = jobs.merge_order_deliveries(spark, awkward, warehouse.root)
        assert_matches_sql_definition(merged_df, "merge_order_deliveries", awkward)
    assert warehouse.read(APPLIED_PIECES_TABLE).count() == 3


def test_late_fragment_that_sorts_earlier_does_not_overwrite(spark, tmp_path, output):
    newer = ("O1", None, None, None, 0, "b.csv")
    older = ("O1", "U9", "3days", None, 9, "a.csv")
    jobs.merge_order_deliveries(
        spark, write_source(tmp_path / "one", order_data=[newer]), output
    )
    merged_df = jobs.merge_order_deliveries(
        spark, write_source(tmp_path / "two", order_data=[newer, older]), output
    )
    assert collect_sorted_rows(merged_df) == [("O1", None, None, None, "a", "b", 2)]


def test_merchant_upsert_is_idempotent(spark, awkward, warehouse):
    before_df = jobs.upsert_dim_merchant(spark, awkward, warehouse.root)
    after_df = upsert_merchants(MERCHANTS.build(spark, awkward), warehouse)
    assert_rows_equal(after_df.drop("last_action"), before_df.drop("last_action"))


def test_late_file_for_applied_fragment_matches_full_load(
    spark, tmp_path, output, monkeypatch
):
    initial_rows = [
        ("O1", "U1", None, None, 0, "orders1.csv"),
        ("O1", "U2", None, None, 0, "orders2.csv"),
    ]
    late_rows = [
        (order, "U3", None, None, 5, name)
        for order in ("O1", "O2")
        for name in ("orders1.v2.csv", "orders3.csv")
    ]
    jobs.merge_order_deliveries(
        spark,
        append_source_files(tmp_path / "source", 1, order_data=initial_rows),
        output,
    )
    source = append_source_files(tmp_path / "source", 2, order_data=late_rows)
    simulate_crash_after_first_publish(
        monkeypatch, jobs.merge_order_deliveries, spark, source, output
    )
    full_source = write_source(tmp_path / "all", order_data=initial_rows + late_rows)
    assert_matches_sql_definition(
        jobs.merge_order_deliveries(spark, source, output),
        "merge_order_deliveries",
        full_source,
    )


def test_late_rows_restate_only_affected_orders(
    spark, tmp_path, warehouse, monkeypatch, as_if_huge
):
    first_source = write_source(
        tmp_path / "first",
        order_data=[("O1",)],
        line_item_data_prices=[("O1", 1, "$1", "1")],
    )
    jobs.late_line_load(spark, first_source, warehouse.root)
    initial_versions = warehouse.find("dw.fact_order").versions
    hot_key_lines = [("O2", line, "$2", "1") for line in range(6)]
    second_source = append_source_files(
        tmp_path / "second",
        1,
        order_data=[("O2",), ("O3",), (None,)],
        line_item_data_prices=hot_key_lines,
    )
    jobs.late_line_load(spark, second_source, warehouse.root)
    third_source = append_source_files(
        tmp_path / "third",
        1,
        order_data=[("O4",)],
        line_item_data_prices=[
            ("O2", 6, "$3", "1"),
            ("O4", 1, "$4", "1"),
            ("O9", 1, "$9", "1"),
            (None, 1, "$8", "1"),
        ],
        order_delays=[("O2", 5)],
    )
    simulate_crash_after_first_publish(
        monkeypatch, jobs.late_line_load, spark, third_source, warehouse.root
    )
    assert warehouse.read("dw.fact_order").count() == 9
    for _ in range(2):
        fact_df = jobs.late_line_load(spark, third_source, warehouse.root)
        assert collect_sorted_rows(
            fact_df.select(
                fact_df.columns[0],
                "ORDER_ID",
                "ORDER_PRICE",
                "DELAY_IN_DAYS",
                "load_no",
            )
        ) == [
            (1, "O1", 1.0, 0, 1),
            (8, "O3", 0.0, 0, 2),
            (9, None, 0.0, 0, 2),
            *((key, "O2", 2.0, 5, 3) for key in range(10, 16)),
            (16, "O2", 3.0, 5, 3),
            (17, "O4", 4.0, 0, 3),
        ]
    assert warehouse.find("dw.fact_order").versions[:1] == initial_versions


def test_restated_orders_are_removed_from_fact_without_sort_merge_join(
    spark, tmp_path, output, monkeypatch, capsys
):
    jobs.late_line_load(
        spark,
        write_source(tmp_path / "first", order_data=[("O1",), ("O2",), (None,)]),
        output,
    )
    original_write = Warehouse.write

    def explain_and_write(self, name, rows, *args, **kwargs):
        if name == "dw.fact_order":
            rows.explain()
        return original_write(self, name, rows, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write", explain_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fact_df = jobs.late_line_load(
            spark,
            append_source_files(tmp_path / "second", 1, order_delays=[("O1", 5)]),
            output,
        )
    assert "SortMergeJoin" not in capsys.readouterr().out
    result_df = fact_df.select(
        fact_df.columns[0], "ORDER_ID", "DELAY_IN_DAYS", "load_no"
    )
    assert collect_sorted_rows(result_df) == [
        (2, "O2", 0, 1),
        (3, None, 0, 1),
        (4, "O1", 5, 2),
    ]


def test_incremental_load_prunes_unrelated_order_lines_before_join(
    spark, tmp_path, output, monkeypatch
):
    prices = [(f"O{i}", 1, f"${i}", "1") for i in range(1000)]
    first_source = write_source(
        tmp_path / "first", order_data=[("O0",)], line_item_data_prices=prices
    )
    jobs.incremental_fact_load(spark, first_source, output)
    price_row_counts = []

    def build_fact_spy(inputs, members):
        price_row_counts.append(inputs[PRICES].count())
        return build_fact(inputs, members)

    monkeypatch.setattr(star, "build_fact", build_fact_spy)
    second_source = append_source_files(
        tmp_path / "second", 1, order_data=[(f"O{i}",) for i in range(1, 51)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fact_df = jobs.incremental_fact_load(spark, second_source, output)
    assert_rows_equal(
        fact_df.select("ORDER_ID", "ORDER_PRICE"),
        [(f"O{i}", float(i)) for i in range(51)],
    )
    assert 50 <= price_row_counts[0] < 100
