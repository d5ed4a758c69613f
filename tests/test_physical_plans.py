"""Tests for the physical plans of performance-critical queries."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright import jobs
from martwright.analytics.ledger import Ledger
from martwright.operators.fan_out import numbered_left_join
from martwright.operators.itemsets import Baskets
from martwright.operators.ordering import add_running_totals
from martwright.star.builder import StarBuilder
from martwright.star.dimensions import DIMENSIONS, USER
from martwright.star.fact import FACT_KEY, PRICES
from martwright.star.measures import measure_star
from tests.support import assert_matches_sql_definition, settings, write_source


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield get_physical_plan


def test_lines_and_orders_are_shuffled_once_each(spark, small_sample, plan_of):
    ledger = Ledger(spark, small_sample)
    plan = plan_of(ledger.lines(ledger.dated_orders().select("order_id", "order_date")))
    assert plan.count("Exchange") == 2
    assert "ReadSchema: struct<order_id:string,transaction_date:string>" in plan
    assert "source_file" not in plan


def test_fan_out_join_output_is_not_shuffled(spark, plan_of):
    input_dfs = [
        spark.range(90).selectExpr("id % 30 as key", f"id as {name}") for name in "abc"
    ]
    plan = plan_of(
        numbered_left_join(input_dfs, "key", {name: F.col(name) for name in "abc"}, "n")
    )
    assert plan.rindex("Join") < plan.index("Exchange")


def test_top_products_applies_window_limit_before_shuffle(spark, small_sample, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(jobs.top_products_per_type(spark, small_sample)),
    )


@pytest.mark.parametrize(
    "name", ["clean_line_prices", "clean_staff_data", "clean_campaign_data"]
)
def test_cleaning_uses_one_shuffle_and_no_python_udfs(
    spark, small_sample, plan_of, name
):
    plan = plan_of(getattr(jobs, name)(spark, small_sample))
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_running_totals_do_not_reshuffle_sorted_ranges(spark, plan_of):
    totals_df, _ = add_running_totals(spark.range(100), ["id"], before=F.col("id"))
    assert "Exchange" not in plan_of(totals_df)


def test_recommendation_rank_lookup_is_not_broadcast(spark, tmp_path, capsys):
    orders = [(f"O{i}", f"U{i}", None, "2023-01-01") for i in range(3)]
    source = write_source(
        tmp_path,
        order_data=orders,
        line_item_data_products=[("O0", 1, "P0"), ("O1", 1, "P1")],
    )
    recommendations_df = jobs.product_recommendations(spark, source)
    assert sorted(row[:3] for row in recommendations_df.collect()) == [
        ("U0", 1, "P1"),
        ("U1", 1, "P0"),
    ]
    recommendations_df.explain()
    assert set(
        re.findall(r"(\w+Join) \[taste#\d+, place#", capsys.readouterr().out)
    ) == {"SortMergeJoin"}


def test_basket_pairing_partition_count_scales_with_input_size(spark, plan_of):
    df = spark.range(400).selectExpr(
        "string(id div 2) as basket", "string(id % 5) as item"
    )
    with settings(spark, {"spark.martwright.taskRows": "50"}):
        assert re.search(
            r"hashpartitioning\(basket#\d+, prefix#\d+, 8\)",
            plan_of(Baskets(df, 2).proposed_pairs()),
        )


def test_measure_star_does_not_explode_fact_rows(spark, warehouse, plan_of):
    for dimension in DIMENSIONS:
        warehouse.declare(
            dimension.name, f"{dimension.key} bigint, {dimension.natural_id} string"
        )
    key_exprs = (f"id as {dimension.key}" for dimension in DIMENSIONS)
    warehouse.replace(
        "dw.fact_order",
        spark.range(3).selectExpr(*key_exprs, f"id as {FACT_KEY}", "'O1' as ORDER_ID"),
    )
    assert "Generate" not in plan_of(measure_star(warehouse))


def test_shared_ledger_avoids_rescanning_prices(spark, small_sample):
    result_df = jobs.delay_impact(spark, Ledger(spark, small_sample).shared())
    assert not any("line_item_data_prices" in file for file in result_df.inputFiles())
    assert_matches_sql_definition(result_df, "delay_impact", small_sample)


def test_dimension_input_tables_are_cleaned_once(spark, awkward, output, plan_of):
    builder = StarBuilder.for_source(spark, awkward, output)
    assert not any(
        "Exchange" in plan_of(builder.cleaned(table)) for table in USER.inputs
    )


def test_cleaned_line_files_are_sorted_by_order_id(spark, tmp_path, output):
    source = write_source(
        tmp_path / "source",
        line_item_data_prices=[(f"O{i * 37 % 100}", 1) for i in range(100)],
    )
    files = (
        StarBuilder.for_source(spark, source, output).cleaned(PRICES.table).inputFiles()
    )
    ids_per_file = [
        [row.order_id for row in spark.read.parquet(file).collect()] for file in files
    ]
    assert sum(map(len, ids_per_file)) == 100 and all(
        ids == sorted(ids) for ids in ids_per_file
    )
