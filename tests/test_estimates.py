"""Tests that approximate aggregations stay within their documented error bounds."""

import pytest

from martwright import jobs
from martwright.definitions import build_definition_sql, expand_macros
from tests.support import collect_sorted_rows, run_sql, write_source


@pytest.fixture(params=["sample", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def assert_distinct_counts_close(actual, expected) -> None:
    """Assert that rows match except for the last column, an estimated distinct count.

    The estimate must be within 5% or 2 of the exact count, whichever is larger, and zero exactly when that count is zero.
    """
    for (*actual_keys, estimate), (*expected_keys, exact_count) in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_keys == expected_keys
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2) and (
            estimate == 0
        ) == (exact_count == 0)


def test_active_buyers(spark, source):
    exact_sql = """
        SELECT grain, if(grain = 'all', 'all', left(placed::VARCHAR, digits)), count(*), count(DISTINCT user_id)
        FROM (
            SELECT user_id, as_time(transaction_date) AS placed,
                   unnest(['day', 'month', 'year', 'all']) AS grain, unnest([10, 7, 4, 0]) AS digits
            FROM order_data
        )
        WHERE user_id IS NOT NULL AND placed IS NOT NULL
        GROUP BY ALL
    """
    assert_distinct_counts_close(
        jobs.approx_active_buyers(spark, source),
        run_sql(source, expand_macros(exact_sql)),
    )


def test_order_value_quantiles(spark, source):
    orders_sql = build_definition_sql("ledger_orders")
    monthly_sql = f"SELECT order_month, list(amount::DOUBLE ORDER BY amount) FROM ({orders_sql}) GROUP BY 1"
    amounts_by_month = {
        month: amounts
        for month, amounts in collect_sorted_rows(run_sql(source, monthly_sql))
        if month
    }
    actual = collect_sorted_rows(jobs.approx_order_value_quantiles(spark, source))
    assert [row[:3] for row in actual] == [
        (month, p, len(amounts_by_month[month]))
        for month in amounts_by_month
        for p in (50, 90, 99)
    ]
    for month, percentile, count, estimate in actual:
        target_rank, rank_tolerance = count * percentile / 100, 0.002 * count + 1
        candidates = (
            amount
            for rank, amount in enumerate(amounts_by_month[month], 1)
            if abs(rank - target_rank) <= rank_tolerance
        )
        assert any(abs(estimate - candidate) <= 0.005 for candidate in candidates)


def test_top_products(spark, source):
    exact_sql = "SELECT product_id, count(*) FROM line_item_data_products WHERE product_id IS NOT NULL GROUP BY 1"
    exact_counts = dict(collect_sorted_rows(run_sql(source, exact_sql)))
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(jobs.approx_top_products(spark, source))
    assert {row[0] for row in actual} >= {
        product for product, count in exact_counts.items() if count >= 0.005 * total
    }
    for product, estimate, total_rows in actual:
        assert total_rows == total and exact_counts[product] >= 0.004 * total
        assert abs(estimate - exact_counts[product]) <= 0.001 * total


def test_top_products_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    products = [
        *(f"P{n}" for n in range(97_000)),
        *["big"] * 2100,
        *["just in"] * 500,
        *["just out"] * 399,
        "last",
    ]
    rows = [("O1", 1, products[n * 7919 % len(products)]) for n in range(len(products))]
    top_products_df = jobs.approx_top_products(
        spark, write_source(tmp_path, line_item_data_products=rows)
    )
    assert dict(
        collect_sorted_rows(top_products_df.drop("total_rows"))
    ) == pytest.approx({"big": 2100, "just in": 500}, abs=100)
