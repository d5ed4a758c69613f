"""Tests for the analytics jobs on small datasets with hand-computed expected results."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from martwright import jobs
from martwright.cli import main
from martwright.plans import presentation
from martwright.plans.presentation import UnbalancedViewsError
from tests.support import assert_rows_equal, collect_sorted_rows, run_jobs, write_source

# (price, quantity, gross) of line items that exceed the precision or scale of a fixed-point decimal.
EXTREME_VALUE_CASES = [
    ("$30000", "0.33333", 9999.9),
    ("$100000", "0.00004", 4.0),
    ("$0.0000004", "10000000", 4.0),
    ("$2", "1000000000000", 2e12),
    ("$1000000000000000", "1", 1e15),
    ("$1" + "0" * 40, "3", 3e40),
    ("$0.000000000002", "2", 4e-12),
]
GROSS_COLUMNS = {
    "approx_order_value_quantiles": "order_value",
    "campaign_financials": "gross",
    "customer_segments": "gross",
    "customer_value_scores": "gross",
    "delay_impact": "delayed_gross",
    "merchant_rolling_sales": "gross",
    "merchant_sales_ranking": "gross",
    "product_abc_classes": "gross",
    "product_profitability": "gross",
    "sales_by_currency": "gross",
    "sales_cube": "gross",
    "sales_in_one_currency": "gross",
    "sales_performance": "gross",
    "sales_trend": "gross",
    "top_products_per_type": "gross",
}

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))
SAMPLE_TABLES = {
    "order_data": [
        ("O1", "U1", "3days", "2023-01-05"),
        ("O1", "U1", "3 days", "1/5/2023"),
        ("O2", "U1", "2days", "2023-03-06"),
        ("O2", "U2", "2days", "2023-03-07"),
        ("O3", "U2", None, "never"),
    ],
    "line_item_data_prices": [
        ("O1", 1, "$10", "2pcs"),
        ("O1", 2, "€5", "4"),
        ("O2", 1, "¥30", "1"),
        ("O3", 1, "€6", "5"),
    ],
    "line_item_data_products": [("O1", 1, "P1"), ("O1", 2, "P2"), ("O2", 1, "P1")],
    "product_list": [("P1", "saw", "toolss"), ("P2", None, "garden")],
    "product_costs": [
        ("P1", 4.0),
        ("P1", 3.0),
        ("P1", float("nan")),
        ("P2", -1.0),
        ("P2", float("inf")),
    ],
    "order_with_merchant_data": [("O1", "M1", "S1"), ("O2", "M1", "S2")],
    "order_delays": [("O1", 2), ("O1", 4), ("O2", 0)],
    "campaign_data": [('0\tCAMPAIGN1\tspring\t"x"\t10%',)],
    "transactional_campaign_data": [("O1", "CAMPAIGN1", 1), ("O2", "CAMPAIGN1", 0)],
    "exchange_rates": [
        ("€", "2023-01-03", 1.5),
        ("€", "1/3/2023 09:00:00", 2.0),
        ("€", "2023-01-04", -1.0),
        ("€", "2023-01-06", 9.0),
        ("¥", "2023-03-07", 0.1),
    ],
}
EXPECTED_RESULTS = {
    "sales_performance": [
        ("tools", 2, 3.0, 50.0, 0.5, 1),
        ("No Product", 1, 5.0, 30.0, 0.3, 2),
        ("garden", 1, 4.0, 20.0, 0.2, 3),
    ],
    "campaign_financials": [
        ("CAMPAIGN1", 2, 1, 70.0, 4.0, 66.0, 33.0),
        ("CAMPAIGN00000", 1, 0, 30.0, 0.0, 30.0, 30.0),
    ],
    "product_profitability": [
        ("P1", "M1", "saw", "tools", 3.0, 50.0, 2.0, 48.0, 12.0, 36.0, 0.75),
        ("P2", "M1", "UNKNOWN", "garden", 4.0, 20.0, 2.0, 18.0, None, None, None),
        (
            "PRODUCT00000",
            "UNKNOWN",
            "No Product",
            "No Product",
            5.0,
            30.0,
            0.0,
            30.0,
            None,
            None,
            None,
        ),
    ],
    "sales_in_one_currency": [
        ("product_type", "garden", 1, 4.0, 40.0, 2 / 3, 1, None, None, None, None, 0),
        ("product_type", "tools", 2, 3.0, 20.0, 1 / 3, 2, None, None, None, None, 1),
        ("product_type", "No Product", 1, 5.0, 0.0, 0.0, 3, None, None, None, None, 1),
        ("campaign", "CAMPAIGN1", 2, None, 60.0, None, None, 1, 6.0, 54.0, 27.0, 1),
        ("campaign", "CAMPAIGN00000", 1, None, 0.0, None, None, 0, 0.0, 0.0, 0.0, 1),
    ],
    "sales_trend": [
        (JANUARY, 1, 40.0, None, 40.0, None),
        (FEBRUARY, 0, 0.0, -40.0, 20.0, None),
        (MARCH, 1, 30.0, 30.0, 70 / 3, None),
    ],
    "product_abc_classes": [("P1", 50.0, 1, 5 / 7, "A"), ("P2", 20.0, 2, 1.0, "A")],
    "top_products_per_type": [
        ("tools", 1, "P1", 3.0, 50.0),
        ("garden", 1, "P2", 4.0, 20.0),
    ],
    "merchant_sales_ranking": [(2023, "M1", 2, 70.0, 1, None)],
    "merchant_rolling_sales": [
        ("M1", date(2023, 1, 5), 1, 40.0, 1, 40.0, 40.0),
        ("M1", date(2023, 3, 6), 1, 30.0, 1, 30.0, 70.0),
    ],
    "delay_impact": [
        ("merchant", "M1", 2, 1, 0.5, 4.0, 4, 40.0),
        ("merchant", "UNKNOWN", 1, 0, 0.0, None, None, 0.0),
        ("staff", "S1", 1, 1, 1.0, 4.0, 4, 40.0),
        ("staff", "S2", 1, 0, 0.0, None, None, 0.0),
        ("staff", "UNKNOWN", 1, 0, 0.0, None, None, 0.0),
    ],
    "cohort_retention": [
        (JANUARY, 0, 1, 1, 1.0),
        (JANUARY, 1, 1, 0, 0.0),
        (JANUARY, 2, 1, 1, 1.0),
    ],
    "customer_value_scores": [("U1", 0, 2, 70.0, 1, 1, 1)],
    "presentation_layer_job": [
        ("sales_performance", 3, 100.0, 100.0, 0.0, True),
        ("campaign_financials", 2, 100.0, 100.0, 0.0, True),
        ("product_profitability", 3, 100.0, 100.0, 0.0, True),
        ("sales_trend", 3, 70.0, 100.0, 30.0, True),
        ("sales_forecast_linear", 12, None, None, None, None),
        ("delay_impact", 5, 40.0, 100.0, 60.0, True),
    ],
}


def create_source_with_independent_orders(folder, *orders) -> str:
    """Write a source where each list of line items is an order with its own month, buyer, product and other dimensions."""
    order_indices = range(len(orders))
    line_items = [
        (f"O{n}", line_no, *line[:2])
        for n in order_indices
        for line_no, line in enumerate(orders[n])
    ]
    return write_source(
        folder,
        order_data=[(f"O{n}", f"U{n}", None, f"{n + 1}/1/2023") for n in order_indices],
        line_item_data_prices=line_items,
        line_item_data_products=[
            (order_id, line_no, f"P{order_id[1:]}")
            for order_id, line_no, *_ in line_items
        ],
        product_list=[(f"P{n}", None, f"T{n}") for n in order_indices],
        user_data=[{"user_id": f"U{n}", "country": f"C{n}"} for n in order_indices],
        order_with_merchant_data=[(f"O{n}", f"M{n}", f"S{n}") for n in order_indices],
        order_delays=[(f"O{n}", 1) for n in order_indices],
        campaign_data=[(f"0\tCAMPAIGN{n}\tx\t5%",) for n in order_indices],
        transactional_campaign_data=[
            (f"O{n}", f"CAMPAIGN{n}", 0) for n in order_indices
        ],
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("shop"), **SAMPLE_TABLES)


@pytest.fixture(scope="module")
def shop_results(spark, shop):
    return run_jobs(spark, EXPECTED_RESULTS, shop)


@pytest.fixture(scope="module")
def extreme_results(spark, tmp_path_factory):
    source = create_source_with_independent_orders(
        tmp_path_factory.mktemp("extremes"), *([line] for line in EXTREME_VALUE_CASES)
    )
    return run_jobs(
        spark,
        [*GROSS_COLUMNS, "sales_forecast_linear", "product_demand_smoothing"],
        source,
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_matches_expected_results(shop_results, name):
    assert_rows_equal(shop_results[name].result(), EXPECTED_RESULTS[name])


@pytest.mark.parametrize("name", GROSS_COLUMNS)
def test_extreme_amounts_are_not_capped_or_rounded(extreme_results, name):
    assert set(extreme_results[name].result()[GROSS_COLUMNS[name]].to_pylist()) >= {
        gross for *_, gross in EXTREME_VALUE_CASES
    }


def test_forecasts_and_abc_classes_handle_extreme_amounts(extreme_results):
    slopes = dict(
        collect_sorted_rows(
            extreme_results["sales_forecast_linear"]
            .result()
            .select(["product_type", "slope"])
        )
    )
    expected = {
        f"T{n}": gross * (n - 3) / 28
        for n, (*_, gross) in enumerate(EXTREME_VALUE_CASES)
    }
    assert slopes == pytest.approx(expected, abs=0, rel=1e-9)
    demand_sizes = (
        extreme_results["product_demand_smoothing"]
        .result()
        .select(["product_id", "demand_size"])
    )
    assert collect_sorted_rows(demand_sizes) == [
        (f"P{n}", float(line[1])) for n, line in enumerate(EXTREME_VALUE_CASES)
    ]
    abc_classes = (
        extreme_results["product_abc_classes"]
        .result()
        .select(["position", "product_id", "abc_class"])
    )
    assert [row[1:] for row in collect_sorted_rows(abc_classes)] == [
        ("P5", "A"),
        *((f"P{n}", "C") for n in (4, 3, 0, 1, 2, 6)),
    ]


def test_equal_totals_from_different_line_items_tie(spark, tmp_path, as_if_huge):
    orders = (
        [("$0.1", "1"), ("$0.2", "1")],
        [("$0.3", "1")],
        [EXTREME_VALUE_CASES[1]],
        [EXTREME_VALUE_CASES[2]],
        [("$4", "1")],
    )
    results = run_jobs(
        spark,
        ["merchant_sales_ranking", "customer_value_scores"],
        create_source_with_independent_orders(tmp_path, *orders),
    )
    ranks = (
        results["merchant_sales_ranking"].result().sort_by("merchant_id")["gross_rank"]
    )
    scores = (
        results["customer_value_scores"].result().sort_by("user_id")["monetary_score"]
    )
    assert (ranks.to_pylist(), scores.to_pylist()) == ([4, 4, 1, 1, 1], [1, 1, 3, 3, 3])


def test_formatting_differences_are_not_conflicts(spark, shop):
    conflicts_df = (
        jobs.conflicting_deliveries(spark, shop)
        .filter("table_name = 'order_data'")
        .drop("table_name")
    )
    assert collect_sorted_rows(conflicts_df) == [
        ("estimated_arrival", 3, 0, 1),
        ("transaction_date", 3, 1, 1),
        ("user_id", 3, 1, 0),
    ]


@pytest.mark.parametrize(
    ("costs", "profits"),
    [([], [None] * 3), ([("P1", 0.0), ("P2", 5.0)], [48.0, -2.0, None])],
)
def test_unit_costs_cli_option_overrides_cost_table(
    spark, shop, tmp_path, output, costs, profits
):
    costs_path = (
        f"{write_source(tmp_path / 'costs', product_costs=costs)}/product_costs.parquet"
    )
    main(["product_profitability", shop, "--unit-costs", costs_path, "--save", output])
    assert [
        row.profit for row in spark.read.parquet(output).orderBy("product_id").collect()
    ] == profits


def test_reconciliation_failure_blocks_publishing_all_views(
    spark, shop, warehouse, monkeypatch
):
    valid_view = presentation.VIEWS[1]
    lossy_view = replace(
        valid_view, name="lossy", build=lambda *args: valid_view.build(*args).limit(1)
    )
    monkeypatch.setattr(presentation, "VIEWS", (valid_view, lossy_view))
    with pytest.raises(UnbalancedViewsError, match="lossy"):
        jobs.presentation_layer_job(spark, shop, warehouse.root)
    assert (
        not warehouse.tables("presentation")
        and warehouse.read(presentation.VIEW_REPORT_TABLE).count() == 2
    )


def test_normalizes_dates_with_custom_formats(spark, tmp_path, warehouse):
    raw_dates = [
        "1.2.2023",
        "1.2.2023",
        "13.2.2023T02:30:00.1234569",
        "3.3.2023",
        "1x2x2023",
        "1.1.0000",
        None,
    ]
    source = write_source(
        tmp_path / "source",
        order_data=[("O1", None, None, raw_date) for raw_date in raw_dates],
    )
    report_df = jobs.normalize_date_layouts(
        spark, source, warehouse.root, layouts=["german=D.M.YYYY", "M.D.YYYY"]
    )
    assert collect_sorted_rows(report_df.drop("table_name", "column_name")) == [
        ("1.1.0000", None, None, False, 1),
        ("1.2.2023", "german", datetime(2023, 2, 1), True, 2),
        (
            "13.2.2023T02:30:00.1234569",
            "german",
            datetime(2023, 2, 13, 2, 30, 0, 123456),
            False,
            1,
        ),
        ("1x2x2023", None, None, False, 1),
        ("3.3.2023", "german", datetime(2023, 3, 3), False, 1),
    ]
    stored_df = warehouse.read("dated.order_data")
    assert (
        stored_df.count(),
        stored_df.filter("year(transaction_date) = 2023").count(),
    ) == (7, 4)
