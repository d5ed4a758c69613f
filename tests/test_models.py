"""Tests that the models beat simple baselines on held-out data, without leaking that data into training."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from martwright import jobs
from martwright.definitions import build_definition_sql, expand_macros
from martwright.frames import create_literal_df
from martwright.models.propensity import DELAY_RISK
from martwright.models.segments import SEGMENTS_TABLE
from martwright.storage.warehouse import Warehouse
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql, write_source

_CUTOFF = pd.Timestamp("2024-01-01").date()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def relative_squared_error(
    predictions: pd.Series, labels: pd.Series, base_rate: float
) -> float:
    """Return the mean squared error relative to a baseline that always predicts the historical base rate."""
    assert predictions.between(0, 1).all()
    return ((predictions - labels) ** 2).mean() / ((base_rate - labels) ** 2).mean()


def split_purchases_at_cutoff(source: str) -> tuple[dict[str, set], dict[str, set]]:
    """Return the products each user bought before the cutoff, and those bought on or after it."""
    sql = f"""SELECT user_id, product_id, order_date FROM ({build_definition_sql("buyer_orders")})
              JOIN line_item_data_products USING (order_id) WHERE product_id IS NOT NULL"""
    train, test = defaultdict(set), defaultdict(set)
    for user, product, order_date in (
        run_sql(source, sql).to_pandas().itertuples(index=False)
    ):
        (train if order_date < _CUTOFF else test)[user].add(product)
    return train, test


def get_validated_recommendations(
    spark, source: str, purchases: dict[str, set]
) -> dict[str, list]:
    """Return each user's recommendations, asserting that they are complete, ranked and exclude past purchases."""
    result = to_pandas(jobs.product_recommendations(spark, source))
    known_products = set().union(*purchases.values())
    recommendations = {}
    for user, rows in result.sort_values("position").groupby("user_id"):
        assert (
            list(rows.position) == list(range(1, len(rows) + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert (
            rows.product_id.is_unique
            and set(rows.product_id) <= known_products
            and purchases[user].isdisjoint(rows.product_id)
        )
        recommendations[user] = list(rows.product_id)
    assert all(
        len(recommendations.get(user, ()))
        == min(10, len(known_products) - len(products))
        for user, products in purchases.items()
    )
    return recommendations


def test_delay_risk_beats_base_rate(spark, sample):
    orders = (
        run_sql(sample, build_definition_sql("ledger_orders"))
        .to_pandas()
        .dropna(subset="order_date")
    )
    train = orders[orders.order_date < _CUTOFF]
    test = orders[orders.order_date >= _CUTOFF]
    result = to_pandas(jobs.delay_risk_model(spark, sample))
    expected = zip(test.order_id, test.order_date, test.delay > 0)
    assert_rows_equal(zip(result.order_id, result.order_date, result.delayed), expected)
    assert (
        relative_squared_error(result.risk, result.delayed, (train.delay > 0).mean())
        <= 0.94
    )


def test_delay_risk_has_no_label_leakage_and_saved_model_scores_new_rows(
    spark, tmp_path, output
):
    orders = [
        (f"O{n}", None, f"{n % 9}days", "2023-06-01" if n < 30 else "2024-06-01")
        for n in range(40)
    ]
    order_merchants = [(f"O{n}", f"M{n % 3}") for n in range(38)]
    risk_dfs = []
    for stop in (30, 40):
        delays = [(f"O{n}", 2) for n in range(0, stop, 3)]
        tables = {
            "order_data": orders,
            "order_with_merchant_data": order_merchants,
            "order_delays": delays,
        }
        source = write_source(tmp_path / str(stop), **tables)
        risk_dfs.append(
            jobs.delay_risk_model(spark, source, output).select("order_id", "risk")
        )
    assert_rows_equal(*risk_dfs)

    schema = "merchant_id string, staff_id string, calendar_month int, promised_days bigint, size double"
    features_df = create_literal_df(
        spark,
        [(merchant, None, None, None, None) for merchant in ("M0", "M1", "unseen")],
        schema,
    )
    risk_by_merchant = dict(
        DELAY_RISK.score(features_df, Warehouse(spark, output), "risk")
        .select("merchant_id", "risk")
        .collect()
    )
    assert risk_by_merchant["M0"] > risk_by_merchant["unseen"] > risk_by_merchant["M1"]


def test_promo_uptake_beats_base_rate(spark, sample):
    sql = """SELECT order_id, campaign_id, max(availed) AS availed, min(as_time(transaction_date))::DATE AS made
             FROM transactional_campaign_data WHERE availed IN (0, 1) GROUP BY ALL"""
    offers = run_sql(sample, expand_macros(sql)).to_pandas().dropna()
    train = offers[offers.made < _CUTOFF]
    test = offers[offers.made >= _CUTOFF]
    result = to_pandas(jobs.promo_uptake_model(spark, sample))
    assert_rows_equal(
        result.iloc[:, :3].itertuples(index=False),
        test.iloc[:, :3].itertuples(index=False),
    )
    assert (
        relative_squared_error(result.probability, result.availed, train.availed.mean())
        <= 0.95
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [(jobs.delay_risk_model, "risk"), (jobs.promo_uptake_model, "probability")],
)
def test_edge_case_rows_get_valid_probabilities(
    spark, awkward, as_if_huge, job, column
):
    result = to_pandas(job(spark, awkward))
    assert len(result) and result[column].between(0, 1).all()


def test_seasonal_forecast_beats_linear_trend(spark, sample):
    result = to_pandas(jobs.seasonal_sales_forecast(spark, sample))
    baseline_error, actuals = 0, []
    for _, months in (
        run_sql(sample, build_definition_sql("monthly_type_gross"))
        .to_pandas()
        .groupby("product_type")
    ):
        train = months[months.order_month < _CUTOFF]
        test = months[months.order_month >= _CUTOFF]
        coefficients = np.polyfit(train.month_no, train.gross, 1)
        baseline_error += (
            (np.polyval(coefficients, test.month_no) - test.gross).abs().sum()
        )
        actuals += zip(test.product_type, test.order_month, test.gross)
    assert_rows_equal(
        zip(result.product_type, result.forecast_month, result.actual), actuals
    )
    assert (result.forecast - result.actual).abs().sum() <= 0.9 * baseline_error


@pytest.mark.parametrize("first_year", [2020, 2023])
def test_seasonal_forecast_extrapolates_noise_free_series(spark, tmp_path, first_year):
    def order_count(year, month):
        return (10 + 12 * (year - 2020) + month) * (
            3 if month == 12 and first_year == 2020 else 1
        )

    months = [
        (year, month) for year in range(first_year, 2025) for month in range(1, 13)
    ]
    order_dates = [
        f"{month}/1/{year}"
        for year, month in months
        for _ in range(order_count(year, month))
    ]
    orders = [
        (f"O{n}", None, None, order_date) for n, order_date in enumerate(order_dates)
    ]
    prices = [(order[0], 1, "$2.50", "2pcs") for order in orders]
    source = write_source(tmp_path, order_data=orders, line_item_data_prices=prices)
    result = to_pandas(jobs.seasonal_sales_forecast(spark, source))
    assert len(result) == 12 and np.allclose(result.forecast, result.actual, rtol=1e-6)


def test_segments_have_low_inertia_and_are_persisted(spark, sample, warehouse):
    result = to_pandas(jobs.customer_segments(spark, sample, warehouse.root))
    features = np.log1p(result[["recency_days", "orders", "gross"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        squared_distances[result.index, result.segment].sum()
        <= 0.35 * (features.to_numpy() ** 2).sum()
    )
    assert_rows_equal(
        warehouse.read(SEGMENTS_TABLE),
        [(i, (result.segment == i).sum(), *centroids.loc[i]) for i in centroids.index],
    )


def test_fewer_distinct_buyers_than_segments(spark, tmp_path):
    orders = [
        ("O1", "U1", None, "2023-01-01"),
        ("O2", "U2", None, "2023-01-01"),
        ("O3", "U3", None, "2023-05-01"),
    ]
    result_df = jobs.customer_segments(spark, write_source(tmp_path, order_data=orders))
    segment_by_user = dict(result_df.select("user_id", "segment").collect())
    assert segment_by_user["U1"] == segment_by_user["U2"] != segment_by_user["U3"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_approach_popularity_baseline_hit_rate_with_higher_coverage(
    spark, data_dir, scale
):
    sample = str(data_dir / scale)
    train, test = split_purchases_at_cutoff(sample)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        user: [p for p in popular[: len(products) + 10] if p not in products][:10]
        for user, products in train.items()
    }

    def count_hits(recommendations):
        return sum(
            not test[user].isdisjoint(products)
            for user, products in recommendations.items()
        )

    result = get_validated_recommendations(spark, sample, train)
    assert count_hits(result) >= 0.85 * count_hits(baseline)
    assert len(set().union(*result.values())) >= 1.25 * len(
        set().union(*baseline.values())
    )


def test_recommendations_with_few_candidate_products(spark, awkward, as_if_huge):
    assert get_validated_recommendations(
        spark, awkward, split_purchases_at_cutoff(awkward)[0]
    )


def test_product_type_inference_meets_accuracy_threshold(spark, sample):
    held_out = to_pandas(jobs.infer_product_types(spark, sample)).query(
        "role == 'held_out'"
    )
    assert (held_out.predicted_type == held_out.listed_type).mean() >= 0.7


def test_product_type_inference_ignores_case_and_held_out_labels(spark, tmp_path):
    products = [
        ("P1", "red saw", "toolss"),
        ("P2", "red ball", "toys"),
        ("P10", "BLUE SAW", "secret"),
    ]
    products += [("P3", "Ball"), ("P4",)]
    result_df = jobs.infer_product_types(
        spark, write_source(tmp_path, product_list=products)
    )
    assert collect_sorted_rows(result_df) == [
        ("P10", "held_out", "secret", "tools"),
        ("P3", "untyped", None, "toys"),
    ]


def test_promo_uptake_has_no_label_leakage(spark, tmp_path):
    orders = [(f"O{n}", f"U{n % 4}") for n in range(40)]
    result_dfs = []
    train_offers = [
        (f"O{n}", "CAMPAIGN1", int(n % 4 == 0), "2023-06-01") for n in range(30)
    ]
    for availed in (0, 1):
        offers = train_offers + [
            (f"O{n}", "CAMPAIGN1", availed, "2024-06-01") for n in range(30, 40)
        ]
        source = write_source(
            tmp_path / str(availed),
            order_data=orders,
            transactional_campaign_data=offers,
        )
        result_dfs.append(
            jobs.promo_uptake_model(spark, source).select("order_id", "probability")
        )
    assert result_dfs[0].count() == 10
    assert_rows_equal(*result_dfs)
