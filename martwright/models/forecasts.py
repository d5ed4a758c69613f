"""Sales and demand forecasts.

Every per-product or per-type parameter is a weighted sum of past values, so a single aggregation
fits any number of series without collecting or iterating over them.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.ledger import Ledger
from martwright.frames import union_all
from martwright.functions.amounts import total_as_double
from martwright.models import DEFAULT_CUTOFF
from martwright.storage.scratch import checkpoint_rows

_MONTHS_PER_YEAR = 12
_SEASONAL_FIT_ITERATIONS = 10

# Lower bound on the trend, as a fraction of the mean, so a declining trend never goes negative.
_MIN_TREND = 0.01


def sales_forecast_linear(
    spark: SparkSession, source: str, *, months: int = 6
) -> DataFrame:
    """Forecast each product type's monthly gross sales by extrapolating a least-squares linear trend.

    The history spans the first to the last month with any order. Months without sales count as 0.
    """
    monthly_df = _aggregate_monthly_gross(Ledger(spark, source))
    first_month, last_month = monthly_df.selectExpr(
        "coalesce(min(month_no), 0)", "coalesce(max(month_no), 0)"
    ).first()
    num_months = last_month - first_month + 1
    mean_month = (first_month + last_month) / 2
    sum_of_squares = num_months * (num_months**2 - 1) / 12
    trends_df = (
        monthly_df.filter("product_type is not null")
        .groupBy("product_type")
        .agg(
            (F.sum("gross") / num_months).alias("mean"),
            (
                F.sum(F.col("gross") * (F.col("month_no") - mean_month))
                / (sum_of_squares or 1)
            ).alias("slope"),
        )
    )
    return trends_df.withColumn(
        "month_no",
        F.explode(F.sequence(F.lit(last_month + 1), F.lit(last_month + months))),
    ).select(
        "product_type",
        _month_start_date("month_no").alias("forecast_month"),
        "slope",
        (F.col("mean") + F.col("slope") * (F.col("month_no") - mean_month)).alias(
            "forecast"
        ),
    )


def seasonal_sales_forecast(
    spark: SparkSession, source: str, *, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each product type's gross sales for twelve months from the cutoff month, alongside actuals.

    A few very large line items make per-type monthly sales noisy, while order counts are stable.
    Trend and seasonality are therefore fitted on order counts before the cutoff month, and each type
    is assumed to maintain its average gross per order.
    """
    cutoff_date = date.fromisoformat(cutoff)
    start_month = cutoff_date.year * _MONTHS_PER_YEAR + cutoff_date.month - 1
    monthly_df = _aggregate_monthly_gross(Ledger(spark, source))
    history_df = monthly_df.filter(F.col("month_no") < start_month)

    # Safe to collect: one row per month, regardless of order volume.
    orders_by_month = dict(
        history_df.filter("product_type is null")
        .select("month_no", "row_count")
        .collect()
    )
    order_counts = np.array(
        [
            orders_by_month.get(month, 0)
            for month in range(
                min(orders_by_month, default=start_month - 1), start_month
            )
        ],
        float,
    )
    relative_volume = _forecast_next_year(order_counts) / (order_counts.sum() or 1)
    return (
        history_df.filter("product_type is not null")
        .groupBy("product_type")
        .agg(F.expr("sum(gross) as past_gross"))
        .select("*", F.posexplode(F.lit(relative_volume)).alias("ahead", "volume"))
        .withColumn("month_no", F.col("ahead") + start_month)
        .join(monthly_df, ["product_type", "month_no"], "left")
        .select(
            "product_type",
            _month_start_date("month_no").alias("forecast_month"),
            F.expr("coalesce(gross, 0) as actual"),
            F.expr("past_gross * volume as forecast"),
        )
    )


def product_demand_smoothing(
    spark: SparkSession, source: str, *, smoothing: float = 0.1
) -> DataFrame:
    """Forecast each product's daily demand using Croston's method for intermittent demand.

    Demand size and the interval between demand days are exponentially smoothed separately. The recurrence
    is unrolled into a sum with decaying weights, where the first observation takes the remaining weight.
    """
    ledger = Ledger(spark, source)
    orders_df = ledger.dated_orders().select("order_id", "order_date")
    window_sql = "(partition by product_id order by order_date)"
    daily_demand_df = (
        ledger.lines(orders_df)
        .filter("product_id is not null")
        .groupBy("product_id", "order_date")
        .agg(F.expr(f"{total_as_double('units')} as units"))
        .filter("units > 0")
        .withColumn(
            "eve", orders_df.selectExpr("date_sub(min(order_date), 1)").scalar()
        )
        .selectExpr(
            "*",
            f"lag(order_date) over {window_sql} as previous",
            f"count(*) over (partition by product_id) - row_number() over {window_sql} as age",
        )
        .withColumn(
            "weight",
            F.expr(
                f"pow({1 - smoothing}D, age) * if(previous is null, 1, {smoothing}D)"
            ),
        )
    )
    return (
        daily_demand_df.groupBy("product_id")
        .agg(
            F.expr("count(*) as demand_days"),
            F.expr("sum(weight * units) as demand_size"),
            F.expr(
                "sum(weight * datediff(order_date, coalesce(previous, eve))) as demand_interval"
            ),
        )
        .withColumn("daily_forecast", F.expr("demand_size / demand_interval"))
    )


def _aggregate_monthly_gross(ledger: Ledger) -> DataFrame:
    """Aggregate gross sales by product type and ``month_no``, the number of months since year 0.

    Each month with orders also has a row with a null type, whose ``row_count`` is the order count.
    """
    orders_df = ledger.dated_orders().select("order_id", "order_date")
    return checkpoint_rows(
        union_all([ledger.with_product_type(ledger.lines(orders_df)), orders_df])
        .groupBy(
            "product_type",
            F.expr(
                f"year(order_date) * {_MONTHS_PER_YEAR} + month(order_date) - 1 as month_no"
            ),
        )
        .agg(
            F.expr(f"{total_as_double('gross')} as gross"),
            F.expr("count(*) as row_count"),
        )
    )


def _month_start_date(month_col: str) -> Column:
    return F.expr(
        f"make_date({month_col} div {_MONTHS_PER_YEAR}, {month_col} % {_MONTHS_PER_YEAR} + 1, 1)"
    )


def _forecast_next_year(series: np.ndarray) -> np.ndarray:
    """Forecast the next twelve values of a monthly series as a linear trend times monthly seasonal factors.

    The trend and factors are fitted alternately. One year of data cannot separate seasonality from
    trend, so the factors are shrunk to 1 and ramp up to full weight over the second year with orders.
    """
    months = np.arange(len(series) + _MONTHS_PER_YEAR)
    seasonality = np.ones(_MONTHS_PER_YEAR)
    past_months = months[:-_MONTHS_PER_YEAR]
    seasonal_weight = np.clip(np.count_nonzero(series) / _MONTHS_PER_YEAR - 1, 0, 1)
    for _ in range(_SEASONAL_FIT_ITERATIONS):
        factors = seasonality[past_months % _MONTHS_PER_YEAR]
        offsets = months - np.average(past_months, weights=factors)
        slope = (
            series @ offsets[past_months] / (factors @ offsets[past_months] ** 2 or 1)
        )
        trend = np.maximum(
            series.sum() / factors.sum() + slope * offsets, _MIN_TREND * series.mean()
        )
        if seasonal_weight:
            seasonality = 1 + seasonal_weight * (
                np.bincount(past_months % _MONTHS_PER_YEAR, series)
                / np.bincount(past_months % _MONTHS_PER_YEAR, trend[past_months])
                - 1
            )
    return (trend * seasonality[months % _MONTHS_PER_YEAR])[-_MONTHS_PER_YEAR:]
