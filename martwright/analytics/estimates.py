"""Sketch-based approximations of metrics that are too expensive to compute exactly every day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.ledger import Ledger
from martwright.functions.dates import parse_day
from martwright.functions.sketches import distinct_sketch
from martwright.sources.staged import read_staged
from martwright.storage.warehouse import Warehouse

DAILY_BUYERS_TABLE = "summaries.daily_buyers"

_PERCENTILES = (50, 90, 99)

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# With this many counters, a product's count error is under 0.03% of all rows, so a 0.45% threshold
# reports every product above 0.5% and none below 0.4%. Fewer than 250 products can reach the threshold.
_MAX_TRACKED_ITEMS = 10_000
_HEAVY_HITTER_MIN_SHARE = 0.0045
_MAX_HEAVY_HITTERS = 250


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each month's median, 90th and 99th percentile of order value."""
    ledger = Ledger(spark, source)
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = F.percentile_approx("gross.value", probabilities, _QUANTILE_ACCURACY)
    return (
        ledger.with_gross(ledger.dated_orders())
        .groupBy("order_month")
        .agg(
            F.expr("count(*) as orders"),
            F.map_from_arrays(F.lit(list(_PERCENTILES)), quantiles).alias("found"),
        )
        .selectExpr(
            "order_month", "orders", "explode(found) as (percentile, order_value)"
        )
        .select("order_month", "percentile", "orders", "order_value")
    )


def approx_active_buyers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches of buyers, then estimate distinct buyers per day, month, year and overall."""
    daily_sketches = (
        read_staged(spark, source, "order_data")
        .filter("user_id is not null")
        .groupBy(parse_day("transaction_date").alias("day"))
        .agg(
            F.expr("count(*) as row_count"), distinct_sketch("user_id").alias("buyers")
        )
        .filter("day is not null")
    )
    return estimate_buyers_by_period(
        Warehouse(spark, output).replace(DAILY_BUYERS_TABLE, daily_sketches)
    )


def estimate_buyers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to each time grain. A buyer active on several days counts once per period."""
    periods = "'day', string(day), 'month', left(string(day), 7), 'year', left(string(day), 4), 'all', 'all'"
    return (
        daily_sketches.selectExpr(
            f"stack(4, {periods}) as (grain, period)", "row_count", "buyers"
        )
        .groupBy("grain", "period")
        .agg(
            F.expr("sum(row_count) as row_count"),
            F.expr("hll_union_agg(buyers) as buyers"),
        )
        .selectExpr(
            "grain",
            "period",
            "row_count",
            "hll_sketch_estimate(buyers) as approx_buyers",
        )
    )


def approx_top_products(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy hitters (products on at least 0.5% of order lines) to identify best-sellers and skewed keys."""
    return (
        read_staged(spark, source, "line_item_data_products")
        .filter("product_id is not null")
        .selectExpr(
            f"approx_top_k(product_id, {_MAX_HEAVY_HITTERS}, {_MAX_TRACKED_ITEMS}) as leaders",
            "count(*) as total_rows",
        )
        .selectExpr("inline(leaders) as (product_id, approx_rows)", "total_rows")
        .filter(f"approx_rows >= {_HEAVY_HITTER_MIN_SHARE} * total_rows")
    )
