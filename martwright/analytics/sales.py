"""Sales performance by product, merchant, buyer profile and time."""

from decimal import ROUND_CEILING, Decimal, localcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.analytics.ledger import Ledger, sum_sales
from martwright.functions.amounts import coalesce_zero, total, total_as_double
from martwright.functions.dates import explode_months
from martwright.functions.text import UNKNOWN
from martwright.operators.ordering import rank_descending, add_running_totals
from martwright.storage.scratch import checkpoint_rows, spilled

_ORDERS_AND_GROSS_AGGS = ("count(*) as orders", f"{total('gross')} as gross")

# Exclusive upper bound for each class on the cumulative gross share of higher-ranked products.
_ABC_THRESHOLDS = {"A": Decimal("0.80"), "B": Decimal("0.95")}


def sales_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute orders, units, gross, share of total gross and rank per product type."""
    ledger = Ledger(spark, source)
    return aggregate_sales_by_type(
        ledger, ledger.lines(ledger.orders().select("order_id"))
    )


def aggregate_sales_by_type(
    ledger: Ledger, lines: DataFrame, *extra_aggs: str
) -> DataFrame:
    """Compute ``sales_performance`` from the given lines, with optional extra aggregates."""
    measures = (
        "count(distinct order_id) as orders",
        f"{total_as_double('units')} as units",
        f"{total('gross')} as gross",
    )
    sales_by_type = spilled(
        ledger.with_product_type(lines)
        .groupBy("product_type")
        .agg(*map(F.expr, (*measures, *extra_aggs)))
    )
    share = F.try_divide(
        "gross.value", sales_by_type.selectExpr(total_as_double("gross")).scalar()
    )
    ranked = rank_descending(sales_by_type, "gross", "gross_rank")
    return ranked.select(
        *sales_by_type.columns, share.alias("gross_share"), "gross_rank"
    ).withColumn("gross", F.col("gross.value"))


def top_products_per_type(
    spark: SparkSession, source: str, *, places: int = 10
) -> DataFrame:
    """Return the top ``places`` products of each type by units sold.

    Spark applies the rank limit within each task before the shuffle, so a large type does not cause skew.
    """
    ledger = Ledger(spark, source)
    rank_window = Window.partitionBy("product_type").orderBy(
        F.desc("units"), "product_id"
    )
    return (
        ledger.with_product_type(_aggregate_product_sales(ledger))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= places)
        .selectExpr(
            "product_type",
            "position",
            "product_id",
            "units.value as units",
            "gross.value as gross",
        )
    )


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify each product with positive gross as A, B or C by cumulative share of gross."""
    product_sales = (
        _aggregate_product_sales(Ledger(spark, source))
        .filter("gross.value > 0")
        .drop("units")
    )
    running_total_cols = {
        "products_ahead": F.lit(1),
        "exact_ahead": F.col("gross.exact"),
        "rest_ahead": F.col("gross.rest"),
    }
    products, totals = add_running_totals(
        product_sales, [F.desc("gross"), "product_id"], **running_total_cols
    )
    exact_total = Decimal(totals["exact_ahead"])
    rest_total_sql = f"double('{totals['rest_ahead']!r}')"

    def below_threshold_sql(share: Decimal) -> str:
        with localcontext(prec=50):
            limit = (exact_total * share).quantize(exact_total, ROUND_CEILING)
        return f"products_ahead = 0 or double(exact_ahead - {limit:f}BD) < {share}D * {rest_total_sql} - rest_ahead"

    when_clauses = " ".join(
        f"when {below_threshold_sql(share)} then '{name}'"
        for name, share in _ABC_THRESHOLDS.items()
    )
    cumulative_gross_sql = "double(exact_ahead + gross.exact) + rest_ahead + gross.rest"
    return products.selectExpr(
        "product_id",
        "gross.value as gross",
        "products_ahead + 1 as position",
        f"try_divide({cumulative_gross_sql}, double({exact_total:f}BD) + {rest_total_sql}) as cumulative_share",
        f"case {when_clauses} else 'C' end as abc_class",
    )


def merchant_sales_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank merchants by gross within each year and include their previous year's rank."""
    yearly_groups = _get_orders_with_merchant(Ledger(spark, source)).groupBy(
        F.expr("year(order_date) as order_year"), "merchant_id"
    )
    sales = spilled(yearly_groups.agg(*map(F.expr, _ORDERS_AND_GROSS_AGGS)))
    merchant_window = Window.partitionBy("merchant_id").orderBy("order_year")
    return (
        rank_descending(sales, "gross", "gross_rank", ["order_year"])
        .withColumn(
            "previous_rank",
            F.max("gross_rank").over(merchant_window.rangeBetween(-1, -1)),
        )
        .selectExpr(
            "order_year",
            "merchant_id",
            "orders",
            "gross.value as gross",
            "gross_rank",
            "previous_rank",
        )
    )


def merchant_rolling_sales(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily, trailing 28-day and year-to-date sales per merchant.

    The windows run over daily aggregates, so even the largest merchant's partition has only one row per day.
    """
    daily_groups = _get_orders_with_merchant(Ledger(spark, source)).groupBy(
        "merchant_id", "order_date"
    )
    trailing_window = "(partition by merchant_id order by order_date range between 27 preceding and current row)"
    ytd_window = "(partition by merchant_id, year(order_date) order by order_date)"
    return daily_groups.agg(
        F.expr("count(*) as orders"), F.expr(f"{total_as_double('gross')} as gross")
    ).selectExpr(
        "*",
        f"sum(orders) over {trailing_window} as orders_28d",
        f"sum(gross) over {trailing_window} as gross_28d",
        f"sum(gross) over {ytd_window} as gross_ytd",
    )


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Build a cube of orders, buyers and gross by year, user type and country, with all subtotals.

    Rolled-up dimensions are null, and ``grouping_level`` is a bitmask with one bit set for each of them.
    """
    ledger = Ledger(spark, source)
    # Each buyer has one user type and one country, so pre-aggregating to one row per buyer and year,
    # plus an all-years row, lets every subtotal use a plain count instead of a distinct count.
    buyers = (
        ledger.with_gross(ledger.buyer_orders())
        .selectExpr(
            "user_id", "explode(array(year(order_date), null)) as order_year", "gross"
        )
        .groupBy("user_id", "order_year")
        .agg(*map(F.expr, _ORDERS_AND_GROSS_AGGS))
    )
    enriched_buyers = buyers.join(ledger.user_profiles(), "user_id", "left").fillna(
        UNKNOWN, ["user_type", "country"]
    )
    grouping_sets = [
        ["order_year", *dimensions]
        for dimensions in (["user_type", "country"], ["user_type"], ["country"], [])
    ]
    return (
        enriched_buyers.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr(
                "int(grouping_id()) + if(order_year is null, 4, 0) as grouping_level"
            ),
            F.expr("sum(orders) as orders"),
            F.expr("count(*) as buyers"),
            F.expr(f"{total_as_double('gross')} as gross"),
        )
        .select("grouping_level", *grouping_sets[0], "orders", "buyers", "gross")
    )


def sales_trend(spark: SparkSession, source: str | Ledger) -> DataFrame:
    """Compute monthly gross with month-over-month change, a three-month moving average and year-over-year growth.

    Gaps between the first and last month with orders are filled with 0.
    """
    ledger = Ledger.of(spark, source)
    orders = ledger.with_gross(ledger.dated_orders())
    monthly_sales = checkpoint_rows(
        orders.groupBy("order_month").agg(*map(F.expr, _ORDERS_AND_GROSS_AGGS))
    )
    month_range = monthly_sales.selectExpr(
        "min(order_month) as first", "max(order_month) as last"
    )
    month_spine = month_range.select(
        explode_months("first", "last").alias("order_month")
    )
    series = (
        month_spine.join(monthly_sales, "order_month", "left")
        .fillna(0)
        .withColumn("gross", F.expr(coalesce_zero("gross")))
    )

    def lagged_gross_sql(lag: int, field: str = "value") -> str:
        return f"sum(if(lag = {lag}, gross.{field}, null))"

    change_sql = f"double({lagged_gross_sql(0, 'exact')} - {lagged_gross_sql(1, 'exact')}) + ({lagged_gross_sql(0, 'rest')} - {lagged_gross_sql(1, 'rest')})"

    # Explode each month by lag offset so it is grouped with the later months that need its value.
    return (
        series.selectExpr("*", "explode(array(0, 1, 2, 12)) as lag")
        .groupBy(F.expr("add_months(order_month, lag) as order_month"))
        .agg(
            F.expr("sum(if(lag = 0, orders, null)) as orders"),
            F.expr(f"{lagged_gross_sql(0)} as gross"),
            F.expr(f"{change_sql} as gross_change"),
            F.expr("avg(if(lag <= 2, gross.value, null)) as moving_mean"),
            F.expr(
                f"try_divide({lagged_gross_sql(0)}, {lagged_gross_sql(12)}) - 1 as yearly_growth"
            ),
        )
        .filter("orders is not null")
    )


def _aggregate_product_sales(ledger: Ledger) -> DataFrame:
    return sum_sales(ledger.lines().filter("product_id is not null"), "product_id")


def _get_orders_with_merchant(ledger: Ledger) -> DataFrame:
    orders = ledger.with_gross(ledger.dated_orders())
    return orders.join(ledger.sellers(), "order_id", "left").fillna(
        UNKNOWN, ["merchant_id"]
    )
