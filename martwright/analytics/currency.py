"""Sales breakdowns by currency and conversion to dollars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.finance import aggregate_campaign_financials
from martwright.analytics.ledger import Ledger
from martwright.analytics.sales import aggregate_sales_by_type
from martwright.concurrency import run_concurrently
from martwright.frames import union_all
from martwright.functions.amounts import (
    amount_sql,
    total,
    total_as_double,
    with_line_amounts,
)
from martwright.functions.dates import parse_day
from martwright.functions.numbers import CURRENCY_SYMBOLS, currency_of
from martwright.functions.text import coalesce_unknown
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import spilled

_DOLLAR = "$"
_UNCONVERTED_LINES_AGG = "coalesce(sum(unconverted_lines), 0) as unconverted_lines"


def sales_by_currency(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate monthly orders, lines and gross by currency, taken from the first symbol in each line's price.

    Cleaning strips currency symbols, so most other metrics sum across currencies. This report shows
    the breakdown. Prices without a symbol are grouped under ``UNKNOWN``.
    """
    ledger = Ledger(spark, source)
    return (
        with_line_amounts(
            ledger.price_rows(ledger.dated_orders().select("order_id", "order_month"))
        )
        .groupBy(
            "order_month",
            coalesce_unknown(currency_of("price")).alias("currency"),
            "order_id",
        )
        .agg(F.expr("count(*) as lines"), F.expr(f"{total('gross')} as gross"))
        .groupBy("order_month", "currency")
        .agg(
            F.expr("count(*) as orders"),
            F.expr("sum(lines) as lines"),
            F.expr(f"{total_as_double('gross')} as gross"),
        )
    )


def sales_in_one_currency(spark: SparkSession, source: str) -> DataFrame:
    """Compute sales performance and campaign financials in dollars, using the exchange rate as of the order date.

    Prices without a symbol are treated as dollars. Dates without a rate use the latest earlier one.
    Non-dollar lines with no order date or no applicable rate get gross 0 and count towards ``unconverted_lines``.
    """
    ledger = Ledger(spark, source)
    orders = spilled(ledger.orders().select("order_id", "order_date"))
    lines = ledger.lines(orders).withColumn(
        "currency", F.coalesce(currency_of("price"), F.lit(_DOLLAR))
    )
    gross_usd_sql = f"if(currency = '{_DOLLAR}', gross, {amount_sql('0BD', 'coalesce(gross.value * rate, 0)')})"
    converted_lines = spilled(
        lookup_join(
            lines, _build_daily_rates(ledger, orders), ["currency", "order_date"]
        ).selectExpr(
            "order_id",
            "product_id",
            "units",
            f"{gross_usd_sql} as gross",
            f"int(currency != '{_DOLLAR}' and rate is null) as unconverted_lines",
        )
    )
    order_totals = converted_lines.groupBy("order_id").agg(
        F.expr(f"{total('gross')} as gross"), F.expr(_UNCONVERTED_LINES_AGG)
    )
    sales_by_type, sales_by_campaign = run_concurrently(
        spark,
        lambda: aggregate_sales_by_type(
            ledger, converted_lines, _UNCONVERTED_LINES_AGG
        ),
        lambda: aggregate_campaign_financials(
            ledger,
            orders.join(order_totals, "order_id", "left"),
            _UNCONVERTED_LINES_AGG,
        ),
    )
    breakdowns = union_all(
        [
            sales_by_type.selectExpr(
                "'product_type' as breakdown",
                "product_type as member",
                "* except (product_type)",
            ),
            sales_by_campaign.selectExpr(
                "'campaign' as breakdown",
                "campaign_id as member",
                "* except (campaign_id)",
            ),
        ]
    )
    return breakdowns.selectExpr("* except (unconverted_lines)", "unconverted_lines")


def _build_daily_rates(ledger: Ledger, orders: DataFrame) -> DataFrame:
    """Forward-fill each currency's ``rate`` over order and quote dates. Output is at most one row per currency and day."""
    quotes = ledger.staged("exchange_rates").filter(
        "dollars_per_unit > 0 and dollars_per_unit < double('inf')"
    )
    quotes = quotes.select(
        "currency", parse_day("rate_date").alias("order_date"), "dollars_per_unit"
    )
    date_spine = (
        orders.select("order_date")
        .distinct()
        .withColumn("currency", F.explode(F.lit(list(CURRENCY_SYMBOLS))))
    )
    return spilled(
        union_all([quotes, date_spine])
        .filter("order_date is not null")
        .groupBy("currency", "order_date")
        .agg(F.expr("max(dollars_per_unit) as rate"))
        .withColumn(
            "rate",
            F.expr("last(rate, true) over (partition by currency order by order_date)"),
        )
    )
