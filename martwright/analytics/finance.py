"""Net revenue and profitability after discounts and costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.ledger import Ledger
from martwright.functions.amounts import total_as_double
from martwright.functions.text import UNKNOWN
from martwright.operators.joins import lookup_join
from martwright.star.dimensions import NO_CAMPAIGN_ID, NO_PRODUCT, NO_PRODUCT_ID


def campaign_financials(spark: SparkSession, source: str | Ledger) -> DataFrame:
    """Compute gross, discount given, net revenue and average order value per campaign.

    Each order is attributed to one offer (see ``Ledger.chosen_offers``). Orders with no matching campaign
    are grouped under the "No Campaign" id. Discounts apply only to redeemed (``availed``) offers.
    """
    ledger = Ledger.of(spark, source)
    return aggregate_campaign_financials(ledger, ledger.with_gross(ledger.orders()))


def aggregate_campaign_financials(
    ledger: Ledger, orders: DataFrame, *extra_aggs: str
) -> DataFrame:
    """Compute ``campaign_financials`` from orders with a ``gross`` column.

    ``extra_aggs`` are applied in both aggregation steps, so each must be a sum aliased to its input column.
    """
    campaign_totals = (
        orders.join(ledger.chosen_offers(), "order_id", "left")
        .groupBy("campaign_id")
        .agg(
            F.expr("count(*) as orders"),
            F.expr("count_if(availed) as availed_orders"),
            F.expr(f"{total_as_double('gross')} as gross"),
            F.expr(f"{total_as_double('gross', where='availed')} as availed_gross"),
            *map(F.expr, extra_aggs),
        )
    )
    return (
        campaign_totals.join(ledger.campaigns(), "campaign_id", "left")
        .groupBy(
            F.expr(
                f"if(campaign_name is null, '{NO_CAMPAIGN_ID}', campaign_id) as campaign_id"
            )
        )
        .agg(
            F.expr("sum(orders) as orders"),
            F.expr("sum(availed_orders) as availed_orders"),
            F.expr("sum(gross) as gross"),
            F.expr(
                "sum(if(discount != 0, availed_gross * discount, 0)) as discount_given"
            ),
            *map(F.expr, extra_aggs),
        )
        .selectExpr(
            "*",
            "gross - discount_given as net",
            "(gross - discount_given) / orders as average_order_value",
        )
    )


def product_profitability(
    spark: SparkSession, source: str, *, unit_costs: str | None = None
) -> DataFrame:
    """Compute net revenue after discounts, cost, profit and margin per product and merchant.

    Costs come from the Parquet table at ``unit_costs`` if given, otherwise from the source's ``product_costs``.
    Each product uses its maximum finite, non-negative ``unit_cost``. If it has none, cost, profit and margin are null.
    """
    ledger = Ledger(spark, source)
    offers = ledger.staged("transactional_campaign_data")
    availed_offers = lookup_join(
        ledger.chosen_offers().filter("availed"),
        ledger.campaigns(),
        ["campaign_id"],
        keys_like=offers,
    )
    orders = (
        ledger.orders()
        .join(ledger.sellers(), "order_id", "left")
        .join(availed_offers, "order_id", "left")
    )
    sales = (
        ledger.lines(orders.select("order_id", "merchant_id", "discount"))
        .fillna({"merchant_id": UNKNOWN, "product_id": NO_PRODUCT_ID})
        .groupBy("product_id", "merchant_id")
        .agg(
            F.expr(f"{total_as_double('units')} as units"),
            F.expr(f"{total_as_double('gross')} as gross"),
            F.expr(
                "sum(if(discount != 0, gross.value * discount, 0)) as discount_given"
            ),
        )
    )
    costs = (
        (
            spark.read.parquet(unit_costs)
            if unit_costs
            else ledger.staged("product_costs")
        )
        .filter("unit_cost >= 0 and unit_cost < double('inf')")
        .groupBy("product_id")
        .agg(F.expr("double(max(unit_cost)) as unit_cost"))
    )
    products = ledger.products().fillna(UNKNOWN).join(costs, "product_id", "full")
    return ledger.with_product(sales, products).selectExpr(
        "product_id",
        "merchant_id",
        f"coalesce(product_name, '{NO_PRODUCT}') as product_name",
        f"coalesce(listed_type, '{NO_PRODUCT}') as product_type",
        "units",
        "gross",
        "discount_given",
        "gross - discount_given as net",
        "units * unit_cost as cost",
        "net - cost as profit",
        "try_divide(profit, net) as margin",
    )
