"""Impact of delivery delays on sales and repeat purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.ledger import Ledger
from martwright.functions.amounts import total_as_double
from martwright.functions.text import UNKNOWN
from martwright.storage.scratch import checkpoint_rows

_DELAY_BUCKET_SQL = """
    case when delay <= 0 then 'on_time' when delay <= 3 then '1_3' when delay <= 7 then '4_7' else '8_plus' end"""


def delay_impact(spark: SparkSession, source: str | Ledger) -> DataFrame:
    """Compute the share of delayed orders, delay duration and affected gross per merchant and staff member."""
    ledger = Ledger.of(spark, source)
    return (
        ledger.with_delay(ledger.with_gross(ledger.orders()))
        .join(ledger.sellers(), "order_id", "left")
        .selectExpr(
            "stack(2, 'merchant', merchant_id, 'staff', staff_id) as (role, party_id)",
            "delay",
            "gross",
        )
        .fillna(UNKNOWN, ["party_id"])
        .groupBy("role", "party_id")
        .agg(
            F.expr("count(*) as orders"),
            F.expr("count_if(delay > 0) as delayed_orders"),
            F.expr("count_if(delay > 0) / count(*) as delayed_share"),
            F.expr("avg(if(delay > 0, delay, null)) as mean_delay"),
            F.expr("max(if(delay > 0, delay, null)) as max_delay"),
            F.expr(f"{total_as_double('gross', where='delay > 0')} as delayed_gross"),
        )
    )


def delay_repeat_purchase(
    spark: SparkSession, source: str, *, within_days: int = 90
) -> DataFrame:
    """Compare repeat purchase rate and time to next order after on-time and late deliveries.

    Orders too recent to have a full observation window are excluded. The next order is found from
    daily aggregates, so even a hot key like the guest account contributes only a few rows per day.
    """
    ledger = Ledger(spark, source)
    later_days_window = "(partition by user_id order by order_date desc range between unbounded preceding and 1 preceding)"
    daily_stats = checkpoint_rows(
        ledger.with_delay(ledger.buyer_orders())
        .groupBy("user_id", "order_date", F.expr(f"{_DELAY_BUCKET_SQL} as delay_band"))
        .agg(F.expr("count(*) as orders"))
        .withColumn(
            "gap",
            F.expr(f"datediff(min(order_date) over {later_days_window}, order_date)"),
        )
        .groupBy("order_date", "delay_band")
        .agg(
            F.expr("sum(orders) as orders"),
            F.expr(f"sum(if(gap <= {within_days:d}, orders, 0)) as repeats"),
            F.expr(f"sum(if(gap <= {within_days:d}, orders * gap, 0)) as gap_days"),
        )
    )
    return (
        daily_stats.filter(
            F.datediff(daily_stats.agg(F.max("order_date")).scalar(), "order_date")
            >= within_days
        )
        .groupBy("delay_band")
        .agg(
            F.expr("sum(orders) as orders"),
            F.expr("sum(repeats) as repeated_orders"),
            F.expr("sum(repeats) / sum(orders) as repeat_share"),
            F.expr("try_divide(sum(gap_days), sum(repeats)) as mean_gap_days"),
        )
    )
