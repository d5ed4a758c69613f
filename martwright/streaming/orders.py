"""Streaming jobs for orders, order lines, delays and campaign offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.ledger import Ledger
from martwright.functions.dates import parse_day
from martwright.functions.numbers import parse_arrival_days, parse_price, parse_quantity
from martwright.star.dimensions import NO_CAMPAIGN, NO_CAMPAIGN_ID
from martwright.streaming.runner import StreamJob

# Arrival estimates and delays longer than ten years are treated as invalid.
_MAX_DAYS = 3650


def stream_clean_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean and deduplicate streaming order lines, no matter how late the duplicates arrive."""
    job = StreamJob(spark, source, output, "order_lines")
    deduplicated_df = (
        job.follow("line_item_data_prices")
        .filter("order_id is not null")
        .select("order_id", "line_no", "price", "quantity")
        .dropDuplicates()
    )
    lines_df = deduplicated_df.withColumns(
        {"price": parse_price("price"), "quantity": parse_quantity("quantity")}
    )
    return job.append(
        lines_df.withColumn("gross", F.expr("coalesce(price * quantity, 0)"))
    )


def stream_daily_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain exact daily counts of distinct orders and buyers, updating past days when late rows arrive.

    Deduplication state is keyed by day and ID rather than by day alone, so a busy day does not cause skew.
    """
    job = StreamJob(spark, source, output, "daily_orders")
    daily_ids_df = (
        job.follow("order_data")
        .withColumn("order_date", parse_day("transaction_date"))
        .dropna(subset=["order_id", "order_date"])
        .selectExpr(
            "order_date", "stack(2, true, order_id, false, user_id) as (is_order, id)"
        )
        .filter("id is not null")
        .dropDuplicates()
    )
    count_exprs = F.expr("count_if(is_order) as orders"), F.expr(
        "count_if(not is_order) as buyers"
    )
    return job.keep_counts(daily_ids_df.groupBy("order_date").agg(*count_exprs))


def stream_delayed_orders(
    spark: SparkSession, source: str, output: str | None = None, *, salts: int = 8
) -> DataFrame:
    """Emit each new expected arrival date once, whether the order or its delay arrives first.

    The join is salted to avoid skew: an order's promised dates are hashed into ``salts`` buckets and its
    delays are replicated to each. The salt is part of the streaming state, so ``salts`` must not change
    between restarts.
    """
    job = StreamJob(spark, source, output, "delayed_orders")
    promised_dates_df = (
        job.follow("order_data")
        .withColumns(
            {
                "day": parse_day("transaction_date"),
                "days": parse_arrival_days("estimated_arrival"),
            }
        )
        .selectExpr(
            "order_id",
            f"if(days between 0 and {_MAX_DAYS}, date_add(day, int(days)), null) as promised_date",
        )
        .dropna()
        .dropDuplicates()
    )
    delays_df = (
        job.follow("order_delays")
        .filter(f"order_id is not null and delay_in_days between 1 and {_MAX_DAYS}")
        .select("order_id", "delay_in_days")
        .dropDuplicates()
    )
    expected_date = F.expr("date_add(promised_date, int(delay_in_days))")
    salted_df = promised_dates_df.withColumn(
        "salt", F.pmod(F.hash("promised_date"), salts)
    )
    replicated_df = delays_df.withColumn("salt", F.explode(F.lit(list(range(salts)))))
    return job.append(
        salted_df.join(replicated_df, ["order_id", "salt"])
        .drop("salt")
        .withColumn("expected_date", expected_date)
    )


def stream_campaign_uptake(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Track offer uptake per campaign. Campaigns missing from the campaign list count as "No Campaign".

    The campaign list is joined to the aggregated counts rather than the offers, so a hot key cannot skew the join.
    """
    job = StreamJob(spark, source, output, "campaign_uptake")
    outcome_conditions = {
        "availed": "availed = 1",
        "not_availed": "availed = 0",
        "not_applicable": "availed is null or availed not in (0, 1)",
    }
    counts_df = (
        job.follow("transactional_campaign_data")
        .filter("order_id is not null")
        .select("order_id", "campaign_id", "availed")
        .dropDuplicates()
        .groupBy("campaign_id")
        .agg(
            *(
                F.expr(f"count_if({condition}) as {name}")
                for name, condition in outcome_conditions.items()
            )
        )
    )
    return (
        job.keep_counts(counts_df)
        .join(Ledger(spark, source).campaigns(), "campaign_id", "left")
        .groupBy(
            F.expr(
                f"if(campaign_name is null, '{NO_CAMPAIGN_ID}', campaign_id) as campaign_id"
            )
        )
        .agg(
            F.expr(f"coalesce(min(campaign_name), '{NO_CAMPAIGN}') as campaign_name"),
            *(F.expr(f"sum({name}) as {name}") for name in outcome_conditions),
        )
        .withColumn("uptake", F.expr("try_divide(availed, availed + not_availed)"))
    )
