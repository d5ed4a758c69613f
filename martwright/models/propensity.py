"""Propensity models for order delays and promotion uptake."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.ledger import Ledger
from martwright.functions.dates import parse_day
from martwright.models import DEFAULT_CUTOFF
from martwright.models.outcome import OutcomeModel
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import spilled
from martwright.storage.warehouse import Warehouse

DELAY_RISK = OutcomeModel(
    "delay_risk",
    "delayed",
    numbers=["promised_days", "size"],
    ids=["merchant_id", "staff_id", "calendar_month"],
)
PROMO_UPTAKE = OutcomeModel(
    "promo_uptake", "availed", numbers=["discount"], ids=["user_type", "user_id"]
)


def delay_risk_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train and save a late-delivery model on orders before the cutoff, then score the remaining orders.

    Features are limited to those known at order time: merchant, staff, promised days, month and order size.
    """
    ledger = Ledger(spark, source)
    order_sizes_df = (
        ledger.staged("line_item_data_products")
        .groupBy("order_id")
        .agg(F.expr("ln(count(*)) as size"))
    )
    orders_df = spilled(
        ledger.with_delay(ledger.dated_orders())
        .join(ledger.sellers(), "order_id", "left")
        .join(order_sizes_df, "order_id", "left")
        .withColumns(
            {"delayed": F.expr("delay > 0"), "calendar_month": F.month("order_date")}
        )
        .withColumn("promised_days", _signed_log_scale("promised_days"))
        .select(
            "order_id",
            "order_date",
            DELAY_RISK.label,
            *DELAY_RISK.numbers,
            *DELAY_RISK.ids
        )
    )
    scored_df = _fit_then_score(
        DELAY_RISK, orders_df, "order_date", cutoff, Warehouse(spark, output), "risk"
    )
    return scored_df.select("order_id", "order_date", "delayed", "risk")


def promo_uptake_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train and save a promotion uptake model on offers before the cutoff, then score the remaining offers.

    Features are the discount, the buyer's account type and the buyer's past uptake. Campaign ids are
    excluded because campaigns are short-lived, so they would not generalize.
    """
    ledger = Ledger(spark, source)
    transactions_df = ledger.staged("transactional_campaign_data")
    offers_df = (
        transactions_df.filter(
            "order_id is not null and campaign_id is not null and availed in (0, 1)"
        )
        .groupBy("order_id", "campaign_id")
        .agg(
            F.expr("max(availed) as availed"),
            F.min(parse_day("transaction_date")).alias("offer_date"),
        )
        .filter("offer_date is not null")
    )
    discounts_df = ledger.campaigns().select(
        "campaign_id", _signed_log_scale("discount").alias("discount")
    )
    offers_df = lookup_join(
        offers_df,
        ledger.orders().select("order_id", "user_id"),
        ["order_id"],
        keys_like=transactions_df,
    )
    offers_df = lookup_join(
        offers_df,
        ledger.user_profiles(),
        ["user_id"],
        keys_like=ledger.staged("order_data"),
    )
    offers_df = spilled(
        lookup_join(
            offers_df, discounts_df, ["campaign_id"], keys_like=transactions_df
        ).drop("country")
    )
    scored_df = _fit_then_score(
        PROMO_UPTAKE,
        offers_df,
        "offer_date",
        cutoff,
        Warehouse(spark, output),
        "probability",
    )
    return scored_df.select("order_id", "campaign_id", "availed", "probability")


def _signed_log_scale(col_name: str) -> Column:
    """Apply a sign-preserving log transform, so outliers cannot dominate scaling and no values are dropped."""
    return F.signum(col_name) * F.log1p(F.abs(F.col(col_name).cast("double")))


def _fit_then_score(
    model: OutcomeModel,
    df: DataFrame,
    date_col: str,
    cutoff: str,
    warehouse: Warehouse,
    output_col: str,
) -> DataFrame:
    is_before_cutoff = F.col(date_col) < F.lit(cutoff).cast("date")
    model.fit(df.filter(is_before_cutoff), warehouse)
    return model.score(df.filter(~is_before_cutoff), warehouse, output_col)
