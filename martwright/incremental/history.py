"""Attribute history, derived from staged rows that share an ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.ledger import Ledger
from martwright.functions.dates import parse_time
from martwright.functions.text import UNKNOWN, coalesce_unknown
from martwright.operators.as_of import as_of_join
from martwright.operators.ordering import (
    RunningAggregate,
    add_running_aggregates_by_block,
)
from martwright.sources.staged import read_staged
from martwright.storage.scratch import checkpoint_rows

_TRACKED_COLUMNS = ["city", "country", "user_type"]


def user_history(spark: SparkSession, source: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's city, country and account type, with numbered versions.

    A row that changes none of the three creates no new version. Each user's history is partitioned by
    day: timestamps have second precision, so a day has at most 86,400 versions, however skewed the data is.
    """
    states_df = checkpoint_rows(
        read_staged(spark, source, "user_data")
        .fillna(UNKNOWN, _TRACKED_COLUMNS)
        .groupBy("user_id", parse_time("creation_date").alias("valid_from"))
        .agg(F.max(F.struct(*_TRACKED_COLUMNS)).alias("state"))
        .dropna(subset=["user_id", "valid_from"])
        .withColumn("day", F.to_date("valid_from"))
    )

    def add_user_aggregates(df: DataFrame, *aggregates: RunningAggregate) -> DataFrame:
        return add_running_aggregates_by_block(
            df, ["user_id"], "day", ["valid_from"], *aggregates
        )

    with_previous_df = add_user_aggregates(
        states_df, RunningAggregate("previous", "max", F.struct("valid_from", "state"))
    )
    versions_df = add_user_aggregates(
        checkpoint_rows(
            with_previous_df.filter("previous.state is distinct from state").drop(
                "previous"
            )
        ),
        RunningAggregate("earlier", "sum", F.lit(1)),
        RunningAggregate("valid_to", "min", F.col("valid_from"), after=True),
    )
    return versions_df.selectExpr(
        "user_id",
        "earlier + 1 as version",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to is null as is_current",
    )


def order_staff_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Join each order to its staff member's job level as of the order time, rather than to every version."""
    ledger = Ledger(spark, source)
    orders_df = (
        ledger.orders()
        .join(ledger.sellers(), "order_id", "left")
        .select("order_id", "order_time", "staff_id")
    )
    job_levels_df = read_staged(spark, source, "staff_data").select(
        "staff_id",
        parse_time("creation_date").alias("version_time"),
        coalesce_unknown("job_level").alias("job_level"),
    )
    return as_of_join(
        orders_df, job_levels_df, "staff_id", "order_time", "version_time"
    )
