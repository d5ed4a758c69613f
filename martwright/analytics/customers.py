"""Customer analytics: RFM scoring, cohort retention and duplicate account detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.ledger import Ledger
from martwright.concurrency import map_concurrently
from martwright.functions.amounts import amount_literal, total
from martwright.functions.dates import month_diff, parse_day
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join
from martwright.operators.ordering import compute_exact_quantiles
from martwright.sources.staged import read_staged
from martwright.storage.scratch import checkpoint_rows, spilled

_NUM_SCORE_BUCKETS = 5


def summarize_buyers(ledger: Ledger) -> DataFrame:
    """Return each buyer's ``recency_days`` (as of the latest order by any buyer), ``orders`` and ``gross`` amount."""
    buyers = checkpoint_rows(
        ledger.with_gross(ledger.buyer_orders())
        .groupBy("user_id")
        .agg(
            *map(
                F.expr,
                [
                    "max(order_date) as last_order",
                    "count(*) as orders",
                    f"{total('gross')} as gross",
                ],
            )
        )
    )
    as_of_date = buyers.agg(F.max("last_order")).first()[0]
    recency = F.datediff(
        F.lit(as_of_date and as_of_date.isoformat()), "last_order"
    ).cast("bigint")
    return buyers.select("user_id", recency.alias("recency_days"), "orders", "gross")


def customer_value_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM), using exact quintiles.

    Ties get the same score: it is 1 plus the number of quintile boundaries that the buyer strictly exceeds.
    """
    buyers = summarize_buyers(Ledger(spark, source))
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "monetary_score": F.col("gross"),
    }

    def build_score(name: str) -> Column:
        to_literal = amount_literal if name == "monetary_score" else F.lit
        exceeds_cutoffs = (
            (metrics[name] > to_literal(cutoff)).cast("int")
            for cutoff in compute_exact_quantiles(
                buyers, metrics[name], _NUM_SCORE_BUCKETS
            )
        )
        return sum(exceeds_cutoffs, F.lit(1)).alias(name)

    scores = map_concurrently(spark, build_score, metrics)
    return buyers.select(
        "user_id", "recency_days", "orders", F.expr("gross.value as gross"), *scores
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for cohorts of buyers grouped by the month of their first order."""
    cohort_activity = checkpoint_rows(
        Ledger(spark, source)
        .buyer_orders()
        .select("user_id", "order_month")
        .distinct()
        .withColumn(
            "cohort_month", F.expr("min(order_month) over (partition by user_id)")
        )
        .groupBy(
            "cohort_month",
            month_diff("cohort_month", "order_month").alias("months_since"),
        )
        .agg(F.expr("count(*) as active_users"))
    )
    last_month = cohort_activity.selectExpr(
        "max(add_months(cohort_month, months_since))"
    ).scalar()
    cohorts = cohort_activity.filter("months_since = 0").select(
        "cohort_month",
        F.col("active_users").alias("cohort_size"),
        month_diff("cohort_month", last_month).alias("age"),
    )
    return (
        cohorts.selectExpr(
            "cohort_month", "explode(sequence(0, age)) as months_since", "cohort_size"
        )
        .join(cohort_activity, ["cohort_month", "months_since"], "left")
        .fillna(0, ["active_users"])
        .withColumn("retention", F.expr("active_users / cohort_size"))
    )


def duplicate_account_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared device or by the same name and birth date.

    Each account is linked only to the smallest user id with the same match key, so a device shared
    by n accounts produces n edges rather than n squared.
    """
    users = read_staged(spark, source, "user_data").filter("user_id is not null")
    device_key = F.expr("concat('device ', nullif(device_address, ''))")
    person_key = F.concat(
        parse_day("birthdate").cast("string"), F.expr("nullif(lower(trim(name)), '')")
    )
    match_keys = spilled(
        users.select(
            "user_id", F.explode(F.array(device_key, person_key)).alias("trait")
        ).dropna()
    )
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.expr("min(user_id) as a"), F.expr("max(user_id) as last"))
        .filter("a < last")
    )
    edges = lookup_join(
        match_keys, shared_keys.drop("last"), ["trait"], "inner"
    ).selectExpr("a", "user_id as b")

    non_root_members = connected_components(edges).selectExpr(
        "node as user_id", "root as cluster_id"
    )
    clusters = non_root_members.groupBy("cluster_id").agg(
        F.expr("count(*) + 1 as cluster_size")
    )
    members = lookup_join(non_root_members, clusters, ["cluster_id"]).unionByName(
        clusters.selectExpr("*", "cluster_id as user_id")
    )
    return (
        users.select("user_id")
        .distinct()
        .join(members, "user_id", "left")
        .selectExpr(
            "user_id", "coalesce(cluster_id, user_id) as cluster_id", "cluster_size"
        )
        .fillna(1, ["cluster_size"])
    )
