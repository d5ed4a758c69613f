"""Product recommendations based on the purchases of similar buyers.

Buyers are segmented by the most popular product they bought, ignoring near-universal products where
possible. A product's score for a buyer is its smoothed purchase rate within that segment, or its
purchase rate among all buyers if that is higher.

This avoids both a buyer-product cross join and a self-join on purchases. Products are ranked once per
segment and once globally. For a buyer with b purchased products, the top k new ones are within the
first b + k ranks of those two rankings, so the recommendations are exact at linear cost.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.analytics.ledger import Ledger
from martwright.frames import union_all
from martwright.models import DEFAULT_CUTOFF
from martwright.operators.joins import lookup_join
from martwright.operators.ordering import add_group_row_numbers
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import spilled

_GLOBAL_GROUP_SQL = "'everyone'"

# Products bought by more than this share of buyers are too common to indicate preference.
_POPULAR_PRODUCT_SHARE = 0.15

# Pseudo-count of average buyers added to each segment, shrinking small segments toward the global rate.
_PRIOR_BUYERS = 8

_RANKS_PER_ROW = 1000


def product_recommendations(
    spark: SparkSession,
    source: str,
    *,
    cutoff: str = DEFAULT_CUTOFF,
    suggestions: int = 10,
) -> DataFrame:
    """Recommend products each buyer has not yet purchased, using only orders before the cutoff."""
    ledger = Ledger(spark, source)
    orders_df = ledger.buyer_orders().filter(
        F.col("order_date") < F.lit(cutoff).cast("date")
    )
    line_items_df = (
        ledger.staged("line_item_data_products")
        .select("order_id", "product_id")
        .dropna()
    )
    purchases_df = lookup_join(
        line_items_df, orders_df.select("order_id", "user_id"), ["order_id"], "inner"
    )
    return recommend(
        spilled(purchases_df.select("user_id", "product_id").distinct()), suggestions
    )


def recommend(purchases_df: DataFrame, top_k: int) -> DataFrame:
    """Return each buyer's top unpurchased products, given materialized, distinct ``(user_id, product_id)`` rows."""
    total_buyers = purchases_df.selectExpr("count(distinct user_id)").scalar()
    product_counts_df = purchases_df.groupBy("product_id").count()
    shares_df = spilled(
        product_counts_df.select(
            "product_id", (F.col("count") / total_buyers).alias("share")
        )
    )
    sort_key_sql = (
        f"struct(if(share <= {_POPULAR_PRODUCT_SHARE}, share, -share), product_id)"
    )
    buyers_df = spilled(
        lookup_join(purchases_df, shares_df, ["product_id"], "inner")
        .groupBy("user_id")
        .agg(
            F.expr(
                f"concat('buyers of ', max_by(product_id, {sort_key_sql})) as taste"
            ),
            F.expr("count(*) as bought"),
        )
    )
    # Force a sort-merge join: Spark sizes the exploded ranks like the buyers table and would broadcast them via the driver.
    rankings_df = _rank_products(purchases_df, buyers_df, shares_df).hint("merge")
    candidates_df = lookup_join(
        _explode_candidate_ranks(buyers_df, top_k),
        rankings_df,
        ["taste", "place"],
        "inner",
    )
    score_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (
        union_all(
            [candidates_df.select("user_id", "product_id", "score"), purchases_df]
        )
        .groupBy("user_id", "product_id")
        .agg(
            F.expr("max(score) as score"),
            F.expr("bool_and(score is not null) as is_new"),
        )
        .filter("is_new")
        .withColumn("position", F.row_number().over(score_window))
        .filter(F.col("position") <= top_k)
        .select("user_id", "position", "product_id", "score")
    )


def _rank_products(
    purchases_df: DataFrame, buyers_df: DataFrame, shares_df: DataFrame
) -> DataFrame:
    """Return each product's ``score`` and rank (``place``), per segment and globally."""
    segment_sizes_df = buyers_df.groupBy("taste").agg(F.expr("count(*) as members"))
    counts_df = (
        lookup_join(purchases_df, buyers_df, ["user_id"], "inner")
        .groupBy("taste", "product_id")
        .count()
    )
    counts_df = lookup_join(counts_df, segment_sizes_df, ["taste"], "inner")
    segment_scores_df = lookup_join(
        counts_df, shares_df, ["product_id"], "inner", keys_like=purchases_df
    ).selectExpr(
        "taste",
        "product_id",
        f"(count + {_PRIOR_BUYERS} * share) / (members + {_PRIOR_BUYERS}) as score",
    )
    global_scores_df = shares_df.selectExpr(
        f"{_GLOBAL_GROUP_SQL} as taste", "product_id", "share as score"
    )
    return add_group_row_numbers(
        segment_scores_df.union(global_scores_df),
        ["taste"],
        [F.desc("score"), "product_id"],
        "place",
    )


def _explode_candidate_ranks(buyers_df: DataFrame, top_k: int) -> DataFrame:
    """Return one row per buyer, ranking and candidate rank. Heavy buyers are split across tasks to limit skew."""
    max_rank_sql = f"bought + {top_k:d}"
    ranks_sql = f"sequence(start, least(start + {_RANKS_PER_ROW - 1}, {max_rank_sql}))"
    return (
        buyers_df.selectExpr(
            "*", f"explode(sequence(1L, {max_rank_sql}, {_RANKS_PER_ROW})) as start"
        )
        .repartition(get_shuffle_partitions(buyers_df.sparkSession), "user_id", "start")
        .selectExpr("user_id", "taste", f"explode({ranks_sql}) as place")
        .selectExpr(
            "user_id", f"explode(array(taste, {_GLOBAL_GROUP_SQL})) as taste", "place"
        )
    )
