"""Customer segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.customers import summarize_buyers
from martwright.analytics.ledger import Ledger
from martwright.models import MODEL_SCHEMA
from martwright.storage.warehouse import Warehouse

SEGMENTS_TABLE = f"{MODEL_SCHEMA}.customer_segments"

_RFM_COLUMNS = ("recency_days", "orders", "gross")


def customer_segments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM), and save each segment's centroid and size.

    Features are log1p-transformed and standardised, so that distances are not dominated by the scale
    of monetary values or by a few outliers. The scaling parameters are saved in the table metadata.
    """
    buyers = summarize_buyers(Ledger(spark, source)).withColumn(
        "gross", F.col("gross.value")
    )
    log_df = buyers.withColumns({name: F.log1p(name) for name in _RFM_COLUMNS})
    scaling_exprs = (
        f"array(coalesce(avg({n}), 0), if(min({n}) < max({n}), 1 / stddev_pop({n}), 0))"
        for n in _RFM_COLUMNS
    )
    scaling = dict(zip(_RFM_COLUMNS, log_df.selectExpr(*scaling_exprs).first()))
    scaled_features = F.array(
        [(F.log1p(name) - mean) * factor for name, (mean, factor) in scaling.items()]
    )
    features_df = buyers.withColumn("point", scaled_features).withColumn(
        "features", array_to_vector("point")
    )

    if any(factor for _, factor in scaling.values()):
        k_means = KMeans(
            k=segments, seed=seed, tol=0.01, maxIter=100, predictionCol="segment"
        )
        clustered_df = k_means.fit(features_df).transform(features_df)
    else:
        clustered_df = features_df.withColumn("segment", F.lit(0))
    centroid_exprs = (
        F.expr(f"avg(point[{index}]) as {name}")
        for index, name in enumerate(_RFM_COLUMNS)
    )
    summary = clustered_df.groupBy("segment").agg(
        F.expr("count(*) as buyers"), *centroid_exprs
    )
    Warehouse(spark, output).replace(SEGMENTS_TABLE, summary, scaling=scaling)
    return clustered_df.select("user_id", *_RFM_COLUMNS, "segment")
