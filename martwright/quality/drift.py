"""Schema drift detection across the files of a feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.feeds.ingest import Delivery
from martwright.functions.cells import MIXED, NUMBER, TEXT
from martwright.functions.naming import INDEX_HEADER, extract_feed_name, extract_folder
from martwright.functions.text import strip
from martwright.sources.landing import landing_files


def feed_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report column and type differences between a feed's files, which block a merge or widen its schema.

    Returns one row per folder, feed and column. Pickle files are loaded, so the source must be trusted.
    """
    tables = Delivery.decode(
        landing_files(spark, source), allow_pickle=True, with_rows=False
    ).latest_tables()
    files = tables.withColumns(
        {"folder": extract_folder("file_path"), "feed": extract_feed_name("table_name")}
    )
    feed_keys = ["folder", "feed"]
    column_stats = (
        files.selectExpr(*feed_keys, "file_path", "inline(columns)")
        .withColumn("column_name", strip("name"))
        .filter(F.col("column_name") != INDEX_HEADER)
        .groupBy(*feed_keys, "column_name", "file_path")
        .agg(
            F.expr(f"bool_or(kind in ('{NUMBER}', '{MIXED}')) as has_number"),
            F.expr(f"bool_or(kind in ('{TEXT}', '{MIXED}')) as has_text"),
        )
        .groupBy(*feed_keys, "column_name")
        .agg(
            F.expr("count(*) as column_files"),
            F.expr("count_if(has_number) as number_files"),
            F.expr("count_if(has_text) as text_files"),
        )
    )
    return column_stats.join(
        files.groupBy(feed_keys).agg(F.expr("count(*) as feed_files")), feed_keys
    ).selectExpr(
        *feed_keys,
        "column_name",
        "feed_files",
        "column_files",
        "number_files",
        "text_files",
        "column_files < feed_files or least(number_files, text_files) > 0 as drifted",
    )
