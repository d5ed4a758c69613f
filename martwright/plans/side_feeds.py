"""Generic department job for side feeds: files of unknown schema that are not loaded into the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.feeds.cleaning import clean_side_feeds, is_side_feed
from martwright.feeds.consolidation import consolidate
from martwright.feeds.ingest import Delivery, ingest_tolerantly
from martwright.feeds.layer import CLEANED_LAYER, RAW_LAYER, TABLE_KEY, FeedLayer, Feeds
from martwright.quality.profile import QUALITY_SCHEMA, profile_feeds
from martwright.sources.landing import landing_files
from martwright.storage.warehouse import Warehouse


def write_cleaned_fragments(raw_feeds: Feeds, warehouse: Warehouse) -> FeedLayer:
    """Overwrite the cleaned feed layer with one cleaned fragment per raw side feed table."""
    layer = FeedLayer(warehouse, CLEANED_LAYER)
    fragments = clean_side_feeds(raw_feeds)
    stored_rows = layer.write_rows(fragments.rows)
    row_counts = (
        warehouse.read(stored_rows)
        .groupBy(TABLE_KEY)
        .agg(F.expr("count(*) as row_count"))
    )
    layer.publish(
        fragments.tables.join(row_counts, TABLE_KEY, "left").fillna(0),
        stored_rows,
        keep_others=False,
    )
    return layer


def consolidate_fragments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean a trusted landing area's side feeds, merge those with the same columns, and return each fragment's status."""
    delivery = Delivery.decode(
        landing_files(spark, source), allow_pickle=True, with_rows=is_side_feed()
    )
    return consolidate(
        write_cleaned_fragments(
            Feeds(delivery.latest_tables(), delivery.rows), Warehouse(spark, output)
        )
    )


def side_feed_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest, clean, merge and validate a trusted landing area's side feeds, and return the stored report.

    Failed files are logged in ``raw_feeds.files`` and do not abort the job. A rerun overwrites all output.
    """
    warehouse = Warehouse(spark, output)
    ingest_tolerantly(
        landing_files(spark, source), warehouse, allow_pickle=True, keep_others=False
    )
    cleaned_layer = write_cleaned_fragments(
        FeedLayer(warehouse, RAW_LAYER).read(), warehouse
    )
    consolidate(cleaned_layer)
    return warehouse.replace(
        f"{QUALITY_SCHEMA}.side_feed_report", profile_feeds(cleaned_layer.read())
    )
