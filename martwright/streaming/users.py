"""Maintain a table of current users from a stream of account versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import parse_time
from martwright.functions.text import UNKNOWN
from martwright.storage.keyed_table import KeyedTable
from martwright.storage.warehouse import Warehouse
from martwright.streaming.runner import LIVE_SCHEMA, StreamJob

_TABLE_NAME = "current_users"
_USER_SCHEMA = "user_id string, creation_time timestamp_ntz, name string, country string, user_type string"

# Sort order for selecting a user's latest version; later columns break ties.
_VERSION_COLUMNS = ["creation_time", "name", "country", "user_type"]


def get_current_users_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table that stores the latest version of each user."""
    return KeyedTable(
        warehouse, f"{LIVE_SCHEMA}.{_TABLE_NAME}", _USER_SCHEMA, _get_latest_versions
    )


def stream_user_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest account version for each user, even when versions arrive out of order.

    Stored and incoming rows are compared using the same ordering, so late-arriving older versions
    and replayed batches have no effect.
    """
    job = StreamJob(spark, source, output, _TABLE_NAME)
    users_table = get_current_users_table(job.warehouse)
    versions_df = (
        job.follow("user_data")
        .filter("user_id is not null")
        .withColumn("creation_time", parse_time("creation_date"))
        .select("user_id", *_VERSION_COLUMNS)
        .fillna(UNKNOWN)
    )
    job.for_each_batch(versions_df, lambda batch_df, _: users_table.upsert(batch_df))
    return users_table.read()


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("user_id")
        .agg(F.max(F.struct(*_VERSION_COLUMNS)).alias("newest"))
        .select("user_id", "newest.*")
    )
