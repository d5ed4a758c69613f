"""Helpers for sizing, creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. It is based on file sizes and triggers no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths out of the JVM."""
    return len(rows._jdf.inputFiles())


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it is too small to give each core a full input split.

    Use this before work that costs far more per byte than a shuffle. Larger inputs are returned unchanged.
    """
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        rows.repartition(parallelism, *keys)
        if estimate_size_bytes(rows) < parallelism * split_bytes
        else rows
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
