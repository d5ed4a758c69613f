"""Summary metrics of the stored star schema, for sanity-checking a build."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.frames import union_all
from martwright.star.dimensions import DIMENSIONS, Dimension
from martwright.star.fact import FACT_KEY, Grain
from martwright.storage.warehouse import Warehouse


def measure_star(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, key range and distinct ID count, plus each dimension's usage in the fact table."""
    fact_df = warehouse.read(Grain.ORDER.value)

    def compute_stats(
        df: DataFrame, table_name: str, key: str, natural_id: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table_name}' as table_name",
            "count(*) as row_count",
            f"min({key}) as min_key",
            f"max({key}) as max_key",
            f"count(distinct {natural_id}) as distinct_ids",
        )

    def compute_usage(dimension: Dimension) -> DataFrame:
        key_counts_df = fact_df.groupBy(dimension.key).agg(F.expr("count(*) as uses"))
        return key_counts_df.selectExpr(
            f"'{dimension.table_name}' as table_name",
            f"sum(if({dimension.key} > 0, uses, 0)) as linked_fact_rows",
            f"count({dimension.key}) as used_keys",
        )

    usage_df = union_all(map(compute_usage, DIMENSIONS))
    dim_stats_df = union_all(
        compute_stats(warehouse.read(d.name), d.table_name, d.key, d.natural_id)
        for d in DIMENSIONS
    )
    dim_summary_df = dim_stats_df.join(usage_df, "table_name", "left").fillna(
        0, ["linked_fact_rows", "used_keys"]
    )
    return union_all(
        [dim_summary_df, compute_stats(fact_df, "fact_order", FACT_KEY, "ORDER_ID")]
    )
