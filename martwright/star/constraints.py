"""Key constraints for dimensions. Parquet cannot enforce them, so they are checked before publishing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import UNKNOWN
from martwright.star.dimensions import Dimension

# Rule name -> (severity, SQL for the number of violating rows in one surrogate key or natural ID group).
_RULES = {
    "key_not_null": ("error", "if(by_key and key is null, copies, 0)"),
    "key_unique": ("error", "if(by_key and key is not null, copies - 1, 0)"),
    "id_not_null": ("error", "if(not by_key and id is null, copies, 0)"),
    "id_known": ("warning", f"if(not by_key and id = '{UNKNOWN}', copies, 0)"),
    "id_unique": ("warning", "if(not by_key and id is not null, copies - 1, 0)"),
}


class KeyConstraintError(Exception):
    """Raised when a dimension has null or duplicate surrogate keys, or null natural IDs."""


def check_key_constraints(dimension: Dimension, dimension_df: DataFrame) -> DataFrame:
    """Return one row per rule with its violation count, smallest violating natural ID and status."""
    key = dimension.key
    natural_id = dimension.natural_id
    counts_df = (
        dimension_df.selectExpr(
            f"stack(2, true, {key}, null, false, null, {natural_id}) as (by_key, key, id)",
            natural_id,
        )
        .groupBy("by_key", "key", "id")
        .agg(F.expr("count(*) as copies"), F.expr(f"min({natural_id}) as least_id"))
    )
    findings_sql = ", ".join(
        f"""struct('{rule}' as rule,
                   coalesce(sum({bad_rows}), 0) as bad_rows,
                   min(if({bad_rows} > 0, least_id, null)) as example_id,
                   if(sum({bad_rows}) > 0, '{severity}', 'ok') as status)"""
        for rule, (severity, bad_rows) in _RULES.items()
    )
    summary_df = counts_df.selectExpr(f"array({findings_sql}) as findings")
    return summary_df.selectExpr(
        f"'{dimension.table_name}' as table_name", "inline(findings)"
    )


def enforce_key_constraints(dimension: Dimension, dimension_df: DataFrame) -> None:
    """Raise ``KeyConstraintError`` if the dimension violates any error-severity rule."""
    key = dimension.key
    natural_id = dimension.natural_id
    key_counts_df = dimension_df.groupBy(key).agg(
        F.expr("count(*) as copies"), F.expr(f"count({natural_id}) as ids")
    )
    if not key_counts_df.filter(
        f"{key} is null or copies > 1 or ids < copies"
    ).isEmpty():
        errors = (
            check_key_constraints(dimension, dimension_df)
            .filter("status = 'error'")
            .collect()
        )
        violations = ", ".join(
            f"{error.rule} ({error.bad_rows} rows)" for error in errors
        )
        raise KeyConstraintError(f"{dimension.name} breaks {violations}")


def find_duplicate_ids(dimension: Dimension, dimension_df: DataFrame) -> DataFrame:
    """Return the natural IDs that have multiple rows. These fan out the fact rows that reference them."""
    return (
        dimension_df.selectExpr(
            f"'{dimension.table_name}' as table_name",
            f"{dimension.natural_id} as natural_id",
        )
        .groupBy("table_name", "natural_id")
        .agg(F.expr("count(*) as row_count"))
        .filter("row_count > 1 and natural_id is not null")
    )
