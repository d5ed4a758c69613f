"""As-of join: match each row to the version of its key that was current at the row's timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.frames import union_all
from martwright.operators.ordering import (
    RunningAggregate,
    add_running_aggregates_by_range,
)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    row_time_col: str,
    version_time_col: str,
) -> DataFrame:
    """Add the columns of the latest version at or before each row's timestamp, or nulls if there is none.

    Timestamp ties are broken by taking the version with the greatest values in the other columns.
    Both inputs are unioned into one sorted timeline and the latest version is forward-filled, so the
    cost scales with the sum of the input sizes, not their product, and one key can span many tasks.
    """
    version_columns = [
        version_time_col,
        *(name for name in versions.columns if name not in (key, version_time_col)),
    ]
    changes = versions.dropna(subset=[key, version_time_col]).select(
        key,
        F.col(version_time_col).alias(row_time_col),
        F.struct(*version_columns).alias("_change"),
    )
    timeline = add_running_aggregates_by_range(
        union_all([df, changes]),
        [key],
        [F.asc_nulls_first(row_time_col), F.isnull("_change"), F.hash(*df.columns)],
        RunningAggregate("_current", "max", F.col("_change")),
    )
    return timeline.filter("_change is null").select(*df.columns, "_current.*")
