"""Previous value within a key's ordered history, without putting a key's
whole history into one task.

A key's rows are ordered by (group, position), where a group is a bounded
unit such as a dump file. The previous value inside a group comes from a
window partitioned by (key, group). For the first row of a group, the
previous value is the last value of the key's preceding group, taken from a
summary with one row per (key, group), so even a key present in every group
only brings one row per group to its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    key: str,
    group: str,
    position: str,
    value: str,
    prev_col: str = "prev_value",
    has_prev_col: str = "has_prev",
) -> DataFrame:
    """Add ``prev_col`` (the value of the key's preceding row, in order of
    (group, position)) and ``has_prev_col`` (False only for the key's first
    row). Rows that tie on (key, group, position) follow each other in an
    unspecified order."""
    in_group = Window.partitionBy(key, group).orderBy(position)
    rows = (
        df.withColumn("__lag", F.lag(value).over(in_group))
        .withColumn("__first", F.row_number().over(in_group) == 1)
        .withColumn("__last", F.lead(position).over(in_group).isNull())
    )
    groups = rows.filter("__last").select(key, group, F.col(value).alias("__last_value"))
    by_key = Window.partitionBy(key).orderBy(group)
    bounds = groups.select(
        key,
        group,
        F.lag("__last_value").over(by_key).alias("__prev_group_value"),
        F.lag(group).over(by_key).isNotNull().alias("__has_prev_group"),
    )
    return (
        rows.join(bounds, [key, group])
        .withColumn(prev_col, F.when(F.col("__first"), F.col("__prev_group_value")).otherwise(F.col("__lag")))
        .withColumn(has_prev_col, ~F.col("__first") | F.col("__has_prev_group"))
        .drop("__lag", "__first", "__last", "__prev_group_value", "__has_prev_group")
    )
