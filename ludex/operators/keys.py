"""Dense ordered surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead, rows are range-partitioned on the ordering key and sorted within each
partition; a row's key is the number of rows in all earlier partitions plus its
position in its own partition. The per-partition counts form a table with one
row per partition, so broadcasting it is bounded by the partition count, not by
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.sources.tables import checkpoint_root

_PART = "__key_part"
_LOCAL = "__key_local"


def _partition_count(spark: SparkSession, requested: int | None) -> int:
    if requested:
        return requested
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def dense_key(
    df: DataFrame,
    order_by: str | Column | list[str | Column],
    key_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` numbering rows 1..N in the order of ``order_by``
    (column names sort ascending; Columns may carry their own direction).

    Strings order by their UTF-8 bytes, so '10' < '100' < '9'. The numbering is
    dense and unique; rows that tie on ``order_by`` get distinct keys in an
    unspecified order. Positions are fixed once by a reliable checkpoint, so
    the partition counts and the rows they number always agree, also after a
    lost executor.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = list(order_by) if isinstance(order_by, (list, tuple)) else [order_by]
    order = [F.col(k).asc_nulls_first() if isinstance(k, str) else k for k in keys]
    n = _partition_count(spark, num_partitions)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id())
    )
    # monotonically_increasing_id is (partition index << 33) + row number.
    ranged = ranged.withColumn(
        _LOCAL, F.col(_LOCAL) - F.shiftleft(F.col(_PART).cast("long"), 33)
    ).checkpoint(eager=True)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, subset=["__offset"])
    # One row per range partition: a proven bound on the broadcast side.
    keyed = ranged.join(F.broadcast(offsets), _PART)
    return keyed.withColumn(
        key_col, (F.col("__offset") + F.col(_LOCAL) + F.lit(1)).cast("long")
    ).drop(_PART, _LOCAL, "__offset")
