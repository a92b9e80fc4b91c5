"""Declarative data-quality checks.

A check returns the offending rows and passes when there are none. NULL rules
follow the usual warehouse-test conventions: NULL values never break
uniqueness, accepted-values or relationship checks; only not-null checks see
them. ``quality_report`` runs a list of checks and returns one row per check
with its failure count.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "column_name", "check_name", "failures", "passed"]


@dataclass(frozen=True)
class Check:
    """One declared check on ``table.column``.

    ``kind`` is 'unique', 'not_null', 'accepted_values' or 'relationships'.
    ``values`` lists accepted values; ``parent`` names the (table, column) a
    relationship points to.
    """

    table: str
    column: str
    kind: str
    values: tuple = field(default=())
    parent: tuple[str, str] | None = None


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """(value, occurrences) per non-NULL value that occurs more than once."""
    return (
        df.select(F.col(column).alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def accepted_values_violations(df: DataFrame, column: str, values) -> DataFrame:
    """(value, rows) per distinct non-NULL value outside ``values``."""
    return (
        df.select(F.col(column).alias("value"))
        .filter(F.col("value").isNotNull() & ~F.col("value").isin(list(values)))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """(value, failures) per non-NULL child value with no equal parent value."""
    parents = parent.select(F.col(parent_column).alias("value"))
    return (
        child.select(F.col(column).alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("failures"))
        .join(parents, "value", "left_anti")
    )


def _failure_count(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables[check.table]
    if check.kind == "unique":
        failed = unique_violations(df, check.column)
    elif check.kind == "accepted_values":
        failed = accepted_values_violations(df, check.column, check.values)
    elif check.kind == "relationships":
        ptable, pcol = check.parent
        orphans = relationship_violations(df, check.column, tables[ptable], pcol)
        return orphans.agg(F.coalesce(F.sum("failures"), F.lit(0)).alias("failures"))
    else:
        raise ValueError(f"unknown check kind {check.kind}")
    return failed.agg(F.count(F.lit(1)).alias("failures"))


def _label(check: Check) -> list:
    return [F.lit(check.table).alias("table_name"), F.lit(check.column).alias("column_name"), F.lit(check.kind).alias("check_name")]


def quality_report(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per check: table_name, column_name, check_name, failures, passed.

    All not-null checks of a table share one scan with one conditional count
    per column; every other check is one aggregate. The branches are unioned
    into a single plan.
    """
    parts: list[DataFrame] = []
    not_null: dict[str, list[str]] = {}
    for check in checks:
        if check.kind == "not_null":
            not_null.setdefault(check.table, []).append(check.column)
    done_not_null: set[str] = set()
    for check in checks:
        if check.kind == "not_null":
            if check.table in done_not_null:
                continue
            done_not_null.add(check.table)
            cols = not_null[check.table]
            counts = tables[check.table].agg(
                *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)]
            )
            stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
            parts.append(
                counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, failures)").select(
                    F.lit(check.table).alias("table_name"),
                    "column_name",
                    F.lit("not_null").alias("check_name"),
                    F.col("failures").cast("long").alias("failures"),
                )
            )
        else:
            parts.append(
                _failure_count(check, tables).select(*_label(check), F.col("failures").cast("long").alias("failures"))
            )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("failures") == 0).select(*REPORT_COLUMNS)


def failing_checks(report: DataFrame) -> DataFrame:
    return report.filter(~F.col("passed"))


class QualityCheckFailed(RuntimeError):
    """Raised when a run is told to fail on failing checks."""
