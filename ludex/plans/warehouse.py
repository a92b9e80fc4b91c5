"""Build, store and check the star-schema warehouse.

``build_warehouse`` rebuilds the six tables from a flat layer in dependency
order, writing each one whole, then runs the 37 declared checks. Staging is
written first and every later table reads the stored staging, so the flat
layer is scanned once and a restart can begin from any written stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.lookups import accepted_owner_ranges
from ludex.operators import quality as Q
from ludex.plans import star
from ludex.plans.staging import stage_games
from ludex.sources.tables import materialize, table_path

STG_NOT_NULL = ["game_id", "name", "price", "positive", "negative", "estimated_owners", "release_date", "release_year"]


def warehouse_checks() -> list[Q.Check]:
    """The warehouse's 37 declared checks."""
    checks = [Q.Check("stg_game", "game_id", "unique")]
    checks += [Q.Check("stg_game", c, "not_null") for c in STG_NOT_NULL]
    checks.append(Q.Check("stg_game", "estimated_owners", "accepted_values", tuple(accepted_owner_ranges())))
    checks.append(Q.Check("dim_game", "game_id", "unique"))
    checks += [Q.Check("dim_game", c, "not_null") for c in ["game_id", "name", "price", "release_year"]]
    checks.append(Q.Check("dim_game", "game_id", "relationships", parent=("stg_game", "game_id")))
    checks += [Q.Check("dim_genre", "genre_id", "unique"), Q.Check("dim_genre", "genre_name", "unique")]
    checks += [Q.Check("dim_genre", c, "not_null") for c in ["genre_id", "genre_name"]]
    checks.append(Q.Check("dim_owners_tier", "tier_id", "unique"))
    checks += [Q.Check("dim_owners_tier", c, "not_null") for c in ["tier_id", "tier_label", "range_min", "range_max"]]
    checks += [Q.Check("bridge_game_genre", c, "not_null") for c in ["game_id", "genre_id"]]
    checks.append(Q.Check("bridge_game_genre", "game_id", "relationships", parent=("dim_game", "game_id")))
    checks.append(Q.Check("bridge_game_genre", "genre_id", "relationships", parent=("dim_genre", "genre_id")))
    checks.append(Q.Check("fact_game_stats", "fact_id", "unique"))
    checks += [Q.Check("fact_game_stats", c, "not_null") for c in ["fact_id", "game_id", "tier_id", "positive", "negative"]]
    checks.append(Q.Check("fact_game_stats", "game_id", "relationships", parent=("dim_game", "game_id")))
    checks.append(Q.Check("fact_game_stats", "tier_id", "relationships", parent=("dim_owners_tier", "tier_id")))
    return checks


def write_stg_game(spark: SparkSession, flat: DataFrame, root: str) -> DataFrame:
    return materialize(spark, stage_games(flat), table_path(root, "stg_game"))


def write_warehouse(spark: SparkSession, flat: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the six tables under ``root``, each replaced whole, in order.

    Later tables read the stored staging and genre dimension, never the flat
    layer again. Returns scans of the stored tables.
    """
    stored: dict[str, DataFrame] = {}
    stg = write_stg_game(spark, flat, root)
    stored["stg_game"] = stg
    stored["dim_game"] = materialize(spark, star.dim_game(stg), table_path(root, "dim_game"))
    genres = materialize(spark, star.dim_genre(stg), table_path(root, "dim_genre"))
    stored["dim_genre"] = genres
    stored["dim_owners_tier"] = materialize(spark, star.dim_owners_tier(spark), table_path(root, "dim_owners_tier"))
    stored["bridge_game_genre"] = materialize(
        spark, star.bridge_game_genre(stg, genres), table_path(root, "bridge_game_genre")
    )
    stored["fact_game_stats"] = materialize(spark, star.fact_game_stats(stg), table_path(root, "fact_game_stats"))
    return stored


def run_quality_report(spark: SparkSession, tables: dict[str, DataFrame], root: str, fail_on_error: bool = True) -> DataFrame:
    """Run the 37 checks, write the report under ``root`` and return it.

    With ``fail_on_error`` a failing check raises after the report is written;
    no table is rolled back.
    """
    report = materialize(spark, Q.quality_report(tables, warehouse_checks()), table_path(root, "quality_report"))
    if fail_on_error:
        failed = Q.failing_checks(report).count()
        if failed:
            raise Q.QualityCheckFailed(f"{failed} warehouse checks failed; see {table_path(root, 'quality_report')}")
    return report


GAME_SHEET_SQL = """
SELECT f.game_id, g.name, g.price, g.release_year, t.tier_label, f.positive, f.negative,
       coalesce(n.genre_names, array()) AS genre_names
FROM fact_game_stats f
JOIN dim_game g ON g.game_id = f.game_id
LEFT JOIN dim_owners_tier t ON t.tier_id = f.tier_id
LEFT JOIN (SELECT b.game_id, sort_array(collect_list(d.genre_name)) AS genre_names
           FROM bridge_game_genre b JOIN dim_genre d ON d.genre_id = b.genre_id
           GROUP BY b.game_id) n ON n.game_id = f.game_id
"""


def warehouse_sql(spark: SparkSession, root: str, text: str = GAME_SHEET_SQL) -> DataFrame:
    """The result of a SQL query over the six tables of the warehouse built under ``root``, read by name.

    The text stands inside a larger query, so it can only read: statements that
    write or define anything do not parse there. The default lists all games
    with their tier and genres.
    """
    tables = ", ".join(f"{name} AS (SELECT * FROM parquet.`{table_path(root, name)}`)" for name in star.WAREHOUSE_TABLES)
    return spark.sql(f"WITH {tables} SELECT * FROM (\n{text.strip().rstrip(';')}\n)")


def build_warehouse(spark: SparkSession, flat: DataFrame, root: str, fail_on_error: bool = True) -> DataFrame:
    """Rebuild and check the warehouse; one row per table with its row count
    and the number of its checks that failed."""
    stored = write_warehouse(spark, flat, root)
    report = run_quality_report(spark, stored, root, fail_on_error)
    failed = report.groupBy("table_name").agg(F.count_if(~F.col("passed")).alias("failed_checks"))
    counts = None
    for name in star.WAREHOUSE_TABLES:
        part = stored[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return (
        counts.join(failed, "table_name", "left")
        .select("table_name", F.col("row_count").cast("long"), F.coalesce("failed_checks", F.lit(0)).cast("long").alias("failed_checks"))
    )


def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL warehouse key value that occurs more than once."""
    parts = []
    for check in warehouse_checks():
        if check.kind != "unique":
            continue
        v = Q.unique_violations(tables[check.table], check.column)
        parts.append(
            v.select(
                F.lit(check.table).alias("table_name"),
                F.lit(check.column).alias("column_name"),
                F.col("value").cast("string").alias("value"),
                F.col("occurrences").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Child key values with no parent row, per declared relationship."""
    parts = []
    for check in warehouse_checks():
        if check.kind != "relationships":
            continue
        ptable, pcol = check.parent
        v = Q.relationship_violations(tables[check.table], check.column, tables[ptable], pcol)
        parts.append(
            v.select(
                F.lit(check.table).alias("table_name"),
                F.lit(check.column).alias("column_name"),
                F.col("value").cast("string").alias("value"),
                F.col("failures").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_value_violations(stg: DataFrame) -> DataFrame:
    """(game_id, column_name) per staged game and checked column holding NULL."""
    stack = ", ".join(f"'{c}', {c} IS NULL" for c in STG_NOT_NULL)
    return (
        stg.selectExpr("game_id", f"stack({len(STG_NOT_NULL)}, {stack}) as (column_name, is_null)")
        .filter("is_null")
        .select("game_id", "column_name")
    )


def owner_range_violations(stg: DataFrame) -> DataFrame:
    """Distinct non-NULL owner ranges outside the accepted texts, with counts."""
    return (
        Q.accepted_values_violations(stg, "estimated_owners", accepted_owner_ranges())
        .select(F.col("value").alias("estimated_owners"), F.col("rows").cast("long").alias("game_count"))
    )
