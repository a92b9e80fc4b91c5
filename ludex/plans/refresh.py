"""End-to-end runs: the daily refresh and the dashboard datasets.

Each stage writes its output whole before the next stage reads it, so a
stopped run is repaired by running it again: every stage recomputes from the
stored output of the stage before and replaces its own output. No stage
overwrites a path that the same stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.plans import flatten, ingest, market, warehouse
from ludex.plans.star import WAREHOUSE_TABLES
from ludex.sources.tables import materialize, replace_table, table_path


def _count_row(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(stage).alias("stage"), "row_count")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _warehouse_stages(spark: SparkSession, flat: DataFrame, root: str, fail_on_error: bool) -> list[DataFrame]:
    tables = warehouse.write_warehouse(spark, flat, root)
    warehouse.run_quality_report(spark, tables, root, fail_on_error)
    return [_count_row(tables[name], name) for name in WAREHOUSE_TABLES]


def refresh_warehouse(spark: SparkSession, docs: DataFrame, root: str, fail_on_error: bool = True) -> DataFrame:
    """Flatten a typed document collection, rebuild and check the warehouse.

    Returns (stage, row_count) for 'source', 'flat' and the six tables; the
    counts are also written to ``root/refresh_audit``. With
    ``fail_on_error`` a failing check raises after the report is written.
    """
    flat = replace_table(spark, flatten.flatten_games(docs), table_path(root, "game_flat"))
    stages = [_count_row(docs, "source"), _count_row(flat, "flat")]
    stages += _warehouse_stages(spark, flat, root, fail_on_error)
    return materialize(spark, _union(stages), table_path(root, "refresh_audit"))


def daily_catalog_refresh(spark: SparkSession, records: DataFrame, root: str, fail_on_error: bool = True) -> DataFrame:
    """The whole daily run from landed records: ingest, flatten, warehouse.

    Returns (stage, row_count) for 'source', 'raw', 'rejected',
    'broken_files', 'flat' and the six tables, also written to
    ``root/daily_audit``.
    """
    raw = ingest.ingest_catalog_dump(spark, records, root)
    rejects = spark.read.parquet(table_path(root, "raw_rejects"))
    flat = replace_table(spark, flatten.flatten_documents(raw), table_path(root, "game_flat"))
    stages = [
        _count_row(records, "source"),
        _count_row(raw, "raw"),
        _count_row(rejects.filter(F.col("reason") == "not_object"), "rejected"),
        _count_row(rejects.filter(F.col("reason") == "broken_file"), "broken_files"),
        _count_row(flat, "flat"),
    ]
    stages += _warehouse_stages(spark, flat, root, fail_on_error)
    return materialize(spark, _union(stages), table_path(root, "daily_audit"))


def load_audit(records: DataFrame) -> DataFrame:
    """Row counts along the ingest: source records, distinct keys outside
    broken files, raw documents and flat rows."""
    countable = ingest.countable_records(records)
    raw = ingest.ingest_documents(records)
    flat = flatten.flatten_documents(raw)
    return _union(
        [
            _count_row(records, "source_records"),
            countable.agg(F.count_distinct("app_key").cast("long").alias("row_count")).select(
                F.lit("source_keys").alias("stage"), "row_count"
            ),
            _count_row(raw, "raw_documents"),
            _count_row(flat, "flat_rows"),
        ]
    )


DASHBOARD_DATASETS = (
    "catalog_kpis",
    "genre_trend",
    "top_genres",
    "selected_genre_trend",
    "genre_leaderboard",
    "trend_genre_options",
    "price_points",
    "price_bands",
    "genre_demand",
    "top_genre_demand",
    "supply_demand",
)


def dashboard_datasets(spark: SparkSession, flat: DataFrame, root: str) -> DataFrame:
    """Compute every dashboard dataset from one stored staging table and
    write each under ``root/dashboard/<name>``; returns (dataset, row_count).

    Staging is written once and read by every dataset; the genre trend, which
    four datasets share, is stored once too.
    """
    stg = warehouse.write_stg_game(spark, flat, root)
    base = f"{root.rstrip('/')}/dashboard"
    trend = materialize(spark, market.genre_trend(stg), table_path(base, "genre_trend"))
    demand = materialize(spark, market.genre_demand(stg), table_path(base, "genre_demand"))
    outputs = {
        "catalog_kpis": market.catalog_kpis(stg),
        "top_genres": market.top_genres(trend),
        "selected_genre_trend": market.selected_genre_trend(trend),
        "genre_leaderboard": market.genre_leaderboard(trend),
        "trend_genre_options": market.trend_genre_options(trend),
        "price_points": market.price_points(stg),
        "price_bands": market.price_bands(stg),
        "top_genre_demand": market.top_genre_demand(demand),
        "supply_demand": market.supply_demand(stg),
    }
    stored = {"genre_trend": trend, "genre_demand": demand}
    for name, df in outputs.items():
        stored[name] = materialize(spark, df, table_path(base, name))
    return _union(
        [_count_row(stored[name], name).withColumnRenamed("stage", "dataset") for name in DASHBOARD_DATASETS]
    )
