"""End-to-end runs: the daily refresh from landed records, the warehouse
refresh from documents, and the dashboard datasets; counts obey their laws
and a rerun gives the same result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ludex.plans import refresh
from ludex.sources.records import read_records
from ludex.sources.tables import read_table, table_path


def counts(df):
    return {r.stage: r.row_count for r in df.collect()}


def test_daily_refresh_laws_and_rerun(spark, sf0001, out_dir):
    records = read_records(spark, table_path(sf0001, "catalog_records"))
    first = counts(refresh.daily_catalog_refresh(spark, records, out_dir, fail_on_error=False))
    keys_outside_broken = (
        records.join(records.filter(~F.expr("try_parse_json(body) IS NOT NULL OR from_json(body, 'map<string,variant>') IS NOT NULL"))
                     .select("dump_file").distinct(), "dump_file", "left_anti")
        .select("app_key").distinct().count()
    )
    assert first["source"] == records.count()
    assert first["raw"] + first["rejected"] == keys_outside_broken
    assert first["flat"] <= first["raw"]
    assert first["stg_game"] == first["dim_game"] == first["fact_game_stats"]
    assert first["dim_owners_tier"] == 6
    again = counts(refresh.daily_catalog_refresh(spark, records, out_dir, fail_on_error=False))
    assert again == first
    report = spark.read.parquet(table_path(out_dir, "quality_report"))
    assert report.count() == 37


def test_warehouse_refresh_fails_on_failing_checks_without_rollback(spark, sf0001, out_dir):
    from ludex.operators.quality import QualityCheckFailed

    docs = read_table(spark, sf0001, "game_docs")
    with pytest.raises(QualityCheckFailed):
        refresh.refresh_warehouse(spark, docs, out_dir)
    stored = spark.read.parquet(table_path(out_dir, "fact_game_stats")).count()
    got = counts(refresh.refresh_warehouse(spark, docs, out_dir, fail_on_error=False))
    assert got["fact_game_stats"] == stored
    assert got["flat"] <= got["source"] == docs.count()
    assert got["stg_game"] == got["dim_game"] == got["fact_game_stats"]


def test_dashboard_datasets_written(spark, sf0001, out_dir):
    flat = read_table(spark, sf0001, "game_flat")
    got = {r.dataset: r.row_count for r in refresh.dashboard_datasets(spark, flat, out_dir).collect()}
    assert got["catalog_kpis"] == 1 and got["top_genres"] == 8 and got["genre_leaderboard"] == 10
    assert got["genre_trend"] > 0
    assert spark.read.parquet(f"{out_dir}/dashboard/price_bands.parquet").count() == got["price_bands"]
