"""Every report and warehouse query against its plain-SQL statement, on the
sf0.01 tables and on the small table copy with odd rows."""

from __future__ import annotations

import os

import pytest

from ludex import jobs
from ludex.plans import sql_equivalents as S
from tests.helpers import bag, duckdb_rows

CASES = {
    "catalog_kpis": S.CATALOG_KPIS_SQL,
    "genre_trend": S.GENRE_TREND_SQL,
    "top_genres": S.TOP_GENRES_SQL,
    "selected_genre_trend": S.SELECTED_GENRE_TREND_SQL,
    "genre_leaderboard": S.GENRE_LEADERBOARD_SQL,
    "trend_genre_options": S.TREND_GENRE_OPTIONS_SQL,
    "price_points": S.PRICE_POINTS_SQL,
    "price_bands": S.PRICE_BANDS_SQL,
    "genre_demand": S.GENRE_DEMAND_SQL,
    "top_genre_demand": S.TOP_GENRE_DEMAND_SQL,
    "supply_demand": S.SUPPLY_DEMAND_SQL,
    "price_by_tier": S.PRICE_BY_TIER_SQL,
    "genre_by_tier": S.GENRE_BY_TIER_SQL,
    "genre_price_bands": S.GENRE_PRICE_BANDS_SQL,
    "genre_year_demand": S.GENRE_YEAR_DEMAND_SQL,
    "tier_distribution": S.TIER_DISTRIBUTION_SQL,
    "year_price_trend": S.YEAR_PRICE_TREND_SQL,
    "genre_review_quality": S.GENRE_REVIEW_QUALITY_SQL,
    "genre_growth_rates": S.GENRE_GROWTH_RATES_SQL,
    "genre_trend_slope": S.GENRE_TREND_SLOPE_SQL,
    "genre_cooccurrence": S.GENRE_COOCCURRENCE_SQL,
    "game_price_buckets": S.GAME_PRICE_BUCKETS_SQL,
    "game_owner_estimates": S.GAME_OWNER_ESTIMATES_SQL,
    "game_review_scores": S.GAME_REVIEW_SCORES_SQL,
    "reviewed_games": S.REVIEWED_GAMES_SQL,
    "staging_rejects": S.STAGING_REJECTS_SQL,
    "game_genre_pairs": S.GAME_GENRE_PAIRS_SQL,
    "missing_value_violations": S.MISSING_VALUE_VIOLATIONS_SQL,
    "owner_range_violations": S.OWNER_RANGE_VIOLATIONS_SQL,
    "genre_labels_text": S.GENRE_LABELS_TEXT_SQL,
    "fact_with_tier": S.FACT_WITH_TIER_SQL,
    "build_stg_game": S.BUILD_STG_GAME_SQL,
    "build_dim_game": S.BUILD_DIM_GAME_SQL,
    "build_dim_genre": S.BUILD_DIM_GENRE_SQL,
    "build_bridge_game_genre": S.BUILD_BRIDGE_GAME_GENRE_SQL,
    "build_fact_game_stats": S.BUILD_FACT_GAME_STATS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duckdb_rows(CASES[name], {"game_flat": os.path.join(data_dir, "game_flat.parquet")})
    assert df.columns == cols
    got = df.collect()
    assert len(got) > 0 or name in {"missing_value_violations"}
    assert bag(got) == bag(expected)
