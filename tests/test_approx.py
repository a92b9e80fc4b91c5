"""Approximate distinct counts: same rows as the exact reports, small counts
exact, larger ones within the stated error."""

from __future__ import annotations

from ludex import jobs


def test_approx_genre_trend_bounds(spark, sf001):
    approx = {(r.genre_name, r.release_year): r.game_count for r in jobs.approx_genre_trend(spark, sf001).collect()}
    exact = {(r.genre_name, r.release_year): r.game_count for r in jobs.genre_trend(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert approx[key] >= 1
        assert abs(approx[key] - n) <= 0.05 * n, key


def test_approx_kpis_and_demand(spark, odd_dir):
    a = jobs.approx_catalog_kpis(spark, odd_dir).first()
    x = jobs.catalog_kpis(spark, odd_dir).first()
    assert (a.total_reviews, a.avg_price) == (x.total_reviews, x.avg_price)
    assert abs(a.total_games - x.total_games) <= 0.02 * x.total_games
    assert a.total_genres == x.total_genres
    demand = {r.genre_name: r for r in jobs.genre_demand(spark, odd_dir).collect()}
    for r in jobs.approx_genre_demand(spark, odd_dir).collect():
        e = demand[r.genre_name]
        assert (r.total_estimated_owners, r.avg_owners_per_game) == (e.total_estimated_owners, e.avg_owners_per_game)
        assert abs(r.game_count - e.game_count) <= 0.05 * e.game_count
