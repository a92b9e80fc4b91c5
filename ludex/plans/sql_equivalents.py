"""The report and warehouse queries restated in plain SQL (DuckDB dialect).

Each constant computes, over a view named ``game_flat``, what the DataFrame
query of the same name returns. They are written independently of the
DataFrame code and serve as its executable specification in the tests.
"""

from __future__ import annotations

_STAGED = """
WITH staged AS (
    SELECT game_id, name, genres, price, positive, negative, estimated_owners, release_date,
           CAST(year(release_date) AS BIGINT) AS release_year
    FROM game_flat
    WHERE name IS NOT NULL
      AND NOT contains(lower(name), '(removed from steam store)')
      AND estimated_owners IS NOT NULL AND estimated_owners <> '0 - 0'
),
pairs AS (
    SELECT s.*, t.genre_name
    FROM staged s, unnest(s.genres) AS t(genre_name)
    WHERE t.genre_name IS NOT NULL AND t.genre_name <> ''
),
midpoints(estimated_owners, midpoint) AS (
    VALUES ('0 - 20000', 10000), ('20000 - 50000', 35000), ('50000 - 100000', 75000),
           ('100000 - 200000', 150000), ('200000 - 500000', 350000), ('500000 - 1000000', 750000),
           ('1000000 - 2000000', 1500000), ('2000000 - 5000000', 3500000),
           ('5000000 - 10000000', 7500000), ('10000000 - 20000000', 15000000),
           ('20000000 - 50000000', 35000000), ('50000000 - 100000000', 75000000),
           ('100000000 - 200000000', 150000000)
),
tiers(tier_id, tier_label, range_min, range_max) AS (
    VALUES (1, 'No Data', 0, 0), (2, 'Niche', 0, 20000), (3, 'Small', 20000, 50000),
           (4, 'Medium', 50000, 100000), (5, 'Large', 100000, 500000),
           (6, 'Blockbuster', 500000, 200000000)
),
games AS (
    SELECT s.*,
           CAST(COALESCE(m.midpoint, 0) AS BIGINT) AS midpoint,
           CAST(CASE
               WHEN s.estimated_owners = '0 - 20000' THEN 2
               WHEN s.estimated_owners = '20000 - 50000' THEN 3
               WHEN s.estimated_owners = '50000 - 100000' THEN 4
               WHEN s.estimated_owners IN ('100000 - 200000', '200000 - 500000') THEN 5
               WHEN m.midpoint >= 750000 THEN 6
               ELSE 1 END AS INTEGER) AS tier_id,
           CAST(s.positive AS BIGINT) + s.negative AS reviews,
           CASE WHEN CAST(s.positive AS BIGINT) + s.negative > 0
                THEN s.positive / (CAST(s.positive AS BIGINT) + s.negative) END AS share,
           CASE WHEN s.price = 0 THEN '① Free (= $0)'
                WHEN s.price <= 5 THEN '② $0.01 – $5'
                WHEN s.price <= 10 THEN '③ $5 – $10'
                WHEN s.price <= 20 THEN '④ $10 – $20'
                WHEN s.price <= 30 THEN '⑤ $20 – $30'
                WHEN s.price <= 60 THEN '⑥ $30 – $60'
                ELSE '⑦ > $60' END AS price_bucket
    FROM staged s LEFT JOIN midpoints m USING (estimated_owners)
),
game_pairs AS (
    SELECT g.*, p.genre_name FROM games g JOIN pairs p USING (game_id)
),
trend AS (
    SELECT genre_name, release_year, CAST(count(DISTINCT game_id) AS BIGINT) AS game_count
    FROM pairs WHERE release_year BETWEEN 2000 AND 2024
    GROUP BY genre_name, release_year
)
"""

CATALOG_KPIS_SQL = _STAGED + """
SELECT (SELECT CAST(count(DISTINCT game_id) AS BIGINT) FROM staged) AS total_games,
       (SELECT CAST(count(DISTINCT genre_name) AS BIGINT) FROM pairs) AS total_genres,
       (SELECT CAST(sum(reviews) AS BIGINT) FROM games) AS total_reviews,
       (SELECT round(avg(CASE WHEN price > 0 THEN CAST(price AS DOUBLE) END), 2) FROM staged) AS avg_price
"""

GENRE_TREND_SQL = _STAGED + "SELECT * FROM trend ORDER BY genre_name, release_year"

TOP_GENRES_SQL = _STAGED + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, genre_name) AS INTEGER) AS rank, genre_name
FROM (SELECT genre_name, sum(game_count) AS total FROM trend GROUP BY genre_name)
ORDER BY total DESC, genre_name LIMIT 8
"""

SELECTED_GENRE_TREND_SQL = _STAGED + """
SELECT * FROM trend WHERE genre_name IN (
    SELECT genre_name FROM (SELECT genre_name, sum(game_count) AS total FROM trend GROUP BY genre_name)
    ORDER BY total DESC, genre_name LIMIT 8)
"""

GENRE_LEADERBOARD_SQL = _STAGED + """
SELECT CAST(row_number() OVER (ORDER BY game_count DESC, genre_name) AS INTEGER) AS rank, genre_name, game_count
FROM (SELECT genre_name, CAST(sum(game_count) AS BIGINT) AS game_count FROM trend GROUP BY genre_name)
ORDER BY game_count DESC, genre_name LIMIT 10
"""

TREND_GENRE_OPTIONS_SQL = _STAGED + """
SELECT CAST(row_number() OVER (ORDER BY genre_name) AS INTEGER) AS position, genre_name
FROM (SELECT DISTINCT genre_name FROM trend)
"""

PRICE_POINTS_SQL = _STAGED + """
SELECT price, round(avg(share) * 100, 1) AS positive_rate_pct, round(avg(midpoint), 0) AS avg_owners,
       CAST(count(*) AS BIGINT) AS game_count
FROM games WHERE price > 0 AND price <= 60 AND reviews >= 10
GROUP BY price HAVING count(*) >= 3 ORDER BY price
"""

PRICE_BANDS_SQL = _STAGED + """
SELECT price_bucket, CAST(count(*) AS BIGINT) AS game_count,
       round(avg(share) * 100, 1) AS avg_positive_rate_pct, round(avg(midpoint), 0) AS avg_owners_estimate
FROM games WHERE reviews >= 10 GROUP BY price_bucket ORDER BY price_bucket
"""

GENRE_DEMAND_SQL = _STAGED + """
SELECT genre_name, CAST(sum(midpoint) AS BIGINT) AS total_estimated_owners,
       CAST(count(DISTINCT game_id) AS BIGINT) AS game_count, round(avg(midpoint), 0) AS avg_owners_per_game
FROM game_pairs GROUP BY genre_name
"""

TOP_GENRE_DEMAND_SQL = _STAGED + """
SELECT CAST(row_number() OVER (ORDER BY total_estimated_owners DESC, genre_name) AS INTEGER) AS rank, *
FROM (SELECT genre_name, CAST(sum(midpoint) AS BIGINT) AS total_estimated_owners,
             CAST(count(DISTINCT game_id) AS BIGINT) AS game_count, round(avg(midpoint), 0) AS avg_owners_per_game
      FROM game_pairs GROUP BY genre_name)
ORDER BY total_estimated_owners DESC, genre_name LIMIT 15
"""

SUPPLY_DEMAND_SQL = _STAGED + """
SELECT genre_name, CAST(count(DISTINCT game_id) AS BIGINT) AS total_games, CAST(sum(midpoint) AS BIGINT) AS total_owners
FROM game_pairs GROUP BY genre_name HAVING count(DISTINCT game_id) >= 50
"""

PRICE_BY_TIER_SQL = _STAGED + """
SELECT price, tier_label, CAST(count(*) AS BIGINT) AS game_count, round(avg(share) * 100, 1) AS positive_rate_pct
FROM games JOIN tiers USING (tier_id) GROUP BY price, tier_label
"""

GENRE_BY_TIER_SQL = _STAGED + """
SELECT genre_name, tier_label, CAST(count(DISTINCT game_id) AS BIGINT) AS game_count,
       CAST(sum(range_min) AS BIGINT) AS owners_min, CAST(sum(range_max) AS BIGINT) AS owners_max
FROM game_pairs JOIN tiers USING (tier_id) GROUP BY genre_name, tier_label
"""

GENRE_PRICE_BANDS_SQL = _STAGED + """
SELECT genre_name, price_bucket, CAST(count(*) AS BIGINT) AS game_count, round(avg(share) * 100, 1) AS positive_rate_pct
FROM (SELECT DISTINCT game_id, genre_name, price_bucket, share FROM game_pairs)
GROUP BY genre_name, price_bucket
"""

GENRE_YEAR_DEMAND_SQL = _STAGED + """
SELECT genre_name, release_year, CAST(count(DISTINCT game_id) AS BIGINT) AS game_count,
       CAST(sum(midpoint) AS BIGINT) AS total_owners
FROM game_pairs WHERE release_year BETWEEN 2000 AND 2024 GROUP BY genre_name, release_year
"""

TIER_DISTRIBUTION_SQL = _STAGED + """
SELECT t.tier_id, t.tier_label, t.range_min, t.range_max,
       CAST(count(g.game_id) AS BIGINT) AS game_count, CAST(COALESCE(sum(g.reviews), 0) AS BIGINT) AS review_total
FROM tiers t LEFT JOIN games g USING (tier_id)
GROUP BY t.tier_id, t.tier_label, t.range_min, t.range_max
"""

YEAR_PRICE_TREND_SQL = _STAGED + """
SELECT release_year, CAST(count(*) AS BIGINT) AS game_count,
       CAST(count(*) FILTER (WHERE price = 0) AS BIGINT) AS free_count,
       CAST(count(*) FILTER (WHERE price > 0) AS BIGINT) AS paid_count,
       round(avg(CAST(price AS DOUBLE)) FILTER (WHERE price > 0), 2) AS avg_paid_price
FROM staged WHERE release_year IS NOT NULL GROUP BY release_year
"""

GENRE_REVIEW_QUALITY_SQL = _STAGED + """
SELECT genre_name, CAST(count(*) AS BIGINT) AS game_count, round(avg(share) * 100, 1) AS positive_rate_pct
FROM (SELECT DISTINCT game_id, genre_name, share FROM game_pairs WHERE reviews >= 10)
GROUP BY genre_name
"""

GENRE_GROWTH_RATES_SQL = _STAGED + """
, year_games AS (
    SELECT release_year, CAST(count(DISTINCT game_id) AS BIGINT) AS year_games
    FROM pairs WHERE release_year BETWEEN 2000 AND 2024 GROUP BY release_year
)
SELECT t.genre_name, t.release_year, t.game_count,
       CAST(CASE WHEN t.release_year = 2000 THEN NULL ELSE COALESCE(p.game_count, 0) END AS BIGINT) AS prev_count,
       CASE WHEN t.release_year = 2000 OR COALESCE(p.game_count, 0) = 0 THEN NULL
            ELSE (t.game_count - p.game_count) * 100.0 / p.game_count END AS growth_pct,
       y.year_games,
       t.game_count * 100.0 / y.year_games AS share_pct
FROM trend t
LEFT JOIN trend p ON p.genre_name = t.genre_name AND p.release_year = t.release_year - 1
JOIN year_games y ON y.release_year = t.release_year
"""

GENRE_TREND_SLOPE_SQL = _STAGED + """
, genres AS (SELECT DISTINCT genre_name FROM trend),
years AS (SELECT CAST(y AS BIGINT) AS release_year FROM range(2000, 2025) r(y)),
dense AS (
    SELECT g.genre_name, y.release_year, COALESCE(t.game_count, 0) AS c
    FROM genres g CROSS JOIN years y
    LEFT JOIN trend t ON t.genre_name = g.genre_name AND t.release_year = y.release_year
)
SELECT d.genre_name,
       (SELECT CAST(sum(game_count) AS BIGINT) FROM trend t WHERE t.genre_name = d.genre_name) AS total_games,
       (SELECT CAST(count(*) AS BIGINT) FROM trend t WHERE t.genre_name = d.genre_name) AS years_present,
       regr_slope(c, release_year) AS slope
FROM dense d GROUP BY d.genre_name
"""

GENRE_COOCCURRENCE_SQL = _STAGED + """
, labels AS (SELECT DISTINCT game_id, genre_name FROM pairs),
per_label AS (SELECT genre_name, count(*) AS games FROM labels GROUP BY genre_name),
shared AS (
    SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS shared_games
    FROM labels a JOIN labels b ON a.game_id = b.game_id AND a.genre_name < b.genre_name
    GROUP BY 1, 2
)
SELECT s.genre_a, s.genre_b, CAST(s.shared_games AS BIGINT) AS shared_games,
       CAST(pa.games AS BIGINT) AS games_a, CAST(pb.games AS BIGINT) AS games_b,
       s.shared_games / (pa.games + pb.games - s.shared_games) AS jaccard
FROM shared s JOIN per_label pa ON pa.genre_name = s.genre_a JOIN per_label pb ON pb.genre_name = s.genre_b
"""

GAME_PRICE_BUCKETS_SQL = _STAGED + "SELECT game_id, price, price_bucket FROM games"

GAME_OWNER_ESTIMATES_SQL = _STAGED + "SELECT game_id, estimated_owners, tier_id, midpoint FROM games"

GAME_REVIEW_SCORES_SQL = _STAGED + """
SELECT game_id, reviews AS total_reviews,
       round(CASE WHEN reviews > 0 THEN 100.0 * positive / reviews END, 1) AS positive_rate_pct
FROM games
"""

REVIEWED_GAMES_SQL = _STAGED + """
SELECT * FROM staged WHERE NOT (positive IS NOT DISTINCT FROM 0 AND negative IS NOT DISTINCT FROM 0)
"""

STAGING_REJECTS_SQL = """
SELECT game_id, CASE
    WHEN name IS NULL THEN 'null_name'
    WHEN contains(lower(name), '(removed from steam store)') THEN 'removed_marker'
    WHEN estimated_owners IS NULL THEN 'no_owner_range'
    ELSE 'no_data_range' END AS reason
FROM game_flat
WHERE name IS NULL OR contains(lower(name), '(removed from steam store)')
   OR estimated_owners IS NULL OR estimated_owners = '0 - 0'
"""

GAME_GENRE_PAIRS_SQL = _STAGED + "SELECT game_id, genre_name FROM pairs"

BUILD_STG_GAME_SQL = _STAGED + "SELECT * FROM staged"

BUILD_DIM_GAME_SQL = _STAGED + "SELECT game_id, name, price, release_year FROM staged"

BUILD_DIM_GENRE_SQL = _STAGED + """
SELECT CAST(row_number() OVER (ORDER BY genre_name) AS BIGINT) AS genre_id, genre_name
FROM (SELECT DISTINCT genre_name FROM pairs)
"""

BUILD_BRIDGE_GAME_GENRE_SQL = _STAGED + """
SELECT p.game_id, d.genre_id
FROM pairs p JOIN (
    SELECT CAST(row_number() OVER (ORDER BY genre_name) AS BIGINT) AS genre_id, genre_name
    FROM (SELECT DISTINCT genre_name FROM pairs)) d USING (genre_name)
"""

BUILD_FACT_GAME_STATS_SQL = _STAGED + """
SELECT CAST(row_number() OVER (ORDER BY game_id) AS BIGINT) AS fact_id,
       game_id, tier_id, positive, negative
FROM games
"""

FACT_WITH_TIER_SQL = _STAGED + """
SELECT CAST(row_number() OVER (ORDER BY game_id) AS BIGINT) AS fact_id,
       game_id, tier_id, positive, negative, tier_label, range_min, range_max
FROM games JOIN tiers USING (tier_id)
"""

MISSING_VALUE_VIOLATIONS_SQL = _STAGED + """
SELECT game_id, column_name FROM (
    SELECT game_id, 'game_id' AS column_name, game_id IS NULL AS missing FROM staged
    UNION ALL SELECT game_id, 'name', name IS NULL FROM staged
    UNION ALL SELECT game_id, 'price', price IS NULL FROM staged
    UNION ALL SELECT game_id, 'positive', positive IS NULL FROM staged
    UNION ALL SELECT game_id, 'negative', negative IS NULL FROM staged
    UNION ALL SELECT game_id, 'estimated_owners', estimated_owners IS NULL FROM staged
    UNION ALL SELECT game_id, 'release_date', release_date IS NULL FROM staged
    UNION ALL SELECT game_id, 'release_year', release_year IS NULL FROM staged
) WHERE missing
"""

OWNER_RANGE_VIOLATIONS_SQL = _STAGED + """
SELECT estimated_owners, CAST(count(*) AS BIGINT) AS game_count FROM staged
WHERE estimated_owners NOT IN (SELECT estimated_owners FROM midpoints) AND estimated_owners <> '0 - 0'
GROUP BY estimated_owners
"""

GENRE_LABELS_TEXT_SQL = _STAGED + """
SELECT game_id, array_to_string(genres, ',') AS genres_text,
       string_split(array_to_string(genres, ','), ',') AS genres_back
FROM staged
"""

_LISTED_DOCS = r"""
WITH typed AS (
    SELECT _id AS game_id, name, estimated_owners, genres, developers, publishers, tags, platforms, categories,
           CASE WHEN regexp_full_match(positive, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                THEN TRY_CAST(trunc(CAST(trim(positive) AS DECIMAL(38, 18))) AS INTEGER) END AS positive,
           CASE WHEN regexp_full_match(negative, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                THEN TRY_CAST(trunc(CAST(trim(negative) AS DECIMAL(38, 18))) AS INTEGER) END AS negative,
           CASE WHEN regexp_full_match(release_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
                THEN CAST(year(try_strptime(release_date, '%b %d, %Y')) AS BIGINT) END AS release_year,
           CASE WHEN regexp_full_match(release_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
                THEN CAST(try_strptime(release_date, '%b %d, %Y') AS DATE) END AS release_date
    FROM game_docs
),
listed AS (
    SELECT typed.*, CASE WHEN CAST(positive AS BIGINT) + negative > 0
                   THEN positive / (CAST(positive AS BIGINT) + negative) END AS share,
           CAST(COALESCE(m.midpoint, 0) AS BIGINT) AS midpoint
    FROM typed LEFT JOIN (VALUES ('0 - 20000', 10000), ('20000 - 50000', 35000), ('50000 - 100000', 75000),
           ('100000 - 200000', 150000), ('200000 - 500000', 350000), ('500000 - 1000000', 750000),
           ('1000000 - 2000000', 1500000), ('2000000 - 5000000', 3500000),
           ('5000000 - 10000000', 7500000), ('10000000 - 20000000', 15000000),
           ('20000000 - 50000000', 35000000), ('50000000 - 100000000', 75000000),
           ('100000000 - 200000000', 150000000)) m(estimated_owners, midpoint) USING (estimated_owners)
    WHERE name IS NOT NULL AND NOT contains(lower(name), '(removed from steam store)')
      AND estimated_owners IS NOT NULL AND estimated_owners <> '0 - 0'
)
"""

DEVELOPER_CATALOGUE_SQL = _LISTED_DOCS + """
SELECT developer, CAST(count(*) AS BIGINT) AS game_count, round(avg(share) * 100, 1) AS positive_rate_pct,
       CAST(sum(midpoint) AS BIGINT) AS total_owners,
       min(release_year) AS first_release_year, max(release_year) AS last_release_year
FROM (SELECT DISTINCT l.game_id, d.developer, l.share, l.midpoint, l.release_year
      FROM listed l, unnest(l.developers) AS d(developer)
      WHERE d.developer IS NOT NULL AND d.developer <> '')
GROUP BY developer
"""

TAG_POPULARITY_SQL = _LISTED_DOCS + """
SELECT t.tag.tag AS tag, CAST(count(DISTINCT game_id) AS BIGINT) AS game_count,
       CAST(sum(t.tag.votes) AS BIGINT) AS total_votes,
       sum(t.tag.votes) / count(DISTINCT game_id) AS avg_votes_per_game
FROM listed l, unnest(l.tags) AS t(tag)
WHERE t.tag.tag IS NOT NULL AND t.tag.tag <> ''
GROUP BY t.tag.tag
"""

PLATFORM_SUPPORT_SQL = _LISTED_DOCS + """
SELECT release_year, CAST(count(*) AS BIGINT) AS game_count,
       CAST(count(*) FILTER (WHERE platforms.windows) AS BIGINT) AS windows_games,
       CAST(count(*) FILTER (WHERE platforms.mac) AS BIGINT) AS mac_games,
       CAST(count(*) FILTER (WHERE platforms.linux) AS BIGINT) AS linux_games
FROM listed WHERE release_year IS NOT NULL GROUP BY release_year
"""

TAG_TREND_SQL = _LISTED_DOCS + """
SELECT t.tag.tag AS tag, release_year, CAST(count(DISTINCT game_id) AS BIGINT) AS game_count,
       CAST(sum(t.tag.votes) AS BIGINT) AS total_votes
FROM listed l, unnest(l.tags) AS t(tag)
WHERE release_year IS NOT NULL AND t.tag.tag IS NOT NULL AND t.tag.tag <> ''
GROUP BY t.tag.tag, release_year
"""

CATEGORY_MIX_SQL = _LISTED_DOCS + """
, years AS (
    SELECT release_year, CAST(count(DISTINCT game_id) AS BIGINT) AS year_games
    FROM listed WHERE release_year IS NOT NULL GROUP BY release_year
),
cats AS (
    SELECT release_year, c.category, CAST(count(DISTINCT game_id) AS BIGINT) AS game_count
    FROM listed l, unnest(l.categories) AS c(category)
    WHERE release_year IS NOT NULL AND c.category IS NOT NULL AND c.category <> ''
    GROUP BY release_year, c.category
)
SELECT c.release_year, c.category, c.game_count, y.year_games, c.game_count * 100.0 / y.year_games AS share_pct
FROM cats c JOIN years y USING (release_year)
"""

PUBLISHER_CATALOGUE_SQL = _LISTED_DOCS + """
SELECT publisher, CAST(count(*) AS BIGINT) AS game_count, round(avg(share) * 100, 1) AS positive_rate_pct,
       CAST(sum(midpoint) AS BIGINT) AS total_owners,
       min(release_year) AS first_release_year, max(release_year) AS last_release_year
FROM (SELECT DISTINCT l.game_id, p.publisher, l.share, l.midpoint, l.release_year
      FROM listed l, unnest(l.publishers) AS p(publisher)
      WHERE p.publisher IS NOT NULL AND p.publisher <> '')
GROUP BY publisher
"""

GENRE_TAG_AFFINITY_SQL = _LISTED_DOCS + """
, g AS (SELECT DISTINCT game_id, x.genre_name FROM listed l, unnest(l.genres) AS x(genre_name)
        WHERE x.genre_name IS NOT NULL AND x.genre_name <> ''),
t AS (SELECT DISTINCT game_id, y.tag.tag AS tag FROM listed l, unnest(l.tags) AS y(tag)
      WHERE y.tag.tag IS NOT NULL AND y.tag.tag <> ''),
pairs AS (SELECT g.genre_name, t.tag, count(*) AS pair_games FROM g JOIN t USING (game_id) GROUP BY 1, 2),
pg AS (SELECT genre_name, count(*) AS genre_games FROM g GROUP BY 1),
pt AS (SELECT tag, count(*) AS tag_games FROM t GROUP BY 1),
n AS (SELECT count(DISTINCT game_id) AS all_games FROM listed)
SELECT p.genre_name, p.tag, CAST(p.pair_games AS BIGINT) AS game_count, CAST(pg.genre_games AS BIGINT) AS genre_games,
       CAST(pt.tag_games AS BIGINT) AS tag_games,
       (p.pair_games / pg.genre_games) / (pt.tag_games / n.all_games) AS lift
FROM pairs p JOIN pg USING (genre_name) JOIN pt USING (tag), n
"""

STUDIO_RELEASE_CADENCE_SQL = _LISTED_DOCS + """
, days AS (
    SELECT DISTINCT d.developer, l.release_date
    FROM listed l, unnest(l.developers) AS d(developer)
    WHERE d.developer IS NOT NULL AND d.developer <> '' AND l.release_date IS NOT NULL
),
gaps AS (
    SELECT developer, release_date,
           CAST(release_date - lag(release_date) OVER (PARTITION BY developer ORDER BY release_date) AS BIGINT) AS gap
    FROM days
)
SELECT developer, CAST(count(*) AS BIGINT) AS release_days,
       min(release_date) AS first_release_date, max(release_date) AS last_release_date,
       round(avg(gap), 1) AS mean_gap_days, CAST(median(gap) AS DOUBLE) AS median_gap_days,
       min(gap) AS shortest_gap_days, max(gap) AS longest_gap_days
FROM gaps GROUP BY developer HAVING count(*) >= 2
"""

SELF_PUBLISHING_SQL = _LISTED_DOCS + """
, credited AS (
    SELECT release_year, share,
           list_has_any(list_filter(developers, lambda x: x IS NOT NULL AND x <> ''),
                        list_filter(publishers, lambda x: x IS NOT NULL AND x <> '')) AS own
    FROM listed
    WHERE release_year IS NOT NULL
      AND len(list_filter(developers, lambda x: x IS NOT NULL AND x <> '')) > 0
      AND len(list_filter(publishers, lambda x: x IS NOT NULL AND x <> '')) > 0
)
SELECT release_year, CAST(count(*) AS BIGINT) AS game_count,
       CAST(count(*) FILTER (WHERE own) AS BIGINT) AS self_published_games,
       round(count(*) FILTER (WHERE own) * 100.0 / count(*), 1) AS self_published_pct,
       round(avg(share) FILTER (WHERE own) * 100, 1) AS self_published_positive_pct,
       round(avg(share) FILTER (WHERE NOT own) * 100, 1) AS other_positive_pct
FROM credited GROUP BY release_year
"""
