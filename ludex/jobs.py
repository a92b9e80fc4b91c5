"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the job's result DataFrame.

Jobs that must store tables write them under ``work_root(spark)``
(``spark.ludex.warehouse.dir`` when set, else a folder beside the session's
checkpoints), in a sub-folder named after the job, and return what they wrote.
Report jobs return lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.plans import market, staging, star, warehouse
from ludex.sources.tables import read_table, table_path, work_root


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_flat")


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_games(_flat(spark, data_dir))


def _out(spark: SparkSession, job: str) -> str:
    return f"{work_root(spark).rstrip('/')}/{job}"


# Warehouse builds -----------------------------------------------------------


def build_stg_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the listed games with a known owner range and write stg_game."""
    return warehouse.write_stg_game(spark, _flat(spark, data_dir), _out(spark, "build_stg_game"))


def _write_one(spark: SparkSession, data_dir: str, job: str, name: str) -> DataFrame:
    from ludex.sources.tables import materialize

    root = _out(spark, job)
    stg = warehouse.write_stg_game(spark, _flat(spark, data_dir), root)
    if name == "dim_game":
        df = star.dim_game(stg)
    elif name == "dim_genre":
        df = star.dim_genre(stg)
    elif name == "bridge_game_genre":
        genres = materialize(spark, star.dim_genre(stg), table_path(root, "dim_genre"))
        df = star.bridge_game_genre(stg, genres)
    elif name == "fact_game_stats":
        df = star.fact_game_stats(stg)
    else:
        raise ValueError(name)
    return materialize(spark, df, table_path(root, name))


def build_dim_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the game dimension (id, name, price, release year) from staging."""
    return _write_one(spark, data_dir, "build_dim_game", "dim_game")


def build_dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the genre dimension: distinct labels keyed 1..N in byte order."""
    return _write_one(spark, data_dir, "build_dim_genre", "dim_genre")


def build_bridge_game_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the game-to-genre bridge; a label listed twice gives two rows."""
    return _write_one(spark, data_dir, "build_bridge_game_genre", "bridge_game_genre")


def build_fact_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot fact with text-ordered dense keys and owner tiers."""
    return _write_one(spark, data_dir, "build_fact_game_stats", "fact_game_stats")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all six warehouse tables, run the 37 checks, count rows per table."""
    return warehouse.build_warehouse(spark, _flat(spark, data_dir), _out(spark, "build_warehouse"), fail_on_error=False)


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and answer the default SQL text over its tables: a sheet of all games."""
    root = _out(spark, "warehouse_sql")
    warehouse.write_warehouse(spark, _flat(spark, data_dir), root)
    return warehouse.warehouse_sql(spark, root)


def _stored_warehouse(spark: SparkSession, data_dir: str, job: str) -> dict[str, DataFrame]:
    return warehouse.write_warehouse(spark, _flat(spark, data_dir), _out(spark, job))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and report each of its 37 declared checks."""
    root = _out(spark, "quality_report")
    tables = warehouse.write_warehouse(spark, _flat(spark, data_dir), root)
    return warehouse.run_quality_report(spark, tables, root, fail_on_error=False)


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse key values that occur more than once."""
    return warehouse.unique_key_violations(_stored_warehouse(spark, data_dir, "unique_key_violations"))


def orphan_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse child keys with no parent row."""
    return warehouse.orphan_key_violations(_stored_warehouse(spark, data_dir, "orphan_key_violations"))


def missing_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged games and checked columns that hold a NULL."""
    return warehouse.missing_value_violations(_staged(spark, data_dir))


def owner_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner-range texts in staging outside the accepted list, with counts."""
    return warehouse.owner_range_violations(_staged(spark, data_dir))


def fact_with_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with their owner tier's label and bounds."""
    fact = star.fact_game_stats(_staged(spark, data_dir))
    return star.fact_with_tier(fact, star.dim_owners_tier(spark))


# Staging views ---------------------------------------------------------------


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-layer games that staging leaves out, with the first reason."""
    return staging.staging_rejects(_flat(spark, data_dir))


def reviewed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged games that have at least one review."""
    return staging.reviewed_games(_staged(spark, data_dir))


def game_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged games' genre labels unnested into (game, label) pairs."""
    return staging.genre_pairs(_staged(spark, data_dir))


def genre_labels_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre lists as comma-joined text and split back."""
    return staging.genre_labels_text(_staged(spark, data_dir))


def game_price_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged game's labelled price band."""
    return staging.game_price_buckets(_staged(spark, data_dir))


def game_owner_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged game's owner tier and owner-count midpoint."""
    return staging.game_owner_estimates(_staged(spark, data_dir))


def game_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged game's review total and positive share."""
    return staging.game_review_scores(_staged(spark, data_dir))


# Market reports ---------------------------------------------------------------


def catalog_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: staged games, genres, total reviews, mean paid price."""
    return market.catalog_kpis(_staged(spark, data_dir))


def genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged games per genre and release year, 2000-2024."""
    return market.genre_trend(_staged(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight genres with the most games in the trend."""
    return market.top_genres(market.genre_trend(_staged(spark, data_dir)))


def selected_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend rows of the default genre selection (the top eight)."""
    return market.selected_genre_trend(market.genre_trend(_staged(spark, data_dir)))


def genre_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked top ten genres by games over the trend years."""
    return market.genre_leaderboard(market.genre_trend(_staged(spark, data_dir)))


def trend_genre_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted genres of the trend, the options offered for selection."""
    return market.trend_genre_options(market.genre_trend(_staged(spark, data_dir)))


def price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reception and audience per exact paid price with enough reviewed games."""
    return market.price_points(_staged(spark, data_dir))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, reception and audience per labelled price band."""
    return market.price_bands(_staged(spark, data_dir))


def genre_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed and mean owner midpoints and games per genre."""
    return market.genre_demand(_staged(spark, data_dir))


def top_genre_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered top fifteen genres by total estimated owners."""
    return market.top_genre_demand(market.genre_demand(_staged(spark, data_dir)))


def supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games against summed owner midpoints for genres with enough games."""
    return market.supply_demand(_staged(spark, data_dir))


def price_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and mean positive share per exact price and owner tier."""
    return market.price_by_tier(_staged(spark, data_dir))


def genre_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and summed tier bounds per genre and owner tier."""
    return market.genre_by_tier(_staged(spark, data_dir))


def genre_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and reception per genre and price band."""
    return market.genre_price_bands(_staged(spark, data_dir))


def genre_year_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and summed owner midpoints per genre and release year."""
    return market.genre_year_demand(_staged(spark, data_dir))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six owner tiers with their games and review totals."""
    return market.tier_distribution(_staged(spark, data_dir))


def year_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free and paid games and mean paid price per release year."""
    return market.year_price_trend(_staged(spark, data_dir))


def genre_review_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean positive share of well-reviewed games per genre."""
    return market.genre_review_quality(_staged(spark, data_dir))


def genre_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change and share of the year's games per trend row."""
    return market.genre_growth_rates(_staged(spark, data_dir))


def genre_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of each genre's yearly game counts."""
    return market.genre_trend_slope(_staged(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of genres listed together, with shared games and overlap."""
    return market.genre_cooccurrence(_staged(spark, data_dir))


def approx_genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre trend with sketch-based distinct counts."""
    return market.approx_genre_trend(_staged(spark, data_dir))


def approx_genre_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre demand with sketch-based distinct counts."""
    return market.approx_genre_demand(_staged(spark, data_dir))


def approx_catalog_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures with sketch-based distinct counts."""
    return market.approx_catalog_kpis(_staged(spark, data_dir))


# Ingest and history -----------------------------------------------------------


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    from ludex.sources.records import read_records

    return read_records(spark, table_path(data_dir, "catalog_records"))


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_docs")


def _write_flat(spark: SparkSession, flat: DataFrame, root: str) -> DataFrame:
    """Replace the flat layer under ``root`` and record the rows written."""
    from ludex.sources.tables import materialize, replace_table_counted

    stored, written = replace_table_counted(spark, flat, table_path(root, "game_flat"))
    audit = spark.createDataFrame([("flat_rows_written", written)], "stage string, row_count bigint")
    materialize(spark, audit, table_path(root, "flatten_audit"))
    return stored


def flatten_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the document collection into the flat layer and write it."""
    from ludex.plans import flatten

    return _write_flat(spark, flatten.flatten_games(_docs(spark, data_dir)), _out(spark, "flatten_games"))


def flatten_value_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document values the flatten could not type, written as a quarantine."""
    from ludex.plans import flatten
    from ludex.sources.tables import materialize

    failures = flatten.flatten_value_failures(_docs(spark, data_dir))
    return materialize(spark, failures, table_path(_out(spark, "flatten_value_failures"), "flatten_quarantine"))


def latest_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest landed record per app key, of any JSON kind, with its version count."""
    from ludex.plans import ingest

    return ingest.latest_keyed_records(_records(spark, data_dir))


def raw_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken files and keys whose newest record is not an object."""
    from ludex.plans import ingest

    return ingest.raw_load_rejects(_records(spark, data_dir))


def ingest_catalog_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed records into the raw document layer, with rejects and audit."""
    from ludex.plans import ingest

    return ingest.ingest_catalog_dump(spark, _records(spark, data_dir), _out(spark, "ingest_catalog_dump"))


def flatten_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed records, then flatten the raw documents into the flat layer."""
    from ludex.plans import flatten, ingest

    root = _out(spark, "flatten_raw_documents")
    raw = ingest.ingest_catalog_dump(spark, _records(spark, data_dir), root)
    return _write_flat(spark, flatten.flatten_documents(raw), root)


def dump_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, positions, copies, keys, broken and non-object bodies."""
    from ludex.plans import ingest

    return ingest.dump_file_validation(_records(spark, data_dir))


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per top-level field and JSON kind among the raw documents."""
    from ludex.plans import ingest

    docs = ingest.documents_with_source(_records(spark, data_dir)).select("_id", "doc")
    return ingest.document_field_profile(docs)


def approx_daily_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed and approximate distinct app keys per dump day."""
    from ludex.plans import ingest

    return ingest.approx_daily_key_counts(_records(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts along the ingest: source records and keys, documents, flat rows."""
    from ludex.plans import refresh

    return refresh.load_audit(_records(spark, data_dir))


def record_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed versions that introduce or change each app key."""
    from ludex.plans import history

    return history.record_change_log(_records(spark, data_dir))


def catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer as it stood after the latest dump day, written to its own place."""
    from ludex.plans import history

    return history.write_catalog_as_of(spark, _records(spark, data_dir), _out(spark, "catalog_as_of"))


def merge_new_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw layer from early landings, then merge the later ones in place."""
    from ludex.plans import history

    return history.merge_new_dumps(spark, _records(spark, data_dir), _out(spark, "merge_new_dumps"))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the document collection, rebuild and check the warehouse; stage counts."""
    from ludex.plans import refresh

    return refresh.refresh_warehouse(spark, _docs(spark, data_dir), _out(spark, "refresh_warehouse"), fail_on_error=False)


def daily_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily run from landed records; counts per stage."""
    from ludex.plans import refresh

    return refresh.daily_catalog_refresh(
        spark, _records(spark, data_dir), _out(spark, "daily_catalog_refresh"), fail_on_error=False
    )


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dashboard dataset from one stored staging table."""
    from ludex.plans import refresh

    return refresh.dashboard_datasets(spark, _flat(spark, data_dir), _out(spark, "dashboard_datasets"))


# Timelines ---------------------------------------------------------------------


def _daily_states(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    from ludex.plans import timeline

    return timeline.write_daily_states(spark, _records(spark, data_dir), _out(spark, job))


def build_game_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the game dimension's history: a row per period with the same name, price and release year."""
    from ludex.plans import timeline
    from ludex.sources.tables import materialize

    states = _daily_states(spark, data_dir, "build_game_history")
    return materialize(spark, timeline.game_history(states), table_path(_out(spark, "build_game_history"), "game_history"))


def build_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each month's fact rows: tier, review counts and reviews gained per game."""
    from ludex.plans import timeline

    states = _daily_states(spark, data_dir, "build_monthly_snapshots")
    snapshots = timeline.monthly_snapshots(states, timeline.last_dump_month(_records(spark, data_dir)))
    return timeline.write_monthly_snapshots(snapshots, table_path(_out(spark, "build_monthly_snapshots"), "monthly_snapshots"))


def price_cut_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price cuts with the reviews gained per day during each and before it."""
    from ludex.plans import timeline

    return timeline.price_cut_effects(_daily_states(spark, data_dir, "price_cut_effects"))


def launch_price_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast reviews grew and how good they were, per band of prices at launch."""
    from ludex.plans import timeline

    return timeline.launch_price_outcomes(_daily_states(spark, data_dir, "launch_price_outcomes"))


def update_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the first half of the dump days, then bring it up to date with the others.

    Games and genres keep their keys; returns the updated fact with each game's genre keys."""
    from ludex.plans import update
    from ludex.sources.tables import new_scratch_dir

    # a warehouse of its own, as keys given in earlier runs would go on
    records, root = _records(spark, data_dir), new_scratch_dir(spark, "updated-warehouse")
    early = update.dumped_until(update.middle_dump_day(records))
    update.update_warehouse(spark, records.where(early), root, "first", fail_on_error=False)
    return update.update_warehouse(spark, records.where(~early), root, "later", fail_on_error=False)


def explain_genre_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each genre's figures moved between the middle dump day and the latest."""
    from pyspark.sql import functions as F

    from ludex.functions.columns import dump_day
    from ludex.plans import changes, update

    records = _records(spark, data_dir)
    latest = records.agg(F.max(dump_day("dump_file"))).first()[0]
    return changes.explain_genre_changes(records, update.middle_dump_day(records), latest)


def dump_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump day and field: the share of records that lack it, and whether that is far above the usual."""
    from ludex.plans import gaps

    return gaps.dump_drift_report(_records(spark, data_dir))


def fill_missing_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat layer with fields that a game's newest record lacks taken from older ones."""
    from ludex.plans import gaps
    from ludex.sources.tables import materialize

    filled = gaps.fill_missing_from_history(_records(spark, data_dir))
    return materialize(spark, filled, table_path(_out(spark, "fill_missing_from_history"), "game_flat"))


# Games against each other --------------------------------------------------------


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games that are listed under more than one app key, in groups."""
    from ludex.plans import ingest, matching

    return matching.duplicate_listings(ingest.ingest_catalog_dump(spark, _records(spark, data_dir), _out(spark, "duplicate_listings")))


def similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten closest competitors of every listed game by user tags."""
    from ludex.plans import matching

    return matching.similar_games(_docs(spark, data_dir))


def search_games(spark: SparkSession, data_dir: str, pitch: str | None = None, k: int = 20) -> DataFrame:
    """Store a searchable form of all descriptions and answer a pitch from it, by default the first game's description."""
    from ludex.plans import search

    docs, root = _docs(spark, data_dir), _out(spark, "search_games")
    search.build_search_index(spark, docs, root)
    return search.search_games(spark, root, search.first_description(docs) if pitch is None else pitch, k)


def launch_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many games of its genres came out around each game's launch, and how many of them drew more players."""
    from ludex.plans import rivals

    return rivals.launch_rivals(_staged(spark, data_dir))


# Decisions ------------------------------------------------------------------------


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write games, reviews and owners for every combination of genre, year, tier and price band."""
    from ludex.sources.tables import materialize

    return materialize(spark, market.market_cube(_staged(spark, data_dir)), table_path(_out(spark, "market_cube"), "market_cube"))


def genre_decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: growth, owners per game, the best launch price and a verdict."""
    return market.genre_decision_report(_staged(spark, data_dir))


def genre_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each genre's players are in the hands of few publishers."""
    from ludex.plans import catalogue

    return catalogue.genre_concentration(_docs(spark, data_dir))


def market_niches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of up to three user tags, and whether they draw more players per game than their parts."""
    from ludex.plans import catalogue

    return catalogue.market_niches(_docs(spark, data_dir))


def trace_landed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each landed key got towards the warehouse, and why it went no further."""
    from ludex.plans import lineage

    return lineage.trace_landed_games(_records(spark, data_dir))


def launch_audience_model(spark: SparkSession, data_dir: str, split_year: int = 2024) -> DataFrame:
    """Learn owner tiers from games released before ``split_year``, predict the later ones and report how often it is right.

    The model and the report are stored beside each other."""
    from ludex.functions.columns import owners_tier
    from ludex.plans import audience
    from ludex.sources.tables import materialize

    root = _out(spark, "launch_audience_model")
    learnt, later = audience.split_by_release(_staged(spark, data_dir), split_year)
    model = audience.train_audience_model(learnt)
    model.write().overwrite().save(f"{root}/model")
    truth = later.select("game_id", owners_tier("estimated_owners").alias("tier_id"))
    predicted = materialize(spark, truth.join(audience.predict_audience(model, later), "game_id"), table_path(root, "predictions"))
    materialize(spark, audience.prediction_report(predicted, learnt), table_path(root, "prediction_report"))
    return predicted


# Document-collection reports ---------------------------------------------------


def developer_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, reception, audience and active years per developer."""
    from ludex.plans import catalogue

    return catalogue.developer_catalogue(_docs(spark, data_dir))


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and votes per user tag."""
    from ludex.plans import catalogue

    return catalogue.tag_popularity(_docs(spark, data_dir))


def platform_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged games per release year and how many support each system."""
    from ludex.plans import catalogue

    return catalogue.platform_support(_docs(spark, data_dir))


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed versions whose price changed, with old and new price."""
    from ludex.plans import history

    return history.price_change_history(_records(spark, data_dir))


def delisting_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed versions in which a game's name gained the delisted marker."""
    from ludex.plans import history

    return history.delisting_log(_records(spark, data_dir))


def owner_range_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed versions whose owner range moved, with old and new tier."""
    from ludex.plans import history

    return history.owner_range_changes(_records(spark, data_dir))


def tag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and votes per user tag and release year."""
    from ludex.plans import catalogue

    return catalogue.tag_trend(_docs(spark, data_dir))


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games per store category and release year, with their share of the year."""
    from ludex.plans import catalogue

    return catalogue.category_mix(_docs(spark, data_dir))


def publisher_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, reception, audience and active years per publisher."""
    from ludex.plans import catalogue

    return catalogue.publisher_catalogue(_docs(spark, data_dir))


def genre_tag_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games per genre and user tag with the tag's lift within the genre."""
    from ludex.plans import catalogue

    return catalogue.genre_tag_affinity(_docs(spark, data_dir))


def self_publishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year, how many credited games are self-published and how
    their reception compares with the other games."""
    from ludex.plans import catalogue

    return catalogue.self_publishing(_docs(spark, data_dir))


def studio_release_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in days between each developer's consecutive release dates."""
    from ludex.plans import catalogue

    return catalogue.studio_release_cadence(_docs(spark, data_dir))
