"""Reports over document fields (developers, tags, platforms) against their
plain-SQL statements."""

from __future__ import annotations

import os

import pytest

from ludex import jobs
from ludex.plans import sql_equivalents as S
from tests.helpers import bag, duckdb_rows

CASES = {
    "developer_catalogue": S.DEVELOPER_CATALOGUE_SQL,
    "tag_popularity": S.TAG_POPULARITY_SQL,
    "platform_support": S.PLATFORM_SUPPORT_SQL,
    "tag_trend": S.TAG_TREND_SQL,
    "category_mix": S.CATEGORY_MIX_SQL,
    "publisher_catalogue": S.PUBLISHER_CATALOGUE_SQL,
    "genre_tag_affinity": S.GENRE_TAG_AFFINITY_SQL,
    "studio_release_cadence": S.STUDIO_RELEASE_CADENCE_SQL,
    "self_publishing": S.SELF_PUBLISHING_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_document_report_matches_sql(spark, name, folder):
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duckdb_rows(CASES[name], {"game_docs": os.path.join(data_dir, "game_docs.parquet")})
    assert df.columns == cols
    got = df.collect()
    assert len(got) > 0
    assert bag(got) == bag(expected)
