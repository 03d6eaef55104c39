"""Tests that queries accept empty tables and days with no rows."""

import pytest

from offerlake.plans import catalog
from offerlake.sources.tables import SCHEMAS
from tests.support import collect_tuples, write_table

EXPECTED = {
    "ingest_flat_feed": [],
    "backfill_offer_lake": [],
    "index_offers": [],
    "offer_version_history": [],
    "fetch_live_feeds": [],
    "replay_page_recovery": [],
    "replay_feed_crawl": [],
    "train_chunk_models": [],
    "fit_isotonic": [],
    "scale_term_counts": [],
    "tag_pairs": [],
    "link_reposted_offers": [],
    "approx_frequent_terms": [],
    "approx_market_counts": [(None, 0, 0, 0)],
    "market_dashboard_totals": [("all", None, None, 0, 0)],
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(data_dir / f"{table_name}.parquet", table_name, [])
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_on_empty_tables(spark, empty_dir, name):
    assert collect_tuples(catalog.queries()[name](spark, empty_dir)) == EXPECTED[name]
