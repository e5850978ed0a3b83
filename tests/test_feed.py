"""Poll-feed jobs against their DuckDB statements on real and odd poll documents."""

from __future__ import annotations

import pytest

from playmart.plans import feed
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = {
    "flatten_poll_items": (feed.flatten_poll_items, feed.FLATTEN_POLL_ITEMS_SQL),
    "ingest_polls": (feed.ingest_polls, feed.INGEST_POLLS_SQL),
    "ingest_poll_credits": (feed.ingest_poll_credits, feed.INGEST_POLL_CREDITS_SQL),
    "dedup_poll_plays": (feed.dedup_poll_plays, feed.DEDUP_POLL_PLAYS_SQL),
    "explode_item_artists": (feed.explode_item_artists, feed.EXPLODE_ITEM_ARTISTS_SQL),
    "latest_n_plays": (feed.latest_n_plays, feed.LATEST_N_PLAYS_SQL),
    "day_filter_counts": (feed.day_filter_counts, feed.DAY_FILTER_COUNTS_SQL),
    "validate_polls": (feed.validate_polls, feed.VALIDATE_POLLS_SQL),
    "duplicate_poll_deliveries": (feed.duplicate_poll_deliveries, feed.DUPLICATE_POLL_DELIVERIES_SQL),
    "plays_never_landed": (feed.plays_never_landed, feed.PLAYS_NEVER_LANDED_SQL),
    "poll_gap_risk": (feed.poll_gap_risk, feed.POLL_GAP_RISK_SQL),
    "parse_play_times": (feed.parse_play_times, feed.PARSE_PLAY_TIMES_SQL),
    "parse_release_dates": (feed.parse_release_dates, feed.PARSE_RELEASE_DATES_SQL),
    "build_warehouse": (feed.build_warehouse, feed.BUILD_WAREHOUSE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_feed_job_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck_for(d), sql)
