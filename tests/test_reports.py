"""Reports over plays, checked against their DuckDB statements on real and odd tables."""

from __future__ import annotations

import re

import pytest

from playmart.operators import analytics
from playmart.plans import reports
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = {
    "plays": (reports.plays, reports.PLAYS_REPORT_SQL),
    "top_tracks": (reports.top_tracks, reports.TOP_TRACKS_SQL),
    "top_artists": (reports.top_artists, reports.TOP_ARTISTS_SQL),
    "top_tracks_per_listener": (reports.top_tracks_per_listener, reports.TOP_TRACKS_PER_LISTENER_SQL),
    "top_artists_per_listener": (reports.top_artists_per_listener, reports.TOP_ARTISTS_PER_LISTENER_SQL),
    "listening_patterns": (reports.listening_patterns, reports.LISTENING_PATTERNS_SQL),
    "listening_patterns_per_listener": (
        reports.listening_patterns_per_listener, reports.LISTENING_PATTERNS_PER_LISTENER_SQL,
    ),
    "daily_listening": (reports.daily_listening, reports.DAILY_LISTENING_SQL),
    "weekly_listening": (reports.weekly_listening, reports.WEEKLY_LISTENING_SQL),
    "monthly_listening": (reports.monthly_listening, reports.MONTHLY_LISTENING_SQL),
    "listening_kpis": (reports.listening_kpis, reports.LISTENING_KPIS_SQL),
    "listener_kpis": (reports.listener_kpis, reports.LISTENER_KPIS_SQL),
    "context_breakdown": (reports.context_breakdown, reports.CONTEXT_BREAKDOWN_SQL),
    "plays_by_release_year": (reports.plays_by_release_year, reports.PLAYS_BY_RELEASE_YEAR_SQL),
    "weekend_vs_weekday": (reports.weekend_vs_weekday, reports.WEEKEND_VS_WEEKDAY_SQL),
    "track_popularity_history": (reports.track_popularity_history, reports.TRACK_POPULARITY_HISTORY_SQL),
    "listening_sessions": (reports.listening_sessions, reports.LISTENING_SESSIONS_SQL),
    "featured_artist_plays": (reports.featured_artist_plays, reports.FEATURED_ARTIST_PLAYS_SQL),
    "repeat_listens": (reports.repeat_listens, reports.REPEAT_LISTENS_SQL),
    "weekly_discovery": (reports.weekly_discovery, reports.WEEKLY_DISCOVERY_SQL),
    "related_artists": (reports.related_artists, reports.RELATED_ARTISTS_SQL),
    "top_albums": (reports.top_albums, reports.TOP_ALBUMS_SQL),
    "recommend_tracks": (reports.recommend_tracks, reports.RECOMMEND_TRACKS_SQL),
    "track_versions": (reports.track_versions, reports.TRACK_VERSIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck_for(d), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_kpis_within_bounds(spark, folder):
    d = data_dir(folder)
    con = duck_for(d)
    got = reports.approx_listening_kpis(spark, d).collect()[0]
    exact = con.execute(reports.LISTENING_KPIS_SQL).fetchone()
    plays, listeners, tracks, leads, albums = exact[:5]
    assert got["plays"] == plays
    for est, true in [
        (got["approx_listeners"], listeners), (got["approx_tracks"], tracks),
        (got["approx_lead_artists"], leads), (got["approx_albums"], albums),
    ]:
        assert abs(est - true) <= max(0.05 * true, 1)
    durations = [r[0] for r in con.execute(
        reports.with_plays("SELECT duration_ms FROM plays WHERE duration_ms IS NOT NULL ORDER BY 1")
    ).fetchall()]
    n = len(durations)
    for value, q in [(got["median_duration_ms"], 0.5), (got["p90_duration_ms"], 0.9)]:
        ranks = [i for i, x in enumerate(durations) if x == value]
        assert ranks, value
        target = q * (n - 1)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_daily_distinct_within_bounds(spark, folder):
    d = data_dir(folder)
    exact = {
        r[0]: r for r in duck_for(d).execute(reports.DAILY_LISTENING_SQL).fetchall()
    }
    got = reports.approx_daily_distinct_tracks(spark, d).collect()
    assert len(got) == len(exact)
    for row in got:
        day, plays, listeners, tracks, _ = exact[row["played_at_date"]]
        assert row["plays"] == plays
        for est, true in [(row["approx_tracks"], tracks), (row["approx_listeners"], listeners)]:
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_sessions_across_midnight(spark):
    import datetime as dt

    from playmart.operators import analytics

    # Made-up plays: one session from 23:50 over midnight, a 31-minute gap, a
    # play in the same second, and a second listener.
    t = dt.datetime
    rows = [
        (1, "a", t(2024, 12, 1, 23, 50), 1000), (1, "b", t(2024, 12, 2, 0, 10), 1000),
        (1, "c", t(2024, 12, 2, 0, 41), 1000), (1, "d", t(2024, 12, 2, 0, 41), None),
        (1, "e", t(2024, 12, 3, 9, 0), 1000), (2, "a", t(2024, 12, 2, 0, 5), 500),
    ]
    plays = spark.createDataFrame(rows, "listener_id BIGINT, track_id STRING, played_at TIMESTAMP_NTZ, duration_ms INT")
    plays = plays.withColumn("played_at_date", plays.played_at.cast("date"))
    got = sorted(
        (r["listener_id"], r["session_id"], r["plays"], r["total_duration_ms"])
        for r in analytics.listening_sessions(plays).collect()
    )
    assert got == [(1, 1, 2, 2000), (1, 2, 2, 1000), (1, 3, 1, 1000), (2, 1, 1, 500)]
