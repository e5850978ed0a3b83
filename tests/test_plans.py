"""Physical plans: no Python in the DataFrame jobs, pruned scans, split hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart.operators import analytics
from playmart.plans import feed, reports, warehouse
from tests.conftest import data_dir

LAZY_JOBS = [
    reports.plays, reports.top_tracks, reports.top_artists, reports.top_tracks_per_listener,
    reports.top_artists_per_listener, reports.listening_patterns, reports.daily_listening,
    reports.weekly_listening, reports.monthly_listening, reports.listening_kpis, reports.listener_kpis,
    reports.context_breakdown, reports.plays_by_release_year, reports.weekend_vs_weekday,
    reports.approx_listening_kpis, reports.approx_daily_distinct_tracks, reports.listening_sessions,
    reports.featured_artist_plays, reports.repeat_listens, reports.weekly_discovery, reports.top_albums,
    reports.track_popularity_history, reports.recommend_tracks,
    warehouse.stage_dates, warehouse.dim_album_per_play, warehouse.friday_dates,
    warehouse.column_profile, warehouse.explicit_counts, warehouse.preview_tracks,
    feed.flatten_poll_items, feed.explode_item_artists, feed.latest_n_plays, feed.day_filter_counts,
    feed.plays_never_landed, feed.poll_gap_risk, feed.duplicate_poll_deliveries,
    feed.parse_play_times, feed.parse_release_dates, feed.dedup_poll_plays,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_report_scan_reads_only_needed_columns(spark):
    plan = _formatted(reports.top_artists(spark, data_dir("sf0.001")))
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert sorted(c.split(":")[0] for c in read.split(",")) == sorted(
        ["album_artist_id", "album_artist_name", "duration_ms"]
    )


def test_duplicate_deliveries_never_read_items(spark):
    plan = _formatted(feed.duplicate_poll_deliveries(spark, data_dir("sf0.001")))
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert sorted(c.split(":")[0] for c in read.split(",")) == ["listener_id", "poll_id", "polled_at"]


def test_artist_pairs_are_counted_by_number(spark):
    # Made-up plays: ids as long as real ones, which every pair would carry twice.
    plays = spark.range(400).select(
        (F.col("id") % 4).alias("listener_id"), F.lit("2024-10-25").cast("date").alias("played_at_date"),
        F.format_string("artist-with-a-long-id-%03d", F.col("id") % 30).alias("album_artist_id"),
        F.lit("Artist").alias("album_artist_name"),
    )
    related = analytics.related_artists(plays)
    counted = [line for line in _formatted(related).splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert any("number" in line and "related" in line for line in counted), counted
    assert not any("related_artist_id" in line for line in counted), counted
    first = related.where("album_artist_id = 'artist-with-a-long-id-000'").orderBy("rank").collect()
    # Artists of odd and of even numbers are heard by different listeners; ties go to the smaller id.
    assert [r["related_artist_id"][-3:] for r in first] == [f"{i:03d}" for i in range(2, 22, 2)]
