"""The hand-made feed through landing, cleaning, the star schema and reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from playmart.operators import analytics, clean, ingest, quality
from playmart.plans.feed import land_polls, read_landed_credits, read_landed_plays
from playmart.schemas import POLL
from tests.fixtures import _item, golden_polls


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    landing = str(tmp_path_factory.mktemp("golden") / "landing")
    land_polls(golden_polls(spark), landing)
    landed = read_landed_plays(spark, landing, typed=False)
    credits = read_landed_credits(spark, landing)
    tracks = clean.clean_tracks(landed).cache()
    artists = clean.clean_artists(credits).cache()
    return {"landing": landing, "landed": landed, "credits": credits, "tracks": tracks, "artists": artists}


def test_landing(golden):
    batches = [d for d in os.listdir(golden["landing"] + "/plays") if d.startswith("batch_id=")]
    assert len(batches) == 4
    assert golden["landed"].count() == 10
    assert golden["credits"].count() == 12


def test_local_midnight_and_offsets(golden):
    times = {r["played_at"].isoformat() for r in golden["tracks"].select("played_at").collect()}
    assert "2024-10-25T00:00:00" in times          # 18:30:00Z is local midnight
    assert "2024-10-25T13:30:00" in times          # 10:00:00.5+02:00, fraction cut
    assert not any(t.startswith("2024-10-24") for t in times)


def test_profile_and_reports(golden):
    counts = quality.explicit_counts(golden["tracks"]).collect()[0]
    assert (counts["explicit_named"], counts["explicit_flagged"]) == (2, 2)
    plays = analytics.plays(golden["tracks"])
    assert plays.count() == 7
    assert plays.agg(F.sum("duration_ms")).collect()[0][0] == 1_280_000
    top = [(r["album_artist_id"], r["play_count"]) for r in analytics.top_artists(plays).collect()]
    assert top == [("a1", 4), ("a3", 2), ("a2", 1)]
    gamma = plays.filter(F.col("track_id") == "t3").collect()
    assert len(gamma) == 1 and gamma[0]["popularity"] == 71


def test_landing_rerun_replaces(spark, golden):
    land_polls(golden_polls(spark), golden["landing"])
    assert read_landed_plays(spark, golden["landing"]).count() == 10
    assert read_landed_credits(spark, golden["landing"]).count() == 12


def test_same_day_rule_per_poll(spark):
    counts = ingest.day_filter_counts(golden_polls(spark)).collect()
    assert {r["poll_id"]: (r["items"], r["kept"], r["stale"], r["later"], r["invalid"]) for r in counts} == {
        1: (4, 3, 1, 0, 0), 2: (3, 3, 0, 0, 0), 3: (4, 3, 1, 0, 0), 4: (1, 0, 1, 0, 0), 5: (1, 1, 0, 0, 0),
    }


def test_lost_plays_and_gaps(spark):
    lost = ingest.plays_never_landed(golden_polls(spark)).collect()
    assert {(r["track_id"], r["local_date"].isoformat()) for r in lost} == {("t1", "2024-10-24"), ("t1", "2024-10-25")}
    gaps = ingest.poll_gap_risk(golden_polls(spark), page_size=1).collect()
    assert {(r["poll_id"], r["previous_poll_id"]) for r in gaps} == {(3, 2), (5, 4)}


def test_newest_items_of_each_poll(spark):
    newest = ingest.latest_plays(golden_polls(spark), 2).collect()
    assert {(r["poll_id"], r["rank"]): r["track_id"] for r in newest} == {
        (1, 1): "t3", (1, 2): "t2", (2, 1): "t4", (2, 2): "t3", (3, 1): "t6", (3, 2): "t5", (4, 1): "t5", (5, 1): "t1",
    }


def test_failures_are_set_aside_and_the_rest_passes(spark):
    # Made-up responses: a failed one, and one with an unreadable time and a missing id.
    nameless = _item("t2", "2024-10-25T03:00:00Z", 1, None)
    nameless["track"]["id"] = None
    when = dt.datetime(2024, 10, 25, 5, tzinfo=dt.timezone.utc)
    items = [_item("t1", "yesterday", 1, None), nameless, _item("t3", "2024-10-25T04:00:00Z", 1, None)]
    polls = spark.createDataFrame([(1, 1, when, None), (2, 1, when, items), (3, 1, when, [])], POLL)
    failures = {(r["poll_id"], r["item_pos"], r["reason"]) for r in ingest.poll_failures(polls).collect()}
    assert failures == {(1, None, "missing_items"), (2, 1, "invalid_played_at"), (2, 2, "missing_track_id")}
    passing = ingest.passing_items(polls)
    assert ingest.poll_failures(passing).isEmpty()
    assert [r["track_id"] for r in ingest.ingest_plays(passing).collect()] == ["t3"]


def test_trends_and_headline_figures(golden):
    plays = analytics.plays(golden["tracks"]).cache()
    assert analytics.listening_kpis(plays).first().asDict() == {
        "plays": 7, "listeners": 1, "distinct_tracks": 6, "distinct_lead_artists": 3, "distinct_albums": 3,
        "total_duration_ms": 1_280_000, "explicit_plays": 2,
    }
    daily = analytics.daily_listening(plays).collect()
    assert {r["played_at_date"].isoformat(): tuple(r)[1:] for r in daily} == {
        "2024-10-25": (4, 1, 4, 830_000), "2024-10-26": (2, 1, 2, 250_000), "2024-12-30": (1, 1, 1, 200_000),
    }
    weekly = analytics.weekly_listening(plays).collect()
    assert {r["week_start"].isoformat(): tuple(r)[1:] for r in weekly} == {
        "2024-10-21": (43, 6, 1, 1_080_000), "2024-12-30": (1, 1, 1, 200_000),
    }
    monthly = analytics.monthly_listening(plays).collect()
    assert {tuple(r) for r in monthly} == {(2024, 10, 6, 1, 1_080_000), (2024, 12, 1, 1, 200_000)}
    assert [(r["track_id"], r["play_count"]) for r in analytics.top_tracks(plays, 2).collect()] == [("t1", 2), ("t2", 1)]
