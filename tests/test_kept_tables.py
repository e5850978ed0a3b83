"""Tables that are kept up to date: equal to a rebuild, with untouched days left alone."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F
from playmart.operators.analytics import plays
from playmart.operators.clean import clean_artists, clean_tracks
from playmart.plans import feed, reports
from playmart.plans.history import plays_table
from playmart.schemas import TRACKS
from playmart.session import home_dir
from playmart.sources.tables import by_ranges
from tests.conftest import assert_same_rows, data_dir, duck_for


def _days(path):
    """The files of each day folder."""
    return {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if "=" in d}


def _write(df, folder, name, mode="append"):
    df.coalesce(1).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def test_plays_follow_their_source(spark, tmp_path):
    landed = spark.read.parquet(f"{data_dir('sf0.001')}/landed_plays.parquet")
    folder, late = str(tmp_path), F.col("batch_id") >= "b20241210"
    # Late rows of an early day arrive with the newest batches.
    early = landed.where(F.col("played_at").startswith("2024-11-02") & (F.xxhash64("track_id") % 2 == 0))
    _write(landed.where(~late).exceptAll(early), folder, "landed_plays")

    def stored():
        (path,) = glob.glob(f"{home_dir(spark, folder).removeprefix('file:')}/history/*/plays")
        return _days(path)

    def check():
        assert_same_rows(plays_table(spark, folder), duck_for(folder), reports.PLAYS_REPORT_SQL)

    check()
    before = stored()
    check()
    assert stored() == before  # nothing new: nothing written
    _write(landed.where(late).unionByName(early), folder, "landed_plays")
    check()
    changed = {d for d, files in stored().items() if before.get(d) != files}
    assert "played_at_date=2024-11-02" in changed and len(changed) < len(before) / 2
    _write(landed.where(F.col("listener_id") % 2 == 0), folder, "landed_plays", "overwrite")
    assert plays_table(spark, folder).where("listener_id % 2 <> 0").isEmpty()


def test_ingest_returns_only_the_polls_it_was_given(spark, tmp_path):
    docs, folder = spark.read.parquet(f"{data_dir('sf0.001')}/polls.parquet"), str(tmp_path)
    _write(docs, folder, "polls")
    everything = feed.ingest_polls(spark, folder).count(), feed.ingest_poll_credits(spark, folder).count()
    half = docs.where("listener_id % 2 = 0")
    _write(half, folder, "polls", "overwrite")
    duck = duck_for(folder)
    assert_same_rows(feed.ingest_polls(spark, folder), duck, feed.INGEST_POLLS_SQL)
    assert_same_rows(feed.ingest_poll_credits(spark, folder), duck, feed.INGEST_POLL_CREDITS_SQL)
    landing = feed.landing_dir(spark, folder)  # what landed earlier is still there
    assert (feed.read_landed_plays(spark, landing).count(), feed.read_landed_credits(spark, landing).count()) == everything


def test_plays_of_arranged_rows_need_no_other_shuffle(spark, tmp_path):
    spark.createDataFrame([], TRACKS).write.parquet(str(tmp_path / "tracks"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        arranged = by_ranges(spark.read.schema(TRACKS).parquet(str(tmp_path / "tracks")), "played_at_date", "listener_id")
        plan = plays(arranged)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
