"""Merging new landed batches equals a full rebuild, whatever the order or repeats."""

from __future__ import annotations

import os

from playmart.operators.clean import clean_tracks
from playmart.operators.incremental import merge_new_batches, merge_rows, pending_days, read_tracks, rebuild_tracks
from playmart.schemas import LANDED_PLAYS
from playmart.session import checkpoint_root
from playmart.sources.tables import conform
from tests.conftest import normalized


def _row(track, played_at, popularity, batch, listener=1, release="2001-02-03"):
    return (
        track, f"Name {track}", "a1", "Artist", 1000, False, popularity, 1, played_at,
        f"https://music.example/track/{track}", "https://music.example/artist/a1", "al1", "Album",
        release, 10, "https://music.example/album/al1", "playlist", None, listener, batch,
    )


def _landed(spark):
    # Made-up landed rows: repeats across batches, a changed popularity, two
    # plays in one second, an unparsable time and an unparsable date.
    rows = [
        _row("t1", "2024-11-30 10:00:00.100000+05:30", 50, "b20241130_053000"),
        _row("t2", "2024-11-30 11:00:00+05:30", 40, "b20241130_053000"),
        _row("t1", "2024-11-30 10:00:00.100000+05:30", 50, "b20241202_053000"),   # exact repeat
        _row("t1", "2024-11-30 10:00:00.100000+05:30", 51, "b20241202_053000"),   # new popularity
        _row("t1", "2024-11-30 10:00:00.900000+05:30", 50, "b20241202_053000"),   # same second
        _row("t3", "not a time", 10, "b20241202_053000"),
        _row("t4", "2024-12-02 09:00:00+05:30", 10, "b20241203_053000", release="2023-02-30"),
        _row("t4", "2024-12-02 09:00:00+05:30", 10, "b20241203_053000", release="2023-02-30"),
    ]
    return spark.createDataFrame(rows, LANDED_PLAYS)


def test_merges_equal_full_rebuild(spark, tmp_path):
    landed = _landed(spark)
    store = str(tmp_path / "tracks")
    assert merge_new_batches(landed.filter("batch_id < 'b20241201_000000'"), store) == 1
    assert read_tracks(spark, store).count() == 2
    merge_new_batches(landed.filter("batch_id < 'b20241203_000000'"), store)
    assert merge_new_batches(landed.filter("batch_id < 'b20241203_000000'"), store) == 0
    merge_new_batches(landed, store)
    assert merge_new_batches(landed, store) == 0
    assert normalized(read_tracks(spark, store).collect()) == normalized(clean_tracks(landed).collect())


def test_batch_offered_again_after_a_stop_adds_nothing(spark, tmp_path):
    landed = _landed(spark)
    store = str(tmp_path / "tracks")
    merge_new_batches(landed, store)
    # A stop between appending rows and recording the batch: forget the ledger.
    ledger_less = str(tmp_path / "again")
    spark.read.parquet(f"{store}/rows").write.partitionBy("played_at_date").parquet(f"{ledger_less}/rows")
    merge_new_batches(landed, ledger_less)
    assert normalized(read_tracks(spark, ledger_less).collect()) == normalized(clean_tracks(landed).collect())


def test_order_of_arrival_does_not_matter(spark, tmp_path):
    landed = _landed(spark)
    store = str(tmp_path / "tracks")
    merge_new_batches(landed.filter("batch_id = 'b20241203_053000'"), store)
    merge_new_batches(landed.filter("batch_id = 'b20241202_053000'"), store)
    merge_new_batches(landed, store)
    assert normalized(read_tracks(spark, store).collect()) == normalized(clean_tracks(landed).collect())


def test_rows_landing_later_in_a_merged_batch_are_added(spark, tmp_path):
    rows = [_row(f"t{i}", "2024-11-30 10:00:00+05:30", 50, "b20241130_053000", listener=i % 5) for i in range(20)]
    landed = spark.createDataFrame(rows, LANDED_PLAYS)
    store = str(tmp_path / "tracks")
    merge_new_batches(landed.filter("listener_id = 0"), store)
    assert merge_new_batches(landed, store) == 4
    assert normalized(read_tracks(spark, store).collect()) == normalized(clean_tracks(landed).collect())


def test_batches_merge_into_the_table_that_the_cleaning_saves(spark, tmp_path):
    landed = _landed(spark)
    store = str(tmp_path / "tracks")
    for _ in range(2):  # a rerun replaces the table
        first = rebuild_tracks(landed.filter("batch_id < 'b20241202'"), store)
    assert first.count() == 2
    merge_new_batches(landed, store)
    assert normalized(read_tracks(spark, store).collect()) == normalized(clean_tracks(landed).collect())


def test_first_merge_writes_the_rows_once(spark, tmp_path):
    # A made-up play that two batches landed.
    row = {"track_id": "t", "played_at": "2024-10-25 08:30:00.123000+05:30", "listener_id": 1}
    landing = str(tmp_path / "landed")
    conform(spark.createDataFrame([{**row, "batch_id": b} for b in ("b1", "b2")]), LANDED_PLAYS).write.parquet(landing)
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    merge_rows(spark.read.parquet(landing), str(tmp_path / "store"))
    assert read_tracks(spark, str(tmp_path / "store")).count() == 1
    assert [str(d) for d in pending_days(spark, str(tmp_path / "store"))] == ["2024-10-25"]
    assert (set(os.listdir(root)) if os.path.isdir(root) else set()) == before
