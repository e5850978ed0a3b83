"""Streaming jobs over hand-made polls equal their batch forms across restarts."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from playmart.plans.feed import read_landed_plays
from playmart.schemas import POLL
from playmart.streaming import (
    dedup,
    landed_rows,
    read_distinct_rows,
)
from playmart.streaming.dedup import add_new_rows, stored_days
from tests.fixtures import _item

UTC = dt.timezone.utc


def _poll(poll_id, listener, polled_at, items):
    return (poll_id, listener, dt.datetime.fromisoformat(polled_at).replace(tzinfo=UTC), items)


def _arrivals():
    """Three arrival chunks of made-up polls: overlap, a changed popularity,
    a poll two weeks late, a redelivery and a failed response."""
    first = [
        _poll(1, 1, "2024-12-01T05:30:00", [
            _item("t1", "2024-12-01T04:00:00.100Z", 50, "playlist"),
            _item("t2", "2024-12-01T03:00:00Z", 60, None),
        ]),
        _poll(2, 2, "2024-12-01T05:30:00", [_item("t4", "2024-12-01T01:00:00Z", 40, "album")]),
    ]
    second = [
        _poll(3, 1, "2024-12-01T12:30:00", [
            _item("t3", "2024-12-01T10:00:00Z", 70, "album"),
            _item("t1", "2024-12-01T04:00:00.100Z", 55, "playlist"),   # same play, higher popularity
            _item("t2", "2024-12-01T03:00:00Z", 60, None),             # overlap
        ]),
        _poll(4, 1, "2024-12-15T05:30:00", [_item("t5", "2024-12-15T02:00:00Z", 30, None)]),
        _poll(5, 2, "2024-12-15T05:30:00", None),
    ]
    third = [
        _poll(6, 2, "2024-12-01T12:30:00", [                            # two weeks late
            _item("t4", "2024-12-01T01:00:00Z", 41, "album"),
            _item("t6", "2024-12-01T11:00:00Z", 5, None),
        ]),
        _poll(1, 1, "2024-12-01T05:30:00", [                            # redelivered
            _item("t1", "2024-12-01T04:00:00.100Z", 50, "playlist"),
            _item("t2", "2024-12-01T03:00:00Z", 60, None),
        ]),
    ]
    return [first, second, third]


def _all_polls(spark):
    return spark.createDataFrame([p for chunk in _arrivals() for p in chunk], POLL)


def test_micro_batches_open_only_their_own_days(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = landed_rows(_all_polls(spark))
    days = add_new_rows(rows, 0, store)
    assert sorted(d.isoformat() for d in days) == ["2024-12-01", "2024-12-15"]
    read = stored_days(rows, store, [dt.date(2024, 12, 15), dt.date(2024, 12, 16)])
    assert all("local_date=2024-12-15" in f for f in read.inputFiles()) and read.count() == 1
    assert stored_days(rows, store, [dt.date(2024, 12, 16)]) is None


def test_many_micro_batches_leave_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dedup, "SLOTS", 3)
    store = tmp_path / "store"
    rows = landed_rows(_all_polls(spark)).limit(1).cache()

    def arriving(epoch):  # a new play, one of the micro-batch before, and now and then one of another day
        made = [rows.withColumn("track_id", F.lit(f"t{n}")) for n in (epoch, max(epoch - 1, 0))]
        if epoch % 4 == 0:
            made.append(made[0].withColumn("played_at", F.col("played_at") - F.expr("interval 3 days")))
        return functools.reduce(DataFrame.unionByName, made)

    for epoch in range(14):
        add_new_rows(arriving(epoch), epoch, str(store))
        if epoch % 3 == 1:  # replayed after a crash
            add_new_rows(arriving(epoch), epoch, str(store))
        got = sorted(r["track_id"] for r in read_distinct_rows(spark, str(store)).collect())
        assert got == sorted([f"t{n}" for n in range(epoch + 1)] + [f"t{n}" for n in range(0, epoch + 1, 4)])
    days = list(store.glob("local_date=*"))
    assert len(days) == 2 and all(len(list(d.glob("slot=*"))) <= 5 for d in days)


def test_overlap_is_removed_with_one_shuffle(spark):
    # Made-up rows: a play found twice, once of them in the store, and a new one.
    rows = [("2024-12-01", 1, "t1", True), ("2024-12-01", 1, "t1", False), ("2024-12-01", 2, None, False)]
    found = spark.createDataFrame(rows, "local_date STRING, listener_id BIGINT, track_id STRING, stored BOOLEAN")
    once = dedup._once(found, found.columns[:3])
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r["listener_id"], r["stored"]) for r in once.collect()) == [(1, True), (2, False)]
