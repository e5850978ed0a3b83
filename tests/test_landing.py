"""CSV landing folders: lossless text, fixed schema, stray files, missing folders."""

from __future__ import annotations

import datetime as dt
import os

from playmart.plans.feed import CREDIT_FILES, land_polls, read_landed_credits, read_landed_plays
from playmart.schemas import LANDED_CREDITS, POLL
from playmart.sources import tables
from tests.fixtures import _item


def _credits(spark, rows):
    return spark.createDataFrame(rows, LANDED_CREDITS)


def _poll(poll_id, listener, *tracks):
    at = dt.datetime(2024, 12, 1, 5, 30, tzinfo=dt.timezone.utc)
    return (poll_id, listener, at, [_item(t, "2024-12-01T04:00:00Z", 50, None) for t in tracks])


def test_landing_a_poll_again_replaces_only_its_rows(spark, tmp_path):
    # Made-up polls of one second, two of them of one listener.
    landing = str(tmp_path / "landing")
    land_polls(spark.createDataFrame([_poll(1, 1, "t1"), _poll(2, 2, "t2"), _poll(3, 1, "t4")], POLL), landing)
    land_polls(spark.createDataFrame([_poll(1, 1, "t3", "t2"), _poll(1, 1, "t3", "t2")], POLL), landing)
    got = sorted((r["listener_id"], r["track_id"]) for r in read_landed_plays(spark, landing).collect())
    assert got == [(1, "t2"), (1, "t3"), (1, "t4"), (2, "t2")]
    assert os.listdir(f"{landing}/plays").count("batch_id=b20241201_053000") == 1
    credits = read_landed_credits(spark, landing)
    assert credits.select("track_id").distinct().count() == 3 and credits.count() == credits.distinct().count()


def test_empty_tables_need_no_task(spark):
    empty = tables.empty_table(spark, CREDIT_FILES)
    assert empty.rdd.getNumPartitions() == 0 and empty.schema == spark.createDataFrame([], CREDIT_FILES).schema
