"""Readers and table helpers: JSON poll documents, link lists, typed tables, unions."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from playmart.operators import ingest, quality
from playmart.schemas import TRACKS
from playmart.sources import conform, read_polls, union_batches
from tests.conftest import normalized
from tests.fixtures import golden_polls


def test_json_poll_documents_ingest_like_parquet(spark, tmp_path):
    polls = golden_polls(spark)
    path = tmp_path / "polls.json"
    with open(path, "w") as fh:
        for row in polls.collect():
            doc = row.asDict(recursive=True)
            doc["polled_at"] = doc["polled_at"].isoformat()
            fh.write(json.dumps(doc) + "\n")
    from_json = ingest.ingest_plays(read_polls(spark, str(path), fmt="json"))
    assert normalized(from_json.collect()) == normalized(ingest.ingest_plays(polls).collect())


def test_conform_casts_and_orders(spark):
    df = spark.createDataFrame([("2024-10-25", "t1", "5")], "played_at_date STRING, track_id STRING, popularity STRING")
    out = conform(df, TRACKS)
    assert out.columns[:3] == ["track_id", "track_name", "album_artist_id"]
    row = out.collect()[0]
    assert row["popularity"] == 5 and row["track_name"] is None
    assert str(row["played_at_date"]) == "2024-10-25"


def test_union_by_name_fills_gaps(spark):
    a = spark.createDataFrame([("t1", 1)], "track_id STRING, n INT")
    b = spark.createDataFrame([(2, "t2", "x")], "n INT, track_id STRING, extra STRING")
    rows = sorted(tuple(r) for r in union_batches([a, b, a]).collect())
    assert rows == [("t1", 1, None), ("t1", 1, None), ("t2", 2, "x")]


def test_mask_and_distinct_rows(spark):
    df = spark.createDataFrame(
        [("t1", True), ("t2", False), ("t3", None), ("t3", None)], "track_name STRING, explicit BOOLEAN"
    )
    masked = quality.mask_where(df, F.col("explicit") == F.lit(True), ["track_name"])
    assert [r["track_name"] for r in masked.collect()] == ["t1", None, None, None]
    assert quality.count_distinct_rows(df).collect()[0][0] == 3
