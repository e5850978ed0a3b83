"""Broken JSON responses, landings whose columns changed, users' link lists and lasting lookups."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from playmart.operators.analytics import PLAYS_COLUMNS, approx_listening_kpis, track_versions
from playmart.plans import covers
from playmart.schemas import PLAYS
from tests.fixtures import golden_polls


def _documents(spark):
    docs = []
    for row in golden_polls(spark).collect():
        doc = row.asDict(recursive=True)
        doc["polled_at"] = doc["polled_at"].isoformat()
        docs.append(json.dumps(doc, ensure_ascii=False))
    return docs


def test_own_list_gets_covers(spark, tmp_path):
    links = tmp_path / "links.csv"
    # A made-up pasted list with columns of its own.
    text = 'mood,track_url,n\n" ""calm"", ",https://m/track/t1?si=x,1\nNA,,2\n,no link,\n'
    links.write_text(text)
    catalogue = spark.createDataFrame(
        [("t1", ("a", [("https://img/1",)]))], "id STRING, album STRUCT<name: STRING, images: ARRAY<STRUCT<url: STRING>>>"
    )
    got = covers.cover_own_list(spark, str(links), catalogue, str(tmp_path / "out"))
    assert got.columns == ["mood", "track_url", "n", "cover_url"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (' "calm", ', "https://m/track/t1?si=x", "1", "https://img/1"), ("NA", None, "2", None), (None, "no link", None, None),
    ], key=str)
    assert spark.read.option("header", True).option("escape", '"').csv(str(tmp_path / "out")).count() == 3
    assert links.read_text() == text


class _Service:
    """A made-up lookup service that notes every request in a folder and knows the ids listed there."""

    def __init__(self, folder):
        self.folder = folder

    def track(self, track_id):
        with open(f"{self.folder}/requests", "a") as log:
            log.write(f"{track_id}\n")
        if track_id not in open(f"{self.folder}/known").read().split():
            raise LookupError(track_id)
        return {"id": track_id, "name": track_id.upper()}


def test_answers_last_and_failures_are_tried_again(spark, tmp_path):
    folder, answers = str(tmp_path), str(tmp_path / "answers")

    def run(links, known):
        spark.createDataFrame([(f"https://m/track/{i}",) for i in links], "track_url STRING").write.mode("overwrite").parquet(f"{folder}/track_urls.parquet")
        (tmp_path / "known").write_text(" ".join(known))
        (tmp_path / "requests").write_text("")
        found = {r["id"]: r["name"] for r in covers.look_up_catalogue(spark, folder, lambda: _Service(folder), answers).collect()}
        return found, sorted((tmp_path / "requests").read_text().split())

    assert run(["a", "b", "b", "c"], ["a", "b"]) == ({"a": "A", "b": "B", "c": None}, ["a", "b", "c"])
    assert run(["a", "c", "d"], ["a", "c", "d"]) == ({"a": "A", "c": "C", "d": "D"}, ["c", "d"])


def test_facts_that_return_make_a_new_version(spark):
    rows = [("b20241101_000000", "Old", 5), ("b20241101_000000", "Older", 3), ("b20241102_000000", "Old", 5),
            ("b20241103_000000", "New", None), ("b20241104_000000", "Old", 5), ("unreadable", "X", 1)]
    landed = spark.createDataFrame([("t", *r, None, None) for r in rows], "track_id STRING, batch_id STRING, track_name STRING, popularity INT, album_artist_id STRING, album_artist_name STRING")
    got = track_versions(landed).orderBy("version").select("version", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"), "track_name", "popularity")
    assert [tuple(r) for r in got.collect()] == [(1, 1, 3, "Old", 5), (2, 3, 4, "New", None), (3, 4, None, "Old", 5)]


def test_sketches_count_empty_ids(spark):
    plays = spark.createDataFrame([(1, "", None), (1, "a", None)], "listener_id BIGINT, track_id STRING, album_id STRING")
    plays = plays.select(*[c if c in plays.columns else F.lit(None).cast(f.dataType).alias(c) for c, f in zip(PLAYS_COLUMNS, spark.createDataFrame([], PLAYS).schema)])
    got = approx_listening_kpis(plays).first()
    assert (got["approx_listeners"], got["approx_tracks"], got["approx_albums"]) == (1, 2, 0)
