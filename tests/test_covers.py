"""Cover enrichment: link ids, the catalogue join and parallel lookups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playmart.operators import enrich
from playmart.plans import covers
from tests.conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["track_ids_from_urls", "enrich_covers"])
def test_cover_job_matches_sql(spark, folder, name, tmp_path):
    d = data_dir(folder)
    sql = getattr(covers, f"{name.upper()}_SQL")
    job = getattr(covers, name)
    df = job(spark, d, str(tmp_path / "export")) if name == "enrich_covers" else job(spark, d)
    assert_same_rows(df, duck_for(d), sql)


def test_track_id_edge_cases(spark):
    links = [
        "https://music.example/track/t1?si=a",
        "https://music.example/track/t1/",
        "https://music.example/track/t1?n=a/b",
        "https://music.example/track/t1#f",
        None,
        " no link ",
    ]
    df = spark.createDataFrame([(u,) for u in links], "track_url STRING")
    got = [r["track_id"] for r in enrich.with_track_ids(df).collect()]
    assert got == ["t1", "", "b", "t1#f", None, " no link "]


def _catalogue(spark):
    # Made-up catalogue rows covering every cover case.
    rows = [
        ("t1", "One", ("al1", "Album", [("https://img/1-large", 640, 640), ("https://img/1-small", 64, 64)])),
        ("t2", "Two", ("al2", "Album", [])),
        ("t3", "Three", None),
        ("t4", "Four", ("al4", "Album", [(None, 640, 640), ("https://img/4-small", 64, 64)])),
    ]
    return spark.createDataFrame(rows, enrich.CATALOGUE)


def test_enrich_covers_keeps_every_row(spark):
    when = dt.datetime(2024, 12, 1, 10, 0)
    urls = spark.createDataFrame(
        [
            ("https://m/track/t1", "a", when, "x"),
            ("https://m/track/t1", "a", when, "x"),
            ("https://m/track/t2", "b", when, None),
            ("https://m/track/t3", "c", None, ""),
            ("https://m/track/t4?si=z", "d", when, "y"),
            ("https://m/track/unknown", "e", when, "z"),
            (None, "f", when, "w"),
        ],
        "track_url STRING, track_name STRING, added_at TIMESTAMP, note STRING",
    )
    out = enrich.enrich_covers(urls, _catalogue(spark))
    assert out.columns == urls.columns + ["cover_url"]
    rows = out.collect()
    assert len(rows) == 7
    covers_by_link = sorted((r["track_url"] or "", r["cover_url"] or "") for r in rows)
    assert covers_by_link == sorted([
        ("https://m/track/t1", "https://img/1-large"),
        ("https://m/track/t1", "https://img/1-large"),
        ("https://m/track/t2", ""),
        ("https://m/track/t3", ""),
        ("https://m/track/t4?si=z", ""),
        ("https://m/track/unknown", ""),
        ("", ""),
    ])


class _MadeUpClient:
    """A lookup client invented for the test: knows two ids, fails on one, raises otherwise."""

    known = {
        "t1": {"id": "t1", "name": "One", "album": {"id": "al1", "name": "A", "images": [
            {"url": "https://img/1", "height": 1, "width": 1}]}},
        "t3": {"id": "t3", "name": "Three", "album": None},
    }

    def track(self, track_id):
        if track_id == "boom":
            raise RuntimeError("service error")
        return self.known[track_id]


def test_fetch_catalogue_isolates_failures(spark):
    urls = spark.createDataFrame(
        [(f"https://m/track/{i}",) for i in ["t1", "t1", "t3", "boom", "missing", ""]] + [(None,)],
        "track_url STRING",
    )
    out = enrich.fetch_catalogue(urls, _MadeUpClient, partitions=3)
    rows = {r["id"]: r for r in out.collect()}
    assert sorted(rows) == ["", "boom", "missing", "t1", "t3"]
    assert rows["t1"]["name"] == "One"
    assert rows["t1"]["album"]["images"][0]["url"] == "https://img/1"
    assert rows["t3"]["name"] == "Three" and rows["t3"]["album"] is None
    for failed in ["", "boom", "missing"]:
        assert rows[failed]["name"] is None and rows[failed]["album"] is None


def test_lookups_are_spread_over_tasks(spark):
    urls = spark.range(400).selectExpr("concat('https://m/track/t', id) AS track_url")
    out = enrich.fetch_catalogue(urls, _MadeUpClient)
    assert out.count() == 400
    assert out.select(F.spark_partition_id()).distinct().count() > 1
