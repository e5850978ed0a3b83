"""Properties checked against plain-Python versions on generated batches.

Each example is a whole batch of generated values checked in one Spark job,
so a few examples cover hundreds of values.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart import functions as pf
from playmart.operators import enrich

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

_url_parts = st.sampled_from(["https:", "", "music.example", "track", "t1", "a/b", "?si=x", "#f", " ", "?", "/", "T9"])
urls = st.one_of(st.none(), st.lists(_url_parts, max_size=6).map("".join), st.text(max_size=12))


def _brute_track_id(url):
    return None if url is None else url.split("/")[-1].split("?")[0]


@SETTINGS
@given(st.lists(urls, min_size=1, max_size=300))
def test_track_id_matches_plain_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "u STRING")
    got = [r[0] for r in df.select(pf.track_id_from_url("u")).collect()]
    assert got == [_brute_track_id(v) for v in values]


_digits = st.integers(0, 9999).map(lambda y: f"{y:04d}")
release_texts = st.one_of(
    _digits,
    st.tuples(_digits, st.integers(0, 13)).map(lambda t: f"{t[0]}-{t[1]:02d}"),
    st.tuples(_digits, st.integers(0, 13), st.integers(0, 32)).map(lambda t: f"{t[0]}-{t[1]:02d}-{t[2]:02d}"),
    st.tuples(st.integers(1000, 2100), st.integers(1, 12), st.integers(1, 9)).map(lambda t: f"{t[0]}-{t[1]}-{t[2]}"),
    st.text(max_size=10),
    st.none(),
)


def _brute_release(text):
    if text is None:
        return None
    try:
        if len(text) == 4 and re.fullmatch(r"\d{4}", text):
            d = dt.date(int(text), 1, 1)
        elif len(text) == 7 and re.fullmatch(r"\d{4}-\d{2}", text):
            d = dt.date(int(text[:4]), int(text[5:]), 1)
        elif len(text) not in (4, 7) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
            d = dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
        else:
            return None
    except ValueError:
        return None
    return d if 1678 <= d.year <= 2261 else None


@SETTINGS
@given(st.lists(release_texts, min_size=1, max_size=300))
def test_release_dates_match_plain_parser(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    got = [r[0] for r in df.select(pf.parse_partial_date("t")).collect()]
    assert got == [_brute_release(v) for v in values]


instants = st.tuples(
    st.datetimes(min_value=dt.datetime(1980, 1, 1), max_value=dt.datetime(2060, 1, 1)),
    st.sampled_from(["", ".1", ".12", ".123", ".123456"]),
    st.sampled_from(["", "Z", "+05:30", "-04:00", "+00:00"]),
).map(lambda t: t[0].strftime("%Y-%m-%dT%H:%M:%S") + t[1] + t[2])
instant_texts = st.one_of(instants, st.text(max_size=25), st.none())


def _brute_micros(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?", text):
        return None
    try:
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    delta = parsed - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


@SETTINGS
@given(st.lists(instant_texts, min_size=1, max_size=300))
def test_instants_match_plain_parser(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    got = [r[0] for r in df.select(F.unix_micros(pf.parse_instant("t"))).collect()]
    assert got == [_brute_micros(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["t1", "t2", "t3", "", "t1?x", "x/t2"])), min_size=1, max_size=200))
def test_enrichment_keeps_every_row(spark, ids):
    # Made-up links and catalogue; t1 has a cover, t2 has none, t3 is unknown.
    urls = spark.createDataFrame(
        [(None if i is None else f"https://m/track/{i}", n) for n, i in enumerate(ids)], "track_url STRING, n INT"
    )
    catalogue = spark.createDataFrame(
        [("t1", "One", ("al1", "A", [("https://img/1", 1, 1)])), ("t2", "Two", ("al2", "B", []))], enrich.CATALOGUE
    )
    out = enrich.enrich_covers(urls, catalogue).collect()
    assert sorted(r["n"] for r in out) == list(range(len(ids)))
    for r in out:
        expected = "https://img/1" if _brute_track_id(r["track_url"]) == "t1" else None
        assert r["cover_url"] == expected


def test_row_order_does_not_change_clean_tables(spark):
    from playmart.operators import analytics, clean
    from tests.conftest import data_dir, normalized

    landed = spark.read.parquet(f"{data_dir('odd')}/landed_plays.parquet")
    shuffled = landed.orderBy(F.rand(7)).repartition(5)
    assert normalized(clean.clean_tracks(shuffled).collect()) == normalized(clean.clean_tracks(landed).collect())
    assert normalized(analytics.plays(clean.clean_tracks(shuffled)).collect()) == normalized(
        analytics.plays(clean.clean_tracks(landed)).collect()
    )
