"""Scalar expressions on edge cases, in UTC and in another session zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playmart import functions as pf


def _one_column(spark, values, ddl="v STRING"):
    return spark.createDataFrame([(v,) for v in values], ddl)


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_instants_and_local_time(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = _one_column(spark, [
            "2024-10-24T18:29:59.999Z", "2024-10-24T18:30:00.000Z", "2024-10-25T04:00:00",
            "2024-10-25T10:00:00.500+02:00", "junk", None, "2024-02-30T00:00:00Z", "2024-12-17 04:35:20Z",
        ])
        rows = df.select(
            F.unix_micros(pf.parse_instant("v")).alias("us"),
            pf.to_local(pf.parse_instant("v")).alias("local"),
            pf.local_date(pf.parse_instant("v")).alias("day"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r["us"] for r in rows] == [
        1729794599999000, 1729794600000000, 1729828800000000, 1729843200500000, None, None, None, None,
    ]
    assert [r["local"] for r in rows][:4] == [
        dt.datetime(2024, 10, 24, 23, 59, 59, 999000), dt.datetime(2024, 10, 25),
        dt.datetime(2024, 10, 25, 9, 30), dt.datetime(2024, 10, 25, 13, 30, 0, 500000),
    ]
    assert [r["day"] for r in rows][:2] == [dt.date(2024, 10, 24), dt.date(2024, 10, 25)]


def test_batch_id_is_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 17, 5, 30, 32, 654023, tzinfo=dt.timezone.utc),)], "t TIMESTAMP")
    assert df.select(pf.batch_id("t")).collect()[0][0] == "b20241217_053032"


def test_partial_release_dates(spark):
    df = _one_column(spark, ["1999", "1999-07", "1999-07-04", "0000", "1600", "2023-02-30", "1999-7-4", "", None])
    got = [r[0] for r in df.select(pf.parse_partial_date("v")).collect()]
    assert got == [dt.date(1999, 1, 1), dt.date(1999, 7, 1), dt.date(1999, 7, 4)] + [None] * 6


def test_landed_wall_clock(spark):
    df = _one_column(spark, [
        "2024-10-25 08:30:00.987000+05:30", "2024-10-25 08:30:00+05:30", "2024-10-25 00:00:00-04:00", "junk", None,
    ])
    got = [r[0] for r in df.select(pf.local_wall_clock("v")).collect()]
    assert got == [dt.datetime(2024, 10, 25, 8, 30)] * 2 + [dt.datetime(2024, 10, 25), None, None]
    stripped = [r[0] for r in df.select(pf.strip_offset("v")).collect()]
    assert stripped[1:3] == ["2024-10-25 08:30:00", "2024-10-25 00:00:00"]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 1),), (dt.date(2024, 10, 25),),
                                (dt.date(2024, 10, 27),), (None,)], "d DATE")
    rows = df.select(
        pf.iso_week("d"), pf.iso_weekday("d"), pf.day_name("d"), pf.weekend_flag("d"),
        pf.week_start("d"), pf.date_key("d"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (1, 1, "Monday", "No", dt.date(2024, 12, 30), "20241230"),
        (53, 5, "Friday", "No", dt.date(2020, 12, 28), "20210101"),
        (43, 5, "Friday", "No", dt.date(2024, 10, 21), "20241025"),
        (43, 7, "Sunday", "Yes", dt.date(2024, 10, 21), "20241027"),
        (None, None, None, "No", None, None),
    ]


def test_map_and_array_helpers(spark):
    df = spark.createDataFrame(
        [({"web": "u1"}, ["x", "y"]), ({}, []), (None, None)], "m MAP<STRING, STRING>, a ARRAY<STRING>"
    )
    rows = df.select(pf.url_of("m"), pf.first("a")).collect()
    assert [tuple(r) for r in rows] == [("u1", "x"), (None, None), (None, None)]
