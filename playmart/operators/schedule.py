"""Hold the polling schedule against what was landed and polled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import to_local
from playmart.session import DEFAULT_TZ

#: Local hours at which a run is due, and the first run.
DUE_HOURS = (11, 18, 23)
FIRST_RUN = dt.datetime(2024, 10, 22, 11)


def batch_time(batch_id: Column) -> Column:
    """The instant that a batch id names (see :func:`playmart.functions.batch_id`); NULL if it names none."""
    text = F.regexp_extract(batch_id, r"^b(\d{8}_\d{6})$", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyyMMdd_HHmmss")))


def due_time(instant: Column, tz: str = DEFAULT_TZ, hours: tuple[int, ...] = DUE_HOURS) -> Column:
    """The latest due time at or before an instant."""
    local = to_local(instant, tz)
    day = F.to_date(local)
    due = F.struct(F.date_sub(day, 1).alias("day"), F.lit(hours[-1]).alias("hour"))
    for hour in hours:
        due = F.when(F.hour(local) >= hour, F.struct(day.alias("day"), F.lit(hour).alias("hour"))).otherwise(due)
    return _at(due["day"], due["hour"], tz)


def _at(day: Column, hour: Column, tz: str) -> Column:
    return F.to_utc_timestamp(F.timestamp_add("HOUR", hour, day.cast("timestamp")), tz)


def audit_runs(
    landed: DataFrame,
    polls: DataFrame,
    tz: str = DEFAULT_TZ,
    hours: tuple[int, ...] = DUE_HOURS,
    first_run: dt.datetime = FIRST_RUN,
) -> DataFrame:
    """One row per due run, with what was landed and polled until the next one.

    The calendar goes from ``first_run`` (local time) to the latest run that
    has a batch or a poll.  Batches are reduced to one row per batch and
    listener first, and polls to one row each, so no run is a hot key.
    """
    batches = (
        landed.groupBy("batch_id", "listener_id").agg(F.count(F.lit(1)).alias("n"))
        .select(due_time(batch_time(F.col("batch_id")), tz, hours).alias("due_at"), "batch_id", "listener_id", "n")
        .groupBy("due_at").agg(
            F.count_distinct("batch_id").alias("batches"),
            F.count_distinct("listener_id").alias("landed_listeners"),
            F.sum("n").alias("landed_rows"),
        )
    )
    polled = (
        polls.select("poll_id", "polled_at", F.col("items.played_at").isNull().alias("failed")).dropDuplicates(["poll_id"])
        .groupBy(due_time(F.col("polled_at"), tz, hours).alias("due_at"))
        .agg(F.count(F.lit(1)).alias("polls"), F.count_if("failed").alias("failed_polls"))
    )
    start = F.to_utc_timestamp(F.lit(first_run.isoformat(" ")).cast("timestamp"), tz)
    happened = batches.join(polled, "due_at", "full").filter(F.col("due_at") >= start)
    days = happened.agg(F.max("due_at").alias("last")).filter("last IS NOT NULL").select(
        "last", F.explode(F.sequence(F.lit(first_run.date()), F.to_date(to_local("last", tz)))).alias("day")
    )
    due = days.select("last", F.explode(F.array(*[_at(F.col("day"), F.lit(h), tz) for h in hours])).alias("due_at"))
    counts = ["batches", "landed_listeners", "landed_rows", "polls", "failed_polls"]
    return (
        due.filter((F.col("due_at") >= start) & (F.col("due_at") <= F.col("last")))
        .join(happened, "due_at", "left")
        .select("due_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
        .withColumn("missed", (F.col("batches") == 0) & (F.col("polls") == 0))
    )
