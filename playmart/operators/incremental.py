"""Merge newly landed batches into an existing ``tracks`` table.

The table must always equal a full rebuild by
:func:`playmart.operators.clean.clean_tracks`.  Since repeats are removed on
the landed rows *before* the fraction of a second is cut, the stored rows
keep the landed ``played_at`` and release-date text next to the typed
values; a new row is added only if its landed form is not stored yet.  So a
batch merged twice adds nothing, while a second play in the same second
(another fraction) adds a row.

Layout under ``store``:

``rows``      the table, Parquet partitioned by ``played_at_date``, plus the
              landed text columns ``landed_played_at`` and
              ``landed_release_date``.
``pending``   days with rows that tables derived from this one may lack.
``batches``   the ledger: one row per merged ``batch_id`` and ``listener_id``,
              that is, per poll.  Polls of one batch can land at different times.

A merge only appends files, so readers see a complete table between merges.
Rows are appended before the ledger; if a merge stops in between, the next
merge takes the polls again and the landed-row check keeps it from adding
anything twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import local_wall_clock
from playmart.operators.clean import LANDED_KEY, TRACK_COLUMNS, distinct_landed, to_tracks, typed_columns
from playmart.schemas import TRACKS
from playmart.sources.tables import by_ranges, empty_table, read_or_none, stage

#: What tells polls apart in the landing.
POLL_KEY = ("batch_id", "listener_id")

#: Landed text kept beside the typed column it was parsed into.
_LANDED_TEXT = {"played_at": "landed_played_at", "album_release_date": "landed_release_date"}


def read_tracks(spark: SparkSession, store: str) -> DataFrame:
    """The current ``tracks`` table, in its declared columns."""
    rows = read_or_none(spark, f"{store}/rows")
    if rows is None:
        return empty_table(spark, TRACKS)
    return rows.select(*TRACK_COLUMNS)


def _append(rows: DataFrame, store: str, mode: str = "append", arranged: bool = False) -> None:
    """Write typed rows by day; a large day is split over several tasks.

    ``arranged`` rows lie in ranges of days already and are not moved.
    """
    rows = rows if arranged else rows.hint("rebalance", "played_at_date")
    rows.write.mode(mode).partitionBy("played_at_date").parquet(f"{store}/rows")


def _with_landed_text(incoming: DataFrame) -> DataFrame:
    return incoming.select(*typed_columns(), *[F.col(c).alias(text) for c, text in _LANDED_TEXT.items()])


def rebuild_tracks(landed: DataFrame, store: str) -> DataFrame:
    """Replace the table with all of ``landed`` and return it; later batches can be merged into it."""
    _append(stage(_with_landed_text(distinct_landed(landed)), "tracks"), store, "overwrite")
    landed.select(*POLL_KEY).distinct().write.mode("overwrite").parquet(f"{store}/batches")
    return read_tracks(landed.sparkSession, store)


def on_days(days: list[dt.date | None], column: str = "played_at_date") -> Column:
    """Whether a row falls on one of the ``days``; None stands for an unknown day."""
    known = F.col(column).isin([d for d in days if d is not None])
    return known | F.col(column).isNull() if None in days else known


def distinct_days(rows: DataFrame, column: str = "played_at_date") -> list[dt.date | None]:
    """The days that ``rows`` fall on: no more than the calendar holds."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def merge_rows(landed: DataFrame, store: str) -> None:
    """Add the ``landed`` rows that the table does not hold yet.

    ``landed`` is read from files, more than once.  Its rows are made distinct
    within ranges of day and listener.  They are compared with the stored rows
    of the days they fall on only.  These days are noted first, for the tables that are derived from this one;
    see :func:`pending_days`.
    """
    spark = landed.sparkSession
    # The day as written arranges the rows as well as the parsed one, which costs more.
    day = F.substring("played_at", 1, 10).alias("day")
    incoming = by_ranges(landed.select(*LANDED_KEY, day), "day", "listener_id").distinct().drop("day")
    stored = read_or_none(spark, f"{store}/rows")
    dated = landed
    if stored is not None:
        incoming = stage(incoming, "new-rows")
        previous = stored.filter(on_days(distinct_days(to_tracks(incoming)))).select(
            *[F.col(_LANDED_TEXT.get(c, c)).alias(c) for c in LANDED_KEY]
        )
        dated = incoming = stage(incoming.subtract(previous), "unseen-rows")
    days = dated.select(F.to_date(local_wall_clock(F.col("played_at"))).alias("played_at_date")).distinct()
    days.write.mode("append").parquet(f"{store}/pending")
    _append(_with_landed_text(incoming), store, arranged=stored is None)


def pending_days(spark: SparkSession, store: str) -> list[dt.date | None]:
    """Days with rows merged since :func:`settle`, also by a run that was stopped."""
    noted = read_or_none(spark, f"{store}/pending")
    return [] if noted is None else distinct_days(noted)


def settle(spark: SparkSession, store: str) -> None:
    """Forget the pending days: every derived table holds their rows now."""
    empty_table(spark, "played_at_date DATE").write.mode("overwrite").parquet(f"{store}/pending")


def merge_new_batches(landed: DataFrame, store: str) -> int:
    """Merge the polls of ``landed`` not merged yet; return how many there were.

    Only polls missing from the ledger are merged.
    """
    ledger = read_or_none(landed.sparkSession, f"{store}/batches")
    fresh = landed if ledger is None else landed.join(ledger, list(POLL_KEY), "left_anti")
    polls = stage(fresh.select(*POLL_KEY).distinct(), "new-polls")
    merged = polls.count()
    if merged:
        merge_rows(fresh, store)
        polls.write.mode("append").parquet(f"{store}/batches")
    return merged
