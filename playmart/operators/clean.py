"""Merge landed batches into the typed ``tracks`` and ``artists`` tables.

Order matters: exact repeats are removed on the landed rows first, and only
then is ``played_at`` cut to whole local seconds.  Two plays in the same
second, or one play whose popularity changed between polls, therefore stay
as separate rows; :func:`playmart.operators.analytics.plays` is the step that
reduces them to one row per play.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import local_wall_clock, parse_iso_date
from playmart.schemas import PLAY_COLUMNS

#: Columns of the ``tracks`` table, in order.
TRACK_COLUMNS = [*PLAY_COLUMNS, "played_at_date", "listener_id"]
#: Landed play columns that identify a row for deduplication.
LANDED_KEY = [*PLAY_COLUMNS, "listener_id"]


def typed_columns() -> list[Column]:
    """The ``tracks`` columns computed from landed text columns, in order."""
    played_at = local_wall_clock(F.col("played_at"))
    typed = {
        "played_at": played_at.alias("played_at"),
        "album_release_date": parse_iso_date(F.col("album_release_date")).alias("album_release_date"),
        "played_at_date": F.to_date(played_at).alias("played_at_date"),
    }
    return [typed.get(c, F.col(c)) for c in TRACK_COLUMNS]


def distinct_landed(landed: DataFrame) -> DataFrame:
    """Landed rows without ``batch_id``, each group of equal rows once (NULLs equal)."""
    return landed.select(*LANDED_KEY).distinct()


def to_tracks(rows: DataFrame) -> DataFrame:
    """Type landed text: local wall-clock ``played_at`` to the second, its date,
    and ``album_release_date`` as a DATE.  No deduplication."""
    return rows.select(*typed_columns())


def clean_tracks(landed: DataFrame) -> DataFrame:
    """The ``tracks`` table: distinct landed rows, then typed local times.

    ``played_at`` becomes the wall-clock time written in the text, offset
    dropped and fraction cut (never rounded), as TIMESTAMP_NTZ;
    ``played_at_date`` is its date.  Every other column is copied unchanged.
    """
    return to_tracks(distinct_landed(landed))


def clean_artists(landed_credits: DataFrame) -> DataFrame:
    """The ``artists`` bridge: distinct (track_id, artist_id, artist_name), NULLs equal."""
    return landed_credits.select("track_id", "artist_id", "artist_name").distinct()
