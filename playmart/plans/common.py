"""Shared inputs of the jobs: the cleaned tables every report starts from.

SQL constants here restate, for DuckDB, what the shared inputs contain; the
reports' SQL builds on them to check each job independently of Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.clean import clean_artists, clean_tracks
from playmart.session import configure
from playmart.sources.polls import read_polls
from playmart.sources.tables import input_path, read_input


def landed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(configure(spark), data_dir, "landed_plays")


def landed_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(configure(spark), data_dir, "landed_credits")


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_polls(configure(spark), input_path(data_dir, "polls"))


def tracks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tracks``: the landed plays merged and cleaned."""
    return clean_tracks(landed_plays(spark, data_dir))


def artists_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``artists``: the landed credits merged into the distinct bridge."""
    return clean_artists(landed_credits(spark, data_dir))


_WALL_CLOCK = (
    r"TRY_CAST(NULLIF(regexp_extract(played_at, "
    r"'^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$', 1), '') AS TIMESTAMP)"
)

#: The ``tracks`` table in DuckDB: distinct landed rows, then typed local time.
TRACKS_SQL = f"""
SELECT track_id, track_name, album_artist_id, album_artist_name, duration_ms, explicit,
       popularity, track_number, {_WALL_CLOCK} AS played_at, track_url, artist_url,
       album_id, album_name,
       CASE WHEN regexp_full_match(album_release_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
            THEN TRY_CAST(album_release_date AS DATE) END AS album_release_date,
       total_tracks, album_url, context_type, playlist_url,
       CAST({_WALL_CLOCK} AS DATE) AS played_at_date, listener_id
FROM (SELECT DISTINCT track_id, track_name, album_artist_id, album_artist_name, duration_ms,
             explicit, popularity, track_number, played_at, track_url, artist_url, album_id,
             album_name, album_release_date, total_tracks, album_url, context_type,
             playlist_url, listener_id
      FROM landed_plays)
"""

#: The ``artists`` bridge in DuckDB.
ARTISTS_SQL = "SELECT DISTINCT track_id, artist_id, artist_name FROM landed_credits"

#: ``plays`` in DuckDB: per play, the highest popularity and, among the rows
#: holding it, the smallest value of every other column.
PLAYS_SQL = f"""
WITH tracks AS ({TRACKS_SQL}),
ranked AS (
  SELECT *, max(popularity) OVER (PARTITION BY listener_id, track_id, played_at) AS top_pop
  FROM tracks
)
SELECT listener_id, track_id, played_at, CAST(played_at AS DATE) AS played_at_date,
       min(track_name) AS track_name, min(album_artist_id) AS album_artist_id,
       min(album_artist_name) AS album_artist_name, min(album_id) AS album_id,
       min(album_release_date) AS album_release_date, min(duration_ms) AS duration_ms,
       min(explicit) AS explicit, max(popularity) AS popularity,
       min(context_type) AS context_type
FROM ranked
WHERE top_pop IS NULL OR popularity = top_pop
GROUP BY listener_id, track_id, played_at
"""


def with_plays(select: str) -> str:
    """A DuckDB query over ``plays`` (and ``tracks``) as common table expressions."""
    return f"WITH tracks AS ({TRACKS_SQL}), plays AS ({PLAYS_SQL}) {select}"


def with_tracks(select: str) -> str:
    """A DuckDB query over ``tracks`` and ``artists`` as common table expressions."""
    return f"WITH tracks AS ({TRACKS_SQL}), artists AS ({ARTISTS_SQL}) {select}"
