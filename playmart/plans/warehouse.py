"""Warehouse jobs: merge and clean the landed history, build and save the star schema.

Every saved table is replaced whole, so rerunning a job on the same input
gives the same tables.  Jobs save in the data set's own folder (see
:func:`playmart.session.home_dir`) and return what they saved, read back from
storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators import quality, star
from playmart.operators.clean import clean_artists as merge_credits
from playmart.operators.clean import clean_tracks as merge_plays
from playmart.operators.incremental import rebuild_tracks
from playmart.plans.common import (
    ARTISTS_SQL,
    TRACKS_SQL,
    artists_table,
    landed_credits,
    landed_plays,
    tracks_table,
    with_tracks,
)
from playmart.schemas import LANDED_PLAYS, TRACKS, column_names
from playmart.session import DEFAULT_TZ, home_dir, work_dir
from playmart.sources.landing import read_changed_landing, read_landing, write_landing
from playmart.sources.tables import conform, save_table

#: Tables of the warehouse, in load order.
WAREHOUSE_TABLES = (
    "tracks", "artists", "dim_date", "dim_tracks", "dim_album", "dim_artists", "fact_track_history",
)


def load_warehouse(tracks: DataFrame, artists: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Save ``tracks``, ``artists``, the four dimensions and the fact under ``warehouse``.

    Each model reads the saved tables before it, so every table is computed
    once and later ones start from storage, not from the whole lineage.
    """
    saved = {
        "tracks": save_table(tracks, warehouse, "tracks"),
        "artists": save_table(artists, warehouse, "artists"),
    }
    t, a = saved["tracks"], saved["artists"]
    saved["dim_date"] = save_table(star.dim_date(t), warehouse, "dim_date")
    saved["dim_tracks"] = save_table(star.dim_tracks(t), warehouse, "dim_tracks")
    saved["dim_album"] = save_table(star.dim_album(t), warehouse, "dim_album")
    saved["dim_artists"] = save_table(star.dim_artists(a, t), warehouse, "dim_artists")
    saved["fact_track_history"] = save_table(
        star.fact_track_history(t, saved["dim_artists"], saved["dim_album"]),
        warehouse, "fact_track_history",
    )
    return saved


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def star_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the star schema of a data set is saved."""
    return f"{home_dir(spark, data_dir)}/star"


def tracks_store(spark: SparkSession, data_dir: str) -> str:
    """Where the ``tracks`` table is saved that later batches are merged into."""
    return f"{home_dir(spark, data_dir)}/tracks"


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landed play batch into the typed ``tracks`` table and save it.

    Batches that land later can be merged into the saved table.
    """
    return rebuild_tracks(landed_plays(spark, data_dir), tracks_store(spark, data_dir))


def merge_changed_landings(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Merge the batches of ``<landing>/plays``, whose columns changed over time, into a ``tracks`` table and save it."""
    landed = read_changed_landing(spark, f"{landing}/plays", LANDED_PLAYS)
    return save_table(conform(merge_plays(landed), TRACKS), warehouse, "tracks")


def clean_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landed credit batch into the ``artists`` bridge and save it."""
    return save_table(artists_table(spark, data_dir), star_dir(spark, data_dir), "artists")


def stage_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp and date of every cleaned play: the calendar's source."""
    return star.stage_dates(tracks_table(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension, saved and returned in time order."""
    saved = save_table(star.dim_date(tracks_table(spark, data_dir)), star_dir(spark, data_dir), "dim_date")
    return saved.orderBy(F.col("played_at").asc_nulls_last())


def dim_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track dimension: track and context attributes of every play."""
    return save_table(star.dim_tracks(tracks_table(spark, data_dir)), star_dir(spark, data_dir), "dim_tracks")


def dim_album_per_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album attributes of every play, without the lead artist's name."""
    return star.dim_album_per_play(tracks_table(spark, data_dir))


def dim_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """The album dimension: one row per album and lead-artist variant."""
    return save_table(star.dim_album(tracks_table(spark, data_dir)), star_dir(spark, data_dir), "dim_album")


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist dimension: credited artists with their tracks' lead-artist URLs."""
    tracks = tracks_table(spark, data_dir)
    return save_table(star.dim_artists(artists_table(spark, data_dir), tracks), star_dir(spark, data_dir), "dim_artists")


def fact_track_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play fact joined to its dimensions, saved and returned in time order."""
    tracks = tracks_table(spark, data_dir)
    fact = star.fact_track_history(
        tracks, star.dim_artists(artists_table(spark, data_dir), tracks), star.dim_album(tracks)
    )
    return save_table(fact, star_dir(spark, data_dir), "fact_track_history").orderBy(F.col("played_at").asc_nulls_last())


def friday_dates(spark: SparkSession, data_dir: str, day: str = "Friday") -> DataFrame:
    """Calendar rows on a given weekday."""
    return star.days_named(star.dim_date(tracks_table(spark, data_dir)), day)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL counts of every landed column before and after removing repeats."""
    return quality.column_profile(landed_plays(spark, data_dir))


def explicit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit plays among the cleaned rows, with and without a track name."""
    return quality.explicit_counts(tracks_table(spark, data_dir))


def preview_tracks(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first five cleaned rows in a fixed order."""
    return quality.preview(tracks_table(spark, data_dir), n)


def model_landed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and clean the landed history, save the warehouse, report row counts."""
    warehouse = star_dir(spark, data_dir)
    tables = load_warehouse(
        merge_plays(landed_plays(spark, data_dir)),
        merge_credits(landed_credits(spark, data_dir)),
        warehouse,
    )
    return row_counts(tables)


def csv_landing_roundtrip(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Write landed plays as CSV batch folders and read every batch back.

    Each batch is written whole by this one job, so one folder level per
    batch suffices (no per-listener folders); rows are spread by listener
    so that a large batch is written by several tasks.
    """
    landing = work_dir(spark, "landing") + "/plays"
    write_landing(
        landed_plays(spark, data_dir), landing, partitions=("batch_id",), tz=tz, spread=("listener_id",)
    )
    return read_landing(spark, landing, LANDED_PLAYS, partitions=("batch_id",), tz=tz)


CLEAN_TRACKS_SQL = TRACKS_SQL
CLEAN_ARTISTS_SQL = ARTISTS_SQL
STAGE_DATES_SQL = with_tracks("SELECT played_at, played_at_date FROM tracks")

_CALENDAR = """
SELECT played_at, CAST(played_at AS DATE) AS date, strftime(CAST(played_at AS DATE), '%Y%m%d') AS date_id,
       CAST(day(played_at) AS INTEGER) AS day, CAST(month(played_at) AS INTEGER) AS month,
       CAST(year(played_at) AS INTEGER) AS year, CAST(week(played_at) AS INTEGER) AS week,
       CAST(quarter(played_at) AS INTEGER) AS quarter, dayname(played_at) AS day_of_week,
       CASE WHEN isodow(played_at) IN (6, 7) THEN 'Yes' ELSE 'No' END AS is_weekend
FROM (SELECT DISTINCT played_at FROM tracks)
"""
DIM_DATE_SQL = with_tracks(_CALENDAR + " ORDER BY played_at NULLS LAST")
FRIDAY_DATES_SQL = with_tracks(f"SELECT * FROM ({_CALENDAR}) WHERE day_of_week = 'Friday'")
DIM_TRACKS_SQL = with_tracks(
    "SELECT track_id, track_name, track_url, context_type, playlist_url, played_at FROM tracks"
)
DIM_ALBUM_PER_PLAY_SQL = with_tracks(
    "SELECT album_id, album_name, album_artist_id, album_release_date, album_url FROM tracks"
)
_DIM_ALBUM = """SELECT DISTINCT album_id, album_name, album_artist_id, album_artist_name,
                album_release_date, album_url FROM tracks"""
DIM_ALBUM_SQL = with_tracks(_DIM_ALBUM)
_DIM_ARTISTS = """SELECT DISTINCT a.artist_id, a.artist_name, t.artist_url
                  FROM artists AS a JOIN tracks AS t ON a.track_id = t.track_id"""
DIM_ARTISTS_SQL = with_tracks(_DIM_ARTISTS)

#: The fact: plays of a known track at a known time whose lead artist is credited
#: somewhere, once for each lead artist that the play's album is listed under.
FACT_SELECT_SQL = """
, leads AS (SELECT album_id, list(DISTINCT coalesce(album_artist_id, '')) AS ids FROM tracks GROUP BY album_id)
SELECT DISTINCT track_id, album_artist_id AS artist_id, nullif(lead, '') AS album_artist_id, album_id,
       strftime(played_at, '%Y%m%d') AS date_id, played_at, duration_ms, explicit,
       popularity, track_number, total_tracks, listener_id
FROM (SELECT tracks.*, unnest(leads.ids) AS lead FROM tracks JOIN leads USING (album_id))
WHERE track_id IS NOT NULL AND played_at IS NOT NULL
  AND EXISTS (FROM artists WHERE artists.artist_id = album_artist_id
              AND artists.track_id IN (SELECT track_id FROM tracks))
ORDER BY played_at
"""
FACT_TRACK_HISTORY_SQL = with_tracks(FACT_SELECT_SQL)

EXPLICIT_COUNTS_SQL = with_tracks("""
SELECT count(*) FILTER (WHERE explicit AND track_name IS NOT NULL) AS explicit_named,
       count(*) FILTER (WHERE explicit) AS explicit_flagged
FROM tracks
""")

_TRACK_COLUMNS = column_names(
    "track_id a, track_name a, album_artist_id a, album_artist_name a, duration_ms a, explicit a, "
    "popularity a, track_number a, played_at a, track_url a, artist_url a, album_id a, "
    "album_name a, album_release_date a, total_tracks a, album_url a, context_type a, "
    "playlist_url a, played_at_date a, listener_id a"
)
PREVIEW_TRACKS_SQL = with_tracks(
    "SELECT * FROM tracks ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in _TRACK_COLUMNS)
    + " LIMIT 5"
)

_LANDED_COLUMNS = [c for c in column_names(LANDED_PLAYS) if c != "batch_id"]
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT count({c}) FROM landed_plays) AS non_null_before, "
    f"(SELECT count({c}) FROM (SELECT DISTINCT {', '.join(_LANDED_COLUMNS)} FROM landed_plays)) "
    f"AS non_null_after"
    for c in _LANDED_COLUMNS
)

MODEL_LANDED_HISTORY_SQL = with_tracks(f"""
, dim_album AS ({_DIM_ALBUM}), dim_artists AS ({_DIM_ARTISTS})
SELECT 'tracks' AS table_name, count(*) AS row_count FROM tracks
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'dim_date', count(*) FROM (SELECT DISTINCT played_at FROM tracks)
UNION ALL SELECT 'dim_tracks', count(*) FROM tracks
UNION ALL SELECT 'dim_album', count(*) FROM dim_album
UNION ALL SELECT 'dim_artists', count(*) FROM dim_artists
UNION ALL SELECT 'fact_track_history', count(*) FROM (
  SELECT DISTINCT og.track_id, og.album_artist_id, al.album_artist_id AS lead, og.album_id,
         og.played_at, og.duration_ms, og.explicit, og.popularity, og.track_number,
         og.total_tracks, og.listener_id
  FROM tracks AS og
  JOIN dim_album AS al ON og.album_id = al.album_id
  WHERE og.track_id IS NOT NULL AND og.played_at IS NOT NULL
    AND og.album_artist_id IN (SELECT artist_id FROM dim_artists))
""")

CSV_LANDING_ROUNDTRIP_SQL = "SELECT * FROM landed_plays"
