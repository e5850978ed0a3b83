"""Fixed schemas of every table the jobs read or write.

Input is never type-inferred: poll documents, landing CSV folders and
exports are read with these schemas, so a file cannot change a column's type.
"""

from __future__ import annotations

import re

_URLS = "MAP<STRING, STRING>"

#: One poll response of the "recently played" feed.
POLL_DDL = f"""
poll_id BIGINT,
listener_id BIGINT,
polled_at TIMESTAMP,
items ARRAY<STRUCT<
  played_at: STRING,
  context: STRUCT<type: STRING, external_urls: {_URLS}>,
  track: STRUCT<
    id: STRING, name: STRING, duration_ms: INT, explicit: BOOLEAN,
    popularity: INT, track_number: INT, external_urls: {_URLS},
    artists: ARRAY<STRUCT<id: STRING, name: STRING, external_urls: {_URLS}>>,
    album: STRUCT<id: STRING, name: STRING, release_date: STRING,
                  total_tracks: INT, external_urls: {_URLS}>>>>
"""

#: The play columns shared by landed, flattened and cleaned plays, in order.
PLAY_COLUMNS = [
    "track_id", "track_name", "album_artist_id", "album_artist_name",
    "duration_ms", "explicit", "popularity", "track_number", "played_at",
    "track_url", "artist_url", "album_id", "album_name", "album_release_date",
    "total_tracks", "album_url", "context_type", "playlist_url",
]

#: Landed plays as stored by earlier runs: ``played_at`` is local text with
#: an offset and ``album_release_date`` is ``yyyy-MM-dd`` text.
LANDED_PLAYS_DDL = """
track_id STRING, track_name STRING, album_artist_id STRING, album_artist_name STRING,
duration_ms INT, explicit BOOLEAN, popularity INT, track_number INT, played_at STRING,
track_url STRING, artist_url STRING, album_id STRING, album_name STRING,
album_release_date STRING, total_tracks INT, album_url STRING, context_type STRING,
playlist_url STRING, listener_id BIGINT, batch_id STRING
"""

#: Plays landed by :func:`playmart.operators.ingest.ingest_plays`: typed values.
INGESTED_PLAYS_DDL = """
track_id STRING, track_name STRING, album_artist_id STRING, album_artist_name STRING,
duration_ms INT, explicit BOOLEAN, popularity INT, track_number INT, played_at TIMESTAMP,
track_url STRING, artist_url STRING, album_id STRING, album_name STRING,
album_release_date DATE, total_tracks INT, album_url STRING, context_type STRING,
playlist_url STRING, listener_id BIGINT, batch_id STRING
"""

#: What the landing's files hold beside each play and credit.
POLL_ID_DDL = "poll_id BIGINT"

LANDED_CREDITS_DDL = "track_id STRING, artist_id STRING, artist_name STRING, batch_id STRING"

#: The cleaned ``tracks`` table: one row per distinct landed row.
TRACKS_DDL = """
track_id STRING, track_name STRING, album_artist_id STRING, album_artist_name STRING,
duration_ms INT, explicit BOOLEAN, popularity INT, track_number INT,
played_at TIMESTAMP_NTZ, track_url STRING, artist_url STRING, album_id STRING,
album_name STRING, album_release_date DATE, total_tracks INT, album_url STRING,
context_type STRING, playlist_url STRING, played_at_date DATE, listener_id BIGINT
"""

#: One row per real play.
PLAYS_DDL = """
listener_id BIGINT, track_id STRING, played_at TIMESTAMP_NTZ, played_at_date DATE,
track_name STRING, album_artist_id STRING, album_artist_name STRING, album_id STRING,
album_release_date DATE, duration_ms INT, explicit BOOLEAN, popularity INT, context_type STRING
"""

#: The cleaned ``artists`` bridge table.
ARTISTS_DDL = "track_id STRING, artist_id STRING, artist_name STRING"

TRACK_URLS_DDL = "track_url STRING, track_name STRING, added_at TIMESTAMP, note STRING"

#: One looked-up track of the cover service.
CATALOGUE_DDL = """
id STRING, name STRING,
album STRUCT<id: STRING, name: STRING,
             images: ARRAY<STRUCT<url: STRING, height: INT, width: INT>>>
"""

DIM_DATE_DDL = """
played_at TIMESTAMP_NTZ, date DATE, date_id STRING, day INT, month INT, year INT,
week INT, quarter INT, day_of_week STRING, is_weekend STRING
"""

DIM_TRACKS_DDL = """
track_id STRING, track_name STRING, track_url STRING, context_type STRING, playlist_url STRING, played_at TIMESTAMP_NTZ
"""

DIM_ALBUM_DDL = """
album_id STRING, album_name STRING, album_artist_id STRING, album_artist_name STRING,
album_release_date DATE, album_url STRING
"""

DIM_ARTISTS_DDL = "artist_id STRING, artist_name STRING, artist_url STRING"

FACT_DDL = """
track_id STRING, artist_id STRING, album_artist_id STRING, album_id STRING, date_id STRING,
played_at TIMESTAMP_NTZ, duration_ms INT, explicit BOOLEAN, popularity INT, track_number INT,
total_tracks INT, listener_id BIGINT
"""


def compact(ddl: str) -> str:
    """One-line form of a DDL column list, accepted by every Spark reader."""
    return " ".join(ddl.split())


POLL = compact(POLL_DDL)
LANDED_PLAYS = compact(LANDED_PLAYS_DDL)
INGESTED_PLAYS = compact(INGESTED_PLAYS_DDL)
LANDED_CREDITS = compact(LANDED_CREDITS_DDL)
TRACKS = compact(TRACKS_DDL)
PLAYS = compact(PLAYS_DDL)
ARTISTS = compact(ARTISTS_DDL)
TRACK_URLS = compact(TRACK_URLS_DDL)
CATALOGUE = compact(CATALOGUE_DDL)
DIM_DATE = compact(DIM_DATE_DDL)
DIM_TRACKS = compact(DIM_TRACKS_DDL)
DIM_ALBUM = compact(DIM_ALBUM_DDL)
DIM_ARTISTS = compact(DIM_ARTISTS_DDL)
FACT = compact(FACT_DDL)


def column_names(ddl: str) -> list[str]:
    """Top-level column names of a DDL column list, in order."""
    names, depth, start = [], 0, True
    for token in re.findall(r"[<>(),]|[^\s<>(),]+", ddl):
        if token in "<(":
            depth += 1
        elif token in ">)":
            depth -= 1
        elif token == ",":
            start = depth == 0
        elif start and depth == 0:
            names.append(token)
            start = False
    return names
