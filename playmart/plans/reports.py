"""Listening reports over the landed history, as runnable jobs.

Each job aggregates ``plays``, which is kept up to date with ``landed_plays``
(see :mod:`playmart.plans.history`).  The ``*_SQL`` constants state each result for
DuckDB over the same input tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators import analytics
from playmart.plans.common import (
    ARTISTS_SQL,
    PLAYS_SQL,
    artists_table,
    landed_plays,
    tracks_table,
    with_plays,
    with_tracks,
)
from playmart.plans.history import plays_table
from playmart.session import home_dir
from playmart.sources.tables import save_table


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per real play: poll overlap with changed popularity merged."""
    return plays_table(spark, data_dir)


def top_tracks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most played tracks over all listeners."""
    return analytics.top_tracks(plays_table(spark, data_dir), n)


def top_artists(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most played lead artists with their summed track duration."""
    return analytics.top_artists(plays_table(spark, data_dir), n)


def top_tracks_per_listener(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each listener's ``n`` most played tracks."""
    return analytics.top_tracks_per_listener(plays_table(spark, data_dir), n)


def top_artists_per_listener(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each listener's ``n`` most played lead artists."""
    return analytics.top_artists_per_listener(plays_table(spark, data_dir), n)


def listening_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listening time by local weekday and hour."""
    return analytics.listening_patterns(plays_table(spark, data_dir))


def listening_patterns_per_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's plays and listening time by local weekday and hour."""
    return analytics.listening_patterns_per_listener(plays_table(spark, data_dir))


def daily_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trend: plays, listeners, distinct tracks and listening time."""
    return analytics.daily_listening(plays_table(spark, data_dir))


def weekly_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trend keyed by the Monday starting each ISO week."""
    return analytics.weekly_listening(plays_table(spark, data_dir))


def monthly_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend: plays, listeners and listening time."""
    return analytics.monthly_listening(plays_table(spark, data_dir))


def listening_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures in one row."""
    return analytics.listening_kpis(plays_table(spark, data_dir))


def listener_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per listener."""
    return analytics.listener_kpis(plays_table(spark, data_dir))


def context_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays by where they started: playlist, album, artist page, other or none."""
    return analytics.context_breakdown(plays_table(spark, data_dir))


def plays_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listening time by the album's release year."""
    return analytics.plays_by_release_year(plays_table(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend against weekday listening."""
    return analytics.weekend_vs_weekday(plays_table(spark, data_dir))


def approx_listening_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures with sketch-based distinct counts and duration percentiles."""
    return analytics.approx_listening_kpis(plays_table(spark, data_dir))


def approx_daily_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct tracks and listeners estimated with HyperLogLog."""
    return analytics.approx_daily_distinct_tracks(plays_table(spark, data_dir))


def listening_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each listener's sessions: plays separated by at most ``gap_minutes``."""
    return analytics.listening_sessions(plays_table(spark, data_dir), gap_minutes)


def featured_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays of every credited artist, split into lead and featured credits."""
    return analytics.featured_artist_plays(plays_table(spark, data_dir), artists_table(spark, data_dir))


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks a listener replayed on the same day."""
    return analytics.repeat_listens(plays_table(spark, data_dir))


def weekly_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener and week: plays, distinct tracks and tracks heard for the first time."""
    return analytics.weekly_discovery(plays_table(spark, data_dir))


def related_artists(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each lead artist, the ``n`` artists most often heard on the same days by the same listeners."""
    return analytics.related_artists(plays_table(spark, data_dir), n)


def recommend_tracks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each listener, up to ``n`` tracks they never played, by artists related to their favourites."""
    return analytics.recommend_tracks(plays_table(spark, data_dir), n)


def track_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was reported about each track, with the time from and until it held; saved as a table."""
    return save_table(analytics.track_versions(landed_plays(spark, data_dir)), home_dir(spark, data_dir), "track_versions")


def top_albums(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most played albums of each month, with lead artist and tracks played."""
    return analytics.top_albums(plays_table(spark, data_dir), n)


def track_popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest popularity of each track per landed day."""
    return analytics.track_popularity_history(tracks_table(spark, data_dir))


PLAYS_REPORT_SQL = PLAYS_SQL

TOP_TRACKS_SQL = with_plays("""
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, track_id) AS INTEGER) AS rank,
       track_id, track_name, play_count
FROM (SELECT track_id, min(track_name) AS track_name, count(*) AS play_count
      FROM plays WHERE track_id IS NOT NULL GROUP BY track_id)
QUALIFY rank <= 10
""")

TOP_ARTISTS_SQL = with_plays("""
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, album_artist_id) AS INTEGER) AS rank,
       album_artist_id, artist_name, play_count, total_duration_ms
FROM (SELECT album_artist_id, min(album_artist_name) AS artist_name, count(*) AS play_count,
             CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms
      FROM plays WHERE album_artist_id IS NOT NULL GROUP BY album_artist_id)
QUALIFY rank <= 10
""")

TOP_TRACKS_PER_LISTENER_SQL = with_plays("""
SELECT listener_id,
       CAST(row_number() OVER (PARTITION BY listener_id ORDER BY play_count DESC, track_id) AS INTEGER) AS rank,
       track_id, track_name, play_count
FROM (SELECT listener_id, track_id, min(track_name) AS track_name, count(*) AS play_count
      FROM plays WHERE track_id IS NOT NULL GROUP BY listener_id, track_id)
QUALIFY rank <= 10
""")

TOP_ARTISTS_PER_LISTENER_SQL = with_plays("""
SELECT listener_id,
       CAST(row_number() OVER (PARTITION BY listener_id ORDER BY play_count DESC, album_artist_id) AS INTEGER) AS rank,
       album_artist_id, artist_name, play_count, total_duration_ms
FROM (SELECT listener_id, album_artist_id, min(album_artist_name) AS artist_name,
             count(*) AS play_count,
             CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms
      FROM plays WHERE album_artist_id IS NOT NULL GROUP BY listener_id, album_artist_id)
QUALIFY rank <= 10
""")

LISTENING_PATTERNS_SQL = with_plays("""
SELECT dayname(played_at_date) AS day_of_week, CAST(isodow(played_at_date) AS INTEGER) AS iso_weekday,
       CAST(hour(played_at) AS INTEGER) AS hour, count(*) AS plays,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms
FROM plays WHERE played_at IS NOT NULL GROUP BY ALL
""")

LISTENING_PATTERNS_PER_LISTENER_SQL = with_plays("""
SELECT listener_id, CAST(isodow(played_at_date) AS INTEGER) AS iso_weekday,
       CAST(hour(played_at) AS INTEGER) AS hour, count(*) AS plays,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms
FROM plays WHERE played_at IS NOT NULL GROUP BY ALL
""")

DAILY_LISTENING_SQL = with_plays("""
SELECT played_at_date, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
       count(DISTINCT track_id) AS distinct_tracks,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms
FROM plays WHERE played_at_date IS NOT NULL GROUP BY played_at_date
""")

WEEKLY_LISTENING_SQL = with_plays("""
SELECT CAST(date_trunc('week', played_at_date) AS DATE) AS week_start,
       CAST(week(date_trunc('week', played_at_date)) AS INTEGER) AS iso_week,
       count(*) AS plays, count(DISTINCT listener_id) AS listeners,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms
FROM plays WHERE played_at_date IS NOT NULL GROUP BY ALL
""")

MONTHLY_LISTENING_SQL = with_plays("""
SELECT CAST(year(played_at_date) AS INTEGER) AS year, CAST(month(played_at_date) AS INTEGER) AS month,
       count(*) AS plays, count(DISTINCT listener_id) AS listeners,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms
FROM plays WHERE played_at_date IS NOT NULL GROUP BY ALL
""")

LISTENING_KPIS_SQL = with_plays("""
SELECT count(*) AS plays, count(DISTINCT listener_id) AS listeners,
       count(DISTINCT track_id) AS distinct_tracks,
       count(DISTINCT album_artist_id) AS distinct_lead_artists,
       count(DISTINCT album_id) AS distinct_albums,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms,
       CAST(count(*) FILTER (WHERE explicit) AS BIGINT) AS explicit_plays
FROM plays
""")

LISTENER_KPIS_SQL = with_plays("""
SELECT listener_id, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
       count(DISTINCT album_artist_id) AS distinct_lead_artists,
       count(DISTINCT album_id) AS distinct_albums,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms,
       CAST(count(*) FILTER (WHERE explicit) AS BIGINT) AS explicit_plays,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM plays GROUP BY listener_id
""")

CONTEXT_BREAKDOWN_SQL = with_plays("""
SELECT context_type, count(*) AS plays,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms,
       count(DISTINCT listener_id) AS listeners
FROM plays GROUP BY context_type
""")

PLAYS_BY_RELEASE_YEAR_SQL = with_plays("""
SELECT CAST(year(album_release_date) AS INTEGER) AS release_year, count(*) AS plays,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms
FROM plays GROUP BY ALL
""")

WEEKEND_VS_WEEKDAY_SQL = with_plays("""
SELECT CASE WHEN isodow(played_at_date) IN (6, 7) THEN 'Yes' ELSE 'No' END AS is_weekend,
       count(*) AS plays, CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms,
       count(DISTINCT played_at_date) AS days
FROM plays GROUP BY ALL
""")

TRACK_POPULARITY_HISTORY_SQL = with_tracks("""
SELECT track_id, played_at_date, min(popularity) AS min_popularity,
       max(popularity) AS max_popularity, count(*) AS landed_rows
FROM tracks WHERE track_id IS NOT NULL AND played_at_date IS NOT NULL
GROUP BY track_id, played_at_date
""")

LISTENING_SESSIONS_SQL = with_plays("""
, flagged AS (
  SELECT listener_id, track_id, played_at, duration_ms,
         CASE WHEN lag(played_at) OVER w IS NULL OR played_at - lag(played_at) OVER w > INTERVAL 30 MINUTES
              THEN 1 ELSE 0 END AS new_session
  FROM plays WHERE played_at IS NOT NULL
  WINDOW w AS (PARTITION BY listener_id ORDER BY played_at, track_id)
), numbered AS (
  SELECT *, CAST(sum(new_session) OVER (PARTITION BY listener_id ORDER BY played_at, track_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_id
  FROM flagged
)
SELECT listener_id, session_id, min(played_at) AS session_start, max(played_at) AS session_end,
       count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms
FROM numbered GROUP BY listener_id, session_id
""")

FEATURED_ARTIST_PLAYS_SQL = with_plays(f"""
, artists AS ({ARTISTS_SQL}),
credits AS (SELECT track_id, artist_id, min(artist_name) AS artist_name FROM artists
            WHERE track_id IS NOT NULL AND artist_id IS NOT NULL GROUP BY track_id, artist_id)
SELECT c.artist_id, min(c.artist_name) AS artist_name, count(*) AS plays,
       count(*) FILTER (WHERE p.album_artist_id = c.artist_id) AS lead_plays,
       count(*) FILTER (WHERE p.album_artist_id IS DISTINCT FROM c.artist_id) AS featured_plays,
       CAST(coalesce(sum(p.duration_ms), 0) AS BIGINT) AS total_duration_ms
FROM plays AS p JOIN credits AS c ON p.track_id = c.track_id
GROUP BY c.artist_id
""")

REPEAT_LISTENS_SQL = with_plays("""
SELECT listener_id, played_at_date, track_id, min(track_name) AS track_name, count(*) AS plays,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM plays WHERE track_id IS NOT NULL AND played_at_date IS NOT NULL
GROUP BY listener_id, played_at_date, track_id HAVING count(*) > 1
""")

WEEKLY_DISCOVERY_SQL = with_plays("""
, known AS (SELECT * FROM plays WHERE track_id IS NOT NULL AND played_at IS NOT NULL AND played_at_date IS NOT NULL),
firsts AS (SELECT listener_id, track_id, min(played_at_date) AS first_date FROM known GROUP BY ALL)
SELECT k.listener_id, CAST(date_trunc('week', k.played_at_date) AS DATE) AS week_start, count(*) AS plays,
       count(DISTINCT k.track_id) AS distinct_tracks,
       count(DISTINCT k.track_id) FILTER (WHERE date_trunc('week', f.first_date) = date_trunc('week', k.played_at_date)) AS new_tracks
FROM known AS k JOIN firsts AS f ON k.listener_id = f.listener_id AND k.track_id = f.track_id
GROUP BY ALL
""")

TOP_ALBUMS_SQL = with_plays("""
SELECT year, month,
       CAST(row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, album_id) AS INTEGER) AS rank,
       album_id, lead_artist_name, plays, distinct_tracks
FROM (SELECT CAST(year(played_at_date) AS INTEGER) AS year, CAST(month(played_at_date) AS INTEGER) AS month,
             album_id, min(album_artist_name) AS lead_artist_name,
             count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks
      FROM plays WHERE album_id IS NOT NULL AND played_at_date IS NOT NULL
      GROUP BY ALL)
QUALIFY rank <= 10
""")

RELATED_ARTISTS_SQL = with_plays("""
, known AS (SELECT * FROM plays WHERE album_artist_id IS NOT NULL AND played_at_date IS NOT NULL),
heard AS (SELECT DISTINCT listener_id, played_at_date, album_artist_id AS id FROM known),
artists AS (SELECT album_artist_id AS id, min(album_artist_name) AS name,
                   count(DISTINCT (listener_id, played_at_date)) AS days FROM known GROUP BY 1),
shared AS (SELECT a.id, b.id AS other, count(*) AS shared_days
           FROM heard AS a JOIN heard AS b USING (listener_id, played_at_date) WHERE a.id <> b.id GROUP BY 1, 2)
SELECT s.id AS album_artist_id, a.name AS artist_name,
       CAST(row_number() OVER (PARTITION BY s.id ORDER BY s.shared_days / (a.days + b.days - s.shared_days) DESC, s.other)
            AS INTEGER) AS rank,
       s.other AS related_artist_id, b.name AS related_artist_name, s.shared_days,
       s.shared_days / (a.days + b.days - s.shared_days) AS similarity
FROM shared AS s JOIN artists AS a ON a.id = s.id JOIN artists AS b ON b.id = s.other
QUALIFY rank <= 10
""")

RECOMMEND_TRACKS_SQL = f"""
WITH favourites AS ({TOP_ARTISTS_PER_LISTENER_SQL}),
related AS ({RELATED_ARTISTS_SQL}),
plays AS ({PLAYS_SQL}),
suggested AS (
  SELECT f.listener_id, r.related_artist_id AS album_artist_id, count(*) AS suggested_by
  FROM favourites AS f JOIN related AS r USING (album_artist_id) GROUP BY 1, 2
),
tracks AS (
  SELECT track_id, min(album_artist_id) AS album_artist_id, min(track_name) AS track_name, count(*) AS play_count
  FROM plays WHERE track_id IS NOT NULL GROUP BY 1
)
SELECT listener_id, CAST(row_number() OVER (PARTITION BY listener_id ORDER BY suggested_by DESC, play_count DESC, track_id) AS INTEGER) AS rank,
       track_id, track_name, album_artist_id, suggested_by, play_count
FROM suggested JOIN tracks USING (album_artist_id)
WHERE NOT EXISTS (FROM plays AS p WHERE p.listener_id = suggested.listener_id AND p.track_id = tracks.track_id)
QUALIFY rank <= 10
"""

TRACK_VERSIONS_SQL = """
WITH reported AS (
  SELECT *, timezone('UTC', try_strptime(batch_id, 'b%Y%m%d_%H%M%S')) AS landed_at FROM landed_plays
  WHERE track_id IS NOT NULL AND regexp_full_match(batch_id, 'b[0-9]{8}_[0-9]{6}')
  QUALIFY row_number() OVER (PARTITION BY track_id, batch_id ORDER BY popularity DESC NULLS LAST, track_name NULLS LAST,
                             album_artist_id NULLS LAST, album_artist_name NULLS LAST) = 1
),
facts AS (SELECT *, (popularity, track_name, album_artist_id, album_artist_name)::VARCHAR AS told FROM reported WHERE landed_at IS NOT NULL),
changes AS (
  SELECT * FROM facts WINDOW w AS (PARTITION BY track_id ORDER BY landed_at)
  QUALIFY row_number() OVER w = 1 OR told <> lag(told) OVER w
)
SELECT track_id, CAST(row_number() OVER w AS INTEGER) AS version, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to,
       track_name, album_artist_id, album_artist_name, popularity
FROM changes WINDOW w AS (PARTITION BY track_id ORDER BY landed_at)
"""
