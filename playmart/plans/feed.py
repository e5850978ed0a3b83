"""Poll-feed jobs: land poll documents, inspect and validate them.

Landing writes one CSV folder per batch for plays and for credits; a rerun of
a poll replaces its rows.  The ``*_SQL`` constants
restate each result for DuckDB over the ``polls`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import batch_id, local_text
from playmart.operators import ingest
from playmart.operators.clean import clean_artists, clean_tracks
from playmart.plans.common import polls
from playmart.plans.warehouse import load_warehouse, row_counts
from playmart.schemas import INGESTED_PLAYS, LANDED_CREDITS, LANDED_PLAYS, POLL_ID_DDL, column_names
from playmart.session import DEFAULT_TZ, URL_KEY, configure, home_dir
from playmart.sources.landing import add_to_landing, read_landing
from playmart.sources.polls import read_polls, set_aside_broken
from playmart.sources.tables import save_table

#: Columns of the landed files.
PLAY_FILES = f"{LANDED_PLAYS}, {POLL_ID_DDL}"
CREDIT_FILES = f"{LANDED_CREDITS}, {POLL_ID_DDL}"


def landing_dir(spark: SparkSession, data_dir: str) -> str:
    """The one landing that every job over a data set adds to."""
    return f"{home_dir(spark, data_dir)}/landing"


def _of_polls(poll_docs: DataFrame) -> DataFrame:
    """The batch that each poll lands in."""
    return poll_docs.select(batch_id("polled_at").alias("batch_id"), "poll_id")


def land_plays(poll_docs: DataFrame, landing: str, tz: str = DEFAULT_TZ, url_key: str = URL_KEY) -> None:
    """Land the same-day plays of poll documents under ``<landing>/plays``."""
    rows = as_landed(ingest.kept_items(poll_docs, tz, url_key), tz)
    add_to_landing(rows, _of_polls(poll_docs), f"{landing}/plays", PLAY_FILES, key=["poll_id", "item_pos"])


def as_landed(plays: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Typed plays with their times and dates as the text that the landing holds."""
    return plays.withColumns({
        "played_at": local_text("played_at", tz),
        "album_release_date": F.date_format("album_release_date", "yyyy-MM-dd"),
    })


def land_credits(poll_docs: DataFrame, landing: str, tz: str = DEFAULT_TZ) -> None:
    """Land the credits of the kept plays under ``<landing>/credits``, once per poll."""
    rows = ingest.kept_credits(poll_docs, tz)
    add_to_landing(rows, _of_polls(poll_docs), f"{landing}/credits", CREDIT_FILES, key=["poll_id", "track_id", "artist_id", "artist_name"])


def land_polls(poll_docs: DataFrame, landing: str, tz: str = DEFAULT_TZ, url_key: str = URL_KEY) -> None:
    """Land the plays and credits of poll documents under ``landing``.

    ``<landing>/plays`` and ``<landing>/credits`` have one folder per batch.
    Polls landed again replace their own rows; a poll with no play on its own
    day adds nothing.
    """
    land_plays(poll_docs, landing, tz, url_key)
    land_credits(poll_docs, landing, tz)


def _landed_by(rows: DataFrame, poll_docs: DataFrame | None) -> DataFrame:
    """Of landed ``rows``, those that these polls landed; all if ``poll_docs`` is None."""
    if poll_docs is not None:
        rows = rows.join(_of_polls(poll_docs), ["batch_id", "poll_id"], "left_semi")
    return rows


def read_landed_plays(
    spark: SparkSession, landing: str, typed: bool = True, tz: str = DEFAULT_TZ, poll_docs: DataFrame | None = None
) -> DataFrame:
    """Landed plays, of all polls or of some: typed instants and dates, or the stored text (``typed=False``)."""
    schema = INGESTED_PLAYS if typed else LANDED_PLAYS
    rows = read_landing(spark, f"{landing}/plays", f"{schema}, {POLL_ID_DDL}", tz=tz)
    return _landed_by(rows, poll_docs).select(*column_names(schema))


def read_landed_credits(spark: SparkSession, landing: str, poll_docs: DataFrame | None = None) -> DataFrame:
    """Landed credits of all polls or of some, each credit once per batch."""
    rows = read_landing(spark, f"{landing}/credits", CREDIT_FILES)
    return _landed_by(rows, poll_docs).select(*column_names(LANDED_CREDITS)).distinct()


def ingest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every poll's same-day plays to the landing and return these plays."""
    landing, docs = landing_dir(spark, data_dir), polls(spark, data_dir)
    land_plays(docs, landing)
    return read_landed_plays(spark, landing, poll_docs=docs)


def ingest_responses(spark: SparkSession, responses: str, landing: str) -> DataFrame:
    """Land poll responses kept as lines of JSON text and return their plays.

    Broken lines go, unchanged, to ``<landing>/broken_responses``; nothing of
    them is landed.
    """
    docs = set_aside_broken(read_polls(configure(spark), responses, "json"), f"{landing}/broken_responses")
    land_polls(docs, landing)
    return read_landed_plays(spark, landing, poll_docs=docs)


def ingest_poll_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the credits of every kept play to the landing and return them, once per batch."""
    landing, docs = landing_dir(spark, data_dir), polls(spark, data_dir)
    land_credits(docs, landing)
    return read_landed_credits(spark, landing, docs)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land poll documents, then merge, clean and save the warehouse of their plays; report row counts."""
    landing, docs = landing_dir(spark, data_dir), polls(spark, data_dir)
    land_polls(docs, landing)
    tables = load_warehouse(
        clean_tracks(read_landed_plays(spark, landing, typed=False, poll_docs=docs)),
        clean_artists(read_landed_credits(spark, landing, docs)),
        f"{home_dir(spark, data_dir)}/polled",
    )
    return row_counts(tables)


def flatten_poll_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of every poll as one typed row, no day filter."""
    return ingest.flatten_items(ingest.unique_polls(polls(spark, data_dir)))


def explode_item_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credited artist of every item, lead first, with positions."""
    return ingest.item_artists(polls(spark, data_dir))


def latest_n_plays(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Each poll capped at its newest ``n`` items."""
    return ingest.latest_plays(polls(spark, data_dir), n)


def day_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: items kept, stale, later and unparsable under the same-day rule."""
    return ingest.day_filter_counts(polls(spark, data_dir))


def plays_never_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays seen in polls but never in a poll taken on their own local day."""
    return ingest.plays_never_landed(polls(spark, data_dir))


def poll_gap_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full polls sharing no play with the listener's previous poll."""
    return ingest.poll_gap_risk(polls(spark, data_dir))


def validate_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set failed responses and unlandable items aside in a quarantine table; land the plays that pass."""
    docs = polls(spark, data_dir)
    failures = save_table(ingest.poll_failures(docs), home_dir(spark, data_dir), "poll_failures")
    land_polls(ingest.passing_items(docs), landing_dir(spark, data_dir))
    return failures


def duplicate_poll_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll responses delivered more than once."""
    return ingest.duplicate_deliveries(polls(spark, data_dir))


def parse_play_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct play time text parsed to an instant and local time."""
    return ingest.play_times(polls(spark, data_dir))


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct release date text parsed by its precision."""
    return ingest.release_dates(polls(spark, data_dir))


def dedup_poll_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed play rows over all polls at once."""
    return ingest.distinct_ingested(ingest.ingest_plays(polls(spark, data_dir), dedup_polls=False))


# DuckDB statements.  ``items`` flattens the distinct polls once; the other
# statements select from it.
_INSTANT = (
    r"CASE WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})?') "
    r"THEN TRY_CAST(CASE WHEN regexp_matches({t}, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN {t} ELSE {t} || 'Z' END "
    r"AS TIMESTAMPTZ) END"
)
_RELEASE = (
    r"CASE length({r}) "
    r"WHEN 4 THEN CASE WHEN regexp_full_match({r}, '\d{{4}}') THEN TRY_CAST({r} || '-01-01' AS DATE) END "
    r"WHEN 7 THEN CASE WHEN regexp_full_match({r}, '\d{{4}}-\d{{2}}') THEN TRY_CAST({r} || '-01' AS DATE) END "
    r"ELSE CASE WHEN regexp_full_match({r}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST({r} AS DATE) END END"
)

ITEMS_SQL = f"""
upolls AS (SELECT * FROM polls QUALIFY row_number() OVER (PARTITION BY poll_id) = 1),
exploded AS (
  SELECT poll_id, listener_id, polled_at, unnest(items) AS it,
         CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos
  FROM upolls
),
raw AS (
  SELECT *, it.played_at AS played_at_text, {_INSTANT.format(t="it.played_at")} AS instant,
         {_RELEASE.format(r="it.track.album.release_date")} AS release_raw
  FROM exploded
),
items AS (
  SELECT poll_id, listener_id, polled_at, item_pos, played_at_text,
         it.track.id AS track_id, it.track.name AS track_name,
         it.track.artists[1].id AS album_artist_id, it.track.artists[1].name AS album_artist_name,
         it.track.duration_ms AS duration_ms, it.track.explicit AS explicit,
         it.track.popularity AS popularity, it.track.track_number AS track_number,
         instant AS played_at,
         map_extract_value(it.track.external_urls, 'web') AS track_url,
         map_extract_value(it.track.artists[1].external_urls, 'web') AS artist_url,
         it.track.album.id AS album_id, it.track.album.name AS album_name,
         CASE WHEN year(release_raw) BETWEEN 1678 AND 2261 THEN release_raw END AS album_release_date,
         it.track.album.total_tracks AS total_tracks,
         map_extract_value(it.track.album.external_urls, 'web') AS album_url,
         it.context.type AS context_type,
         map_extract_value(it.context.external_urls, 'web') AS playlist_url,
         CAST(timezone('Asia/Kolkata', instant) AS DATE) AS play_day,
         CAST(timezone('Asia/Kolkata', polled_at) AS DATE) AS poll_day,
         'b' || strftime(timezone('UTC', polled_at), '%Y%m%d_%H%M%S') AS batch_id,
         it.track.artists AS artists
  FROM raw
)
"""

_PLAY_COLS = """track_id, track_name, album_artist_id, album_artist_name, duration_ms, explicit,
  popularity, track_number, played_at, track_url, artist_url, album_id, album_name,
  album_release_date, total_tracks, album_url, context_type, playlist_url"""

_KEPT = "played_at IS NOT NULL AND play_day = poll_day"

FLATTEN_POLL_ITEMS_SQL = f"WITH {ITEMS_SQL} SELECT poll_id, listener_id, polled_at, item_pos, {_PLAY_COLS} FROM items"

INGEST_POLLS_SQL = f"WITH {ITEMS_SQL} SELECT {_PLAY_COLS}, listener_id, batch_id FROM items WHERE {_KEPT}"

DEDUP_POLL_PLAYS_SQL = f"WITH {ITEMS_SQL} SELECT DISTINCT {_PLAY_COLS}, listener_id FROM items WHERE {_KEPT}"

INGEST_POLL_CREDITS_SQL = f"""WITH {ITEMS_SQL}
SELECT DISTINCT track_id, a.id AS artist_id, a.name AS artist_name, batch_id
FROM (SELECT track_id, batch_id, unnest(artists) AS a FROM items WHERE {_KEPT})
"""

EXPLODE_ITEM_ARTISTS_SQL = f"""WITH {ITEMS_SQL}
SELECT poll_id, item_pos, artist_pos, track_id, a.id AS artist_id, a.name AS artist_name,
       map_extract_value(a.external_urls, 'web') AS artist_url
FROM (SELECT poll_id, item_pos, track_id, unnest(artists) AS a,
             CAST(generate_subscripts(artists, 1) AS INTEGER) AS artist_pos
      FROM items)
"""

LATEST_N_PLAYS_SQL = f"""WITH {ITEMS_SQL}
SELECT poll_id, listener_id,
       CAST(row_number() OVER (PARTITION BY poll_id
            ORDER BY played_at DESC NULLS LAST, track_id ASC NULLS LAST, item_pos) AS INTEGER) AS rank,
       played_at_text, track_id
FROM items QUALIFY rank <= 50
"""

DAY_FILTER_COUNTS_SQL = f"""WITH {ITEMS_SQL}
SELECT p.poll_id, p.listener_id, p.polled_at, CAST(p.n_items AS INTEGER) AS items,
       CAST(count(i.item_pos) FILTER (WHERE i.played_at IS NOT NULL AND i.play_day = i.poll_day) AS INTEGER) AS kept,
       CAST(count(i.item_pos) FILTER (WHERE i.played_at IS NOT NULL AND i.play_day < i.poll_day) AS INTEGER) AS stale,
       CAST(count(i.item_pos) FILTER (WHERE i.played_at IS NOT NULL AND i.play_day > i.poll_day) AS INTEGER) AS later,
       CAST(count(i.item_pos) FILTER (WHERE i.played_at IS NULL) AS INTEGER) AS invalid
FROM (SELECT poll_id, listener_id, polled_at, coalesce(len(items), 0) AS n_items FROM upolls) AS p
LEFT JOIN items AS i ON p.poll_id = i.poll_id
GROUP BY p.poll_id, p.listener_id, p.polled_at, p.n_items
"""

VALIDATE_POLLS_SQL = f"""WITH {ITEMS_SQL}
SELECT poll_id, listener_id, CAST(NULL AS INTEGER) AS item_pos, 'missing_items' AS reason
FROM upolls WHERE items IS NULL
UNION ALL
SELECT poll_id, listener_id, item_pos, 'invalid_played_at' FROM items WHERE played_at IS NULL
UNION ALL
SELECT poll_id, listener_id, item_pos, 'missing_track_id' FROM items WHERE track_id IS NULL
"""

DUPLICATE_POLL_DELIVERIES_SQL = """
SELECT poll_id, min(listener_id) AS listener_id, min(polled_at) AS polled_at, count(*) AS deliveries
FROM polls GROUP BY poll_id HAVING count(*) > 1
"""

PLAYS_NEVER_LANDED_SQL = f"""WITH {ITEMS_SQL}
SELECT listener_id, played_at, track_id, min(play_day) AS local_date
FROM items WHERE played_at IS NOT NULL
GROUP BY listener_id, played_at, track_id
HAVING count(*) FILTER (WHERE play_day = poll_day) = 0
"""

POLL_GAP_RISK_SQL = f"""WITH {ITEMS_SQL},
seq AS (
  SELECT listener_id, poll_id, polled_at, len(items) AS n_items,
         lag(poll_id) OVER w AS previous_poll_id, lag(polled_at) OVER w AS previous_polled_at
  FROM upolls WHERE items IS NOT NULL
  WINDOW w AS (PARTITION BY listener_id ORDER BY polled_at, poll_id)
)
SELECT s.listener_id, s.poll_id, s.polled_at, s.previous_poll_id, s.previous_polled_at
FROM seq AS s
WHERE s.previous_poll_id IS NOT NULL AND s.n_items >= 50
  AND NOT EXISTS (
    SELECT 1 FROM items AS c JOIN items AS p
      ON p.poll_id = s.previous_poll_id
     AND c.played_at_text IS NOT DISTINCT FROM p.played_at_text
     AND c.track_id IS NOT DISTINCT FROM p.track_id
    WHERE c.poll_id = s.poll_id)
"""

PARSE_PLAY_TIMES_SQL = f"""
SELECT played_at_text, instant, timezone('Asia/Kolkata', instant) AS local_time,
       CAST(timezone('Asia/Kolkata', instant) AS DATE) AS local_date
FROM (SELECT played_at_text, {_INSTANT.format(t="played_at_text")} AS instant
      FROM (SELECT DISTINCT unnest(items).played_at AS played_at_text FROM polls)
      WHERE played_at_text IS NOT NULL)
"""

PARSE_RELEASE_DATES_SQL = f"""
SELECT release_text, CASE WHEN year(d) BETWEEN 1678 AND 2261 THEN d END AS release_date
FROM (SELECT release_text, {_RELEASE.format(r="release_text")} AS d
      FROM (SELECT DISTINCT unnest(items).track.album.release_date AS release_text FROM polls)
      WHERE release_text IS NOT NULL)
"""

#: Row counts of the warehouse built from polls: landing keeps the instant as
#: local text, so cleaning yields the local wall clock cut to the second.
BUILD_WAREHOUSE_SQL = f"""WITH {ITEMS_SQL},
tracks AS (
  SELECT DISTINCT track_id, track_name, album_artist_id, album_artist_name, duration_ms, explicit,
         popularity, track_number, date_trunc('second', timezone('Asia/Kolkata', played_at)) AS played_at,
         track_url, artist_url, album_id, album_name, album_release_date, total_tracks, album_url,
         context_type, playlist_url, listener_id,
         played_at AS instant
  FROM items WHERE {_KEPT}
),
artists AS (
  SELECT DISTINCT track_id, a.id AS artist_id, a.name AS artist_name
  FROM (SELECT track_id, unnest(artists) AS a FROM items WHERE {_KEPT})
),
dim_album AS (SELECT DISTINCT album_id, album_name, album_artist_id, album_artist_name,
                     album_release_date, album_url FROM tracks),
dim_artists AS (SELECT DISTINCT a.artist_id, a.artist_name, t.artist_url
                FROM artists AS a JOIN tracks AS t ON a.track_id = t.track_id)
SELECT 'tracks' AS table_name, count(*) AS row_count FROM tracks
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'dim_date', count(DISTINCT played_at) FROM tracks
UNION ALL SELECT 'dim_tracks', count(*) FROM tracks
UNION ALL SELECT 'dim_album', count(*) FROM dim_album
UNION ALL SELECT 'dim_artists', count(*) FROM dim_artists
UNION ALL SELECT 'fact_track_history', count(*) FROM (
  SELECT DISTINCT og.track_id, og.album_artist_id, al.album_artist_id AS lead, og.album_id,
         og.played_at, og.duration_ms, og.explicit, og.popularity, og.track_number,
         og.total_tracks, og.listener_id
  FROM tracks AS og JOIN dim_album AS al ON og.album_id = al.album_id
  WHERE og.track_id IS NOT NULL
    AND og.album_artist_id IN (SELECT artist_id FROM dim_artists))
"""
