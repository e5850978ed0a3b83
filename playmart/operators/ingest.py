"""From poll documents to landed plays and credits.

A poll document holds one listener's latest plays as an ``items`` array.
Most work here is per document (explode, field extraction, array sorting),
so it runs map-side with no shuffle; the only shuffles are the removal of
redelivered documents and the per-batch deduplication of credits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import (
    batch_id,
    first,
    local_date,
    parse_instant,
    parse_partial_date,
    to_local,
    url_of,
)
from playmart.schemas import PLAY_COLUMNS
from playmart.session import DEFAULT_TZ, URL_KEY

#: Reasons a poll or item is set aside by :func:`poll_failures`.
MISSING_ITEMS = "missing_items"
INVALID_PLAYED_AT = "invalid_played_at"
MISSING_TRACK_ID = "missing_track_id"


def unique_polls(polls: DataFrame) -> DataFrame:
    """One row per ``poll_id``: a redelivered response is an identical copy."""
    return polls.dropDuplicates(["poll_id"])


def _play_fields(item: Column, url_key: str) -> list[Column]:
    """The play columns of one ``items`` element, in landed order."""
    track = item["track"]
    lead = first(track["artists"])
    album = track["album"]
    context = item["context"]
    return [
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        lead["id"].alias("album_artist_id"),
        lead["name"].alias("album_artist_name"),
        track["duration_ms"].alias("duration_ms"),
        track["explicit"].alias("explicit"),
        track["popularity"].alias("popularity"),
        track["track_number"].alias("track_number"),
        parse_instant(item["played_at"]).alias("played_at"),
        url_of(track["external_urls"], url_key).alias("track_url"),
        url_of(lead["external_urls"], url_key).alias("artist_url"),
        album["id"].alias("album_id"),
        album["name"].alias("album_name"),
        parse_partial_date(album["release_date"]).alias("album_release_date"),
        album["total_tracks"].alias("total_tracks"),
        url_of(album["external_urls"], url_key).alias("album_url"),
        context["type"].alias("context_type"),
        url_of(context["external_urls"], url_key).alias("playlist_url"),
    ]


def poll_fields(polls: DataFrame, **fields: str) -> DataFrame:
    """Polls whose ``items`` hold only the named ``fields``, given as paths below an item.

    The scan then reads just those, and later shuffles carry no more.
    """
    zipped = F.arrays_zip(*[F.col(f"items.{path}").alias(name) for name, path in fields.items()])
    return polls.select("poll_id", "listener_id", "polled_at", zipped.alias("items"))


def explode_items(polls: DataFrame) -> DataFrame:
    """One row per element of ``items`` with its 1-based ``item_pos``.

    NULL or empty ``items`` give no row.  Poll columns are kept.
    """
    return polls.select(
        "poll_id", "listener_id", "polled_at",
        F.posexplode("items").alias("item_pos", "item"),
    ).withColumn("item_pos", (F.col("item_pos") + 1).cast("int"))


def flatten_items(polls: DataFrame, url_key: str = URL_KEY) -> DataFrame:
    """Every item of every poll as a typed play row, with no day filter.

    ``played_at`` is the parsed instant (NULL when unparsable, row kept).
    """
    items = explode_items(polls)
    return items.select(
        "poll_id", "listener_id", "polled_at", "item_pos",
        *_play_fields(F.col("item"), url_key),
    )


def same_local_day(played_at: Column, polled_at: Column, tz: str = DEFAULT_TZ) -> Column:
    """True when a valid play falls on the poll's local calendar day (NULL, so
    not kept, when the play time is unknown)."""
    return local_date(played_at, tz) == local_date(polled_at, tz)


def kept_items(
    polls: DataFrame, tz: str = DEFAULT_TZ, url_key: str = URL_KEY, same_day_only: bool = True
) -> DataFrame:
    """Play rows of the items that are landed, with their ``poll_id``, ``item_pos`` and ``batch_id``.

    Items of a redelivered response appear once per delivery.
    """
    rows = flatten_items(polls, url_key)
    keep = (
        same_local_day(F.col("played_at"), F.col("polled_at"), tz)
        if same_day_only else F.col("played_at").isNotNull()
    )
    return rows.filter(keep).select(
        *PLAY_COLUMNS, "listener_id", batch_id("polled_at").alias("batch_id"), "poll_id", "item_pos"
    )


def ingest_plays(
    polls: DataFrame,
    tz: str = DEFAULT_TZ,
    url_key: str = URL_KEY,
    same_day_only: bool = True,
    dedup_polls: bool = True,
) -> DataFrame:
    """Landed play rows: items played on the poll's own local day.

    Items with an unparsable ``played_at`` are dropped.  ``batch_id`` names
    the poll's landing batch.  With ``same_day_only=False`` every valid item
    is kept, which is how a backfill lands earlier days.  ``dedup_polls``
    removes the items of redelivered documents; a stream leaves that to its
    own row deduplication.
    """
    rows = kept_items(polls, tz, url_key, same_day_only)
    if dedup_polls:
        rows = rows.dropDuplicates(["poll_id", "item_pos"])
    return rows.drop("poll_id", "item_pos")


def kept_credits(polls: DataFrame, tz: str = DEFAULT_TZ, same_day_only: bool = True) -> DataFrame:
    """Track-to-artist credits of every kept play, one row per element of the track's ``artists``."""
    items = explode_items(poll_fields(polls, played_at="played_at", track_id="track.id", artists="track.artists"))
    played_at = parse_instant(F.col("item.played_at"))
    keep = (
        same_local_day(played_at, F.col("polled_at"), tz)
        if same_day_only else played_at.isNotNull()
    )
    credits = items.filter(keep).select(
        batch_id("polled_at").alias("batch_id"), "poll_id",
        F.col("item.track_id").alias("track_id"),
        F.explode("item.artists").alias("artist"),
    )
    return credits.select(
        "track_id",
        F.col("artist.id").alias("artist_id"),
        F.col("artist.name").alias("artist_name"),
        "batch_id", "poll_id",
    )


def item_artists(polls: DataFrame, url_key: str = URL_KEY) -> DataFrame:
    """Every credited artist of every item, lead first, with 1-based positions."""
    items = explode_items(unique_polls(poll_fields(polls, track_id="track.id", artists="track.artists")))
    artists = items.select(
        "poll_id", "item_pos",
        F.col("item.track_id").alias("track_id"),
        F.posexplode("item.artists").alias("artist_pos", "artist"),
    )
    return artists.select(
        "poll_id", "item_pos",
        (F.col("artist_pos") + 1).cast("int").alias("artist_pos"),
        "track_id",
        F.col("artist.id").alias("artist_id"),
        F.col("artist.name").alias("artist_name"),
        url_of(F.col("artist.external_urls"), url_key).alias("artist_url"),
    )


def latest_plays(polls: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` items of each poll, ranked by play time.

    Newest first; unparsable times last; ties by track id (NULL last), then
    by position.  Each poll's items are sorted inside its own row with array
    functions, so no shuffle or window is needed.
    """
    def sort_key(item: Column, pos: Column) -> Column:
        instant = parse_instant(item["played_at"])
        track_id = item["track_id"]
        return F.struct(
            instant.isNull().alias("no_time"),
            (-F.coalesce(F.unix_micros(instant), F.lit(0))).alias("newest"),
            track_id.isNull().alias("no_track"),
            F.coalesce(track_id, F.lit("")).alias("track_key"),
            pos.alias("pos"),
            item["played_at"].alias("played_at_text"),
            track_id.alias("track_id"),
        )

    ranked = unique_polls(poll_fields(polls, played_at="played_at", track_id="track.id")).select(
        "poll_id", "listener_id",
        F.slice(F.sort_array(F.transform("items", sort_key)), 1, n).alias("top"),
    )
    return ranked.select(
        "poll_id", "listener_id", F.posexplode("top").alias("rank", "entry")
    ).select(
        "poll_id", "listener_id",
        (F.col("rank") + 1).cast("int").alias("rank"),
        F.col("entry.played_at_text").alias("played_at_text"),
        F.col("entry.track_id").alias("track_id"),
    )


def day_filter_counts(polls: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per poll: items kept by the same-local-day rule, and why others were not.

    Each item's local play day is computed once, inside its document; the
    counts are array filters over those days.  Only the small per-poll
    result is deduplicated.
    """
    days = polls.select(
        "poll_id", "listener_id", "polled_at",
        local_date(F.col("polled_at"), tz).alias("poll_day"),
        F.transform("items.played_at", lambda x: local_date(parse_instant(x), tz)).alias("play_days"),
    )

    def count_where(pred) -> Column:
        return F.coalesce(F.size(F.filter("play_days", pred)), F.lit(0)).cast("int")

    poll_day = F.col("poll_day")
    counts = days.select(
        "poll_id", "listener_id", "polled_at",
        F.coalesce(F.size("play_days"), F.lit(0)).cast("int").alias("items"),
        count_where(lambda d: d == poll_day).alias("kept"),
        count_where(lambda d: d < poll_day).alias("stale"),
        count_where(lambda d: d > poll_day).alias("later"),
        count_where(lambda d: d.isNull()).alias("invalid"),
    )
    return counts.dropDuplicates(["poll_id"])


def poll_failures(polls: DataFrame) -> DataFrame:
    """Failed responses and items that cannot be landed, one row per failure.

    A poll with NULL ``items`` gives ``missing_items``; an item gives
    ``invalid_played_at`` and/or ``missing_track_id``.
    """
    unique = unique_polls(poll_fields(polls, played_at="played_at", track_id="track.id"))
    missing = unique.filter(F.col("items").isNull()).select(
        "poll_id", "listener_id",
        F.lit(None).cast("int").alias("item_pos"),
        F.lit(MISSING_ITEMS).alias("reason"),
    )
    items = explode_items(unique)
    reasons = F.array_compact(F.array(
        F.when(parse_instant(F.col("item.played_at")).isNull(), F.lit(INVALID_PLAYED_AT)),
        F.when(F.col("item.track_id").isNull(), F.lit(MISSING_TRACK_ID)),
    ))
    bad_items = items.select(
        "poll_id", "listener_id", "item_pos", F.explode(reasons).alias("reason")
    )
    return missing.unionByName(bad_items)


def passing_items(polls: DataFrame) -> DataFrame:
    """The polls without the items that :func:`poll_failures` lists; failed responses are left out."""
    passes = F.filter("items", lambda x: parse_instant(x["played_at"]).isNotNull() & x["track"]["id"].isNotNull())
    return polls.filter(F.col("items").isNotNull()).withColumn("items", passes)


def duplicate_deliveries(polls: DataFrame) -> DataFrame:
    """Poll responses delivered more than once, with their delivery count.

    Only the three poll columns are read, so the items are never scanned.
    """
    return (
        polls.groupBy("poll_id")
        .agg(
            F.min("listener_id").alias("listener_id"),
            F.min("polled_at").alias("polled_at"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .filter(F.col("deliveries") > 1)
    )


def plays_never_landed(polls: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Plays seen in some poll but in no poll taken on the play's local day.

    A play is (listener, instant, track id), NULL ids equal.  Such plays were
    never landed because the same-day rule dropped them in every poll.
    """
    items = explode_items(poll_fields(polls, played_at="played_at", track_id="track.id")).select(
        "listener_id", "polled_at",
        parse_instant(F.col("item.played_at")).alias("played_at"),
        F.col("item.track_id").alias("track_id"),
    ).filter(F.col("played_at").isNotNull())
    seen = items.groupBy("listener_id", "played_at", "track_id").agg(
        F.max(F.coalesce(same_local_day(F.col("played_at"), F.col("polled_at"), tz), F.lit(False)).cast("int"))
        .alias("landed")
    )
    return seen.filter(F.col("landed") == 0).select(
        "listener_id", "played_at", "track_id", local_date("played_at", tz).alias("local_date")
    )


def poll_gap_risk(polls: DataFrame, page_size: int = 50) -> DataFrame:
    """Full polls sharing no play with the listener's previous poll.

    When a poll returns a full page and none of its plays appear in the
    previous poll, plays between the two may have been missed.  Each poll is
    one row with the time text and track of its plays, so the two pages are
    compared inside a row; NULLs are equal.
    """
    def play_key(item: Column) -> Column:
        return F.to_json(F.struct(item["played_at"], item["track_id"]))

    pages = unique_polls(poll_fields(polls, played_at="played_at", track_id="track.id")).select(
        "listener_id", "poll_id", "polled_at", F.transform("items", play_key).alias("plays")
    ).filter(F.col("plays").isNotNull())
    order = Window.partitionBy("listener_id").orderBy("polled_at", "poll_id")
    return pages.select(
        "listener_id", "poll_id", "polled_at", "plays",
        F.lag("poll_id").over(order).alias("previous_poll_id"),
        F.lag("polled_at").over(order).alias("previous_polled_at"),
        F.lag("plays").over(order).alias("previous_plays"),
    ).filter(
        F.col("previous_poll_id").isNotNull() & (F.size("plays") >= page_size)
        & ~F.arrays_overlap("plays", "previous_plays")
    ).drop("plays", "previous_plays")


def play_times(polls: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every distinct ``played_at`` text with its instant, local time and date."""
    texts = polls.select(F.explode("items.played_at").alias("played_at_text")).filter(
        F.col("played_at_text").isNotNull()
    ).distinct()
    instant = parse_instant(F.col("played_at_text"))
    return texts.select(
        "played_at_text",
        instant.alias("instant"),
        to_local(instant, tz).alias("local_time"),
        local_date(instant, tz).alias("local_date"),
    )


def release_dates(polls: DataFrame) -> DataFrame:
    """Every distinct album release date text with its parsed date."""
    texts = polls.select(
        F.explode("items.track.album.release_date").alias("release_text")
    ).filter(F.col("release_text").isNotNull()).distinct()
    return texts.select("release_text", parse_partial_date("release_text").alias("release_date"))


def distinct_ingested(plays: DataFrame) -> DataFrame:
    """Landed play rows without ``batch_id``, each distinct row once (NULLs equal)."""
    return plays.drop("batch_id").distinct()
