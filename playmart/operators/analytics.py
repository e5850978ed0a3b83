"""Listening reports over ``plays``: one row per real play.

``tracks`` keeps a play once per distinct landed row, so a play whose
popularity changed between polls appears more than once.  :func:`plays`
reduces it to one row per (listener, track, second) and every report reads
that.  Reports are plain aggregations: partial aggregation runs before each
shuffle, so a hot track or artist costs one partial row per task.  Distinct
counts first collapse plays to their distinct key combinations, which keeps
the rows Spark expands for several distinct counts small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import day_name, iso_week, iso_weekday, week_start, weekend_flag
from playmart.operators.schedule import batch_time
from playmart.sources.tables import TASK_ROWS, stage

PLAY_KEY = ["listener_id", "track_id", "played_at"]
#: Columns of ``plays``, in order.
PLAYS_COLUMNS = [
    "listener_id", "track_id", "played_at", "played_at_date", "track_name",
    "album_artist_id", "album_artist_name", "album_id", "album_release_date",
    "duration_ms", "explicit", "popularity", "context_type",
]
_CARRIED = [c for c in PLAYS_COLUMNS if c not in PLAY_KEY + ["played_at_date", "popularity"]]


def _among_most_popular(c: str, popularity: str = "popularity") -> Column:
    """Smallest non-NULL ``c`` among the group's rows of highest popularity.

    Structs compare field by field: rows with a popularity come first, then
    higher popularity, then non-NULL values, then the value itself.  So the
    minimum struct carries the wanted value in one aggregation pass.
    """
    pop = F.col(popularity)
    ranked = F.struct(
        pop.isNull().alias("no_pop"),
        (-pop).alias("neg_pop"),
        F.col(c).isNull().alias("no_value"),
        F.col(c).alias("value"),
    )
    return F.min(ranked)["value"].alias(c)


def best_rows(rows: DataFrame, key: list[str], carried: list[str], popularity: str = "popularity") -> DataFrame:
    """One row per ``key`` (NULLs equal) keeping the highest ``popularity``.

    Every ``carried`` column is the smallest non-NULL value among the rows
    with that popularity (all rows if none has one).  One aggregation pass.
    """
    return rows.groupBy(*key).agg(
        F.max(popularity).alias(popularity),
        *[_among_most_popular(c, popularity) for c in carried],
    )


def plays(tracks: DataFrame) -> DataFrame:
    """One row per distinct (listener_id, track_id, played_at), NULLs equal.

    ``popularity`` is the group's highest; every other column is the smallest
    value among the rows with that popularity (all rows if none has one).
    The day follows from the time; grouping by it too lets rows that are
    already arranged by day stay where they are.
    """
    if "played_at_date" not in tracks.columns:
        tracks = tracks.withColumn("played_at_date", F.to_date("played_at"))
    return best_rows(tracks, ["played_at_date", *PLAY_KEY], _CARRIED).select(*PLAYS_COLUMNS)


def _duration_sum(c: str = "duration_ms") -> Column:
    return F.sum(F.coalesce(F.col(c).cast("bigint"), F.lit(0))).cast("bigint")


def _ranked_top(grouped: DataFrame, count_col: str, id_col: str, n: int) -> DataFrame:
    """First ``n`` groups by count descending, id ascending, with rank 1..n.

    ``limit`` after ``orderBy`` plans as a top-k (no full sort); the rank is
    then numbered over at most ``n`` rows.
    """
    order = [F.col(count_col).desc(), F.col(id_col).asc()]
    top = grouped.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _ranked_top_per(grouped: DataFrame, part: str, count_col: str, id_col: str, n: int) -> DataFrame:
    """First ``n`` rows per ``part`` by count descending, id ascending.

    Spark plans a per-partition group limit before the shuffle, so at most
    ``n`` rows per listener and task are moved.
    """
    order = Window.partitionBy(part).orderBy(F.col(count_col).desc(), F.col(id_col).asc())
    return grouped.withColumn("rank", F.row_number().over(order).cast("int")).filter(
        F.col("rank") <= n
    )


def top_tracks(plays_df: DataFrame, n: int = 10) -> DataFrame:
    """Most played tracks over all listeners; ties by track id."""
    grouped = plays_df.filter(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.min("track_name").alias("track_name"),
        F.count(F.lit(1)).alias("play_count"),
    )
    return _ranked_top(grouped, "play_count", "track_id", n).select(
        "rank", "track_id", "track_name", "play_count"
    )


def top_artists(plays_df: DataFrame, n: int = 10) -> DataFrame:
    """Most played lead artists with summed track duration; ties by artist id."""
    grouped = plays_df.filter(F.col("album_artist_id").isNotNull()).groupBy("album_artist_id").agg(
        F.min("album_artist_name").alias("artist_name"),
        F.count(F.lit(1)).alias("play_count"),
        _duration_sum().alias("total_duration_ms"),
    )
    return _ranked_top(grouped, "play_count", "album_artist_id", n).select(
        "rank", "album_artist_id", "artist_name", "play_count", "total_duration_ms"
    )


def top_tracks_per_listener(plays_df: DataFrame, n: int = 10) -> DataFrame:
    """Each listener's most played tracks; ties by track id."""
    grouped = plays_df.filter(F.col("track_id").isNotNull()).groupBy("listener_id", "track_id").agg(
        F.min("track_name").alias("track_name"),
        F.count(F.lit(1)).alias("play_count"),
    )
    return _ranked_top_per(grouped, "listener_id", "play_count", "track_id", n).select(
        "listener_id", "rank", "track_id", "track_name", "play_count"
    )


def top_artists_per_listener(plays_df: DataFrame, n: int = 10) -> DataFrame:
    """Each listener's most played lead artists with listening time; ties by id."""
    grouped = (
        plays_df.filter(F.col("album_artist_id").isNotNull())
        .groupBy("listener_id", "album_artist_id")
        .agg(
            F.min("album_artist_name").alias("artist_name"),
            F.count(F.lit(1)).alias("play_count"),
            _duration_sum().alias("total_duration_ms"),
        )
    )
    return _ranked_top_per(grouped, "listener_id", "play_count", "album_artist_id", n).select(
        "listener_id", "rank", "album_artist_id", "artist_name", "play_count", "total_duration_ms"
    )


def listening_patterns(plays_df: DataFrame) -> DataFrame:
    """Plays and listening time by local weekday and hour of day."""
    timed = plays_df.filter(F.col("played_at").isNotNull())
    return timed.groupBy(
        day_name("played_at_date").alias("day_of_week"),
        iso_weekday("played_at_date").alias("iso_weekday"),
        F.hour("played_at").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("plays"), _duration_sum().alias("total_duration_ms"))


def listening_patterns_per_listener(plays_df: DataFrame) -> DataFrame:
    """Each listener's plays and listening time by local weekday and hour."""
    timed = plays_df.filter(F.col("played_at").isNotNull())
    return timed.groupBy(
        "listener_id",
        iso_weekday("played_at_date").alias("iso_weekday"),
        F.hour("played_at").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("plays"), _duration_sum().alias("total_duration_ms"))


def _collapse(plays_df: DataFrame, keys: list[Column | str], extra: dict[str, Column] | None = None) -> DataFrame:
    """Pre-aggregate plays to distinct key combinations with play counts and durations."""
    aggs = [F.count(F.lit(1)).alias("n_plays"), _duration_sum().alias("duration")]
    aggs += [v.alias(k) for k, v in (extra or {}).items()]
    return plays_df.groupBy(*keys).agg(*aggs)


def daily_listening(plays_df: DataFrame) -> DataFrame:
    """Per local date: plays, listeners, distinct tracks and listening time."""
    dated = plays_df.filter(F.col("played_at_date").isNotNull())
    per_day = _collapse(dated, ["played_at_date", "listener_id", "track_id"])
    return per_day.groupBy("played_at_date").agg(
        F.sum("n_plays").cast("bigint").alias("plays"),
        F.count_distinct("listener_id").alias("listeners"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.sum("duration").cast("bigint").alias("total_duration_ms"),
    )


def weekly_listening(plays_df: DataFrame) -> DataFrame:
    """Per ISO week, keyed by its Monday: plays, listeners and listening time."""
    dated = plays_df.filter(F.col("played_at_date").isNotNull())
    per_week = _collapse(dated, [week_start("played_at_date").alias("week_start"), "listener_id"])
    return per_week.groupBy("week_start").agg(
        F.sum("n_plays").cast("bigint").alias("plays"),
        F.count("listener_id").alias("listeners"),
        F.sum("duration").cast("bigint").alias("total_duration_ms"),
    ).select(
        "week_start", iso_week("week_start").alias("iso_week"),
        "plays", "listeners", "total_duration_ms",
    )


def monthly_listening(plays_df: DataFrame) -> DataFrame:
    """Per calendar month: plays, listeners and listening time."""
    dated = plays_df.filter(F.col("played_at_date").isNotNull())
    per_month = _collapse(dated, [
        F.year("played_at_date").cast("int").alias("year"),
        F.month("played_at_date").cast("int").alias("month"),
        "listener_id",
    ])
    return per_month.groupBy("year", "month").agg(
        F.sum("n_plays").cast("bigint").alias("plays"),
        F.count("listener_id").alias("listeners"),
        F.sum("duration").cast("bigint").alias("total_duration_ms"),
    )


def _kpi_base(plays_df: DataFrame, keys: list[str]) -> DataFrame:
    return _collapse(
        plays_df,
        keys + ["track_id", "album_artist_id", "album_id"],
        {"n_explicit": F.count_if(F.col("explicit"))},
    )


def listening_kpis(plays_df: DataFrame) -> DataFrame:
    """Headline figures in one row."""
    base = _kpi_base(plays_df, ["listener_id"])
    return base.agg(
        F.coalesce(F.sum("n_plays"), F.lit(0)).cast("bigint").alias("plays"),
        F.count_distinct("listener_id").alias("listeners"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.count_distinct("album_artist_id").alias("distinct_lead_artists"),
        F.count_distinct("album_id").alias("distinct_albums"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("total_duration_ms"),
        F.coalesce(F.sum("n_explicit"), F.lit(0)).cast("bigint").alias("explicit_plays"),
    )


def listener_kpis(plays_df: DataFrame) -> DataFrame:
    """The headline figures of every listener separately."""
    base = _collapse(
        plays_df,
        ["listener_id", "track_id", "album_artist_id", "album_id"],
        {
            "n_explicit": F.count_if(F.col("explicit")),
            "first_at": F.min("played_at"),
            "last_at": F.max("played_at"),
        },
    )
    return base.groupBy("listener_id").agg(
        F.sum("n_plays").cast("bigint").alias("plays"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.count_distinct("album_artist_id").alias("distinct_lead_artists"),
        F.count_distinct("album_id").alias("distinct_albums"),
        F.sum("duration").cast("bigint").alias("total_duration_ms"),
        F.sum("n_explicit").cast("bigint").alias("explicit_plays"),
        F.min("first_at").alias("first_played_at"),
        F.max("last_at").alias("last_played_at"),
    )


def context_breakdown(plays_df: DataFrame) -> DataFrame:
    """Plays, listening time and listeners by where the play started."""
    base = _collapse(plays_df, ["context_type", "listener_id"])
    return base.groupBy("context_type").agg(
        F.sum("n_plays").cast("bigint").alias("plays"),
        F.sum("duration").cast("bigint").alias("total_duration_ms"),
        F.count("listener_id").alias("listeners"),
    )


def plays_by_release_year(plays_df: DataFrame) -> DataFrame:
    """Plays and listening time by the album's release year (NULL: unknown)."""
    return plays_df.groupBy(
        F.year("album_release_date").cast("int").alias("release_year")
    ).agg(F.count(F.lit(1)).alias("plays"), _duration_sum().alias("total_duration_ms"))


def weekend_vs_weekday(plays_df: DataFrame) -> DataFrame:
    """Weekend against weekday listening, by the calendar's weekend flag."""
    base = _collapse(plays_df, [weekend_flag("played_at_date").alias("is_weekend"), "played_at_date"])
    return base.groupBy("is_weekend").agg(
        F.sum("n_plays").cast("bigint").alias("plays"),
        F.sum("duration").cast("bigint").alias("total_duration_ms"),
        F.count("played_at_date").alias("days"),
    )


#: Registers of a distinct-count sketch, as a power of two: an error of about 0.7%.
SKETCH_BITS = 14


def _distinct_estimate(column: str, bits: int) -> Column:
    # A sketch of text leaves out empty text, so it gets the hash.
    known = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(known, bits)), F.lit(0))


def approx_listening_kpis(plays_df: DataFrame, bits: int = SKETCH_BITS, accuracy: int = 1000) -> DataFrame:
    """Headline figures with HyperLogLog distinct counts and duration percentiles.

    Each distinct estimate uses a sketch of 2**``bits`` registers;
    ``accuracy`` bounds the percentile rank error to ``1/accuracy`` of the
    rows.  Both aggregate in one pass with mergeable sketches.
    """
    pct = F.percentile_approx("duration_ms", [0.5, 0.9], accuracy)
    return plays_df.agg(
        F.count(F.lit(1)).alias("plays"),
        _distinct_estimate("listener_id", bits).alias("approx_listeners"),
        _distinct_estimate("track_id", bits).alias("approx_tracks"),
        _distinct_estimate("album_artist_id", bits).alias("approx_lead_artists"),
        _distinct_estimate("album_id", bits).alias("approx_albums"),
        pct.alias("pct"),
    ).select(
        "plays", "approx_listeners", "approx_tracks", "approx_lead_artists", "approx_albums",
        F.col("pct")[0].cast("int").alias("median_duration_ms"),
        F.col("pct")[1].cast("int").alias("p90_duration_ms"),
    )


def approx_daily_distinct_tracks(plays_df: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Per local date: exact plays, estimated distinct tracks and listeners."""
    dated = plays_df.filter(F.col("played_at_date").isNotNull())
    return dated.groupBy("played_at_date").agg(
        F.count(F.lit(1)).alias("plays"),
        _distinct_estimate("track_id", bits).alias("approx_tracks"),
        _distinct_estimate("listener_id", bits).alias("approx_listeners"),
    )


def track_popularity_history(tracks: DataFrame) -> DataFrame:
    """Lowest and highest reported popularity of each track per landed day."""
    rows = tracks.filter(F.col("track_id").isNotNull() & F.col("played_at_date").isNotNull())
    return rows.groupBy("track_id", "played_at_date").agg(
        F.min("popularity").alias("min_popularity"),
        F.max("popularity").alias("max_popularity"),
        F.count(F.lit(1)).alias("landed_rows"),
    )


def listening_sessions(plays_df: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each listener's listening sessions: a gap of more than ``gap_minutes``
    between consecutive plays starts a new session.

    Sessions are numbered within each listener and local day by a window
    over that day's plays only, so no task holds a listener's whole history.
    One small row per listener and day then says whether the day's first
    session continues the previous day's last one (a session across
    midnight) and how many sessions came before; that numbers the sessions
    per listener.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    timed = plays_df.filter(F.col("played_at").isNotNull()).select(
        "listener_id", "track_id", "played_at", "duration_ms", "played_at_date"
    )
    in_day = Window.partitionBy("listener_id", "played_at_date").orderBy("played_at", "track_id")
    starts = timed.withColumn(
        "_new", F.coalesce((F.col("played_at") - F.lag("played_at").over(in_day)) > gap, F.lit(True)).cast("int")
    ).withColumn("_seq", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # One row per listener and day, aggregated where the window left the rows
    # (already partitioned by listener and day, so no further shuffle).
    days = starts.groupBy("listener_id", "played_at_date").agg(
        F.min("played_at").alias("_first"), F.max("played_at").alias("_last"), F.max("_seq").alias("_n"),
    )
    by_day = Window.partitionBy("listener_id").orderBy("played_at_date")
    days = days.withColumn(
        "_cont",
        F.coalesce(
            ((F.col("_first") - F.lag("_last").over(by_day)) <= gap).cast("int"), F.lit(0)
        ),
    ).withColumn("_new_sessions", F.col("_n") - F.col("_cont"))
    days = days.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_new_sessions").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    numbered = starts.join(
        days.select("listener_id", "played_at_date", "_cont", "_offset"), ["listener_id", "played_at_date"]
    ).withColumn("session_id", (F.col("_offset") + F.col("_seq") - F.col("_cont")).cast("int"))
    return numbered.groupBy("listener_id", "session_id").agg(
        F.min("played_at").alias("session_start"),
        F.max("played_at").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        _duration_sum().alias("total_duration_ms"),
    )


def featured_artist_plays(plays_df: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays of every credited artist, lead or featured, through the artists bridge.

    Plays are first reduced to one row per (track, lead artist) with counts,
    and credits to one row per (track, artist), so the join is between two
    small sides and a hot track joins once, not once per play.  A renamed
    artist counts once per credit; ``artist_name`` is the smallest name.
    """
    per_track = plays_df.filter(F.col("track_id").isNotNull()).groupBy("track_id", "album_artist_id").agg(
        F.count(F.lit(1)).alias("n_plays"), _duration_sum().alias("duration")
    )
    credits = artists.filter(F.col("track_id").isNotNull() & F.col("artist_id").isNotNull()).groupBy(
        "track_id", "artist_id"
    ).agg(F.min("artist_name").alias("artist_name"))
    joined = per_track.join(credits, "track_id")
    is_lead = F.col("artist_id") == F.col("album_artist_id")
    return joined.groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name"),
        F.sum("n_plays").cast("bigint").alias("plays"),
        F.sum(F.when(is_lead, F.col("n_plays")).otherwise(0)).cast("bigint").alias("lead_plays"),
        F.sum(F.when(is_lead, 0).otherwise(F.col("n_plays"))).cast("bigint").alias("featured_plays"),
        F.sum("duration").cast("bigint").alias("total_duration_ms"),
    )


def repeat_listens(plays_df: DataFrame) -> DataFrame:
    """Tracks a listener played more than once on the same local day."""
    dated = plays_df.filter(F.col("track_id").isNotNull() & F.col("played_at_date").isNotNull())
    return dated.groupBy("listener_id", "played_at_date", "track_id").agg(
        F.min("track_name").alias("track_name"),
        F.count(F.lit(1)).alias("plays"),
        F.min("played_at").alias("first_played_at"),
        F.max("played_at").alias("last_played_at"),
    ).filter(F.col("plays") > 1)


def weekly_discovery(plays_df: DataFrame) -> DataFrame:
    """Per listener and ISO week: plays, distinct tracks, and tracks heard for the first time.

    A track is new in the week of the listener's first play of it.  First
    plays come from one aggregation keyed by (listener, track), so the hot
    track is spread over its listeners; the weekly figures are then joined
    on (listener, week), one row each.
    """
    known = plays_df.filter(
        F.col("track_id").isNotNull() & F.col("played_at").isNotNull() & F.col("played_at_date").isNotNull()
    )
    weekly = _collapse(known, ["listener_id", week_start("played_at_date").alias("week_start"), "track_id"])
    weekly = weekly.groupBy("listener_id", "week_start").agg(
        F.sum("n_plays").cast("bigint").alias("plays"),
        F.count(F.lit(1)).alias("distinct_tracks"),
    )
    firsts = known.groupBy("listener_id", "track_id").agg(F.min("played_at_date").alias("first_date"))
    new = firsts.groupBy("listener_id", week_start("first_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("new_tracks")
    )
    return weekly.join(new, ["listener_id", "week_start"], "left").select(
        "listener_id", "week_start", "plays", "distinct_tracks",
        F.coalesce(F.col("new_tracks"), F.lit(0)).cast("bigint").alias("new_tracks"),
    )


def top_albums(plays_df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played albums of each calendar month; ties by album id.

    ``lead_artist_name`` is the smallest lead-artist name among the month's
    plays of the album; ``distinct_tracks`` counts its tracks played that
    month.  Plays are first collapsed per (month, album, track), and
    the per-month ranking keeps ``n`` rows per task before its shuffle.
    """
    dated = plays_df.filter(F.col("album_id").isNotNull() & F.col("played_at_date").isNotNull())
    month = [
        F.year("played_at_date").cast("int").alias("year"),
        F.month("played_at_date").cast("int").alias("month"),
    ]
    per_track = dated.groupBy(*month, "album_id", "track_id").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.min("album_artist_name").alias("lead_artist_name"),
    )
    per_album = per_track.groupBy("year", "month", "album_id").agg(
        F.min("lead_artist_name").alias("lead_artist_name"),
        F.sum("n_plays").cast("bigint").alias("plays"),
        F.count("track_id").alias("distinct_tracks"),
    )
    order = Window.partitionBy("year", "month").orderBy(F.col("plays").desc(), F.col("album_id").asc())
    return per_album.withColumn("rank", F.row_number().over(order).cast("int")).filter(
        F.col("rank") <= n
    ).select("year", "month", "rank", "album_id", "lead_artist_name", "plays", "distinct_tracks")


def related_artists(plays_df: DataFrame, n: int = 10) -> DataFrame:
    """For each lead artist, the ``n`` artists most often heard on the same listening days.

    A listening day is one listener's day.  ``similarity`` is the number of
    days that both artists occur on, divided by the days that either does;
    ties go to the smaller id.  Pairs are formed inside a listening day, which
    holds no more artists than one person can hear in a day.  Each pair is
    counted once, smaller id first, and turned round afterwards.

    There are many more pairs than plays, so they are made of numbers, given to
    the artists in order of their ids.  Ids and names return with the few pairs
    that are listed.
    """
    known = plays_df.filter(F.col("album_artist_id").isNotNull() & F.col("played_at_date").isNotNull())
    artists = _numbered_artists(known)
    numbers = artists.select("album_artist_id", "number")
    tasks = max(
        int(plays_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        (artists.agg(F.sum("plays")).first()[0] or 0) // TASK_ROWS,
    )
    heard = known.select("listener_id", "played_at_date", "album_artist_id").join(numbers, "album_artist_id").drop(
        "album_artist_id"
    ).repartition(tasks, "listener_id", "played_at_date").distinct()
    days = heard.groupBy("number").agg(F.count(F.lit(1)).alias("days"))
    pairs = (
        heard.join(heard.withColumnRenamed("number", "related"), ["listener_id", "played_at_date"])
        .filter("number < related")
        .groupBy("number", "related").agg(F.count(F.lit(1)).alias("shared_days"))
    )
    scored = pairs.join(days, "number").join(days.toDF("related", "related_days"), "related").select(
        "number", "related", "shared_days",
        (F.col("shared_days") / (F.col("days") + F.col("related_days") - F.col("shared_days"))).alias("similarity"),
    )
    turned = F.struct(F.col("related").alias("number"), F.col("number").alias("related"))
    both = scored.select(F.explode(F.array(F.struct("number", "related"), turned)).alias("pair"), "shared_days", "similarity")
    listed = _ranked_top_per(both.select("pair.*", "shared_days", "similarity"), "number", "similarity", "related", n)
    related = artists.select(
        F.col("number").alias("related"),
        F.col("album_artist_id").alias("related_artist_id"), F.col("artist_name").alias("related_artist_name"),
    )
    return listed.join(artists, "number").join(related, "related").select(
        "album_artist_id", "artist_name", "rank", "related_artist_id", "related_artist_name",
        "shared_days", "similarity",
    )


def _numbered_artists(known: DataFrame) -> DataFrame:
    """Lead artists with name, plays and a ``number``; a greater id has a greater number.

    They are stored, since numbers would not be the same if worked out again.
    """
    artists = known.groupBy("album_artist_id").agg(
        F.min("album_artist_name").alias("artist_name"), F.count(F.lit(1)).alias("plays")
    )
    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = artists.repartitionByRange(tasks, "album_artist_id").sortWithinPartitions("album_artist_id")
    return stage(in_order.withColumn("number", F.monotonically_increasing_id()), "numbered-artists")


def recommend_tracks(plays_df: DataFrame, n: int = 10) -> DataFrame:
    """For each listener, up to ``n`` unheard tracks by artists related to their favourites.

    Tracks that more favourites lead to come first, then those played more,
    then the smaller id.  A listener who knows k tracks of an artist needs no
    more than the artist's first n + k, so a popular artist's long list of
    tracks is not copied to every listener.
    """
    known = plays_df.filter(F.col("track_id").isNotNull())
    tracks = known.groupBy("track_id").agg(
        F.min("album_artist_id").alias("album_artist_id"), F.min("track_name").alias("track_name"),
        F.count(F.lit(1)).alias("play_count"),
    ).filter(F.col("album_artist_id").isNotNull())
    order = Window.partitionBy("album_artist_id").orderBy(F.desc("play_count"), "track_id")
    placed = tracks.drop("track_name").withColumn("place", F.row_number().over(order))

    favourites = top_artists_per_listener(plays_df).select("listener_id", "album_artist_id")
    related = related_artists(plays_df).select("album_artist_id", "related_artist_id")
    suggested = favourites.join(related, "album_artist_id").groupBy(
        "listener_id", F.col("related_artist_id").alias("album_artist_id")
    ).agg(F.count(F.lit(1)).alias("suggested_by"))
    heard = known.select("listener_id", "track_id").distinct()
    heard_of = heard.join(tracks, "track_id").groupBy("listener_id", "album_artist_id").agg(F.count(F.lit(1)).alias("heard"))

    wanted = suggested.join(heard_of, ["listener_id", "album_artist_id"], "left")
    candidates = wanted.join(placed, "album_artist_id").filter(
        F.col("place") <= n + F.coalesce("heard", F.lit(0))
    ).select("listener_id", "track_id", "suggested_by", "play_count")
    unheard = candidates.join(heard, ["listener_id", "track_id"], "left_anti")
    best = Window.partitionBy("listener_id").orderBy(F.desc("suggested_by"), F.desc("play_count"), "track_id")
    listed = unheard.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= n)
    return listed.join(tracks.drop("play_count"), "track_id").select(
        "listener_id", "rank", "track_id", "track_name", "album_artist_id", "suggested_by", "play_count"
    )


def track_versions(landed: DataFrame) -> DataFrame:
    """Dated versions of what was reported about each track.

    A batch's facts about a track are those of its row with the highest
    popularity, then the smallest other values.  A version lasts as long as
    the facts of successive batches agree.  Each track has one row per batch
    here at most, however often it was played.
    """
    facts = ["popularity", "track_name", "album_artist_id", "album_artist_name"]
    ranked = F.struct(*[
        part for c in facts for part in (F.col(c).isNull(), (-F.col(c) if c == "popularity" else F.col(c)).alias(c))
    ])
    reported = landed.select("track_id", batch_time(F.col("batch_id")).alias("valid_from"), ranked.alias("facts")).filter(
        F.col("track_id").isNotNull() & F.col("valid_from").isNotNull()
    ).groupBy("track_id", "valid_from").agg(F.min("facts").alias("facts"))
    in_time = Window.partitionBy("track_id").orderBy("valid_from")
    changes = reported.withColumn("before", F.lag("facts").over(in_time)).filter(~F.col("facts").eqNullSafe(F.col("before")))
    return changes.select(
        "track_id", F.row_number().over(in_time).cast("int").alias("version"), "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"), *[f"facts.{c}" for c in facts[1:]],
        (-F.col("facts.popularity")).alias("popularity"),
    )


def current_values(tracks: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per ``key``, the latest known value of each column, so that a renamed artist has one name.

    Rows without a time count as earliest; ties go to the smallest value.
    """
    def latest(c: str) -> Column:
        age = -F.unix_micros(F.col("played_at").cast("timestamp"))
        found = F.struct(F.col("played_at").isNull().alias("untimed"), age.alias("age"), F.col(c).alias("value"))
        return F.min(F.when(F.col(c).isNotNull(), found))["value"].alias(c)

    return tracks.filter(F.col(key).isNotNull()).groupBy(key).agg(*[latest(c) for c in columns])
