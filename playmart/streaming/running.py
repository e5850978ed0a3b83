"""Running play counts per listener and day, and per lead artist.

A play may arrive several times with different popularity, and a later copy
can change which copy counts (the highest popularity wins).  So the counts
are maintained per local day: each micro-batch stores its new distinct rows
under ``seen`` (see :func:`playmart.streaming.dedup.add_new_rows`), then
recomputes the per-play reduction and the aggregates of the days it
touched, replacing those day partitions of ``daily`` and ``artist_days``.
Work per micro-batch follows the days it touches, not the history.  A
replayed micro-batch overwrites what it wrote itself and recomputes the
same days, so results survive restarts without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.analytics import best_rows
from playmart.session import DEFAULT_TZ
from playmart.sources.tables import empty_table
from playmart.streaming.dedup import add_new_rows, stored_days

_PLAY_KEY = ["listener_id", "track_id", "played_at"]
_CARRIED = ["duration_ms", "album_artist_id", "album_artist_name"]


def _write_days(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("local_date")
        .parquet(path)
    )


def update_counts(batch: DataFrame, epoch_id: int, root: str, tz: str = DEFAULT_TZ) -> None:
    """Fold one micro-batch of landed rows into the running counts."""
    days = add_new_rows(batch, epoch_id, f"{root}/seen", tz)
    if not days:
        return
    # A listener's day stays in one task from here on, so only the figures per artist move again.
    seen = stored_days(batch, f"{root}/seen", days).select("local_date", *_PLAY_KEY, *_CARRIED, "popularity")
    tasks = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plays = best_rows(seen.repartition(tasks, "local_date", "listener_id"), ["local_date", *_PLAY_KEY], _CARRIED).persist()
    try:
        _write_counts(plays, root)
    finally:
        plays.unpersist()


def _write_counts(plays: DataFrame, root: str) -> None:
    """Replace the counts of the days that ``plays`` holds."""
    duration = F.sum(F.coalesce(F.col("duration_ms").cast("bigint"), F.lit(0))).cast("bigint")
    daily = plays.groupBy("listener_id", "local_date").agg(
        F.count(F.lit(1)).alias("plays"),
        duration.alias("total_duration_ms"),
        F.count_distinct("track_id").alias("distinct_tracks"),
    )
    _write_days(daily, f"{root}/daily")
    artist_days = plays.filter(F.col("album_artist_id").isNotNull()).groupBy(
        "album_artist_id", "local_date"
    ).agg(
        F.min("album_artist_name").alias("artist_name"),
        F.count(F.lit(1)).alias("plays"),
        duration.alias("total_duration_ms"),
    )
    _write_days(artist_days, f"{root}/artist_days")


def start_running_counts(
    rows: DataFrame,
    root: str,
    checkpoint: str,
    tz: str = DEFAULT_TZ,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain running counts under ``root`` from a stream of landed rows."""
    writer = rows.writeStream.foreachBatch(
        lambda batch, epoch_id: update_counts(batch, epoch_id, root, tz)
    ).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return empty_table(spark, schema)


def daily_plays(spark: SparkSession, root: str) -> DataFrame:
    """Current plays, listening time and distinct tracks per listener and local day."""
    daily = _read_or_empty(
        spark, f"{root}/daily",
        "listener_id BIGINT, plays BIGINT, total_duration_ms BIGINT, distinct_tracks BIGINT, local_date DATE",
    )
    return daily.select("listener_id", "local_date", "plays", "total_duration_ms", "distinct_tracks")


def artist_plays(spark: SparkSession, root: str) -> DataFrame:
    """Current plays and listening time per lead artist, summed over days."""
    parts = _read_or_empty(
        spark, f"{root}/artist_days",
        "album_artist_id STRING, artist_name STRING, plays BIGINT, total_duration_ms BIGINT, local_date DATE",
    )
    return parts.groupBy("album_artist_id").agg(
        F.min("artist_name").alias("artist_name"),
        F.sum("plays").cast("bigint").alias("plays"),
        F.sum("total_duration_ms").cast("bigint").alias("total_duration_ms"),
    )
