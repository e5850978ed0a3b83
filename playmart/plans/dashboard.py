"""The table behind the listening dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.analytics import current_values, plays
from playmart.operators.enrich import enrich_covers
from playmart.plans.common import tracks_table, with_plays
from playmart.session import home_dir
from playmart.sources.landing import read_link_list, write_csv_export
from playmart.sources.tables import read_input, save_table


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every play with the current names of its track, artist and album, and its cover art.

    The links of the played tracks are written as a CSV list (``track_links``
    in the data set's folder), the covers are looked up from that list, and the
    list with its covers is exported as ``track_covers``.
    """
    home = home_dir(spark, data_dir)
    tracks = tracks_table(spark, data_dir)
    links = current_values(tracks, "track_id", ["track_name", "track_url"])
    write_csv_export(links, f"{home}/track_links")
    covered = save_table(
        enrich_covers(read_link_list(spark, f"{home}/track_links"), read_input(spark, data_dir, "catalogue")),
        home, "covered_tracks",
    )
    write_csv_export(covered, f"{home}/track_covers")

    def named(key: str, name: str) -> DataFrame:
        return current_values(tracks, key, [name]).withColumnRenamed(name, f"current_{name}")

    track_names = covered.select("track_id", F.col("track_name").alias("current_track_name"), "cover_url")
    published = (
        plays(tracks)
        .join(track_names, "track_id", "left")
        .join(named("album_artist_id", "album_artist_name"), "album_artist_id", "left")
        .join(named("album_id", "album_name"), "album_id", "left")
        .select(
            "listener_id", "track_id", "played_at",
            F.when(F.col("track_id").isNull(), F.col("track_name")).otherwise(F.col("current_track_name")).alias("track_name"),
            "album_artist_id",
            F.when(F.col("album_artist_id").isNull(), F.col("album_artist_name"))
            .otherwise(F.col("current_album_artist_name")).alias("artist_name"),
            "album_id", F.col("current_album_name").alias("album_name"), "duration_ms", "explicit", "cover_url",
        )
    )
    return save_table(published, home, "dashboard")


def _current(key: str, value: str) -> str:
    return f"""(SELECT {key} AS id, {value} AS current FROM tracks WHERE {key} IS NOT NULL AND {value} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY played_at DESC NULLS LAST, {value}) = 1)"""


PUBLISH_DASHBOARD_SQL = with_plays(f"""
SELECT p.listener_id, p.track_id, p.played_at, CASE WHEN p.track_id IS NULL THEN p.track_name ELSE t.current END AS track_name,
       p.album_artist_id,
       CASE WHEN p.album_artist_id IS NULL THEN p.album_artist_name ELSE a.current END AS artist_name,
       p.album_id, l.current AS album_name, p.duration_ms, p.explicit, c.album.images[1].url AS cover_url
FROM plays AS p
LEFT JOIN {_current("track_id", "track_name")} AS t ON t.id = p.track_id
LEFT JOIN {_current("album_artist_id", "album_artist_name")} AS a ON a.id = p.album_artist_id
LEFT JOIN {_current("album_id", "album_name")} AS l ON l.id = p.album_id
LEFT JOIN {_current("track_id", "track_url")} AS u ON u.id = p.track_id
LEFT JOIN catalogue AS c ON c.id = split_part(string_split(u.current, '/')[-1], '?', 1)
""")
