"""Cover-art jobs over ``track_urls`` and the ``catalogue`` of looked-up tracks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators import enrich
from playmart.session import configure, home_dir
from playmart.sources.landing import read_link_list, write_csv_export
from playmart.sources.tables import read_input, read_or_none, save_table, stage


def track_ids_from_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed link with the track id cut out of it."""
    return enrich.with_track_ids(read_input(configure(spark), data_dir, "track_urls"))


def enrich_covers(spark: SparkSession, data_dir: str, export_path: str | None = None) -> DataFrame:
    """Append the cover URL to every listed link and replace the CSV export.

    Returns the enriched rows, saved once; the export at ``export_path`` (by
    default ``covers`` in the data set's folder) holds the same rows.
    """
    configure(spark)
    enriched = enrich.enrich_covers(
        read_input(spark, data_dir, "track_urls"), read_input(spark, data_dir, "catalogue")
    )
    home = home_dir(spark, data_dir)
    enriched = save_table(enriched, home, "covered_links")
    write_csv_export(enriched, export_path or f"{home}/covers")
    return enriched


def cover_own_list(spark: SparkSession, links: str, catalogue: DataFrame, export: str) -> DataFrame:
    """Add cover art to a CSV list of track links and write the result as a new CSV under ``export``.

    The list needs a header with ``track_url``; its other columns are kept as
    text, in their order.  An empty field reads as NULL.
    """
    listed = read_link_list(configure(spark), links)
    listed = listed.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in listed.columns])
    covered = stage(enrich.enrich_covers(listed, catalogue), "covered-list")
    write_csv_export(covered, export)
    return covered


def look_up_catalogue(
    spark: SparkSession, data_dir: str, make_client: Callable[[], enrich.TrackClient], answers: str | None = None
) -> DataFrame:
    """Ask a lookup service for every distinct listed track id and return the answers.

    Answers are kept in the table at ``answers`` (by default in the data set's
    folder), so a later run asks only for ids without one.  A failed lookup gives
    NULLs and is tried again next time.
    """
    answers = answers or f"{home_dir(configure(spark), data_dir)}/looked_up_tracks"
    ids = enrich.distinct_ids(read_input(spark, data_dir, "track_urls"))
    known = read_or_none(spark, answers)
    new = ids if known is None else ids.join(known, "id", "left_anti")
    found = stage(enrich.fetch_catalogue(new, make_client, url_col="id"), "looked-up-tracks")
    found.where("answered").drop("answered").write.mode("append").parquet(answers)
    return ids.join(spark.read.parquet(answers), "id", "left")


_ID = "split_part(string_split(track_url, '/')[-1], '?', 1)"

TRACK_IDS_FROM_URLS_SQL = f"SELECT *, {_ID} AS track_id FROM track_urls"

ENRICH_COVERS_SQL = f"""
SELECT u.track_url, u.track_name, u.added_at, u.note, c.album.images[1].url AS cover_url
FROM (SELECT *, {_ID} AS id FROM track_urls) AS u
LEFT JOIN catalogue AS c ON c.id = u.id
"""
