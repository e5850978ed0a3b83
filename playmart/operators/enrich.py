"""Cover-art enrichment of a list of track links.

The id is cut out of each link; covers come from a catalogue of looked-up
tracks, joined on the id.  When no catalogue exists yet,
:func:`fetch_catalogue` builds one by asking a lookup service for every
distinct id exactly once, in parallel, with one client per task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import first, track_id_from_url
from playmart.schemas import CATALOGUE


def with_track_ids(urls: DataFrame, url_col: str = "track_url") -> DataFrame:
    """Every link row, unchanged, plus the ``track_id`` cut out of its link."""
    return urls.withColumn("track_id", track_id_from_url(F.col(url_col)))


def cover_urls(catalogue: DataFrame) -> DataFrame:
    """(id, cover_url): the URL of the first listed image of each catalogue track.

    Only ``id`` and ``album.images`` are read from storage.
    """
    return catalogue.select("id", first(F.col("album.images"))["url"].alias("cover_url"))


def enrich_covers(urls: DataFrame, catalogue: DataFrame, url_col: str = "track_url") -> DataFrame:
    """Append ``cover_url`` to every link row; no row is lost or repeated.

    ``catalogue`` holds one row per id, so the left join keeps the row count.
    A NULL link or id, an unknown id, a NULL album, no images or a NULL first
    URL all give NULL.
    """
    keyed = urls.withColumn("_cover_key", track_id_from_url(F.col(url_col)))
    covers = cover_urls(catalogue).withColumnRenamed("id", "_cover_key")
    return keyed.join(covers, "_cover_key", "left").select(*urls.columns, "cover_url")


def distinct_ids(urls: DataFrame, url_col: str = "track_url") -> DataFrame:
    """Distinct non-NULL track ids of the listed links, compared exactly."""
    return (
        urls.select(track_id_from_url(F.col(url_col)).alias("id"))
        .filter(F.col("id").isNotNull())
        .distinct()
    )


class TrackClient(Protocol):
    """A lookup client: ``track(id)`` returns the service's track record or raises."""

    def track(self, track_id: str) -> dict[str, Any]: ...


def _record(track_id: str, found: dict[str, Any] | None) -> dict[str, Any]:
    if found is None:
        return {"id": track_id, "name": None, "album": None, "answered": False}
    album = found.get("album")
    if album is not None:
        images = album.get("images")
        album = {
            "id": album.get("id"),
            "name": album.get("name"),
            "images": None if images is None else [
                {"url": i.get("url"), "height": i.get("height"), "width": i.get("width")}
                for i in images
            ],
        }
    return {"id": track_id, "name": found.get("name"), "album": album, "answered": True}


def lookup_partition(make_client: Callable[[], TrackClient]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function: one client per task, one request per id.

    A failed request gives NULL ``name`` and ``album`` for that id only.
    """
    def lookup(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = make_client()
        for batch in batches:
            rows = []
            for track_id in batch["id"]:
                try:
                    found = client.track(track_id)
                except Exception:
                    found = None
                rows.append(_record(track_id, found))
            yield pd.DataFrame(rows, columns=["id", "name", "album", "answered"])

    return lookup


def _ship_by_value(*objects: Any) -> None:
    """Send the code of ``objects``' modules with the task instead of by import.

    The lookup runs in Python on the executors, which need not have this
    package or the caller's client module installed.
    """
    for obj in objects:
        module = sys.modules.get(getattr(obj, "__module__", "") or "")
        name = getattr(module, "__name__", "")
        if module is not None and name not in ("__main__", "builtins") and not name.startswith("pyspark"):
            cloudpickle.register_pickle_by_value(module)


def fetch_catalogue(
    urls: DataFrame,
    make_client: Callable[[], TrackClient],
    partitions: int | None = None,
    url_col: str = "track_url",
) -> DataFrame:
    """Look up every distinct listed id once, in parallel; one row per id.

    ``answered`` tells a track without a name or album from a failed lookup.

    ``partitions`` sets how many lookup tasks (and so concurrent clients)
    there are, by default as many as a shuffle has partitions.  The number is
    explicit because ids are small: adaptive execution would merge many
    thousands of requests into one task.  So it would after a repartition by
    id, which the removal of repeats already amounts to.
    """
    partitions = partitions or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = distinct_ids(urls, url_col).repartition(partitions)
    _ship_by_value(lookup_partition, make_client)
    return ids.mapInPandas(lookup_partition(make_client), f"{CATALOGUE}, answered BOOLEAN")
