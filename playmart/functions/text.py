"""Text, map and array helpers over nested poll and catalogue fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.session import URL_KEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_of(urls: Column | str, key: str = URL_KEY) -> Column:
    """The link stored under ``key`` in an ``external_urls`` map; NULL if absent."""
    return F.try_element_at(_col(urls), F.lit(key))


def first(arr: Column | str) -> Column:
    """First element of an array; NULL for a NULL or empty array."""
    return F.get(_col(arr), 0)


def track_id_from_url(url: Column | str) -> Column:
    """Track id of a track link: text after the last ``/``, cut before the first ``?``.

    No trimming or case change: a trailing ``/`` gives an empty id, a ``/``
    inside the query string moves the cut, a ``#fragment`` stays.
    """
    return F.substring_index(F.substring_index(_col(url), "/", -1), "?", 1)
