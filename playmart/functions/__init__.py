"""Column expressions used by the transforms; all are built-in Spark functions."""

from playmart.functions.text import first, track_id_from_url, url_of
from playmart.functions.time import (
    batch_id,
    date_key,
    day_name,
    iso_week,
    iso_weekday,
    local_date,
    local_text,
    local_wall_clock,
    parse_instant,
    parse_iso_date,
    parse_partial_date,
    strip_offset,
    to_local,
    utc_stamp,
    week_start,
    weekend_flag,
)

__all__ = [
    "batch_id", "date_key", "day_name", "first",
    "iso_week", "iso_weekday", "local_date", "local_text", "local_wall_clock", "parse_instant",
    "parse_iso_date", "parse_partial_date", "strip_offset", "to_local",
    "track_id_from_url", "url_of", "utc_stamp", "week_start", "weekend_flag",
]
