"""Time and calendar expressions.

All are built-in Spark expressions, so they run inside whole-stage codegen.
None depends on the session time zone: text without a zone is read as UTC by
appending ``Z`` before parsing, and local wall-clock time is computed from
epoch microseconds shifted by the named zone's offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.session import DEFAULT_TZ

#: ISO-8601 instants accepted in poll documents:
#: ``yyyy-MM-ddTHH:mm:ss[.fraction][Z|+HH:mm|-HH:mm]``; no zone means UTC.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

#: Local timestamps as landed: ``yyyy-MM-dd HH:mm:ss[.fraction][+HH:mm]``.
#: Group 1 is the wall clock to the whole second.
LOCAL_TEXT = r"^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"

#: Release dates have year, month or day precision: ``yyyy[-MM[-dd]]``.
PARTIAL_DATE = r"^\d{4}(-\d{2}(-\d{2})?)?$"
FULL_DATE = r"^\d{4}-\d{2}-\d{2}$"
#: Years a nanosecond timestamp can hold; dates outside them are unusable.
MIN_YEAR, MAX_YEAR = 1678, 2261


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text to a TIMESTAMP instant; NULL when it is not ISO-8601.

    One regular expression validates the text.  Once it matches, a zone is
    present exactly when the text ends in ``Z`` or has a sign six characters
    from the end (``+05:30``), so plain string tests decide whether to add
    ``Z``.
    """
    t = _col(text)
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def to_local(instant: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock time of an instant in zone ``tz``, as TIMESTAMP_NTZ.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant; adding the shifted epoch microseconds to the NTZ epoch yields
    the wall clock without going through the session time zone.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(_col(instant), tz))
    return F.timestamp_add("MICROSECOND", shifted, F.expr(_EPOCH_NTZ))


def local_date(instant: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return F.to_date(to_local(instant, tz))


def utc_stamp(instant: Column | str, pattern: str) -> Column:
    """Format an instant's UTC wall clock, whatever the session zone."""
    return F.date_format(to_local(instant, "UTC"), pattern)


def batch_id(polled_at: Column | str) -> Column:
    """Name of a landing batch: ``b`` plus the poll time in UTC, ``yyyyMMdd_HHmmss``."""
    return F.concat(F.lit("b"), utc_stamp(polled_at, "yyyyMMdd_HHmmss"))


def local_text(instant: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """An instant as the landing writes it: local time of ``tz`` with its offset.

    ``2024-10-25 08:30:00.123000+05:30``; the fraction is left out when zero.
    """
    at = _col(instant)
    local = F.from_utc_timestamp(at, tz)
    minutes = ((F.unix_micros(local) - F.unix_micros(at)) / 60_000_000).cast("int")
    offset = F.format_string("%s%02d:%02d", F.when(minutes < 0, "-").otherwise("+"),
                             F.floor(F.abs(minutes) / 60).cast("int"), F.abs(minutes) % 60)
    whole = F.unix_micros(at) % 1_000_000 == 0
    wall = to_local(at, tz)
    return F.concat(
        F.when(whole, F.date_format(wall, "yyyy-MM-dd HH:mm:ss"))
        .otherwise(F.date_format(wall, "yyyy-MM-dd HH:mm:ss.SSSSSS")),
        offset,
    )


def strip_offset(text: Column | str) -> Column:
    """Remove a trailing ``Z`` or UTC offset without moving the clock."""
    return F.regexp_replace(_col(text), r"(Z|[+-]\d{2}:?\d{2})$", "")


def local_wall_clock(text: Column | str) -> Column:
    """Landed local text to TIMESTAMP_NTZ: offset dropped, fraction cut.

    ``2024-10-25 08:30:00.987000+05:30`` becomes ``2024-10-25 08:30:00``.
    NULL when the text is not a timestamp.
    """
    whole_second = F.regexp_extract(_col(text), LOCAL_TEXT, 1)
    return F.when(whole_second != "", whole_second.try_cast("timestamp_ntz"))


def parse_partial_date(text: Column | str) -> Column:
    """Release date text of year, month or day precision to a DATE.

    ``1999`` is 1 January, ``1999-07`` the first of July, ``1999-07-04``
    itself.  Unpadded or other text, impossible dates and years outside
    1678-2261 (so ``0000``) give NULL.
    """
    t = _col(text)
    by_length = (
        F.when(F.length(t) == 4, F.try_to_date(t, "yyyy"))
        .when(F.length(t) == 7, F.try_to_date(t, "yyyy-MM"))
        .when(F.length(t) == 10, F.try_to_date(t, "yyyy-MM-dd"))
    )
    usable = t.rlike(PARTIAL_DATE) & F.substring(t, 1, 4).try_cast("int").between(MIN_YEAR, MAX_YEAR)
    return F.when(usable, by_length)


def parse_iso_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a DATE, NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(FULL_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def date_key(d: Column | str) -> Column:
    """Eight-character text key of a date, ``yyyyMMdd``."""
    return F.date_format(_col(d), "yyyyMMdd")


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday: Monday is 1, Sunday is 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number, 1 to 53 (2024-12-30 is week 1)."""
    return F.weekofyear(_col(d)).cast("int")


def day_name(d: Column | str) -> Column:
    """Full English weekday name, without padding: ``Friday``."""
    return F.date_format(_col(d), "EEEE")


def weekend_flag(d: Column | str) -> Column:
    """``Yes`` on Saturday and Sunday, otherwise ``No`` (also for NULL)."""
    return F.when(iso_weekday(d).isin(6, 7), F.lit("Yes")).otherwise(F.lit("No"))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    c = _col(d)
    return F.date_sub(c, F.weekday(c))
