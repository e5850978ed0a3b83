"""A small hand-made poll feed whose every result is worked out by hand.

All rows are made up for the tests.  One listener, zone Asia/Kolkata
(+05:30).  URLs are ``https://music.example/<kind>/<id>`` under key ``web``.
"""

from __future__ import annotations

import datetime as dt

from playmart.schemas import POLL

UTC = dt.timezone.utc


def _url(kind: str, ident: str | None):
    return None if ident is None else {"web": f"https://music.example/{kind}/{ident}"}


# track: (name, artist ids, album id, release text, duration_ms, explicit, number)
TRACKS = {
    "t1": ("Alpha", ["a1"], "al1", "1999", 200000, False, 1),
    "t2": ('Beta, "Live"', ["a1", "a2"], "al1", "1999", 180000, True, 2),
    "t3": ("Gamma", ["a2"], "al2", "2005-07", 240000, False, 1),
    "t4": ("Delta", ["a3", "a4"], "al2", "2005-07", 210000, True, 2),
    "t5": ("Echo", ["a1"], "al3", "2018-03-09", 150000, False, 1),
    "t6": ("Foxtrot", ["a3"], None, "0000", 100000, False, 1),
}

CONTEXTS = {
    "playlist": {"type": "playlist", "external_urls": _url("playlist", "p1")},
    "album": {"type": "album", "external_urls": None},
    None: None,
}

# item: (poll time UTC, track, played_at text, popularity, context)
ITEMS = [
    ("2024-10-25T05:30:00", "t1", "2024-10-24T18:29:59.999Z", 50, "playlist"),   # before local midnight: dropped
    ("2024-10-25T05:30:00", "t1", "2024-10-24T18:30:00.000Z", 50, "playlist"),   # local midnight: kept
    ("2024-10-25T05:30:00", "t2", "2024-10-25T03:00:00.123Z", 60, None),
    ("2024-10-25T05:30:00", "t3", "2024-10-25T04:00:00", 70, "album"),           # no zone: UTC
    ("2024-10-25T12:30:00", "t2", "2024-10-25T03:00:00.123Z", 60, None),         # exact repeat
    ("2024-10-25T12:30:00", "t3", "2024-10-25T04:00:00", 71, "album"),           # new popularity
    ("2024-10-25T12:30:00", "t4", "2024-10-25T10:00:00.500+02:00", 40, "playlist"),
    ("2024-10-26T05:30:00", "t1", "2024-10-25T18:00:00.000Z", 50, "playlist"),   # evening before: lost
    ("2024-10-26T05:30:00", "t5", "2024-10-26T02:00:00.100Z", 30, None),
    ("2024-10-26T05:30:00", "t5", "2024-10-26T02:00:00.900Z", 30, None),         # same second
    ("2024-10-26T05:30:00", "t6", "2024-10-26T03:00:00.000Z", 0, None),          # NULL album, year 0000
    ("2024-10-27T05:30:00", "t5", "2024-10-26T02:00:00.100Z", 30, None),         # stale poll: nothing landed
    ("2024-12-30T05:30:00", "t1", "2024-12-30T01:00:00.000Z", 55, "playlist"),   # ISO week 1 of 2024
]


def _item(track_id: str, played_at: str, popularity: int, context: str | None) -> dict:
    name, artists, album, release, duration, explicit, number = TRACKS[track_id]
    return {
        "played_at": played_at,
        "context": CONTEXTS[context],
        "track": {
            "id": track_id, "name": name, "duration_ms": duration, "explicit": explicit,
            "popularity": popularity, "track_number": number, "external_urls": _url("track", track_id),
            "artists": [
                {"id": a, "name": f"Artist {a}", "external_urls": _url("artist", a)} for a in artists
            ],
            "album": {
                "id": album, "name": None if album is None else f"Album {album}", "release_date": release,
                "total_tracks": 2, "external_urls": _url("album", album),
            },
        },
    }


def golden_polls(spark):
    """The five polls of the fixture as poll documents."""
    polls: dict[str, list] = {}
    for polled_at, track, played_at, popularity, context in ITEMS:
        polls.setdefault(polled_at, []).append(_item(track, played_at, popularity, context))
    rows = [
        (poll_id, 1, dt.datetime.fromisoformat(polled_at).replace(tzinfo=UTC), items)
        for poll_id, (polled_at, items) in enumerate(sorted(polls.items()), start=1)
    ]
    return spark.createDataFrame(rows, POLL)
