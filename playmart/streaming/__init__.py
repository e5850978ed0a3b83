"""Structured Streaming jobs: poll ingest, overlap removal and running counts."""

from playmart.streaming.dedup import add_new_rows, landed_rows, read_distinct_rows, start_dedup
from playmart.streaming.running import artist_plays, daily_plays, start_running_counts

__all__ = [
    "add_new_rows", "artist_plays", "daily_plays", "landed_rows", "read_distinct_rows",
    "start_dedup", "start_running_counts",
]
