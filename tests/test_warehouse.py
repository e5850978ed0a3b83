"""Cleaning, star schema and profiling jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from playmart.plans import warehouse
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = {
    "clean_tracks": (warehouse.clean_tracks, warehouse.CLEAN_TRACKS_SQL),
    "clean_artists": (warehouse.clean_artists, warehouse.CLEAN_ARTISTS_SQL),
    "stage_dates": (warehouse.stage_dates, warehouse.STAGE_DATES_SQL),
    "dim_date": (warehouse.dim_date, warehouse.DIM_DATE_SQL),
    "dim_tracks": (warehouse.dim_tracks, warehouse.DIM_TRACKS_SQL),
    "dim_album_per_play": (warehouse.dim_album_per_play, warehouse.DIM_ALBUM_PER_PLAY_SQL),
    "dim_album": (warehouse.dim_album, warehouse.DIM_ALBUM_SQL),
    "dim_artists": (warehouse.dim_artists, warehouse.DIM_ARTISTS_SQL),
    "fact_track_history": (warehouse.fact_track_history, warehouse.FACT_TRACK_HISTORY_SQL),
    "friday_dates": (warehouse.friday_dates, warehouse.FRIDAY_DATES_SQL),
    "explicit_counts": (warehouse.explicit_counts, warehouse.EXPLICIT_COUNTS_SQL),
    "column_profile": (warehouse.column_profile, warehouse.COLUMN_PROFILE_SQL),
    "model_landed_history": (warehouse.model_landed_history, warehouse.MODEL_LANDED_HISTORY_SQL),
    "csv_landing_roundtrip": (warehouse.csv_landing_roundtrip, warehouse.CSV_LANDING_ROUNDTRIP_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_warehouse_job_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck_for(d), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_preview_is_the_first_rows_in_order(spark, folder):
    d = data_dir(folder)
    assert_same_rows(
        warehouse.preview_tracks(spark, d), duck_for(d), warehouse.PREVIEW_TRACKS_SQL, ordered=True
    )


@pytest.mark.parametrize("name", ["dim_date", "fact_track_history"])
def test_time_ordered_tables(spark, name):
    rows = getattr(warehouse, name)(spark, data_dir("odd")).collect()
    times = [r["played_at"] for r in rows]
    known = [t for t in times if t is not None]
    assert known == sorted(known)
    assert times[: len(known)] == known


def test_rerun_replaces_saved_tables(spark, tmp_path):
    from playmart.plans.common import artists_table, tracks_table

    d = data_dir("sf0.001")
    target = str(tmp_path / "warehouse")
    first = warehouse.row_counts(
        warehouse.load_warehouse(tracks_table(spark, d), artists_table(spark, d), target)
    ).collect()
    second = warehouse.row_counts(
        warehouse.load_warehouse(tracks_table(spark, d), artists_table(spark, d), target)
    ).collect()
    assert sorted(first) == sorted(second)
    assert len(second) == 7
