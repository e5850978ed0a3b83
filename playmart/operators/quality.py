"""Profiling of landed and cleaned plays: non-NULL counts, explicit counts, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def non_null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: ``column_name`` and its non-NULL count (empty text counts)."""
    wide = df.agg(*[F.count(F.col(c)).alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "non_null")


def column_profile(landed: DataFrame, exclude: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Non-NULL count of every landed column before and after removing repeats.

    "After" drops ``batch_id`` and keeps each group of equal rows once.  Both
    sides are single-row aggregates, so only 2 x columns rows are joined.
    """
    columns = [c for c in landed.columns if c not in exclude]
    before = non_null_counts(landed, columns).withColumnRenamed("non_null", "non_null_before")
    after = non_null_counts(landed.select(*columns).distinct(), columns).withColumnRenamed(
        "non_null", "non_null_after"
    )
    return before.join(after, "column_name").select(
        "column_name",
        F.col("non_null_before").cast("bigint"),
        F.col("non_null_after").cast("bigint"),
    )


def mask_where(df: DataFrame, condition, columns: list[str]) -> DataFrame:
    """Keep every row; cells of ``columns`` become NULL where ``condition`` is not true."""
    masked = {c: F.when(condition, F.col(c)).alias(c) for c in columns}
    return df.select(*[masked.get(c, F.col(c)) for c in df.columns])


def count_distinct_rows(df: DataFrame) -> DataFrame:
    """Number of distinct whole rows; rows holding NULLs count too (unlike ``count_distinct``)."""
    return df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))


def explicit_counts(tracks: DataFrame) -> DataFrame:
    """Explicit plays with a track name, and explicit plays, over cleaned rows."""
    explicit = F.col("explicit") == F.lit(True)
    return tracks.agg(
        F.count_if(explicit & F.col("track_name").isNotNull()).alias("explicit_named"),
        F.count_if(explicit).alias("explicit_flagged"),
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, NULLs first.

    Spark has no implicit row order, so the preview sorts; ``limit`` after
    ``orderBy`` runs as a top-k per task, never a full sort.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)
