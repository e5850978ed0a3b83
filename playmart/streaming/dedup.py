"""Streaming removal of the overlap between successive polls.

Consecutive polls return mostly the same plays, and polls can arrive late
and out of order by any amount.  An event-time watermark would drop such
late rows, so the seen rows are kept in a table instead: each micro-batch
adds only its rows not stored yet.  The check lists and reads just the folders
of the days the micro-batch touches, so its cost follows the new data, not the
history, and state never expires early.

A day has a fixed number of folders, ``<store>/local_date=<d>/slot=<s>``,
however many micro-batches touch it.  Micro-batches take the first SLOTS in
turn.  One that finds its slot taken merges all the day's rows into one of the
last two slots instead, never into the one that holds the merge before; this
frees the other slots.  So only rows that a later merge also holds are ever
overwritten.  A replayed micro-batch ignores what it wrote itself, comes to the
same rows and the same slot, and adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playmart.functions import local_date
from playmart.operators.ingest import ingest_plays
from playmart.schemas import INGESTED_PLAYS, column_names
from playmart.session import DEFAULT_TZ, URL_KEY
from playmart.sources.tables import empty_table, read_or_none

#: Micro-batches that a local day takes before its rows are merged.
SLOTS = 16


def landed_rows(polls: DataFrame, tz: str = DEFAULT_TZ, url_key: str = URL_KEY) -> DataFrame:
    """Landed play rows of a poll stream, without ``batch_id``."""
    return ingest_plays(polls, tz, url_key, dedup_polls=False).drop("batch_id")


def _current(stored: DataFrame) -> DataFrame:
    """Stored rows without those of slots that a later merge of their day also holds."""
    merges = stored.filter(F.col("slot") >= SLOTS).groupBy("local_date").agg(F.max("epoch").alias("merged"))
    later = F.col("merged").isNull() | (F.col("epoch") > F.col("merged"))
    current = F.when(F.col("slot") >= SLOTS, F.col("epoch") == F.col("merged")).otherwise(later)
    return stored.join(merges, "local_date", "left").filter(current).drop("merged")


def stored_days(batch: DataFrame, store: str, days: list[dt.date], before: int | None = None) -> DataFrame | None:
    """Rows like those of ``batch`` stored for the given local days; None if there are none.

    Only the folders of these days are listed, and no file is opened for its
    schema.  ``before`` leaves out what this micro-batch and later ones wrote.
    """
    folders = ",".join(d.isoformat() for d in days)
    schema = StructType([*batch.schema, *StructType.fromDDL("epoch BIGINT, local_date DATE, slot INT")])
    try:
        stored = batch.sparkSession.read.schema(schema).option("basePath", store).parquet(f"{store}/local_date={{{folders}}}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    return _current(stored if before is None else stored.filter(F.col("epoch") < before))


def _once(found: DataFrame, columns: list[str]) -> DataFrame:
    """Rows equal in ``columns`` once; ``stored`` tells whether any of them is.

    Ranges of day and listener hold equal rows together and make few files of a
    day, so rows are shuffled once for both.
    """
    tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = found.repartitionByRange(tasks, "local_date", "listener_id")
    return ranges.groupBy(*columns).agg(F.bool_or("stored").alias("stored"))


def add_new_rows(batch: DataFrame, epoch_id: int, store: str, tz: str = DEFAULT_TZ) -> list[dt.date]:
    """Store the rows of one micro-batch not stored by earlier epochs.

    Returns the local days the micro-batch touched.  Rows equal in every
    column (NULLs equal) are stored once.
    """
    rows = batch.withColumn("local_date", local_date("played_at", tz)).persist()
    try:
        # Days in one micro-batch of polls: a handful per poll.
        days = [r[0] for r in rows.select("local_date").distinct().collect()]
        if not days:
            return []
        full, found, slot = [], rows.withColumn("stored", F.lit(False)), F.lit(epoch_id % SLOTS)
        earlier = stored_days(batch, store, days, before=epoch_id)
        if earlier is not None:
            taken = {tuple(r) for r in earlier.select("local_date", "slot").distinct().collect()}
            full = [d for d in days if (d, epoch_id % SLOTS) in taken]
            second = [d for d in full if (d, SLOTS) in taken]
            found = found.unionByName(earlier.select(*rows.columns, F.lit(True).alias("stored")))
            slot = F.when(F.col("local_date").isin(second), SLOTS + 1).when(F.col("local_date").isin(full), SLOTS).otherwise(slot)
        (
            _once(found, rows.columns).filter(~F.col("stored") | F.col("local_date").isin(full)).drop("stored")
            .withColumn("epoch", F.lit(epoch_id).cast("bigint"))
            .withColumn("slot", slot)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("local_date", "slot")
            .parquet(store)
        )
        return days
    finally:
        rows.unpersist()


def read_distinct_rows(spark: SparkSession, store: str) -> DataFrame:
    """Every distinct landed row stored so far (the landed columns without ``batch_id``)."""
    columns = [c for c in column_names(INGESTED_PLAYS) if c != "batch_id"]
    stored = read_or_none(spark, store)
    if stored is None:
        return empty_table(spark, INGESTED_PLAYS).select(*columns)
    return _current(stored).select(*columns)


def start_dedup(
    polls: DataFrame,
    store: str,
    checkpoint: str,
    tz: str = DEFAULT_TZ,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the distinct landed rows of a poll stream in ``store``."""
    rows = landed_rows(polls, tz)
    writer = rows.writeStream.foreachBatch(
        lambda batch, epoch_id: add_new_rows(batch, epoch_id, store, tz)
    ).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
