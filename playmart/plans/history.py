"""``plays`` over the landed history, kept as a table that follows its source.

Reports would otherwise clean and deduplicate the whole history each time.
The first report stores the cleaned rows and ``plays``.  Later ones compare
the source's files with those the table was made of.  If nothing changed, they
read the table.  If files were added, only these are read, and only the days
that their rows fall on are worked out anew.  If a file was changed or removed,
the table is rebuilt in a new folder.

A play belongs to one day, so a day can be replaced by itself.  Within a day
the rows are in order of listener, cut into files by size and not by a hash of
the listener, so one very active listener does not end up in a single task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.analytics import PLAYS_COLUMNS, plays
from playmart.operators.incremental import merge_rows, on_days, pending_days, read_tracks, settle
from playmart.plans.common import landed_plays
from playmart.schemas import PLAYS
from playmart.session import configure, home_dir
from playmart.sources.tables import by_ranges, input_path, read_or_none, replace_days


def source_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a Parquet table with size and time of change; their content is not read."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return listing.load(path).select("path", "length", "modificationTime")


def plays_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``plays``: one row per real play of ``landed_plays``, the input of every report."""
    root = f"{home_dir(configure(spark), data_dir)}/history"
    files = source_files(spark, input_path(data_dir, "landed_plays"))
    known = read_or_none(spark, f"{root}/sources")
    version, arrived = None, []
    if known is not None:
        sides = files.selectExpr("*", "1 AS side", "CAST(NULL AS STRING) AS version").unionByName(known.withColumn("side", F.lit(-1)))
        changed = sides.groupBy(*files.columns).agg(F.sum("side").alias("side"), F.max("version").alias("version"))
        # What arrived since the last report, and one row for the rest.
        found = changed.groupBy("side", F.when(F.col("side") > 0, F.col("path")).alias("path")).agg(F.max("version").alias("version")).collect()
        arrived = [r["path"] for r in found if r["side"] > 0]
        if all(r["side"] >= 0 for r in found):
            version = max((r["version"] for r in found if r["version"]), default=None)
    if version and not arrived:
        return read_plays(spark, f"{root}/{version}")
    landed = landed_plays(spark, data_dir)
    if version:
        landed = spark.read.schema(landed.schema).parquet(*arrived)
    else:
        version = uuid.uuid4().hex[:12]
    update_plays(landed, f"{root}/{version}")
    files.withColumn("version", F.lit(version)).coalesce(1).write.mode("overwrite").parquet(f"{root}/sources")
    return read_plays(spark, f"{root}/{version}")


def update_plays(landed: DataFrame, store: str) -> None:
    """Merge landed rows into the history under ``store`` and replace ``plays`` on the days they touch."""
    spark = landed.sparkSession
    merge_rows(landed, store)
    touched = read_tracks(spark, store).where(on_days(pending_days(spark, store)))
    replace_days(plays(by_ranges(touched, "played_at_date", "listener_id")), f"{store}/plays", "played_at_date", "listener_id", arranged=True)
    settle(spark, store)


def read_plays(spark: SparkSession, store: str) -> DataFrame:
    """The stored ``plays``."""
    return spark.read.schema(PLAYS).parquet(f"{store}/plays").select(*PLAYS_COLUMNS)
