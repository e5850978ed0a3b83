"""Input tables and saved warehouse tables.

Input tables are Parquet files named ``<name>.parquet`` in a data folder.
Warehouse tables are Parquet folders below a warehouse root; saving one
replaces it whole, so a rerun gives the same table, never a second copy.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.session import work_dir

#: Rows that a task takes at once of a table cut by :func:`by_ranges`.  A play
#: with all its text takes about a kilobyte there, so this fits a small executor.
TASK_ROWS = 100_000


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """A table of the schema ``ddl`` without rows; no task and no Python worker is needed for it."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(ddl)])


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Cast ``df`` to a declared schema: the declared columns, in order, with their types.

    Columns missing from ``df`` become typed NULLs; extra columns are dropped.
    """
    declared = StructType.fromDDL(ddl)
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in declared.fields
    ])


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Stack batches by column name, keeping repeats; a missing column is NULL."""
    out = batches[0]
    for df in batches[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def input_path(data_dir: str, name: str) -> str:
    """Where input table ``name`` lies in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, name))


def by_ranges(stored: DataFrame, *order: str) -> DataFrame:
    """Rows of ``stored``, a table read from files, cut into ranges of ``order`` that fit a task's memory.

    Grouping by these and further columns then needs no other shuffle, and no
    task sorts or hashes more than about TASK_ROWS rows, however well the files
    are compressed.
    """
    tasks = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored.repartitionByRange(max(tasks, stored.count() // TASK_ROWS), *order)


def replace_days(df: DataFrame, path: str, day: str, order: str, arranged: bool = False, rows: int = 0) -> None:
    """Replace the days that ``df`` holds in a table partitioned by ``day``; others are left alone.

    Rows are cut into ranges of day and ``order``, so a large day becomes
    several files, each with its own range.  ``arranged`` says that they are
    already (see :func:`by_ranges`); else ``rows`` tells about how many there
    are, so that a large table is cut into more ranges.
    """
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // TASK_ROWS)
    ranges = df if arranged else df.repartitionByRange(tasks, day, order)
    (
        ranges.sortWithinPartitions(day, order)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)
    )


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return what is stored there."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read Parquet files, or return None if there are none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def save_table(df: DataFrame, warehouse: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace table ``name`` under ``warehouse`` with ``df`` and return the saved table.

    ``df`` is worked out into a new folder first, so a job that fails leaves the
    earlier table as it was.  The returned DataFrame reads the written files,
    which also cuts the lineage of whatever computed ``df``.
    """
    writer = stage(df, f"staged-{name}").write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = table_path(warehouse, name)
    writer.parquet(path)
    return read_table(df.sparkSession, warehouse, name, columns=df.columns)


def read_table(spark: SparkSession, warehouse: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a saved table, optionally in a given column order."""
    df = spark.read.parquet(table_path(warehouse, name))
    return df.select(*columns) if columns else df

