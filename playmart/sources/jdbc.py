"""Relational database tables through Spark's JDBC source.

The executors write and read in parallel; the driver only issues the DDL.
The caller supplies the JDBC URL and connection properties of an existing
database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    column_types: str | None = None,
    partitions: int | None = None,
) -> None:
    """Replace ``table`` with ``df``: the table is dropped and recreated, never appended to.

    ``column_types`` declares database column types (``"col TYPE, ..."``);
    ``partitions`` caps the number of concurrent connections.
    """
    writer = df.coalesce(partitions) if partitions else df
    w = writer.write.mode("overwrite").option("truncate", "false")
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=properties or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read ``table``; ``schema`` (DDL) fixes the Spark types of the columns."""
    reader = spark.read.option("preferTimestampNTZ", "true")
    if schema:
        reader = reader.option("customSchema", schema)
    return reader.jdbc(url, table, properties=properties or {})
