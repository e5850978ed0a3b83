"""Helpers shared by the text and vector operators.

``prepare`` bounds how many rows reach a Python worker at once, so that long
texts never meet in one batch.  ``saved`` writes an intermediate table below
the cluster's shared checkpoint folder and reads it back: later steps restart
from it when an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.session import configure, work_dir

#: Rows and bytes handed to a Python worker at once.
BATCH_ROWS, BATCH_BYTES = 500, "16m"

#: Rows of small groups that a Python worker takes on at once.
GROUPED_ROWS = 10_000

#: Rows of ids that are still sent to every executor: some 16 MB.
BROADCAST_IDS = 1_000_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators rely on."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``."""
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the stored table."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(ids: DataFrame) -> DataFrame:
    """Mark a stored table of ids for a broadcast if it is small; else Spark shuffles it."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def per_text(docs: DataFrame, start: Callable[[], Callable[[list[str]], Sequence]], columns: str) -> DataFrame:
    """``doc_id`` and new ``columns`` (a DDL string) worked out from each whole text.

    Every task calls ``start`` once; the function it returns takes a list of
    texts (NULL became empty) and returns one list of values per new column.
    """
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            made = work(batch.column(1).to_pylist())
            made = [pa.array(x, type=f.type) for x, f in zip(made, list(arrow)[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], schema=arrow)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def per_task_groups(
    df: DataFrame, key: str, work: Callable[[pa.Table], Sequence], columns: str, most_bytes: int | None = None
) -> DataFrame:
    """Bring rows of one ``key`` together and work on many such groups at once.

    ``work`` gets a table of whole groups, sorted by ``key``, and returns the
    values of the new ``columns``.  A single group must fit in memory; so many
    groups are taken on as have GROUPED_ROWS rows or ``most_bytes`` bytes.
    """
    arrow = to_arrow_schema(StructType.fromDDL(columns))

    def made(rows: pa.Table) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, type=f.type) for x, f in zip(work(rows), arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            keys = batch.column(key)
            full = sum(b.num_rows for b in held) >= GROUPED_ROWS or (most_bytes and sum(b.nbytes for b in held) >= most_bytes)
            if not full or keys[0] == keys[-1]:
                continue
            cut = batch.num_rows - 1
            while keys[cut - 1] == keys[-1]:
                cut -= 1
            yield made(pa.Table.from_batches([*held[:-1], batch.slice(0, cut)]))
            held = [batch.slice(cut)]
        if held:
            yield made(pa.Table.from_batches(held))

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, columns)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; all other characters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined; spans are structs in output order."""
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        ),
        ",",
    )
