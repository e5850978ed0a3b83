"""Poll documents: the raw responses of the "recently played" feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import POLL
from playmart.sources.tables import read_or_none, stage

#: Column with the text of a JSON response that could not be read; NULL for the others.
BROKEN = "broken_response"

JSON_POLL = f"{POLL}, {BROKEN} STRING"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}


def read_polls(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read poll documents with the fixed nested schema.

    ``fmt`` is ``parquet`` for stored documents or ``json`` for one JSON
    response per line, as the service returns them.  A response that is no
    whole JSON document has its text in :data:`BROKEN`.
    """
    if fmt == "json":
        return spark.read.schema(JSON_POLL).options(**JSON_OPTIONS).json(path)
    return spark.read.schema(POLL).format(fmt).load(path)


def set_aside_broken(docs: DataFrame, quarantine: str) -> DataFrame:
    """Add the broken responses of ``docs`` to the ``quarantine`` table, each text once, and return the whole ones."""
    if BROKEN not in docs.columns:
        return docs
    docs = stage(docs, "responses")
    broken = docs.where(F.col(BROKEN).isNotNull()).select(BROKEN).distinct()
    known = read_or_none(docs.sparkSession, quarantine)
    if known is not None:
        broken = broken.subtract(known)
    broken.write.mode("append").parquet(quarantine)
    return docs.where(F.col(BROKEN).isNull()).drop(BROKEN)
