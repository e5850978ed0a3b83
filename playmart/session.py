"""Session settings and shared working folders.

Every job calls :func:`configure` first.  Times in the feed are instants, and
the jobs read text without a zone as UTC, so the session time zone is pinned
to UTC; local time is always computed explicitly with a named zone.

Tables, landings and exports that outlast a job lie in the warehouse folder,
in one place per data set, so a rerun replaces them; see :func:`home_dir`.
Intermediate files and streaming checkpoints go to a new folder below the one
the cluster names in ``spark.checkpoint.dir``; see :func:`work_dir`.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession

#: Zone of the listener's wall clock: India Standard Time, +05:30, no DST.
DEFAULT_TZ = "Asia/Kolkata"

#: Key under which the service's URL maps (``external_urls``) hold the link.
URL_KEY = "web"

_SESSION_SETTINGS = {
    # A landing has thousands of batch folders; a task lists many of them, not one each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on and return the session."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder; a
    cluster session without one is an error, because a machine-local folder
    is not visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="playmart-checkpoints-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below :func:`checkpoint_root` for one run of a job."""
    return f"{checkpoint_root(spark)}/playmart-{purpose}-{uuid.uuid4().hex[:12]}"


def home_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the jobs over ``data_dir`` keep their tables, the same in every run.

    It lies in ``spark.sql.warehouse.dir``.  Data sets of one name in different
    places stay apart.
    """
    where = data_dir.rstrip("/")
    name = f"{os.path.basename(where)}-{zlib.crc32(where.encode()):08x}"
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/playmart/{name}"
