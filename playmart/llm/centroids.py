"""Cluster embeddings around centroids, in whole numbers, with most distances never computed.

Vectors are rounded to whole steps, so sums, means and distances are exact and
do not depend on how Spark splits the work.  A rotation along the principal
axes puts most of the spread into a few leading coordinates.  Each vector is
stored with these and with the length of the rest.  For any centroid, the
squared distance of the leading coordinates plus the squared difference of the
rests' lengths is never more than the squared distance.  Centroids whose bound
exceeds the best distance found are passed over; the others are verified in
whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.common import saved

#: Whole steps per unit of a component.
STEPS = 64

#: Rotated coordinates that are kept of each vector.
LEADING = 16

#: Components beyond this bound could give distances that no long holds.
LARGEST = 2.0**21

_STORED = "steps array<int>, leading array<double>, rest double"


def _matrix(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(-1, width)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), type=kind.value_type), type=kind)


def whole_steps(x: np.ndarray) -> np.ndarray:
    """Components as whole steps, rounded down."""
    return np.floor(x * STEPS).astype(np.int64)


def _totals(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray], kind: str) -> dict[int, int | float]:
    """Add up the arrays that ``work`` makes of each task's rows; returns the sums by position."""
    schema = to_arrow_schema(StructType.fromDDL(f"at int, n {kind}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = work(batches).ravel()
        own = np.flatnonzero(made)
        yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), pa.array(made[own])], schema=schema)

    exact = F.col("n").cast("decimal(38,0)") if kind == "long" else F.col("n")
    summed = df.mapInArrow(run, f"at int, n {kind}").groupBy("at").agg(F.sum(exact).alias("n"))
    return {r["at"]: int(r["n"]) if kind == "long" else r["n"] for r in summed.collect()}


def principal_axes(usable: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of all vectors and their principal axes as columns, the widest spread first."""

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros((width + 1, width + 1))
        for batch in batches:
            x = np.hstack([whole_steps(_matrix(batch.column(0), width, float)), np.ones((batch.num_rows, 1))])
            out += x.T @ x
        return out

    found = np.zeros((width + 1) ** 2)
    for at, n in _totals(usable.select("embedding"), moments, "double").items():
        found[at] = n
    found = found.reshape(width + 1, width + 1)
    rows = max(found[width, width], 1)
    mean = found[width, :width] / rows
    return mean, np.linalg.eigh(found[:width, :width] / rows - np.outer(mean, mean))[1][:, ::-1]


def rotated(steps: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates along the axes, and the length of what they leave out."""
    turned = (steps - mean) @ axes
    return turned[:, :LEADING], np.sqrt((turned[:, LEADING:] ** 2).sum(axis=1))


def nearest(
    steps: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, mean: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones) and its squared distance."""
    c_leading, c_rest = rotated(centroids, mean, axes)
    size, c_size = (leading**2).sum(axis=1)[:, None], (c_leading**2).sum(axis=1)
    bound = size + c_size - 2 * leading @ c_leading.T + (rest[:, None] - c_rest) ** 2
    # Rounding errors of the bound are far below this allowance.
    bound -= 1e-9 * (size + c_size + rest[:, None] ** 2 + c_rest**2) + 1e-6
    guess = ((steps - centroids[bound.argmin(axis=1)]) ** 2).sum(axis=1)
    i, j = np.nonzero(bound <= guess[:, None])
    distance = np.full(bound.shape, np.iinfo(np.int64).max)
    for at in range(0, len(i), 50_000):
        a, b = i[at : at + 50_000], j[at : at + 50_000]
        distance[a, b] = ((steps[a] - centroids[b]) ** 2).sum(axis=1)
    return distance.argmin(axis=1), distance.min(axis=1)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, seed: int = 1) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` of moving them.

    ``vectors`` has vec_id and embedding; other columns are ignored.  Left out
    are vectors that are NULL, have not ``width`` components, or hold one that
    is NULL, not finite or beyond LARGEST.  The first centroids are the vectors
    with the smallest hashes of seed and id; there are fewer if the vectors
    are.  In each round a centroid moves to the mean of its vectors, rounded
    down; one without vectors stays.

    Returns vec_id, ``cluster``, ``distance`` (squared, in steps),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all; NULL beyond what a long holds) and ``centroid_sha256``.  Repeated
    rows count one by one; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    fits = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= LARGEST))
    usable = vectors.where((F.size("embedding") == width) & fits).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )
    mean, axes = principal_axes(usable, width)
    schema = StructType([vectors.schema["vec_id"], *StructType.fromDDL(_STORED)])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            steps = whole_steps(_matrix(batch.column(1), width, float))
            leading, rest = rotated(steps, mean, axes)
            columns = [_lists(steps, arrow.field(1).type), _lists(leading, arrow.field(2).type), pa.array(rest)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=arrow)

    stored = saved(usable.mapInArrow(store, schema), "rotated-vectors")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.orderBy(by_hash, "steps").limit(clusters).select("steps").collect()
    centroids = np.array([r["steps"] for r in first], dtype=np.int64).reshape(-1, width)

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        steps = _matrix(batch.column("steps"), width, np.int64)
        leading = _matrix(batch.column("leading"), min(LEADING, width), float)
        return steps, *nearest(steps, leading, batch.column("rest").to_numpy(), centroids, mean, axes)

    def sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], np.ndarray]:
        def work(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            out = np.zeros((len(centroids), width + 1), dtype=np.int64)
            for batch in batches:
                steps, cluster, _ = assigned(batch, centroids)
                np.add.at(out, cluster, np.hstack([steps, np.ones((len(steps), 1), dtype=np.int64)]))
            return out

        return work

    for _ in range(rounds if len(centroids) else 0):
        total = _totals(stored, sums(centroids), "long")
        for k in range(len(centroids)):
            if n := total.get(k * (width + 1) + width):
                centroids[k] = [total.get(k * (width + 1) + i, 0) // n for i in range(width)]

    final = StructType([vectors.schema["vec_id"], *StructType.fromDDL("cluster int, distance long")])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], schema=to_arrow_schema(final)
            )

    found = saved(stored.mapInArrow(assign, final), "vector-clusters")
    inertia = {r[0]: int(r[1]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    facts = [
        (k, _long(n), _long(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for k, n in inertia.items()
    ]
    names = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return found.join(F.broadcast(spark.createDataFrame(facts, names)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _long(n: int) -> int | None:
    return n if n < 2**63 else None
