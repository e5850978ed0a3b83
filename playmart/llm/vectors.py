"""Near-duplicate embeddings by randomised binary codes.

Random rotations turn a unit vector into a code of signs.  Its two halves come
from different rotations, and each has a stored correction factor: how well the
signs represent the vector.  Half of one code and the other half of another
give an unbiased estimate of the two vectors' inner product, with a confidence
bound.  So codes and factors alone, a fraction of the vectors' size, decide who
may be near whom.  Full vectors are fetched only where the bound reaches the
threshold, and such pairs are computed exactly.

Pairs are sought among vectors of one label that share a band of code bits.
The number of bits grows with the logarithm of the number of vectors, so bands
stay small, and the number of bands is set so that a pair exactly at the
threshold shares one with probability RECALL; closer pairs are surer.  Bands
that many vectors share are compared block by block.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.common import per_task_groups, saved
from playmart.llm.components import components

RECALL = 0.999

#: Vectors expected in a band, and from how many on a band is split into blocks.
BAND_ROWS, BLOCK_ROWS = 32, 2048

#: Standard deviations in the confidence bound.
CONFIDENCE = 4.0

#: Signs in each half of a stored code, at least; halves are made of whole rotations.
HALF_BITS = 256

SEED = 3


def rotations(dimensions: int, bits: int) -> np.ndarray:
    """Random orthogonal matrices side by side, ``bits`` columns or a few more."""
    rng = np.random.default_rng(SEED)
    count = max(1, -(-bits // dimensions))
    return np.hstack([np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0] for _ in range(count)])


def band_plan(rows: int, threshold: float) -> tuple[int, int]:
    """Bits per band and number of bands for so many vectors."""
    bits = max(4, round(math.log2(max(rows, 1) / BAND_ROWS)) if rows > BAND_ROWS else 4)
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - same))


@functools.cache
def halves(dimensions: int) -> np.ndarray:
    """The rotations behind both halves of a code, by half, dimension and sign."""
    turns = -(-HALF_BITS // dimensions)
    width = turns * dimensions
    turn = rotations(dimensions, 2 * width) / math.sqrt(turns)
    return np.stack([turn[:, :width], turn[:, width:]])


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, however large or small their numbers are."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def encode(x: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of unit vectors and, for each half, the inner product of vector and signs."""
    turned = np.stack([x @ t for t in turn], axis=1)
    return np.packbits((turned > 0).reshape(len(x), -1), axis=1), np.abs(turned).sum(2) / math.sqrt(turn.shape[2])


def estimate(code: np.ndarray, factor: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """For each half, vectors whose inner product with any other vector is, on average, that of the coded one."""
    signs = np.unpackbits(code, axis=1, count=2 * turn.shape[2]).reshape(len(code), 2, -1) * 2.0 - 1
    return np.stack([signs[:, h] @ turn[h].T / (math.sqrt(turn.shape[2]) * factor[:, h, None]) for h in (0, 1)], axis=1)


def spread(factor: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Variance of the estimated vectors in any direction across the coded one."""
    f = np.minimum(factor, 1).min(axis=1) ** 2
    _, dimensions, width = turn.shape
    return (1 - f) / f / (width / dimensions * max(dimensions - 1, 1))


def meeting_rows(group: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of rows to compare, in pieces; rows are sorted by ``group``.

    ``side`` tells two blocks apart (0 and 1); pairs within one block are
    compared where only that block is present (2).
    """
    for step in range(1, len(group)):
        i = np.flatnonzero(group[step:] == group[:-step])
        if not len(i):
            break
        i = i[(side[i] == 2) | (side[i] != side[i + step])]
        for k in range(0, len(i), 50_000):
            yield i[k : k + 50_000], i[k : k + 50_000] + step


def promising(
    code: np.ndarray, factor: np.ndarray, bits: int, band: np.ndarray, group: np.ndarray, side: np.ndarray,
    turn: np.ndarray, threshold: float,
) -> np.ndarray:
    """Which rows may have a cosine of ``threshold`` or more with a row they meet, by their codes.

    Pairs that share an earlier band, as far as the code holds it, meet there.
    """
    guess, noise = estimate(code, factor, turn), spread(factor, turn)
    here, there = (g.reshape(len(code), -1) for g in (guess, guess[:, ::-1]))
    held = 2 * turn.shape[2] // bits
    earlier = np.unpackbits(code, axis=1)[:, : held * bits].reshape(len(code), held, bits) @ (1 << np.arange(bits))
    earlier = np.where(np.arange(held) < band[:, None], earlier, -1 - np.arange(len(code))[:, None])
    earlier = earlier[:, : max(1, band.max(initial=0))]
    found = np.zeros(len(code), dtype=bool)
    for a, b in meeting_rows(group, side):
        new = ~(found[a] & found[b])
        a, b = a[new], b[new]
        new = ~(earlier[a] == earlier[b]).any(axis=1)
        a, b = a[new], b[new]
        variance = ((1 - threshold**2) * (noise[a] + noise[b]) + turn.shape[1] * noise[a] * noise[b]) / 2
        near = np.einsum("ij,ij->i", here[a], there[b]) / 2 + CONFIDENCE * np.sqrt(variance) >= threshold
        found[a[near]] = found[b[near]] = True
    return found


def linked_pairs(x: np.ndarray, bands: np.ndarray, group: np.ndarray, side: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of rows in one ``group`` with a cosine of ``threshold`` or more.

    ``bands`` has each row's code bits by band behind the band's own number: a
    pair counts only in the first band that it shares.
    """
    x = unit(x)
    own, codes = bands[:, 0], bands[:, 1:]
    left, right = [np.zeros(0, dtype=int)], [np.zeros(0, dtype=int)]
    for a, b in meeting_rows(group, side):
        near = np.einsum("ij,ij->i", x[a], x[b]) >= threshold
        a, b = a[near], b[near]
        first = (codes[a] == codes[b]).argmax(axis=1) == own[a]
        left.append(a[first])
        right.append(b[first])
    return np.concatenate(left), np.concatenate(right)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first row that each row is connected with."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        if (root[a] == low).all() and (root[b] == low).all():
            break
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
    return root


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors with equal labels and a cosine of ``threshold`` or more.

    ``vectors`` has unique ids in vec_id, embedding and label; its other columns
    are ignored.  Returns one row per vector: vec_id, ``n_links``,
    ``component_id`` (the smallest id reachable) and ``kept``; no vectors give
    no rows.  A NULL label or vector, a zero vector and one with NULL, infinite
    or NaN components link with nothing, nor do vectors of different lengths.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(
        F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)
    ).select("vec_id", "label", F.size("embedding").alias("length"), F.col("embedding").cast("array<double>").alias("embedding"))
    facts = usable.agg(F.count("*"), F.max("length")).first()
    rows, dimensions = facts[0], facts[1] or 1
    bits, bands = band_plan(rows, threshold)
    filled = usable.withColumn("embedding", F.concat("embedding", F.array_repeat(F.lit(0.0), dimensions - F.col("length"))))
    coded = StructType([*filled.schema, *StructType.fromDDL("bands array<long>, code binary, factors array<double>")])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, turn = to_arrow_schema(coded), halves(dimensions)
        beyond = rotations(dimensions, bits * bands)
        for batch in batches:
            x = unit(batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions))
            codes, factors = encode(x, turn)
            # The bands' bits begin with those of the code, to the letter.
            signs = np.hstack([np.unpackbits(codes, axis=1, count=2 * turn.shape[2]), x @ beyond[:, 2 * turn.shape[2] :] > 0])
            banded = signs[:, : bits * bands].reshape(len(x), bands, bits) @ (1 << np.arange(bits))
            new = [list(banded), [c.tobytes() for c in codes], list(factors)]
            new = [pa.array(v, type=f.type) for v, f in zip(new, list(schema)[4:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], schema=schema)

    codes = saved(filled.mapInArrow(code, coded), "vector-codes")
    posted = codes.select("vec_id", "label", "length", "code", "factors", F.posexplode("bands").alias("band", "bits"))
    key = ["label", "length", "band", "bits"]
    large = saved(posted.groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS), "large-bands")
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK_ROWS), F.lit(1))
    met = (
        posted.join(large, key, "left").withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64(*key, F.least("block", "other"), F.greatest("block", "other")).alias("meeting"), "vec_id", "band",
            F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("side"),
            "code", "factors",
        )
    )

    def sift(rows: pa.Table) -> list:
        group, ids, band, side = (rows.column(c).to_numpy() for c in ("meeting", "vec_id", "band", "side"))
        packed = np.frombuffer(b"".join(rows.column("code").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        factors = rows.column("factors").combine_chunks().flatten().to_numpy().reshape(-1, 2)
        near = promising(packed, factors, bits, band, group, side, halves(dimensions), threshold)
        return [v[near] for v in (group, ids, band, side)]

    def compare(rows: pa.Table) -> list:
        x, codes = (rows.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1) for c in ("embedding", "bands"))
        ids, group, side = (rows.column(c).to_numpy() for c in ("vec_id", "meeting", "side"))
        a, b = linked_pairs(x, codes, group, side, threshold)
        n = np.bincount(a, minlength=len(x)) + np.bincount(b, minlength=len(x))
        linked = np.flatnonzero(n)
        return [ids[linked], ids[_roots(len(x), a, b)][linked], n[linked]]

    near = per_task_groups(met, "meeting", sift, "meeting long, vec_id long, band int, side int")
    again = near.join(codes.select("vec_id", "embedding", "bands"), "vec_id").select(
        "meeting", "vec_id", "side", "embedding", F.concat(F.array(F.col("band").cast("long")), "bands").alias("bands")
    )
    links = saved(per_task_groups(again, "meeting", compare, "vec_id long, root long, n long"), "vector-links")
    found = components(links.select("vec_id", "root"))
    sums = links.groupBy("vec_id").agg(F.sum("n").alias("n_links")).join(found, F.col("vec_id") == F.col("id"), "left")
    result = vectors.select("vec_id").join(sums.drop("id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
