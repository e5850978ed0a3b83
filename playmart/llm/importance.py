"""Draw the documents that look most like a target corpus, by importance resampling.

1. Runs of one to three words are hashed into BUCKETS buckets, and counted
   over all documents and all target texts.  A bucket's gain is the logarithm
   of its share in the target over its share in the documents.
2. A document's weight is the sum of its runs' gains, looked up in one array.
   Random noise on top (Gumbel's distribution, fixed by the seed and the
   document's id) turns "the highest scores" into a weighted draw without
   replacement.
3. The lowest score that is still drawn is found exactly, without a sort of
   all documents: every task names the median of its remaining keys, the
   median of these medians weighted by the tasks' remaining sizes is the next
   pivot, and each round drops at least a quarter of the keys.
4. Only the drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.common import per_text, saved

BUCKETS = 10_000

#: Gains and noise are whole thousandths, so that sums are exact.
SCALE = 1000

#: Remaining keys are written anew when they are less than this share of the stored ones.
REWRITE = 1 / 8

#: A-Z become a-z; all ASCII characters but letters and digits become spaces.
_WORDS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


def hashed_runs(text: str) -> tuple[int, np.ndarray]:
    """The number of words in a text, and the bucket of every run of one to three words."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORDS).split()
    spaced = [b" " + w for w in words]
    one = list(map(crc32, words))
    two = list(map(crc32, spaced[1:], one))  # the checksum goes on from the run's first word
    three = map(crc32, spaced[2:], two)
    return len(words), np.fromiter(chain(one, two, three), dtype=np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    schema = to_arrow_schema(StructType.fromDDL("bucket int, n long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(hashed_runs(text)[1], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], schema=schema)

    counted = texts.where("text IS NOT NULL").select("text").mapInArrow(run, "bucket int, n long")
    out = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain: its smoothed share in the target over that in the source, as a logarithm."""
    s, t = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([
        math.floor(SCALE * math.log((float(b) + 1) * s / ((float(a) + 1) * t))) for a, b in zip(source, target)
    ], dtype=np.int64)


def _weigher(gains: np.ndarray):
    def weigh(texts: list[str]) -> list[list[int]]:
        found = [hashed_runs(t) for t in texts]
        return [[n for n, _ in found], [len(b) for _, b in found], [int(gains[b].sum()) for _, b in found]]

    return lambda: weigh


def _medians(keys: DataFrame, low: tuple | None, pivot: tuple | None, high: tuple | None) -> list[Row]:
    """Of each task's keys between two bounds: how many come before, at and after the pivot, and their medians.

    A key is (-score, doc_id); the best one is the smallest.  A task holds its
    own share of the keys, 16 bytes each.
    """
    names = "side int, n long, score long, doc_id long"
    schema = to_arrow_schema(StructType.fromDDL(names))

    def after(a: np.ndarray, b: np.ndarray, key: tuple) -> np.ndarray:
        return (a > key[0]) | ((a == key[0]) & (b > key[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.array([-b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches if b.num_rows]
        if not held:
            return
        a, b = np.concatenate(held, axis=1)
        inside = np.ones(len(a), dtype=bool)
        if low:
            inside &= after(a, b, low)
        if high:
            inside &= ~after(a, b, high) & ~((a == high[0]) & (b == high[1]))
        side = np.ones(len(a), dtype=int)
        if pivot:
            side = np.where(after(a, b, pivot), 1, np.where((a == pivot[0]) & (b == pivot[1]), 0, -1))
        rows = []
        for s in (-1, 0, 1):
            own = np.flatnonzero(inside & (side == s))
            if len(own):
                middle = own[np.lexsort((b[own], a[own]))[(len(own) - 1) // 2]]
                rows.append({"side": s, "n": len(own), "score": int(a[middle]), "doc_id": int(b[middle])})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return keys.select("score", F.col("doc_id").cast("long")).mapInArrow(run, names).collect()


def _weighted_median(medians: list[Row]) -> tuple[int, int]:
    ranked = sorted(medians, key=lambda m: (m["score"], m["doc_id"]))
    half, seen = sum(m["n"] for m in ranked) / 2, 0
    for m in ranked:
        seen += m["n"]
        if seen >= half:
            return m["score"], m["doc_id"]
    raise ValueError("no keys")


def last_drawn(keys: DataFrame, wanted: int) -> tuple[int, int]:
    """Score and doc_id of the document ranked ``wanted`` (from 1) by falling score, then rising doc_id.

    ``keys`` is a stored table with at least so many rows.
    """
    low = pivot = high = None
    found, stored = _medians(keys, low, pivot, high), None
    while True:
        before, at, behind = ([m for m in found if m["side"] == s] for s in (-1, 0, 1))
        n_before, n_at = (sum(m["n"] for m in side) for side in (before, at))
        if wanted <= n_before:
            high, rest = pivot, before
        elif wanted <= n_before + n_at:
            return -pivot[0], pivot[1]
        else:
            low, rest, wanted = pivot, behind, wanted - n_before - n_at
        left = sum(m["n"] for m in rest)
        if stored and left < stored * REWRITE:
            between = F.lit(True)
            if low:
                between &= F.col("score") <= -low[0]
            if high:
                between &= F.col("score") >= -high[0]
            keys, stored = saved(keys.where(between), "remaining-keys"), left
        stored = stored or left
        pivot = _weighted_median(rest)
        found = _medians(keys, low, pivot, high)


def _ranked(drawn: DataFrame, wanted: int) -> DataFrame:
    """Sort the drawn documents over all tasks and number them from 1."""
    place = drawn.orderBy(F.desc("score"), "doc_id").select(
        "*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("place")
    )
    place = saved(place, "drawn-documents")
    # One row per task of the sort.
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = place.groupBy("task").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    tasks = tasks.select("task", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rank = F.col("place") - F.col("first") + F.col("before") + 1
    return place.join(tasks, "task").select(*drawn.columns, F.when(rank <= wanted, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by likeness to ``target``.

    Both tables need ``text``, and ``docs`` whole numbers in doc_id; other
    columns are ignored.  Returns one row per document: doc_id,
    ``n_features`` (runs of one to three words), ``weight``, ``score`` and
    ``rank`` (1 for the highest score, NULL if not drawn).  Equal scores are
    ranked by doc_id; repeated rows get ranks of their own.  A NULL text has no
    words and a weight of 0.  With an empty target all texts are weighed
    against evenly spread buckets; an empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-SCALE * F.log(-F.log((h.cast("double") + 0.5) / 4294967296.0)))
    weighed = per_text(docs, _weigher(gains), "n_words long, n_features long, weight long")
    weighed = saved(weighed.withColumn("score", F.col("weight") + noise), "importance-weights")
    long_enough = F.col("n_words") >= min_words
    wanted = percent * weighed.where(long_enough).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return weighed.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, doc_id = last_drawn(weighed.where(long_enough), wanted)
    drawn = long_enough & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= doc_id)))
    rest = weighed.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return _ranked(weighed.where(drawn).select(*columns), wanted).unionByName(rest)
