"""Near-duplicate documents by an inverted join of MinHash signatures.

1. Every document's set of word shingles gets a signature of COORDINATES
   minimum hashes.  Documents with equal sets form a class, and only the
   class's first document goes on.
2. Documents are posted under each (coordinate, value) pair of their
   signature.  Pairs nobody else has are dropped.  A document that shares
   fewer than MATCHES of its pairs has no near-duplicate and leaves.
3. Two documents that agree on MATCHES coordinates must also agree on one of
   the rarest, so only those form each document's posted prefix.
4. Each posting list is merged in one task: collisions are counted between its
   documents, skipping pairs whose sizes rule them out and pairs that are
   connected already.  What leaves the task is one row per document, not per
   pair.  Documents connected so form a loose group.
5. Within a loose group the full shingle sets are compared, again inside
   tasks, and links are those that reach the threshold there.

Long lists and large groups are split into blocks; every two blocks meet in a
task of their own.  The chance that a pair exactly at 0.8 agrees on fewer than
MATCHES of COORDINATES coordinates is about one in a million, and smaller for
closer pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from playmart.llm.common import if_small, per_task_groups, per_text, saved
from playmart.llm.components import components

COORDINATES, MATCHES = 48, 24

#: Documents of a posting list, and of a loose group, that one block holds.
LIST_BLOCK, GROUP_BLOCK = 2048, 256

#: Shingle sets that a task takes on at once.
SET_BYTES = 64 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xBF58476D1CE4E5B9)
_SEEDS = np.random.default_rng(11).integers(1, 2**63, (2, COORDINATES), dtype=np.uint64) | np.uint64(1)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of so many words; A-Z count as a-z.

    White space is what ASCII calls so.  A text with fewer words is one
    shingle, a text without words none.
    """
    split = text.encode("utf-8", "surrogatepass").lower().split()
    if not split:
        return np.zeros(0, dtype=np.uint64)
    w = np.array(list(map(xxh3_64_intdigest, split)), dtype=np.uint64)
    words = min(words, len(w))
    n = len(w) - words + 1
    key = np.full(n, words, dtype=np.uint64)
    for i in range(words):
        key = (key ^ w[i : i + n]) * _MIX
        key ^= key >> np.uint64(32)
    return np.unique(key)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of each coordinate's 32-bit hashes of a set of shingles."""
    out = np.full(COORDINATES, 0xFFFFFFFF, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        h = (shingles[at : at + 4096, None] ^ _SEEDS[0]) * _SEEDS[1]
        h ^= h >> np.uint64(29)
        out = np.minimum(out, ((h * _MIX2) >> np.uint64(32)).min(axis=0))
    return out


def _sketcher(words: int):
    place = np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)

    def sketch(texts: list[str]) -> list[list]:
        sets = [shingle_set(t, words) for t in texts]
        postings = [(signature(s) | place).astype(np.int64) if len(s) else [] for s in sets]
        return [[len(s) for s in sets], [xxh3_128_digest(s.tobytes()) for s in sets], postings]

    return lambda: sketch


def _setter(words: int):
    return lambda: lambda texts: [[shingle_set(t, words).view(np.int64) for t in texts]]


def _in_blocks(df: DataFrame, key: str, size: Column, block: int) -> DataFrame:
    """Give every row a ``meeting`` with each block of its ``key``, of which there are ``size`` rows."""
    blocks = F.ceil(size / block)
    own, other = F.pmod(F.xxhash64("rep"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = df.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", other)
    # With several blocks, two different ones meet; each block is whole in such a meeting.
    met = met.where("blocks = 1 OR own <> other")
    return met.withColumn("meeting", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))).drop("blocks", "own", "other")


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Connect positions ``a`` and ``b``; each position's root is the first one that it is connected with."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            break
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def colliding(group: np.ndarray, sizes: np.ndarray, postings: list[np.ndarray], percent: int) -> np.ndarray:
    """Connect rows of one ``group`` that agree on MATCHES coordinates and are near enough in size."""
    rows = np.repeat(np.arange(len(group)), [len(p) for p in postings])
    flat = np.concatenate(postings).view(np.uint64)
    values = np.full((len(group), COORDINATES), -1, dtype=np.int64)
    values[rows, (flat >> np.uint64(32)).astype(int)] = (flat & np.uint64(0xFFFFFFFF)).astype(np.int64)
    root = np.arange(len(group))
    for step in range(1, len(group)):
        same = group[step:] == group[:-step]
        if not same.any():
            break
        a = np.flatnonzero(same & (root[step:] != root[:-step]))
        b = a + step
        a, b = (x[np.minimum(sizes[a], sizes[b]) * 100 >= np.maximum(sizes[a], sizes[b]) * percent] for x in (a, b))
        agree = ((values[a] == values[b]) & (values[a] >= 0)).sum(axis=1) >= MATCHES
        root = _unite(root, a[agree], b[agree])
    return root


def near_sets(sets: list[np.ndarray], root: np.ndarray, percent: int) -> np.ndarray:
    """Connect sets that overlap by ``percent`` of their union; ``root`` has what is connected already.

    An inverted list of the sets' members gives one set's overlap with all
    others at a time.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    _, member = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(member, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(member))])
    for i in range(len(sets)):
        if (root == root[0]).all():
            break
        own = member[ends[i] : ends[i + 1]]
        n = first[own + 1] - first[own]
        common = np.bincount(owner[np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(sets))
        near = np.flatnonzero(common * 100 >= (sizes + sizes[i] - common) * percent)
        root = _unite(root, np.full(len(near), i), near)
    return root


def _loose_links(index: DataFrame, percent: int) -> DataFrame:
    """Merge the posting lists of all prefixes: each document with the first one it is connected with."""
    posted = index.select(
        "rep", "n_shingles", F.col("shared.posting").alias("postings"),
        F.inline(F.slice("shared", 1, F.size("shared") - (MATCHES - 1))).alias("n", "posting"),
    )

    def merge(rows: pa.Table) -> list:
        ids = rows.column("rep").to_numpy()
        lists = rows.column("postings").combine_chunks()
        cuts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        flat = lists.flatten().to_numpy()
        root = colliding(
            rows.column("meeting").to_numpy(), rows.column("n_shingles").to_numpy(), [flat[a:b] for a, b in zip(cuts, cuts[1:])], percent
        )
        linked = np.flatnonzero(root != np.arange(len(root)))
        return [ids[linked], ids[root[linked]]]

    met = _in_blocks(posted, "posting", F.col("n"), LIST_BLOCK).select("meeting", "rep", "n_shingles", "postings")
    return per_task_groups(met, "meeting", merge, "a long, b long", SET_BYTES).distinct()


def _near_links(members: DataFrame, percent: int) -> DataFrame:
    """Compare the sets of each ``meeting``: which ``component`` is linked with which."""

    def confirm(rows: pa.Table) -> list:
        meeting, component = (rows.column(c).to_numpy() for c in ("meeting", "component"))
        lists = rows.column("shingles").combine_chunks()
        cuts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        flat = lists.flatten().to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(np.diff(meeting)) + 1, [len(meeting)]])
        left, right = [], []
        for at, end in zip(edges, edges[1:]):
            names, first, own = np.unique(component[at:end], return_index=True, return_inverse=True)
            if len(names) > 1:
                root = near_sets([flat[a:b] for a, b in zip(cuts[at:end], cuts[at + 1 : end + 1])], first[own], percent)
                left.append(component[at:end])
                right.append(component[at:end][root])
        a, b = (np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in (left, right))
        return [a[a != b], b[a != b]]

    return per_task_groups(members, "meeting", confirm, "a long, b long", SET_BYTES).distinct()


def _posting_index(reps: DataFrame) -> DataFrame:
    """Of each class that shares enough postings with others: its size and those postings, rarest first."""
    postings = reps.select("rep", "n_shingles", F.explode("postings").alias("posting"))
    often = postings.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    shared = (
        postings.join(often, "posting")
        .groupBy("rep", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("n", "posting"))).alias("shared"))
        .where(F.size("shared") >= MATCHES)
    )
    return saved(shared, "posting-index")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    ``docs`` needs unique ids in doc_id, and text.  Returns one row per
    document: doc_id, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links) and ``kept`` (whether that is the document itself).
    NULL and empty texts have no shingles and are linked with nothing.
    """
    sketches = saved(
        per_text(docs, _sketcher(words), "n_shingles long, digest binary, postings array<long>"), "sketches"
    )
    filled = sketches.where("n_shingles > 0")
    classes = saved(filled.groupBy("digest").agg(F.min("doc_id").alias("rep")), "classes")
    reps = filled.join(classes, "digest").where("doc_id = rep").select("rep", "n_shingles", "postings")
    index = _posting_index(reps)

    loose = components(saved(_loose_links(index, percent), "loose-links"))
    groups = saved(loose.unionByName(loose.select(F.col("component").alias("id"), "component").distinct()), "loose-groups")
    texts = docs.select("doc_id", "text").join(if_small(groups), F.col("doc_id") == F.col("id")).select("doc_id", "text")
    sets = saved(per_text(texts, _setter(words), "shingles array<long>").withColumnRenamed("doc_id", "rep"), "shingle-sets")
    members = groups.select(F.col("id").alias("rep"), F.col("component").alias("loose"))

    # First each block by itself, then one document of each component, then all blocks that may still be linked.
    links = found = None
    for turn in range(3):
        now = members.withColumn("component", F.col("rep"))
        if found is not None:
            now = members.join(found, F.col("rep") == F.col("id"), "left").select("rep", "loose", F.coalesce("component", "rep").alias("component"))
        size = now.groupBy("loose").agg(F.count("*").alias("n"), F.count_if(F.col("rep") == F.col("component")).alias("parts"))
        now = now.join(saved(size.where((F.col("parts") > 1) & (F.col("n") > (GROUP_BLOCK if turn else 0))), "open-groups"), "loose")
        if turn < 2:
            now, size = (now.where("rep = component"), F.col("parts")) if turn else (now, F.col("n"))
            block = F.pmod(F.xxhash64("rep", F.lit(turn)), F.ceil(size / GROUP_BLOCK))
            met = now.withColumn("meeting", F.xxhash64("loose", block))
        else:
            met = _in_blocks(now, "loose", F.col("n"), GROUP_BLOCK)
        more = saved(_near_links(met.select("meeting", "rep", "component").join(sets, "rep"), percent), "near-duplicate-links")
        links = more if links is None else links.unionByName(more)
        found = components(links)
    named = classes.join(found, F.col("rep") == F.col("id"), "left").select(
        "digest", F.coalesce("component", "rep").alias("component_id")
    )
    return sketches.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )
