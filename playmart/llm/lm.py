"""Score texts with a word-bigram language model smoothed by deleted interpolation.

The probability of a word mixes its share after the word before it, its share
of all words, and a uniform one.  The weights depend on how often the word
before was seen; expectation-maximisation learns them from counts that leave
out the very occurrence they predict.

N-gram counts are too many to join row by row.  Documents are encoded in
groups of about GROUP_TOKENS tokens, and each group asks for the counts of its
distinct n-grams once:

1. ``encode``: a stored table of groups, tokens as numbers into the group's
   own word list.
2. ``count``: every group sends its n-grams and its own counts to the range
   of hashes they belong to; each range adds them up and answers each group.
   A frequent n-gram arrives once per group, not once per use.
3. ``score``: groups meet their answers and score their documents.

Words and n-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from playmart.llm.common import saved
from playmart.session import work_dir

GROUP_TOKENS = 1_000_000

#: Groups per range of hashes at most: some 300 MB of n-grams in one task.
RANGE_GROUPS = 32

#: Context frequencies are put in buckets by powers of two.
CONTEXT_BUCKETS = 48

EM_STEPS = 60

#: Closes every text; also stands before its first word.
END = np.uint64(1)

_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)

_GROUP = "group_id long, doc_ids binary, train binary, sizes binary, words binary, codes binary"
_ASKED = "order int, part int, group_id long, keys binary, counts binary"
_ANSWER = "order int, part int, group_id long, counts binary, tokens long, types long"
_SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _arrow(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def encode(docs: DataFrame, train: Column) -> DataFrame:
    """Store ``docs`` (doc_id, text) in groups; ``train`` marks the documents to learn from."""
    schema = _arrow(_GROUP)

    def group(ids: list, flags: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        words, codes = np.unique(np.concatenate(texts), return_inverse=True)
        codes = codes.astype("<u2" if len(words) <= 65536 else "<u4")
        row = {
            "group_id": ids[0], "doc_ids": np.array(ids, "<i8").tobytes(), "train": np.array(flags, "?").tobytes(),
            "sizes": np.array([len(t) for t in texts], "<i4").tobytes(), "words": words.tobytes(), "codes": codes.tobytes(),
        }
        return pa.RecordBatch.from_pylist([row], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, flags, texts, tokens = [], [], [], 0
        for batch in batches:
            for doc_id, flag, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = text.encode("utf-8", "surrogatepass").lower().split()
                texts.append(np.array([*map(xxh3_64_intdigest, words), 1], dtype=np.uint64))
                ids.append(doc_id)
                flags.append(flag)
                tokens += len(words) + 1
                if tokens >= GROUP_TOKENS:
                    yield group(ids, flags, texts)
                    ids, flags, texts, tokens = [], [], [], 0
        if ids:
            yield group(ids, flags, texts)

    texts = docs.select("doc_id", F.coalesce(train, F.lit(False)).alias("train"), F.coalesce("text", F.lit("")).alias("text"))
    return _bucketed(texts.mapInArrow(run, _GROUP))


def _bucketed(groups: DataFrame) -> DataFrame:
    """Store groups in buckets by ``group_id``: answers are brought to them, and they never move again."""
    spark, path = groups.sparkSession, work_dir(groups.sparkSession, "token-groups")
    name = f"token_groups_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups.write.option("path", path).bucketBy(buckets, "group_id").format("parquet").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its name: the files stay
    return stored


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Document ids, their training flags and sizes, and every token's n-gram hashes by order."""
    words = np.frombuffer(row["words"], "<u8")
    codes = np.frombuffer(row["codes"], "<u2" if len(words) <= 65536 else "<u4")
    sizes = np.frombuffer(row["sizes"], "<i4")
    token = words[codes]
    bigram = (_before(token, sizes, END) * _MIX) ^ token
    bigram = (bigram ^ (bigram >> np.uint64(31))) * _MIX2
    return np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["train"], "?"), sizes, [token, bigram]


def _before(values: np.ndarray, sizes: np.ndarray, first) -> np.ndarray:
    """Each token's predecessor's value, and ``first`` at the start of every document."""
    out = np.roll(values, 1)
    out[np.cumsum(sizes) - sizes] = first
    return out


def _planes(keys: np.ndarray) -> bytes:
    """Sorted hashes as byte planes of their differences, whose upper ones compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def count(groups: DataFrame) -> DataFrame:
    """How often the training documents hold each group's n-grams, in order of hash."""
    # A range holds what RANGE_GROUPS whole groups would ask for, however many there are.
    parts = max(int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")), groups.count() // RANGE_GROUPS)
    asked, answer = _arrow(_ASKED), _arrow(_ANSWER)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                _, train, sizes, grams = _unpacked(row)
                for order, gram in enumerate(grams, 1):
                    keys, at = np.unique(gram, return_inverse=True)
                    own = np.bincount(at, np.repeat(train, sizes), len(keys)).astype("<u4")
                    cuts = [0, *np.searchsorted(keys, edges), len(keys)]
                    rows = [
                        {"order": order, "part": p, "group_id": row["group_id"], "keys": _planes(keys[a:b]), "counts": own[a:b].tobytes()}
                        for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
                    ]
                    yield pa.RecordBatch.from_pylist(rows, schema=asked)

    def add_up(part: pa.Table) -> pa.Table:
        rows = part.to_pylist()
        keys = [_from_planes(r["keys"]) for r in rows]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, np.concatenate([np.frombuffer(r["counts"], "<u4") for r in rows]), len(distinct))
        answers = np.split(total[at].astype("<u4"), np.cumsum([len(k) for k in keys])[:-1])
        sums = {"tokens": int(total.sum()), "types": int((total > 0).sum())}
        return pa.Table.from_pylist(
            [{k: r[k] for k in ("order", "part", "group_id")} | {"counts": a.tobytes()} | sums for r, a in zip(rows, answers)],
            schema=answer,
        )

    return saved(groups.mapInArrow(ask, _ASKED).groupBy("order", "part").applyInArrow(add_up, _ANSWER), "ngram-counts")


def _answered(groups: DataFrame, answers: DataFrame) -> DataFrame:
    """Groups with their answers, one binary per order."""
    own = answers.groupBy("group_id").agg(F.sort_array(F.collect_list(F.struct("order", "part", "counts"))).alias("answers"))
    return groups.join(own, "group_id")


def _token_counts(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Like ``_unpacked``, with the training count of every token's n-grams."""
    ids, train, sizes, grams = _unpacked(row)
    counts = []
    for order, gram in enumerate(grams, 1):
        stated = np.frombuffer(b"".join(a["counts"] for a in row["answers"] if a["order"] == order), "<u4")
        counts.append(stated[np.unique(gram, return_inverse=True)[1]].astype(np.int64))
    return ids, train, sizes, counts


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(context + 1.0)).astype(int), CONTEXT_BUCKETS - 1)


def learn_weights(cells: pd.DataFrame, types: int) -> np.ndarray:
    """Mixture weights (bigram, unigram, uniform) of every context bucket, by expectation-maximisation.

    ``cells`` has the held-out occurrences: their bucket, bigram and unigram
    probabilities, and how many are alike.
    """
    weights = np.full((CONTEXT_BUCKETS, 3), 1 / 3)
    p = np.column_stack([cells["bigram"], cells["unigram"], np.full(len(cells), 1 / (types + 1))])
    at, n = cells["bucket"].to_numpy(dtype=int), cells["n"].to_numpy(dtype=float)
    for _ in range(EM_STEPS):
        share = weights[at] * p
        share *= (n / share.sum(1))[:, None]
        new = np.column_stack([np.bincount(at, share[:, k], CONTEXT_BUCKETS) for k in range(3)]) + 0.1
        weights = new / new.sum(1, keepdims=True)
    return weights


def _held_out_cells(answered: DataFrame, tokens: int) -> pd.DataFrame:
    """Held-out occurrences counted by bucket and rounded probabilities: a table of bounded size.

    Each training token is predicted from the counts without itself.
    Probabilities are rounded to half powers of two; 0 stands for none.
    """
    schema = _arrow("bucket int, q2 int, q1 int, n long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                _, train, sizes, (one, two) = _token_counts(batch.slice(i, 1).to_pylist()[0])
                docs = one[np.cumsum(sizes)[0] - 1]  # every text has one end
                context = _before(one, sizes, docs)
                use = np.repeat(train, sizes)
                one, two, context = one[use] - 1, two[use] - 1, context[use] - 1
                with np.errstate(divide="ignore"):
                    q2 = np.where(two > 0, 200 + np.round(2 * np.log2(two / np.maximum(context, 1))), 0)
                    q1 = np.where(one > 0, 200 + np.round(2 * np.log2(one / max(tokens - 1, 1))), 0)
                cell, n = np.unique((_bucket(context) * 256 + q2.astype(int)) * 256 + q1.astype(int), return_counts=True)
                columns = [cell // 65536, cell // 256 % 256, cell % 256, n]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

    cells = answered.mapInArrow(run, "bucket int, q2 int, q1 int, n long").groupBy("bucket", "q2", "q1").agg(F.sum("n").alias("n"))
    found = pd.DataFrame([r.asDict() for r in cells.collect()], columns=["bucket", "q2", "q1", "n"])
    for name, q in (("bigram", "q2"), ("unigram", "q1")):
        found[name] = np.where(found[q] > 0, 2.0 ** ((found[q].astype(float) - 200) / 2), 0.0)
    return found


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Train on the documents that ``train`` marks and score all of ``docs`` (doc_id, text).

    Returns doc_id, ``n_tokens`` (words and the end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability under
    half-smoothed word frequencies) and ``score`` (under the bigram model).
    NULL and empty texts are an end alone.  Without training documents all
    tokens are unknown.
    """
    groups = encode(docs, train)
    answers = count(groups)
    sums = answers.where("order = 1").select("part", "tokens", "types").distinct().agg(F.sum("tokens"), F.sum("types")).first()
    tokens, types = sums[0] or 0, sums[1] or 0
    cells = _held_out_cells(_answered(groups, answers), tokens)
    weights = learn_weights(cells, types)
    schema = _arrow(_SCORED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, _, sizes, (one, two) = _token_counts(batch.slice(i, 1).to_pylist()[0])
                first = np.cumsum(sizes) - sizes
                context = _before(one, sizes, one[first[0] + sizes[0] - 1])
                base = np.log10((one + 0.5) / (tokens + 0.5 * (types + 1)))
                w = weights[_bucket(context)]
                mixed = w[:, 0] * two / np.maximum(context, 1) + w[:, 1] * one / max(tokens, 1) + w[:, 2] / (types + 1)
                columns = [ids, sizes, *(np.add.reduceat(x, first) for x in ((one > 0).astype(int), base, np.log10(mixed)))]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

    return _answered(groups, answers).mapInArrow(run, _SCORED).withColumn("train_tokens", F.lit(tokens).cast("long"))
