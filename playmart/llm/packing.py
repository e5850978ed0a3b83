"""Pack tokenised documents into training sequences of a fixed length.

Best-fit packing in bulk-synchronous steps.  Documents are sorted by length.
Each step takes all documents of the largest unplaced length and matches them
with the open sequences: every document goes to the smallest gap that holds
it, documents and gaps of equal size are paired by rank, and what is left
over opens new sequences.  Then the gaps are updated and the next length
follows.

A step needs only *how many* documents and gaps there are of each size, and
there are at most ``max_tokens`` sizes however large the corpus is.  So the
sweeps run over counts and yield a plan of a few thousand rank ranges; Spark
ranks the documents of each length and places them by joining with that plan.
"""

from __future__ import annotations

import bisect
import json
import zlib
from array import array

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from playmart.llm.common import per_text, saved

MAX_TOKENS = 2048

#: Chunks whose ids a worker remembers; the memory is emptied when full.
REMEMBERED_CHUNKS = 600_000

#: Rows that share one counting group when documents of a length are ranked.
ROWS_PER_RANK_GROUP = 20_000

PIECE_FIELDS = "piece: int, start: long, length: long, ids_crc32: long"

PLAN_SCHEMA = "length long, first long, last long, first_sequence long, sequences long, base long"

#: How byte-level BPE first splits a text, as its published vocabularies state it.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: White space that keeps a text from being encoded chunk by chunk: any but a
#: single space or line feed.  NUL is used as a mark between chunks.
_LOOSE_SPACE = ["  ", "\n ", " \n", "\0", *"\t\r\v\f\x1c\x1d\x1e\x1f"]
_LOOSE_WIDE_SPACE = [c for c in map(chr, range(0x80, 0x3001)) if c.isspace()]


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = (b for b in range(256) if b not in shown)
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder(dict):
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    Takes the JSON file of a byte-level BPE tokenizer.  BPE never merges
    across a single space between two words, so a text is encoded chunk by
    chunk, and the ids of a chunk are remembered.  Texts with any other
    spacing, or with a special token, are encoded whole.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        self.special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        of = _byte_of_character()
        ranks = {bytes(map(of.get, t)): i for t, i in stated["model"]["vocab"].items() if t not in self.special}
        self.bpe = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)

    def __missing__(self, chunk: str) -> bytes:
        ids = self[chunk] = array("I", self.bpe.encode_ordinary(chunk)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        if len(self) > REMEMBERED_CHUNKS:
            self.clear()
        loose = text[:1] == " " or text[-1:].isspace() or any(w in text for w in (*_LOOSE_SPACE, *self.special))
        if loose or not text.isascii() and any(w in text for w in _LOOSE_WIDE_SPACE):
            return array("I", self.bpe.encode(text, allowed_special="all")).tobytes()
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS, end_id: int = 0) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut what exceeds one sequence.

    Every text is followed by ``end_id``; a NULL text is empty.  Longer
    documents are cut into full pieces, preceded by a shorter first piece if
    there is a remainder.
    """

    def start():
        encoder, end = Encoder(tokenizer_file), end_id.to_bytes(4, "little")

        def cut(ids: bytes) -> list[dict]:
            n = len(ids) // 4
            cuts = [0, *range(n % max_tokens or max_tokens, n + 1, max_tokens)]
            return [
                {"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b])}
                for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
            ]

        return lambda texts: [[cut(ids + end) for ids in map(encoder.encode, texts)]]

    return per_text(docs, start, f"pieces array<struct<{PIECE_FIELDS}>>").select("doc_id", F.inline("pieces"))


def best_fit_plan(counts: dict[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` documents of each length; return rank ranges.

    A range ``(length, first, last, first_sequence, sequences, base)`` says:
    of the documents of that length, those ranked ``first`` to ``last - 1``
    go round ``sequences`` consecutive sequences, the first time at token
    ``base``, the next time right after the document placed before.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size -> runs of (first sequence, sequences)
    sizes: list[int] = []
    plan, opened = [], 0

    def leave(gap: int, run: tuple[int, int]) -> None:
        if gap > 0 and run[1] > 0:
            if gap not in gaps:
                bisect.insort(sizes, gap)
                gaps[gap] = []
            gaps[gap].append(run)

    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]

        def fill(gap: int, first_sequence: int, sequences: int) -> int:
            """Fill so many equal gaps as far as documents last; return how many were used."""
            nonlocal placed
            each = gap // length
            full = min(sequences, (total - placed) // each)
            if full:
                plan.append((length, placed, placed + full * each, first_sequence, full, max_tokens - gap))
                leave(gap - each * length, (first_sequence, full))
                placed += full * each
            if full < sequences and placed < total:
                rest = total - placed
                plan.append((length, placed, total, first_sequence + full, 1, max_tokens - gap))
                leave(gap - rest * length, (first_sequence + full, 1))
                placed, full = total, full + 1
            return full

        while placed < total and (at := bisect.bisect_left(sizes, length)) < len(sizes):
            gap = sizes.pop(at)
            for first_sequence, sequences in gaps.pop(gap):
                used = fill(gap, first_sequence, sequences) if placed < total else 0
                leave(gap, (first_sequence + used, sequences - used))
        if placed < total:
            new = -(-(total - placed) // (max_tokens // length))
            fill(max_tokens, opened, new)
            opened += new
    return plan


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``, gapless from 0.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to
    ``max_tokens``) and must give the same rows whenever it is read, so pass
    a stored table.  Ties in length are ranked by salted groups of documents,
    so that a length shared by a third of all documents is still split.
    """
    spark: SparkSession = pieces.sparkSession
    groups = max(1, pieces.count() // ROWS_PER_RANK_GROUP) * 16
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranked_before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # At most max_tokens lengths, each with few ranges: small however many documents there are.
    plan = spark.createDataFrame(best_fit_plan(counts, max_tokens), PLAN_SCHEMA)
    in_group = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    ranked = (
        salted.withColumn("in_group", F.row_number().over(in_group) - 1)
        .join(starts, ["length", "salt"])
        .withColumn("rank", F.col("in_group") + F.col("ranked_before"))
    )
    p = F.broadcast(plan.withColumnRenamed("length", "planned"))
    turn = F.col("rank") - F.col("first")
    return ranked.join(
        p, (F.col("length") == F.col("planned")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    ).select(
        *pieces.columns,
        (F.col("first_sequence") + turn % F.col("sequences")).alias("sequence_id"),
        (F.col("base") + F.floor(turn / F.col("sequences")) * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Tokenise, cut and pack ``docs``; an empty table gives an empty result.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Rows with equal texts are packed one by one; further columns are ignored.
    """
    return pack(saved(token_pieces(docs, tokenizer_file, max_tokens), "token-pieces"), max_tokens)
