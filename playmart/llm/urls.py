"""Judge page addresses with a bit-parallel wildcard automaton.

All patterns are packed side by side into masks of 64-bit words, one bit per
pattern position.  One byte of an address moves every pattern on at once: a
shift, and the byte's mask of positions that it matches (Shift-And).  A
wildcard is a position that stays lit while bytes of its class go by.  Many
addresses are read at the same time, byte by byte.

Patterns match the whole canonical address: a dot, the host, the path and the
query, such as ``.www.example.org/en/1?page=2``.  In a pattern

``*``      stands for any text inside the host or one path segment,
``**``     stands for any text,
``[.-]``   stands for one of the bracketed characters,

and everything else, ``?`` included, for itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.common import ascii_lower

ANY = np.ones(256, dtype=bool)
#: Bytes that ``*`` goes over: all but those that end a host or a path segment.
SEGMENT = ANY.copy()
SEGMENT[list(b"/?")] = False

#: Words that mark a host as gambling, adult, pill or advertising pages.
BAD_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")

#: Patterns for pages that are not worth keeping: hosts with such a word between dots or hyphens.
JUNK_PAGES = tuple(("block", f"*[.-]{word}[.-]**") for word in BAD_HOST_WORDS)


def _classes(text: str) -> list[np.ndarray]:
    """One class of a single byte for each byte of a literal text."""
    return [np.arange(256) == b for b in text.encode("utf-8", "surrogatepass")]


def parse_glob(glob: str) -> list[tuple[str, np.ndarray]]:
    """The steps of a pattern: ``one`` byte of a class, or ``many`` of them."""
    steps = []
    for token in re.findall(r"\*+|\[[^\]]+\]|.", glob, re.DOTALL):
        if token[0] == "*":
            steps.append(("many", SEGMENT if token == "*" else ANY))
        elif len(token) > 1:
            steps.append(("one", np.any(_classes(token[1:-1]), axis=0)))
        else:
            steps += [("one", c) for c in _classes(token)]
    return steps


def parse_rule(rule: str) -> list[tuple[str, np.ndarray]]:
    """The steps of a ``host/path`` rule: the host or a subdomain of it, and any path that starts so."""
    return [("many", SEGMENT), *[("one", c) for c in _classes(f".{rule}")], ("many", ANY)]


class Automaton:
    """Many patterns simulated at once; earlier patterns win."""

    def __init__(self, patterns: Sequence[list[tuple[str, np.ndarray]]]):
        bits = sum(1 + sum(kind == "one" for kind, _ in steps) for steps in patterns)
        step, stay = (np.zeros((256, 64 * max(1, -(-bits // 64))), dtype=bool) for _ in range(2))
        start = np.zeros(step.shape[1], dtype=bool)
        self.last, at = [], -1
        for steps in patterns:
            at += 1
            start[at] = True
            for kind, bytes_ in steps:
                if kind == "one":
                    at += 1
                    step[:, at] = bytes_
                else:
                    stay[:, at] |= bytes_
            self.last.append(at)
        self.step, self.stay, self.start = (self._packed(m) for m in (step, stay, start))

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=-1, bitorder="little").view("<u8")

    def first_match(self, texts: list[bytes]) -> np.ndarray:
        """The number of the first pattern that each whole text matches, or -1."""
        if not self.last or not texts:
            return np.full(len(texts), -1)
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")
        begin = (np.cumsum(sizes) - sizes)[order]
        data = np.frombuffer(b"".join(texts), np.uint8)
        state = np.tile(self.start, (len(texts), 1))
        longest_first = -sizes[order]
        for at in range(sizes.max()):
            live = np.searchsorted(longest_first, -at)  # texts that have a byte here
            now, byte = state[:live], data[begin[:live] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[byte]) | (now & self.stay[byte])
        last = np.array(self.last)
        ended = (state[:, last // 64] >> (last % 64).astype(np.uint64)) & np.uint64(1)
        found = np.empty(len(texts), dtype=int)
        found[order] = np.where(ended.any(axis=1), ended.argmax(axis=1), -1)
        return found


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    globs: Sequence[tuple[str, str]] = JUNK_PAGES,
    default: str = "allow",
) -> DataFrame:
    """Allow or block every page by its ``url``.

    ``rules`` are pairs of a verdict and ``host/path``: such a rule fits the
    host and its subdomains where the path starts with the rule's.  The longest
    one that fits decides; of equally long ones, the first.  Where none fits,
    the first of ``globs`` that matches does, and else ``default``.

    Returns page_id, ``host`` (A-Z lower-cased), ``path``, ``rule`` and
    ``glob`` (the pattern that decided; the other is NULL) and ``verdict``.
    A NULL url and one without ``://`` have an empty host and path.  Repeated
    pages are judged one by one, other columns are ignored, and an empty table
    gives an empty result.
    """
    ranked = sorted(rules, key=lambda r: -len(r[1]))
    automaton = Automaton([*(parse_rule(r) for _, r in ranked), *(parse_glob(g) for _, g in globs)])
    decided = [(r, None, v) for v, r in ranked] + [(None, g, v) for v, g in globs] + [(None, None, default)]

    url = F.coalesce("url", F.lit(""))
    at = F.instr(url, "://")
    after = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = ascii_lower(F.regexp_extract(after, r"^[^/?#]*", 0))
    parts = pages.select(
        "page_id", host.alias("host"), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1).alias("path"),
        F.concat(F.lit("."), host, F.regexp_extract(after, r"^[^/?#]*([^#]*)", 1)).cast("binary").alias("address"),
    )
    out = StructType([*parts.schema[:3], *StructType.fromDDL("rule string, glob string, verdict string")])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [decided[i] for i in automaton.first_match(batch.column(3).to_pylist())]
            made = [pa.array(list(c), type=pa.string()) for c in zip(*found, strict=True)] or [pa.array([], pa.string())] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *made], schema=arrow)

    return parts.mapInArrow(run, out)
