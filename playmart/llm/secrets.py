"""Find credentials in texts.

An Aho-Corasick automaton finds the keywords that announce a credential in
one pass over the text.  Only at those hits is the credential's regular
expression tried, anchored at the keyword.  Formats that embed a checksum are
accepted only if it is right.  Long hexadecimal runs have no keyword and are
found by their own scan.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.common import per_text

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "github", "npm", "jwt"]

SPANS = "spans array<struct<kind: string, start: int, end: int>>"

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

#: Keyword (lower case) -> kind.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
    "api_key": "assign", "apikey": "assign", "akia": "access",
    "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
    "npm_": "npm", "eyj": "jwt",
}

PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "github": re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "npm": re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "jwt": re.compile(r"(eyJ[A-Za-z0-9_-]+)\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
}

_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")


def base62_checksum(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits."""
    n, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = _BASE62[digit] + out
    return out


def _is_jwt_header(part: str) -> bool:
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, TypeError):
        return False


#: Says whether a match is a credential.
VALIDATORS = {
    "assign": lambda m: len(m[2]) >= 6,
    "access": lambda m: len(m[0]) >= 20,
    "github": lambda m: base62_checksum(m[1][:30]) == m[1][30:],
    "npm": lambda m: base62_checksum(m[1][:30]) == m[1][30:],
    "jwt": lambda m: _is_jwt_header(m[1]),
}


class Scanner:
    """Finds the spans ``(kind, start, end)`` of one text, in order of start, then kind."""

    def __init__(self) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for word, kind in KEYWORDS.items():
            self.automaton.add_word(word, (len(word), kind))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        found = [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
        low = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only
        hits = sorted((end - n + 1, kind) for end, (n, kind) in self.automaton.iter(low))
        over = dict.fromkeys(PATTERNS, 0)  # where the last match of each kind ended
        for start, kind in hits:
            if start >= over[kind] and (m := PATTERNS[kind].match(text, start)):
                over[kind] = m.end()
                if VALIDATORS[kind](m):
                    found.append((kind, start, m.end()))
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of every text of ``docs`` (doc_id, text), as code points, end exclusive.

    One row per input row; NULL and empty texts have no spans.  Spans of one
    kind don't overlap; different kinds may.
    """

    def start():
        scanner = Scanner()
        return lambda texts: [[[dict(zip(("kind", "start", "end"), s)) for s in scanner.spans(t)] for t in texts]]

    return per_text(docs, start, SPANS)


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping spans become one.

    Rows and columns stay; a NULL text stays NULL.
    """

    at_text = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            texts = []
            for text in batch.column(at_text).to_pylist():
                if text:
                    parts, at = [], 0
                    for _, start, end in scanner.spans(text):
                        if start >= at:
                            parts += [text[at:start], mask]
                        at = max(at, end)
                    text = "".join([*parts, text[at:]])
                texts.append(text)
            columns = batch.columns
            columns[at_text] = pa.array(texts, type=batch.schema.field(at_text).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(clean, docs.schema)
