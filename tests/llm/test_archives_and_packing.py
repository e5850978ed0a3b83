"""Exact round trips: WARC archives, token ids and packed sequences."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np

from playmart.llm import packing, warc


def test_archive_round_trip(spark, tmp_path):
    long = "é<p>\r\n\r\n" * 9000
    pages = ["short", "short", None, "", "x" * 1200, "x" * 1200, "x" * 1200, long, long, long + "!", "WARC/1.1\r\n\r\n" * 200]
    rows = [(i, None if i % 3 else f"http://a.example/{i}\n", p) for i, p in enumerate(pages)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc"))
    got = {r["page_id"]: r for r in warc.read_archive(spark, str(tmp_path / "warc")).collect()}
    assert len(got) == len(pages)
    for i, page in enumerate(pages):
        payload = (page or "").encode()
        last = max(j for j, p in enumerate(pages) if (p or "").encode() == payload)
        refers = last if len(payload) >= 1000 and last != i else None
        r = got[i]
        assert r["intact"] and r["payload_bytes"] == len(payload) and r["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert (r["record_type"], r["refers_to"]) == ("response" if refers is None else "revisit", refers)


def _tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


TEXTS = [
    None, "", " ", "a  b", " a", "a ", "a\n b", "a \nb", "a\n\nb c", "a b c", "x\0y z", "it's we'll, don't", "&&&, x", "²b, c",
    "́a b", "<|endoftext|> a<|endoftext|>b", "a\tb", "word " * 700, "word " * 5000, "same text here", "same text here",
]


def test_sequences_are_whole_and_gapless(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_tokenizer_file())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    size = 256
    rows = packing.pack_documents(docs(TEXTS), _tokenizer_file(), size).collect()
    places, seen = {}, {i: [] for i in ids}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == len(seen[r["doc_id"]]) and zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        seen[r["doc_id"]] += part
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert seen == ids
    for parts in places.values():
        parts.sort()
        assert [p[0] for p in parts] == list(np.cumsum([0, *(p[1] for p in parts)])[:-1]) and sum(parts[-1]) <= size
    assert len(places) <= -(-sum(map(len, ids.values())) // size) + 1


def test_no_documents_to_pack(docs):
    assert packing.pack_documents(docs([]), _tokenizer_file()).collect() == []
