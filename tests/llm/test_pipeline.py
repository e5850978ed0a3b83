"""The corpus pipeline, stage by stage, on a small corpus and on an empty one."""

from __future__ import annotations

import corpus_pipeline
from playmart.llm import minhash
from playmart.llm.common import saved, table
from tests.conftest import data_dir


def _through(spark, docs, folder):
    """Apply all stages; returns what each filtering stage kept, and the packed pieces."""
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
        kept.append({r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()})
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    return kept, corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()


def test_stages_pass_on_whole_documents(spark):
    folder = data_dir("sf0.001")
    docs = table(spark, folder, "documents")
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    (good, single, clean, redacted), pieces = _through(spark, docs, folder)
    assert len(texts) > len(good) >= len(single) >= len(clean) == len(redacted) > len(texts) / 2
    assert all(texts[i] == text for i, text in {**good, **single, **clean}.items())
    assert set(redacted) == set(clean) <= set(single) <= set(good)
    rest = docs.where(docs["doc_id"].isin(list(single)))
    assert minhash.near_duplicates(rest).where("not kept").isEmpty()  # one of each group stays
    assert {p["doc_id"] for p in pieces} == set(redacted)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 2048


def test_an_empty_corpus_stays_empty(spark):
    folder = data_dir("sf0.001")
    kept, pieces = _through(spark, table(spark, folder, "documents").limit(0), folder)
    assert kept == [{}, {}, {}, {}] and pieces == []
