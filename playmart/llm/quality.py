"""Score document quality with attention-based multiple-instance learning.

A document is a bag of passages of which only the whole is labelled.  Every
passage is described by its characters, its repetitions and hashed n-grams of
words and letters, and encoded by a small layer.  A gated attention learns from the document labels which passages
matter, and the document is scored on its attention-weighted mean passage.

The network is small, so it is trained with numpy on a bounded sample of
labelled documents.  Describing the sample and scoring run on the executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import per_text

#: Bytes of UTF-8 text in a passage.
PASSAGE_BYTES = 600

#: Labelled documents used for training, at most.
TRAINING_DOCUMENTS = 8000

HIDDEN, ATTENTION, EPOCHS, BATCH, RATE, SEED = 32, 16, 25, 64, 0.004, 7


def _byte_classes() -> np.ndarray:
    """Class of each byte: every ASCII mark its own; letters, digits, breaks and non-ASCII grouped."""
    groups, out = {}, np.zeros(256, dtype=np.int64)
    for b in range(256):
        c = chr(b)
        name = (
            "lead" if b >= 0xC0 else "follow" if b >= 0x80 else "lower" if c.islower() else "upper" if c.isupper()
            else "digit" if c.isdigit() else "control" if b < 32 and c != "\n" else c
        )
        out[b] = groups.setdefault(name, len(groups))
    return out


_CLASS = _byte_classes()
_CLASSES = int(_CLASS.max()) + 1
_BYTE_HASH = np.random.default_rng(SEED).integers(1, 2**62, 256, dtype=np.int64)

#: Buckets for each kind of n-gram: pairs of words, and the letters that words begin with.
NGRAM_BUCKETS = 256

#: Words added to a passage's own when shares of n-grams are taken: few words say little.
NGRAM_PRIOR = 50

FEATURES = _CLASSES + 7 + 2 * NGRAM_BUCKETS


def describe(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, one row each, and every text's first row.

    A passage has the shares of its byte classes, its repeated words (next to
    each other, two apart, anywhere), word and line lengths, its own length
    and the document's, and the shares of its word pairs and of the three
    letters its words begin with, by bucket.  An empty text is one empty passage.
    """
    raw = [t.encode("utf-8", "replace") or b"\n" for t in texts]
    size = np.array([len(r) for r in raw])
    passages = -(-size // PASSAGE_BYTES)
    first = np.concatenate([[0], np.cumsum(passages)[:-1]])
    begin = np.concatenate([[0], np.cumsum(size)[:-1]])
    text = np.frombuffer(b"".join(raw), dtype=np.uint8)
    of_doc = np.repeat(np.arange(len(raw)), passages)
    starts = begin[of_doc] + (np.arange(len(of_doc)) - first[of_doc]) * PASSAGE_BYTES
    length = np.diff(np.append(starts, len(text)))
    n = len(starts)
    of = np.repeat(np.arange(n), length)
    shares = np.bincount(of * _CLASSES + _CLASS[text], minlength=n * _CLASSES).reshape(n, _CLASSES)
    shares = shares / length[:, None]

    blank = text <= 32
    word_starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1] | (np.diff(of) > 0)]))
    words = np.zeros(n)
    repeats = np.zeros((n, 3))
    ngrams = np.zeros((n, 2 * NGRAM_BUCKETS), dtype=np.float32)
    if len(word_starts):
        # The sum ignores the order of a word's bytes, which is enough to see repetition.
        word = np.add.reduceat(np.where(blank, 0, _BYTE_HASH[text]), word_starts)
        at = of[word_starts]
        words = np.bincount(at, minlength=n).astype(float)
        for k in (1, 2):
            same = (word[k:] == word[:-k]) & (at[k:] == at[:-k])
            repeats[:, k - 1] = np.bincount(at[k:][same], minlength=n)
        order = np.lexsort((word, at))
        again = (np.diff(word[order]) == 0) & (np.diff(at[order]) == 0)
        repeats[:, 2] = np.bincount(at[order][1:][again], minlength=n)
        pair = (word[:-1] + 3 * word[1:])[at[1:] == at[:-1]]
        opening = sum(_BYTE_HASH[text[np.minimum(word_starts + k, len(text) - 1)]] * (2 * k + 1) for k in range(3))
        for k, (gram, of_gram) in enumerate([(pair, at[1:][at[1:] == at[:-1]]), (opening, at)]):
            bucket = of_gram * NGRAM_BUCKETS + (gram >> 20) % NGRAM_BUCKETS
            counts = np.bincount(bucket, minlength=n * NGRAM_BUCKETS).reshape(n, -1)
            ngrams[:, k * NGRAM_BUCKETS : (k + 1) * NGRAM_BUCKETS] = counts / (words + NGRAM_PRIOR)[:, None]
    per_word = np.maximum(words, 1)
    lines = np.bincount(of[text == 10], minlength=n)
    more = [words / length, lines / per_word, np.log1p(length), np.log1p(size)[of_doc]]
    return np.column_stack([v.astype(np.float32) for v in (shares, repeats / per_word[:, None], *more, ngrams)]), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(net: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of bags; the bag ``i`` has the rows of ``x`` from ``first[i]`` on."""
    of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
    x = (x - net["mean"]) / net["spread"]
    h = np.tanh(x @ net["W"] + net["b"])
    v, u = np.tanh(h @ net["V"]), _sigmoid(h @ net["U"])
    e = (v * u) @ net["a"]
    e = np.exp(e - np.maximum.reduceat(e, first)[of])
    weight = e / np.add.reduceat(e, first)[of]
    z = np.add.reduceat(h * weight[:, None], first)
    return {"of": of, "x": x, "h": h, "v": v, "u": u, "weight": weight, "z": z, "score": _sigmoid(z @ net["w"] + net["c"])}


def train(bags: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
    """Fit the network to labelled bags of passages with Adam; always gives the same result."""
    rng = np.random.default_rng(SEED)
    bags = bags or [np.zeros((1, FEATURES), np.float32)]
    d, rows = bags[0].shape[1], sum(map(len, bags))
    mean = sum(b.sum(0, dtype=float) for b in bags) / rows
    spread = np.sqrt(sum(((b - mean) ** 2).sum(0) for b in bags) / rows)
    share = (labels.sum() + 1) / (len(labels) + 2)
    net = {
        "W": rng.normal(0, d**-0.5, (d, HIDDEN)), "b": np.zeros(HIDDEN), "V": rng.normal(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)),
        "U": rng.normal(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)), "a": np.zeros(ATTENTION), "w": np.zeros(HIDDEN),
        "c": np.array(np.log(share / (1 - share))),
    }
    fixed = {"mean": mean, "spread": spread + 0.01}
    moment = {k: [np.zeros_like(p), np.zeros_like(p)] for k, p in net.items()}
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            some = order[at : at + BATCH]
            x = np.concatenate([bags[i] for i in some])
            first = np.cumsum([0, *(len(bags[i]) for i in some)])[:-1]
            f = _forward(net | fixed, x, first)
            of, h, v, u = f["of"], f["h"], f["v"], f["u"]
            d_out = (f["score"] - labels[some]) / len(some)
            d_z = d_out[:, None] * net["w"]
            d_weight = (h * d_z[of]).sum(1)
            usual = np.add.reduceat(d_weight * f["weight"], first)[of]
            d_e = (f["weight"] * (d_weight - usual))[:, None]
            d_v, d_u = d_e * net["a"] * u * (1 - v * v), d_e * net["a"] * v * u * (1 - u)
            d_h = (f["weight"][:, None] * d_z[of] + d_v @ net["V"].T + d_u @ net["U"].T) * (1 - h * h)
            slope = {
                "W": f["x"].T @ d_h, "b": d_h.sum(0), "V": h.T @ d_v, "U": h.T @ d_u, "a": (d_e * v * u).sum(0),
                "w": f["z"].T @ d_out, "c": d_out.sum(),
            }
            step += 1
            rate = RATE * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, g in slope.items():
                g = g + 1e-4 * net[k] * (k not in "bc")
                m = moment[k]
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g * g
                net[k] = net[k] - rate * m[0] / (np.sqrt(m[1]) + 1e-8)
    return {k: np.asarray(v, dtype=np.float32) for k, v in (net | fixed).items()}


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Train on at most ``max_documents`` of the labelled documents, picked by a hash of their id.

    ``labels`` has doc_id and quality (0 or 1); rows with a NULL in either
    are ignored.  Without labels every document scores one half.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    bags = per_text(texts, lambda: _bags, "passages binary").join(F.broadcast(picked), "doc_id")
    rows = bags.orderBy("doc_id", "passages").collect()
    return train(
        [np.frombuffer(zlib.decompress(r["passages"]), dtype=np.float16).reshape(-1, FEATURES) for r in rows],
        np.array([r["quality"] for r in rows], dtype=float),
    )


def _bags(texts: list[str]) -> list[list[bytes]]:
    x, first = describe(texts)
    return [[zlib.compress(part.tobytes(), 1) for part in np.split(x.astype(np.float16), first[1:])]]


def score_quality(docs: DataFrame, net: dict[str, np.ndarray]) -> DataFrame:
    """doc_id and ``score`` (0 to 1) of every row; NULL and empty texts are scored as empty ones."""

    def start():
        def score(texts: list[str]) -> list[np.ndarray]:
            return [_forward(net, *describe(texts))["score"].astype(np.float64)] if texts else [[]]

        return score

    return per_text(docs, start, "score double")


def keep_good(docs: DataFrame, net: dict[str, np.ndarray], threshold: float) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns."""
    at_text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = [t or "" for t in batch.column(at_text).to_pylist()]
                yield batch.filter(pa.array(_forward(net, *describe(texts))["score"] >= threshold))

    return docs.mapInArrow(keep, docs.schema)
