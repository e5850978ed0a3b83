"""Label the language of every word with a linear-chain conditional random field.

Each word has features: its character n-grams (those touching the word's
edges are its affixes) and its entry in a lexicon of common words.  Learned
transitions say how likely the language changes from one word to the next.
Forward-backward gives every word's language probabilities in the context of
its neighbours, also where a text switches languages.  A document's language
is the one with the largest share of its words.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.common import per_text

#: Words that are labelled as one sequence; longer texts are several sequences.
SEQUENCE_WORDS = 64

#: Sequences per language used for training, at most, and documents they are taken from.
TRAINING_SEQUENCES, TRAINING_DOCUMENTS = 600, 400

#: Words in the lexicon, at most, and how often the training text must hold them.
LEXICON_WORDS, LEXICON_COUNT = 20_000, 3

ORDERS, BUCKETS, EPOCHS, BATCH, RATE, SEED = (1, 2, 3), 1 << 16, 4, 60, 0.3, 5

UNKNOWN = "und"


def _letters(word: str) -> str:
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word.lower()))


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words and the word that each belongs to; edges count as characters."""
    lengths = np.array([len(w) + 2 for w in words])
    chars = np.frombuffer(("<" + "><".join(words) + ">").encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    of = np.repeat(np.arange(len(words)), lengths)
    found, owner = [], []
    key = np.zeros(len(chars), dtype=np.uint64)
    for n in range(1, max(ORDERS) + 1):
        key = key[: len(chars) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + chars[n - 1 :] + np.uint64(n)
        inside = of[: len(key)] == of[n - 1 :]
        if n in ORDERS:
            found.append((((key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48))[inside])
            owner.append(of[: len(key)][inside])
    return np.concatenate(found).astype(np.int64) % BUCKETS, np.concatenate(owner)


def _evidence(model: dict, words: list[str]) -> np.ndarray:
    """Summed feature weights of each distinct word, one column per language."""
    out = np.zeros((len(words), len(model["languages"])))
    some = [i for i, w in enumerate(words) if w]
    if some:
        grams, owner = _grams([words[i] for i in some])
        rows = [np.bincount(owner, model["weights"][grams, k], len(some)) for k in range(out.shape[1])]
        out[some] = np.array(rows).T
    entry = np.array([model["lexicon"].get(w, -1) for w in words], dtype=np.int64)
    out[entry >= 0] += model["weights"][BUCKETS + entry[entry >= 0]]
    return out


def forward_backward(evidence: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of sequences (sequence, word, label), and expected transition counts."""
    emit = np.exp(evidence - evidence.max(2, keepdims=True))
    move = np.exp(transitions)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, emit.shape[1]):
        a = (ahead[:, t - 1] @ move) * emit[:, t]
        ahead[:, t] = a / a.sum(1, keepdims=True)
    pairs = np.zeros_like(move)
    for t in range(emit.shape[1] - 2, -1, -1):
        later = emit[:, t + 1] * back[:, t + 1]
        b = later @ move.T
        total = (ahead[:, t] * b).sum(1, keepdims=True)
        pairs += move * ((ahead[:, t] / total).T @ later)
        back[:, t] = b / b.sum(1, keepdims=True)
    p = ahead * back
    return p / p.sum(2, keepdims=True), pairs


def train(sequences: list[tuple[str, list[str]]]) -> dict:
    """Fit the field to sequences of words in one known language each.

    Every other training sequence is spliced from two languages, so that
    changes are learned as well.
    """
    rng = np.random.default_rng(SEED)
    languages = sorted({lang for lang, _ in sequences})
    counts = Counter(w for _, words in sequences for w in map(_letters, words) if w)
    common = [w for w, n in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:LEXICON_WORDS] if n >= LEXICON_COUNT]
    model = {
        "languages": languages, "lexicon": {w: i for i, w in enumerate(common)},
        "weights": np.zeros((BUCKETS + len(common), len(languages))), "transitions": np.zeros((len(languages),) * 2),
    }
    full = [(languages.index(lang), words) for lang, words in sequences if len(words) == SEQUENCE_WORDS]
    short = [(languages.index(lang), words) for lang, words in sequences if len(words) < SEQUENCE_WORDS]
    for lang, words in short:  # repeat short ones to full length
        full.append((lang, (words * SEQUENCE_WORDS)[:SEQUENCE_WORDS]))
    slope_sum = np.full_like(model["weights"], 1e-6)
    move_sum = np.full_like(model["transitions"], 1e-6)
    for _ in range(EPOCHS):
        order = rng.permutation(len(full))
        other = rng.permutation(len(full))
        for at in range(0, len(full), BATCH):
            truth, words = [], []
            for i, j in zip(order[at : at + BATCH], other[at : at + BATCH], strict=True):
                cut = int(rng.integers(1, SEQUENCE_WORDS)) if (i + j) % 2 else SEQUENCE_WORDS
                truth.append([full[i][0]] * cut + [full[j][0]] * (SEQUENCE_WORDS - cut))
                words += [_letters(w) for w in full[i][1][:cut] + full[j][1][cut:]]
            codes, distinct = pd.factorize(np.array(words, dtype=object))
            distinct = list(distinct)
            truth = np.array(truth)
            p, pairs = forward_backward(
                _evidence(model, distinct)[codes].reshape(*truth.shape, -1), model["transitions"]
            )
            miss = (np.eye(len(languages))[truth] - p).reshape(len(codes), -1)
            per_word = np.array([np.bincount(codes, miss[:, k], len(distinct)) for k in range(len(languages))]).T
            some = [i for i, w in enumerate(distinct) if w]
            grams, owner = _grams([distinct[i] for i in some]) if some else (np.zeros(0, int), np.zeros(0, int))
            entry = np.array([model["lexicon"].get(w, -1) for w in distinct])
            slope = np.array(
                [np.bincount(grams, per_word[some][owner, k], len(model["weights"])) for k in range(len(languages))]
            ).T
            slope[BUCKETS + entry[entry >= 0]] += per_word[entry >= 0]
            slope = slope / len(codes) - 1e-6 * model["weights"]
            seen = np.zeros_like(pairs)
            np.add.at(seen, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
            move = (seen - pairs) / len(codes)
            slope_sum += slope**2
            move_sum += move**2
            model["weights"] += RATE * slope / np.sqrt(slope_sum)
            model["transitions"] += RATE * move / np.sqrt(move_sum)
    return model


def fit_language(docs: DataFrame) -> dict:
    """Learn from documents with ``text`` and ``lang``; rows with a NULL in either are ignored.

    Per language at most TRAINING_DOCUMENTS documents are picked by a hash of
    their id, and at most TRAINING_SEQUENCES sequences of their words.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (
        docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang")
        .withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= TRAINING_DOCUMENTS).drop("nth")
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    parts = per_text(texts, lambda: _sequences, "parts array<string>").select("doc_id", F.posexplode("parts").alias("at", "part"))
    some = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "at"), "doc_id", "at")
    rows = (
        parts.join(F.broadcast(picked), "doc_id").withColumn("nth", F.row_number().over(some))
        .where(F.col("nth") <= TRAINING_SEQUENCES).orderBy("lang", "nth").select("lang", "part").collect()
    )
    return train([(r["lang"], r["part"].split()) for r in rows])


def _sequences(texts: list[str]) -> list[list[list[str]]]:
    words = [t.split() for t in texts]
    return [[[" ".join(w[i : i + SEQUENCE_WORDS]) for i in range(0, len(w), SEQUENCE_WORDS)] for w in words]]


def word_languages(model: dict, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language probabilities of all words, the text of each, and whether it has letters."""
    split = [t.split() for t in texts]
    counts = np.array([len(w) for w in split], dtype=np.int64)
    of = np.repeat(np.arange(len(texts)), counts)
    codes, raw = pd.factorize(np.array([w for words in split for w in words], dtype=object))
    if not len(codes) or not model["languages"]:
        return np.zeros((len(codes), len(model["languages"]))), of, np.zeros(len(codes), dtype=bool)
    distinct = [_letters(w) for w in raw]
    evidence = _evidence(model, distinct)
    lettered = np.array([bool(w) for w in distinct])[codes]
    sequences = -(-counts // SEQUENCE_WORDS)
    first = np.cumsum(sequences) - sequences
    within = np.arange(len(codes)) - (np.cumsum(counts) - counts)[of]
    row, column = first[of] + within // SEQUENCE_WORDS, within % SEQUENCE_WORDS
    padded = np.zeros((int(sequences.sum()), SEQUENCE_WORDS, evidence.shape[1]))
    padded[row, column] = evidence[codes]
    return forward_backward(padded, model["transitions"])[0][row, column], of, lettered


def predict_language(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score``, the share of the words in that language.

    Texts that are NULL or have no letters are ``und`` with score 0.
    """

    def start():
        names = np.array([*model["languages"], UNKNOWN], dtype=object)

        def label(texts: list[str]) -> list:
            p, of, lettered = word_languages(model, texts)
            share = np.zeros((len(texts), len(names)))
            for k in range(len(names) - 1):
                share[:, k] = np.bincount(of[lettered], p[lettered, k], len(texts))
            words = share.sum(1)
            best = np.where(words > 0, share.argmax(1), len(names) - 1)
            return [list(names[best]), np.minimum(share.max(1) / np.maximum(words, 1e-9), 1.0)]

        return label

    return per_text(docs, start, "lang_pred string, score double")
