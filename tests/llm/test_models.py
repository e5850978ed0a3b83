"""Models on small corpora: held-out accuracy, and exact counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from playmart.llm import language, lm, quality

ODD = [None, "", " ", "...", "x" * 5000]


def test_quality_of_unseen_documents(spark, docs):
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(400):
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(120)]
        if i % 2:
            words[60:] = [f"{w.upper()}!!" for w in words[60:]]
        texts.append(" ".join(words))
        labels.append((i, 1 - i % 2))
    given = docs(texts + ODD)
    net = quality.fit_quality(given, spark.createDataFrame([*labels[:300], (None, 1), (5000, None)], "doc_id long, quality int"))
    scores = dict(quality.score_quality(given, net).select("doc_id", "score").collect())
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == bool(label) for i, label in labels[300:]) >= 95
    assert quality.keep_good(given, net, 0.5).columns == given.columns


def test_quality_tells_sentences_from_shuffled_words(spark, docs):
    rng = random.Random(9)
    parts = ["the", "a"], ["old", "young", "tall"], ["baker", "pilot", "singer", "farmer"], ["meets", "greets", "follows"]
    texts = []
    for i in range(500):
        words = [rng.choice(p) for _ in range(12) for p in (*parts, *parts[:3])]
        if i % 2:
            rng.shuffle(words)
        texts.append(" ".join(words))
    net = quality.fit_quality(docs(texts), spark.createDataFrame([(i, 1 - i % 2) for i in range(400)], "doc_id long, quality int"))
    scores = dict(quality.score_quality(docs(texts), net).select("doc_id", "score").collect())
    assert sum((scores[i] >= 0.5) == (i % 2 == 0) for i in range(400, 500)) >= 95


def test_quality_of_a_document_is_its_attention_weighted_mean():
    rng = np.random.default_rng(2)
    bags = [rng.normal(size=(n, 6)).astype(np.float32) for n in (1, 4, 2, 7)]
    net = quality.train(bags, np.array([0, 1, 1, 0]))
    got = quality._forward(net, np.concatenate(bags), np.array([0, 1, 5, 7]))["score"]
    for bag, score in zip(bags, got):
        encoded = [np.tanh((row - net["mean"]) / net["spread"] @ net["W"] + net["b"]) for row in bag]
        said = [math.exp(sum(np.tanh(h @ net["V"]) / (1 + np.exp(-(h @ net["U"]))) * net["a"])) for h in encoded]
        mean = sum(h * e for h, e in zip(encoded, said)) / sum(said)
        assert math.isclose(score, 1 / (1 + math.exp(-(mean @ net["w"] + net["c"]))), rel_tol=1e-4)


def test_languages_of_words_in_mixed_text(docs):
    rng = random.Random(4)
    letters = {"aa": "abcdefgh", "zz": "stuvwxyz"}

    def text(lang, n):
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(n))

    texts = [text(lang, 50) for _ in range(40) for lang in letters]
    langs = docs(texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("zz"))
    model = language.fit_language(langs)
    p, _, lettered = language.word_languages(model, [f"{text('aa', 30)} 123 {text('zz', 30)}"])
    assert list(p.argmax(1)[lettered]) == [0] * 30 + [1] * 30
    got = {r["doc_id"]: r for r in language.predict_language(docs([text("zz", 9), *ODD[:4]]), model).collect()}
    assert got[0]["lang_pred"] == "zz" and got[0]["score"] > 0.9
    assert [got[i]["lang_pred"] for i in range(1, 5)] == ["und"] * 4


def test_language_model_counts_and_order(docs):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["a b c", "d e", "F"]) for _ in range(rng.randrange(12))) for _ in range(80)] + ODD
    tokens = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    n, v = sum(counts.values()), len(counts)
    got = {r["doc_id"]: r for r in lm.score_texts(docs(texts), F.col("doc_id") % 4 != 0).collect()}
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t)
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), n)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
    usual, turned = (r["score"] for r in sorted(lm.score_texts(docs([*texts, "a b c a b c", "c b a c b a"]), F.col("doc_id") < 80).collect(), key=lambda r: r["doc_id"])[-2:])
    assert usual > turned + 1


def test_language_model_scores_do_not_depend_on_the_groups(docs, monkeypatch):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdef" if i < 20 else "uvwxyz", weights=[32, 16, 8, 4, 2, 1], k=30)) for i in range(40)]
    given = docs(texts)
    whole = dict(lm.score_texts(given, F.col("doc_id") % 4 != 0).select("doc_id", "score").collect())
    monkeypatch.setattr(lm, "GROUP_TOKENS", 20)
    cut = dict(lm.score_texts(given, F.col("doc_id") % 4 != 0).select("doc_id", "score").collect())
    assert all(math.isclose(whole[i], cut[i], rel_tol=1e-9) for i in range(40))
