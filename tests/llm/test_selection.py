"""Page rules, importance resampling and clustering against plain versions of each."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from playmart.llm import centroids, importance, urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def _by_regex(glob):
    """A glob as a regular expression, for comparison."""
    tokens = re.findall(r"\*+|\[[^\]]+\]|.", glob, re.DOTALL)
    made = ["[^/?]*" if t == "*" else ".*" if t[0] == "*" else t if t[0] == "[" and len(t) > 1 else re.escape(t) for t in tokens]
    return re.compile("".join(made), re.DOTALL)


def test_automaton_agrees_with_regular_expressions():
    rng = random.Random(1)
    globs = ["".join(rng.choices(["a", "b", ".", "/", "*", "**", "[ab]", "é"], k=rng.randrange(1, 9))) for _ in range(150)]
    texts = ["".join(rng.choices("ab./?é", k=rng.randrange(12))) for _ in range(800)] + ["", "a" * 5000 + "/b"]
    got = urls.Automaton([urls.parse_glob(g) for g in globs]).first_match([t.encode() for t in texts])
    patterns = [_by_regex(g) for g in globs]
    assert list(got) == [next((i for i, p in enumerate(patterns) if p.fullmatch(t)), -1) for t in texts]
    assert len(set(got)) > 10


def _fits(rule, host, path):
    site, _, start = rule.partition("/")
    return (host == site or host.endswith("." + site)) and path.startswith("/" + start)


def test_longest_rule_decides(spark):
    rng = random.Random(2)
    hosts = ["example.org", "WWW.Example.ORG", "badexample.org", "a.example.com", "x.net", "org", "casino-win.example.net", "casinos.net"]
    tails = ["", "/", "/es/", "/en/12?x=1", "/en/2", "/fr/#top", "/de/a/b", "?u=http://a.example.org/es/", "#.org/", "/x.org/es/"]
    given = [f"{rng.choice(['http', 'https'])}://{h}{t}" for h in hosts for t in tails]
    given += [None, "", "no address", "a#b://example.org/es/", "http://" + "a/" * 3000, "http://é.org/ü", given[0]]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS rule")
    got = {r["page_id"]: r for r in urls.judge_urls(pages, RULES).collect()}
    assert len(got) == len(given)
    for i, url in enumerate(given):
        after = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", after)[0]
        path = re.match(r"[^?#]*", after[len(host):])[0] if not after[len(host):].startswith(("?", "#")) else ""
        host = host.lower()
        best = max(((len(r), r, v) for v, r in RULES if _fits(r, host, path)), default=None)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, best and best[1]), url
        assert got[i]["verdict"] == (best[2] if best else "block" if host.startswith("casino-") else "allow"), url
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def _runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_resampling_equals_a_full_sort(spark, docs):
    rng = random.Random(3)
    words = ["Ab", "cd9", "éÉ", "x-y", "the", "of_it", "12", "Z"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(300)] + [None, "", "...", "a " * 4000]
    target = [(str(i), " ".join(rng.choices(words[:4], k=30))) for i in range(9)] + [(None, None)]
    bench = spark.createDataFrame(target, "item_id string, text string")

    def buckets(some):
        return Counter(zlib.crc32(r.encode()) % 10000 for t in some for r in _runs(t)[1])

    s, t = buckets(texts), buckets(t for _, t in target)
    n_s, n_t = sum(s.values()), sum(t.values())
    want = []
    for i, text in enumerate(texts):
        n, runs = _runs(text)
        weight = sum(
            math.floor(1000 * math.log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000))))
            for b in (zlib.crc32(r.encode()) % 10000 for r in runs)
        )
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want.append((i, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n >= 20))
    order = sorted((r for r in want if r[4]), key=lambda r: (-r[3], r[0]))
    for percent in (5, 40, 100):
        rank = {r[0]: k for k, r in enumerate(order[: percent * len(order) // 100], 1)}
        got = sorted(tuple(r) for r in importance.resample(docs(texts), bench, percent).collect())
        assert got == [(*r[:4], rank.get(r[0])) for r in want]
    assert importance.resample(docs(texts).limit(0), bench.limit(0)).count() == 0


def test_cutoff_among_equal_and_repeated_keys(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(6), rng.randrange(40)) for _ in range(500)]
    keys = spark.createDataFrame(rows, "score long, doc_id long").repartition(5)
    order = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [importance.last_drawn(keys, k) for k in (1, 77, 250, 500)] == [order[k - 1] for k in (1, 77, 250, 500)]


def _plain_clusters(rows, k, rounds):
    steps = [[math.floor(64 * x) for x in v] for _, v in rows]
    first = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), steps[i]))[:k]
    means = [steps[i] for i in first]
    for turn in range(rounds + 1):
        apart = [[sum((a - b) ** 2 for a, b in zip(v, m)) for m in means] for v in steps]
        nearest = [d.index(min(d)) for d in apart]
        for c in range(len(means)) if turn < rounds else ():
            own = [v for v, n in zip(steps, nearest) if n == c]
            means[c] = [sum(col) // len(own) for col in zip(*own)] if own else means[c]
    return means, nearest, [min(d) for d in apart]


def test_clusters_equal_plain_means(spark):
    rng = np.random.default_rng(5)
    middle = rng.normal(size=(5, 20)) * 3
    rows = [(i, [float(x) for x in middle[i % 5] + rng.normal(size=20) * 0.2]) for i in range(300)]
    rows += [(300 + i, [1e5 * (i % 2)] * 20) for i in range(6)] + [rows[0], rows[0]]
    odd = [(400, None), (401, []), (402, [1.0]), (403, [None] * 20), (404, [float("nan")] * 20), (405, [math.inf] * 20), (406, [1e30] * 20)]
    given = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "0 AS cluster").repartition(4)
    for k in (1, 7, 16):
        means, nearest, distance = _plain_clusters(rows, k, 3)
        got = centroids.cluster_vectors(given, k, 3, 20).collect()
        digest = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in means]
        inertia = Counter()
        for c, d in zip(nearest, distance):
            inertia[c] += d
        want = [(i, c, d, inertia[c], sum(distance), digest[c]) for (i, _), c, d in zip(rows, nearest, distance)]
        assert sorted(tuple(r) for r in got) == sorted(want)
    assert centroids.cluster_vectors(given.where("vec_id >= 400"), width=20).count() == 0
    assert len(centroids.cluster_vectors(given.where("vec_id < 3"), width=20).select("cluster").distinct().collect()) == 3
