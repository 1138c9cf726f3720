"""Importance resampling, language-model scores and hard negatives against plain versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripline.llm import context_trees, hard_negatives, importance, language_model
from tripline.llm.hilbert import curve_places

RUN_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_texts():
    """Random words with odd texts among them, made up for these tests."""
    draw = random.Random(11)
    words = ["the", "of", "Réo", "and", "x1", "tion", "In", "über", "a"] + [f"w{k}" for k in range(40)]
    texts = [" ".join(draw.choice(words) + draw.choice(["", ",", ".\n"]) for _ in range(draw.randint(1, 90))) for _ in range(70)]
    return texts + ["", None, " \t\n", "..", "é" * 3000 + " b " + "ab" * 700, texts[0], texts[0], "a" * 256 + " " + "b" * 257]


def word_features(text):
    words = RUN_WORD.findall((text or "").encode().lower())
    return len(words), [b" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_checksums_of_word_runs():
    texts = made_up_texts()
    found = {k: [] for k in range(len(texts))}
    for group in importance.word_runs(pa.array(texts)):
        for text, sums in group.runs:
            for t, s in zip(text, sums):
                found[t + group.rows.start].append(int(s))
    for k, text in enumerate(texts):
        assert sorted(found[k]) == sorted(map(zlib.crc32, word_features(text)[1]))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, "other") for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


def test_importance_sample(spark, documents):
    targets = ["the tion and über", None, "w3 w4 w5"]
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    buckets = lambda ts: Counter(zlib.crc32(f) % 100 for t in ts for f in word_features(t)[1])
    s, t = buckets(texts.values()), buckets(targets)
    S, T = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + 100) / ((s[b] + 1) * (T + 100)))) for b in range(100)]
    expected = {}
    for k, text in texts.items():
        n, own = word_features(text)
        weight = sum(gain[zlib.crc32(f) % 100] for f in own)
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        expected[k] = [n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((k for k, e in expected.items() if e[0] >= 20), key=lambda k: (-expected[k][3], k))
    for rank, k in enumerate(able[: 30 * len(able) // 100], 1):
        expected[k][4] = rank
    drawn = importance.importance_sample(documents, spark.createDataFrame([(x,) for x in targets], "text string"), 30, 20, 100)
    assert {r["doc_id"]: list(r)[1:] for r in drawn.collect()} == expected


def plain_tree_score(learned, asked):
    """Log10 probability of each byte's bits in texts, node by node."""
    counts = Counter()
    pad = b"\n" * context_trees.DEPTH
    nodes = lambda data, at, bit, d: (data[at - d : at], (1 << bit) | (data[at] >> (8 - bit)))
    places = lambda data: [(at, bit) for at in range(len(pad), len(data)) for bit in range(8)]
    for text in learned:
        for at, bit in places(pad + text):
            for d in range(context_trees.DEPTH + 1):
                counts[nodes(pad + text, at, bit, d), (pad + text)[at] >> (7 - bit) & 1] += 1
    seen = {node for node, _ in counts}
    longer = {}
    for context, path in seen:
        if context:
            longer.setdefault((context[1:], path), []).append((context, path))
    lg = math.lgamma
    known = {}

    def estimate(node):
        a, b = counts[node, 0], counts[node, 1]
        return lg(a + 0.5) + lg(b + 0.5) - lg(a + b + 1) - math.log(math.pi)

    def weighted(node):
        if node not in seen:
            return 0.0
        if node not in known:
            own = estimate(node)
            if len(node[0]) < context_trees.DEPTH:
                own = math.log(0.5) + np.logaddexp(own, sum(map(weighted, longer.get(node, []))))
            known[node] = own
        return known[node]

    def probability(data, at, bit, d=0):
        node = nodes(data, at, bit, d)
        a, b = counts[node, 0], counts[node, 1]
        own = ((b if data[at] >> (7 - bit) & 1 else a) + 0.5) / (a + b + 1)
        if d == context_trees.DEPTH:
            return own
        stop = math.exp(math.log(0.5) + estimate(node) - weighted(node)) if node in seen else 0.5
        return stop * own + (1 - stop) * probability(data, at, bit, d + 1)

    return [sum(math.log10(probability(pad + t, at, bit)) for at, bit in places(pad + t)) for t in asked]


def test_language_model_scores(documents, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 4096)
    monkeypatch.setattr(language_model, "LISTED_BYTES", 700)
    rows = documents.where("doc_id != 74").collect()
    held_out = lambda k: k % 4 == 0
    tokens = {r["doc_id"]: (r["text"] or "").encode().lower().split() + [b""] for r in rows}
    known = Counter(t for k, ts in tokens.items() if not held_out(k) for t in ts)
    n = known.total()
    streams = {k: b" ".join(ts[:-1]) + b"\n" for k, ts in tokens.items()}
    scores = dict(zip(streams, plain_tree_score([s for k, s in streams.items() if not held_out(k)], streams.values())))
    found = {r["doc_id"]: r for r in language_model.score_texts(documents.where("doc_id != 74"), F.col("doc_id") % 4 == 0).collect()}
    assert found.keys() == tokens.keys()
    for k, ts in tokens.items():
        base = sum(math.log10((known[t] + 0.1) / (n + 0.1 * (len(known) + 1))) for t in ts)
        assert tuple(found[k])[1:5] == (held_out(k), len(ts), sum(known[t] > 0 for t in ts), n)
        assert math.isclose(found[k]["base_score"], base, rel_tol=1e-9)
        assert math.isclose(found[k]["score"], scores[k], rel_tol=1e-6), k


def test_scores_with_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    for row in language_model.score_texts(rows, F.col("doc_id") == 1).collect():
        assert row["held_out"] and row["n_known"] == 0 and math.isclose(row["bits_per_byte"], 8, rel_tol=1e-6)


def test_the_curve_moves_one_cell_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    places = curve_places(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("block", [1024, 16])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", block)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 7)
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(200, 8)) + np.repeat(draw.normal(size=(4, 8)), 50, axis=0)
    vectors[10:40] = vectors[10]  # many ties
    label = draw.integers(0, 4, 200)
    label[150] = 9  # alone with its label
    rows = [(k, v.tolist(), int(c)) for k, (v, c) in enumerate(zip(vectors, label))]
    odd = [(200, None, 1), (210, [float("nan")] * 8, 1), (220, [None] * 8, 1), (230, [0.1] * 8, None), (None, [0.1] * 8, 1)]
    whole = np.floor(256 * vectors).astype(int)
    expected = set()
    for a in range(0, 200, 10):
        score = whole @ whole[a]
        order = [j for j in np.lexsort((np.arange(200), -score)) if j != a]
        for p in [j for j in order if label[j] == label[a]][:5]:
            near = [j for j in order if label[j] != label[a] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]][:10]
            expected |= {(a, p, rank, j, score[p], score[j]) for rank, j in enumerate(near, 1)}
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3)
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_empty_tables(spark):
    texts = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert importance.importance_sample(texts, texts).isEmpty()
    assert language_model.score_texts(texts, F.col("doc_id") > 0).isEmpty()
    assert hard_negatives.hard_negatives(vectors, F.col("vec_id") > 0).isEmpty()
