import random

import numpy as np
import pytest

from tripline.llm import near_duplicates as nd
from tripline.llm.components import connected_components
from tripline.llm.near_vectors import near_vectors
from tripline.llm.passages import find_repeats, levels, remove_repeats
from tripline.llm.top_matches import top_matches

from . import brute


def made_up_texts():
    """Random words, with copies, near copies, shared passages and odd texts among them."""
    draw = random.Random(5)
    words = lambda n: [f"w{draw.randrange(4000)}" for _ in range(n)]
    texts = [" ".join(words(draw.randint(1, 200))) for _ in range(60)]
    base, passage = words(150), words(50)
    for k in range(30):
        copy = list(base)
        for _ in range(k % 4):
            copy[draw.randrange(len(copy))] = "other"
        texts.append(" ".join(copy))
    texts += [" ".join([*words(30), *passage, *words(k)]) for k in range(6)]
    texts += ["be " * 90, "to be " * 60, "One two", "one  TWO", "É one", "é one", "", None, "\t\n", texts[0], texts[0], "x" * 3000]
    draw.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(7 + 3 * k, t, 1) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id int").repartition(4)


@pytest.mark.parametrize("block", [4096, 8])
def test_near_duplicates(documents, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", block)
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    sets, groups = brute.near_duplicate_groups(texts, 85)
    found = nd.near_duplicates(documents, 85).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        (i, len(sets[i]), g, i == g) for i, g in groups.items()
    }
    assert len(found) == len(texts)


def test_a_group_that_hangs_together_by_a_chain():
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in range(0, 90, 5)]
    ids = np.arange(50, 50 + len(sets))[::-1].copy()
    assert set(nd.joined_documents(ids, sets, 85)) == {50}
    assert (nd.joined_documents(ids, sets, 95) == ids).all()


@pytest.mark.parametrize("length", [35, 13, 5])
def test_repeated_passages(spark, documents, length):
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()] + [(None, "a b c d e f " * 9), (7, "other text")]
    words, kept = brute.without_repeats([t for _, t in rows], length)
    found = find_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length).collect()
    expected = [(i, len(w), len(w) - len(k), " ".join(k) if len(k) < len(w) else None) for (i, _), w, k in zip(rows, words, kept)]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:4]) for r in found)


def test_documents_without_repeated_passages(documents):
    rows = documents.collect()
    words, kept = brute.without_repeats([r["text"] for r in rows], 35)
    expected = {r["doc_id"]: r["text"] if len(w) == len(k) else " ".join(k) for r, w, k in zip(rows, words, kept) if k or not w}
    left = remove_repeats(documents, 35)
    assert left.columns == documents.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == expected


def test_levels_at_most_double():
    assert levels(35) == [18, 35] and levels(5) == [5] and levels(100) == [13, 25, 50, 100]


def test_components_of_chains_stars_and_rings(spark):
    draw = random.Random(3)
    links = [(k, k + 1) for k in range(100, 140)] + [(200, k) for k in range(201, 260)] + [(300 + k, 300 + (k + 1) % 9) for k in range(9)]
    links += [(draw.randrange(400, 460), draw.randrange(400, 460)) for _ in range(40)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    frame = spark.createDataFrame([*links, (None, 5), (6, None)], "a long, b long")
    assert {tuple(r) for r in connected_components(frame).collect()} == set(brute.components(nodes, [x for x in links if x[0] != x[1]]).items())


def made_up_vectors(dims=16):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(150, dims))
    near = vectors[3] + draw.normal(size=(60, dims)) * draw.uniform(0, 0.5, size=(60, 1))
    rows = [v.tolist() for v in np.concatenate([vectors, near, vectors[:5], vectors[:3] * 7])]
    odd = [None, [], [0.0] * dims, [float("nan")] * dims, [None] * dims, [float("inf")] * dims]
    return list(enumerate([*rows, *odd])), len(rows)


def test_near_vectors(spark):
    rows, usable = made_up_vectors()
    unit = np.array([v for _, v in rows[:usable]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = [(a, b) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.9)) if a != b]
    groups = brute.components(range(len(rows)), links)
    count = np.bincount([a for a, _ in links], minlength=len(rows))
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.9).collect()
    assert {tuple(r) for r in found} == {(i, count[i], g, i == g) for i, g in groups.items()}


@pytest.mark.parametrize("k", [5, 400])
def test_top_matches(spark, k, monkeypatch):
    monkeypatch.setattr("tripline.llm.top_matches.LEAST_BLOCK", 64)
    rows, usable = made_up_vectors()
    whole = np.floor(256 * np.array([v for _, v in rows[:usable]])).astype(int)
    zero = np.zeros((1, whole.shape[1]), int)  # the vector of zeros takes part here
    whole, ids = np.concatenate([whole, zero]), np.r_[np.arange(usable), usable + 2]
    expected = set()
    for q in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:k]
        expected |= {(ids[q], rank, ids[j], scores[j]) for rank, j in enumerate(best, 1)}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    assert {tuple(r) for r in top_matches(frame, frame["vec_id"] % 10 == 0, k).collect()} == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nd.near_duplicates(none).isEmpty() and find_repeats(none).isEmpty()
    assert near_vectors(vectors).isEmpty() and top_matches(vectors, vectors["vec_id"] > 0).isEmpty()
