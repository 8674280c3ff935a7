import random

import numpy as np
import pytest

from barworks.llm import components, near_duplicates
from barworks.llm.components import connected_components
from barworks.llm.near_duplicates import near_duplicate_components


def _shingles(text, width):
    words = (text or "").lower().split()
    if not words:
        return frozenset()
    width = min(width, len(words))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def _expected(docs, width, percent):
    sets = {i: _shingles(t, width) for i, t in docs}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def _made_up(seed):
    """Random words with near copies, a chain of drifting copies and odd rows, made up for the test."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "  \n ", "one", "One", "one two", "one two three"]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice((8, 20, 60, 200)))
        texts.append(" ".join(base))
        for _ in range(rng.choice((0, 0, 1, 6))):
            base = list(base)  # each copy differs from the one before
            for _ in range(rng.choice((0, 1, 2, len(base) // 15))):
                base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("width,percent,block", [(3, 90, 150_000), (5, 80, 150_000), (3, 80, 400)])
def test_components_equal_brute_force(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)  # small blocks: groups span several
    monkeypatch.setattr(near_duplicates, "CHUNK_CHARS", 20 * block)
    docs = _made_up(width * percent)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, size string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(frame, width, percent).collect()}
    assert found == _expected(docs, width, percent)


def _entry_pages(n, seed=3):
    """Pages of one template whose entries differ, and a few copies with a changed word, made up for the test."""
    rng = random.Random(seed)
    template = [[f"t{i}_{k}" for k in range(7)] for i in range(12)]
    pages = []
    for _ in range(n):
        page = [w for part in template for w in (*part, f"v{rng.randrange(2 * n)}")]
        pages.append(" ".join(page))
        if rng.random() < 0.1:
            page[rng.randrange(len(page))] = "changed"
            pages.append(" ".join(page))
    return list(enumerate(pages))


@pytest.mark.parametrize("list_sets", [5_000, 3])
def test_pages_of_one_template(spark, monkeypatch, list_sets):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1000)
    monkeypatch.setattr(near_duplicates, "LIST_SETS", list_sets)  # few: longer lists stay together
    docs = _entry_pages(150)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(frame, 5, 80).collect()}
    assert found == _expected(docs, 5, 80)
    assert 0 < sum(i != c for i, (_, c) in found.items()) < 40


@pytest.mark.parametrize("percent", [30, 80, 90])
def test_parity_bits_allow_every_link(percent):
    """Sets made up around a few common ones; those that link end up connected."""
    rng = np.random.default_rng(percent)
    sets = []
    for _ in range(12):
        base = rng.integers(0, 2**63, int(rng.choice([3, 31, 33, 200, 1500]))).astype(np.uint64)
        for share in rng.random(8) * 0.3:
            kept = base[rng.random(len(base)) >= share]
            sets.append(np.unique(np.append(kept, rng.integers(0, 2**63, int(share * 9)).astype(np.uint64))))
    sets = sorted((s for s in sets if len(s)), key=len)
    sizes = np.array([len(s) for s in sets])
    pairs = near_duplicates.allowed_links(
        np.zeros(len(sets), np.int64), sizes, [near_duplicates.parity_bits(s) for s in sets], percent
    )
    root = list(range(len(sets)))
    for i, j in zip(*pairs):
        root = [root[i] if r == root[j] else r for r in root]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if 100 * both >= percent * (len(a) + len(b) - both):
                assert root[i] == root[j]
    assert percent < 80 or len(set(root)) > 3


def test_empty_table_gives_no_rows(spark):
    assert near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("task_edges", [1_000_000, 5])
def test_chains_and_stars_connect(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)  # few edges a task: the steps between tasks run
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (200, 201), (201, 200)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
