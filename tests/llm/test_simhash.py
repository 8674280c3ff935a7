import random

import numpy as np
import pytest
import xxhash

from barworks.llm import simhash
from barworks.llm.simhash import fingerprint, simhash_components
from texts import ODD, frame, made_up


def _fingerprint(text, width=4):
    words = "".join(c.lower() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, distance):
    """The smallest id that links lead to, by comparing all pairs."""
    found = {}
    for start in sorted(prints):
        if start in found:
            continue
        found[start], waiting = start, [start]
        while waiting:
            a = waiting.pop()
            for b in prints:
                if b not in found and (prints[a] ^ prints[b]).bit_count() <= distance:
                    found[b] = start
                    waiting.append(b)
    return found


@pytest.mark.parametrize("distance,cell", [(4, 20_000), (4, 12), (3, 20_000), (0, 20_000), (1, 20_000)])
def test_components_equal_brute_force(spark, monkeypatch, distance, cell):
    monkeypatch.setattr(simhash, "CELL_ROWS", cell)  # small cells: anchors are dealt into several
    rng = random.Random(distance)
    docs = made_up(7)
    for _ in range(40):  # long texts with few other words, made up to get near fingerprints
        words = rng.choice(docs)[1]
        words = (words or "a b c d e f g").split()[:400]
        if words:
            words[rng.randrange(len(words))] = "changed"
        docs.append((1000 + len(docs), " ".join(words)))
    prints = {i: _fingerprint(t) for i, t in docs}
    rows = simhash_components(frame(spark, docs), distance=distance).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == _components(prints, distance)
    assert all(len(r.fingerprint) == 16 for r in rows)


def test_words_are_parted_by_ascii_space_alone():
    for text in ODD:
        assert fingerprint((text or "").encode()) == _fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 5])
def test_linked_fingerprints_meet_at_a_home_anchor(distance):
    rng = np.random.default_rng(distance)
    a = rng.integers(0, 2**64, 300, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, distance, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    met = np.zeros(len(a), bool)
    for segment in simhash.segments(distance):
        at, anchor, home = simhash.anchors(a, *segment)
        homes = dict(zip(at[home], anchor[home]))
        assert len(homes) == home.sum() == len(a)
        at, anchor, _ = simhash.anchors(b, *segment)
        for i, own in zip(at, anchor):
            met[i] |= homes[i] == own
    assert met.all()


def test_group_of_alike_fingerprints_gives_few_links():
    prints = np.array([1 << i for i in range(60)], np.uint64)  # two bits apart from each other
    docs = np.arange(60)
    for home in (np.ones(60, bool), docs % 2 == 0):
        links = simhash._compare(docs, prints, home, np.zeros(1, np.int64), 4)
        assert len(links) == 59 and {d for link in links for d in link} == set(range(60))


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (2, None), (5, "")]
    found = simhash_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found if r.doc_id) == [(2, 2), (3, 3), (3, 3), (5, 2)]
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
