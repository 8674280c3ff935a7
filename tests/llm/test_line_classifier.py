import itertools
import random

import numpy as np
from texts import ODD, frame

from barworks.llm import line_classifier


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(3, 5)), rng.normal(size=(2, 2))
    sizes = [5, 3, 1]
    mask = np.arange(5) < np.array(sizes)[:, None]
    good, expected = line_classifier.marginals(scores, mask, moves)
    seen = np.zeros((2, 2))
    for row, n, found in zip(scores, sizes, good):
        weights = {
            labels: np.exp(row[:n] @ labels + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
            for labels in itertools.product((0, 1), repeat=n)
        }
        total = sum(weights.values())
        for k in range(n):
            assert np.isclose(found[k], sum(w for labels, w in weights.items() if labels[k]) / total)
        for labels, w in weights.items():
            for move in zip(labels, labels[1:]):
                seen[move] += w / total
    assert np.allclose(expected, seen)


def _labelled(rng, n):
    """Made-up prose, labelled 1, and made-up listings of codes, labelled 0."""
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(300)]
    rows = []
    for i in range(n):
        good = i % 2
        line = (lambda: " ".join(rng.choices(words, k=12))) if good else (lambda: f"{rng.random()} | {rng.choice(words).upper()} !!")
        rows.append((i, "\n".join(line() for _ in range(rng.randint(1, 9))), good))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = _labelled(random.Random(2), 400)
    labels = spark.createDataFrame([(i, q if i % 7 else None) for i, _, q in rows if i < 200], "doc_id long, quality int")
    docs = frame(spark, [(i, t) for i, t, _ in rows] + [(1000 + i, t) for i, t in enumerate(ODD)])
    model = line_classifier.train(docs, labels)
    scored = line_classifier.score_quality(docs, model)
    assert scored.columns == [*docs.columns, "score"]
    found = {r.doc_id: r.score for r in scored.collect()}
    assert len(found) == 400 + len(ODD) and all(0 <= s <= 1 for s in found.values())
    right = [(found[i] >= 0.5) == bool(q) for i, _, q in rows if i >= 200]
    assert sum(right) / len(right) > 0.95
    again = line_classifier.train(docs.repartition(3), labels.repartition(2))
    assert np.array_equal(again.weights, model.weights)


def test_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = frame(spark, [(1, "some words"), (2, None)])
    model = line_classifier.train(docs, labels)
    assert [r.score for r in line_classifier.score_quality(docs, model).collect()] == [0.5, 0.5]
    assert line_classifier.score_quality(docs.where("false"), model).count() == 0
