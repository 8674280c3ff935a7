import math
from collections import Counter

import pytest
from texts import frame, made_up

from barworks.llm import language_model, queries


def _expected(rows, order):
    words = {i: (t or "").lower().split() for i, t in rows}
    grams = {i: Counter(tuple(w[k : k + n]) for n in range(1, order + 1) for k in range(len(w) - n + 1)) for i, w in words.items()}
    total = sum(grams.values(), Counter())
    size = sum(map(len, words.values()))
    found = {}
    for i, own in words.items():
        def count(gram):
            return total[gram] - grams[i][gram]

        def score(gram):
            if len(gram) == 1:
                return max(count(gram), 1) / max(size - len(own), 1)
            if count(gram):
                return count(gram) / count(gram[:-1])
            return 0.4 * score(gram[1:])

        found[i] = len(own), sum(math.log10(score(tuple(own[max(0, k - order + 1) : k + 1]))) for k in range(len(own)))
    return found


@pytest.mark.parametrize("order,chars", [(2, 8_000_000), (3, 8_000_000), (3, 500)])
def test_scores_equal_brute_force(spark, monkeypatch, order, chars):
    monkeypatch.setattr(language_model, "CHUNK_CHARS", chars)  # few characters: many chunks and tables
    rows = [(i, t if t is None or len(t) < 10_000 else t[:200]) for i, t in made_up(1, words=40)]
    rows = [(i, t and t.replace("\u00a0", " ").replace("\u2003", " ")) for i, t in rows]
    found = {r.doc_id: r for r in language_model.score_documents(frame(spark, rows), order).collect()}
    for i, (n, log10_prob) in _expected(rows, order).items():
        assert found[i].n_words == n and found[i].log10_prob == pytest.approx(log10_prob)
        assert found[i].perplexity == (pytest.approx(10 ** (-log10_prob / n)) if n else None)


def test_no_documents_and_no_words(spark):
    assert language_model.score_documents(frame(spark, [])).count() == 0
    found = language_model.score_documents(frame(spark, [(1, None), (2, " ")])).collect()
    assert [(r.n_words, r.log10_prob, r.perplexity) for r in found] == [(0, 0.0, None)] * 2


def test_known_pairs_in_an_unknown_order_score_lower(spark, workdir):
    texts = ["we read old books"] * 21 + ["they read new books"] * 20 + ["we read new books"]
    frame(spark, list(enumerate(texts))).write.parquet(f"{workdir}/documents.parquet")
    found = {r.doc_id: r.log10_prob for r in queries.language_model_scores(spark, workdir).collect()}
    assert found[41] < found[0] - 0.5
