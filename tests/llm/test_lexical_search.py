import math
import re
from collections import Counter

import pytest

from barworks.llm import lexical_search
from barworks.llm.lexical_search import mine_shared_sets, search_documents
from texts import frame, made_up

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in text or ""))


def _expected(docs, items, k):
    counts = {i: Counter(_terms(t)) for i, t in docs}
    n_docs, length = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    frequency = Counter(w for c in counts.values() for w in c)
    out = []
    for item, text in items:
        scores = []
        for doc, own in counts.items():
            norm = 75 + 25 * own.total() * n_docs // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[w] + 1)))
                * (10**9 * own[w] // (1000 * own[w] + 12 * norm))
                for w in _terms(text)
            )
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("batch,block", [(2_000_000, 6_000_000), (1500, 4000)])
def test_best_documents_equal_brute_force(spark, monkeypatch, batch, block):
    monkeypatch.setattr(lexical_search, "BATCH_CHARS", batch)  # several batches of items and blocks of documents
    monkeypatch.setattr(lexical_search, "BLOCK_SCORES", block)
    docs = made_up(3)
    items = [(i, t) for i, t in made_up(3, n=12) if not t or len(t) < 2000]
    items += [(900, (docs[5][1] or "one") + " One one-ONE"), (901, "nowhere"), (902, "")]
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    found = search_documents(frame(spark, docs).repartition(3), table, k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _expected(docs, items, 7)


def test_shared_sets_add_up_to_the_queries():
    queries = [_terms(t) for _, t in made_up(5, n=30, words=40)]
    plan = mine_shared_sets([[w.encode() for w in q] for q in queries])
    names = {n: w.decode() for w, n in plan.terms.items()}

    def words(s):
        if s in names:
            return [names[s]]
        return [w for part in plan.sums[s - len(names)] for w in words(part)]

    assert [sorted(w for s in own for w in words(s)) for own in plan.queries] == [sorted(q) for q in queries]

    def parts(s):
        return {s} if s in names else {s}.union(*map(parts, plan.sums[s - len(names)]))

    held = Counter(s for own in plan.queries for s in set().union(*map(parts, own)))
    assert plan.sums and all(held[len(names) + i] > 1 for i in range(len(plan.sums)))  # several queries use each


def test_repeated_rows_ties_and_empty_tables(spark):
    docs = spark.createDataFrame([(9, "a b"), (4, "a b"), (4, "a b"), (None, "a b"), (1, "c"), (2, "c d e")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "item_id long, text string")
    rows = search_documents(docs, items).collect()
    assert sorted((r.item_id or 0, r["rank"], r.doc_id) for r in rows) == [(i, r, d) for i in (0, 1) for r, d in ((1, 4), (2, 4), (3, 9))]
    assert search_documents(docs.where("false"), items).count() == 0
    assert search_documents(docs, items.where("false")).count() == 0
