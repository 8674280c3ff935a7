import hashlib
from collections import defaultdict

import numpy as np
from texts import frame, made_up

from barworks.llm import exact_dedup, fuse_filter


def _expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\v\f\r")].append((-len(text or ""), i))
    return {
        i: (min(own)[1], len(own), i == min(own)[1], hashlib.sha256(body.encode()).hexdigest())
        for body, own in groups.items()
        for _, i in own
    }


def test_batches_give_the_classes_of_all_documents(spark, workdir):
    rows = made_up(1)
    docs = frame(spark, rows)
    for n in (1, 3):
        batches = [docs.where(f"doc_id % {n} = {k}") for k in range(n)]
        found = exact_dedup.dedup_in_batches(batches, f"{workdir}/{n}").collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in found} == _expected(rows)
        assert len(found) == len(rows)


def test_filters_screen_every_known_digest(spark, workdir):
    rows = made_up(2)
    docs = frame(spark, rows)
    groups = exact_dedup.group_batch(docs)
    exact_dedup.first_snapshot(docs, workdir)
    assert exact_dedup.screen(groups, workdir).where("not seen").count() == 0


def test_empty_batches(spark, workdir):
    docs = frame(spark, made_up(3, 3))
    none = docs.where("false")
    assert exact_dedup.dedup_in_batches([none, none], f"{workdir}/none").count() == 0
    assert exact_dedup.dedup_in_batches([none, docs], f"{workdir}/late").count() == docs.count()


def test_filter_holds_its_keys_and_few_others():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 10, 1000, 50_000):
        keys = rng.integers(0, 2**63, n, np.uint64)
        made = fuse_filter.build(np.concatenate([keys, keys[:5]]))
        assert fuse_filter.contains(made, keys).all()
        assert fuse_filter.contains(made, rng.integers(0, 2**63, 20_000, np.uint64)).mean() < 0.01
    assert len(made) < 1.4 * n
