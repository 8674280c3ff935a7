import time

import numpy as np
import pytest
from texts import frame, made_up
from tokenizers import Tokenizer

from barworks.llm import packing
from barworks.llm.tokens import default_tokenizer


def _check(pieces, wanted, limits):
    """Every id lies in one piece, and every sequence is gapless and within its limits."""
    found = {i: [] for i in wanted}
    for r in sorted(pieces, key=lambda r: r.start):
        assert r.start == sum(map(len, found[r.doc_id])) and r.length > 0
        found[r.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
        assert len(found[r.doc_id][-1]) == r.length and r.doc_tokens == len(wanted[r.doc_id])
    assert {i: sum(own, []) for i, own in found.items()} == wanted
    sequences = {}
    for r in sorted(pieces, key=lambda r: r.offset):
        tokens, segments, loss = sequences.get(r.sequence_id, (0, 0, 0))
        assert r.offset == tokens
        sequences[r.sequence_id] = tokens + r.length, segments + 1, loss + r.loss_tokens
    for used in sequences.values():
        assert all(a <= b for a, b in zip(used, (limits.tokens, limits.segments, limits.loss_tokens)))
    return sequences


def test_texts_fill_their_sequences(spark):
    rows = made_up(1, 300)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    wanted = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}
    docs = frame(spark, rows).coalesce(1)
    sequences = _check(packing.pack_texts(docs, default_tokenizer(), 1).collect(), wanted, packing.TEXT_LIMITS)
    assert len(sequences) == -(-sum(map(len, wanted.values())) // 2048)


@pytest.mark.parametrize("tokens", [1, 10, 700])
def test_many_short_texts_fill_their_sequences(tokens):
    totals = np.full(100_000 if tokens < 700 else 2000, tokens)
    start = time.monotonic()
    pieces = packing.pack_block(totals, totals, packing.TEXT_LIMITS)
    assert time.monotonic() - start < 30
    assert pieces[:, 3].max() + 1 == -(-totals.sum() // 2048) and pieces[:, 2].sum() == totals.sum()


@pytest.mark.parametrize("limits", [packing.Limits(64, 4, 40), packing.Limits(64, 100, 64), packing.Limits(50, 3, 10)])
def test_examples_keep_to_three_limits(spark, limits):
    rng = np.random.default_rng(2)
    wanted = {i: rng.integers(0, 60_000, rng.integers(0, 90)).tolist() for i in range(200)}
    answers = {i: [None, 0, 3, 1000, len(ids) // 2][i % 5] for i, ids in wanted.items()}
    examples = spark.createDataFrame(
        [(i, ids or None, answers[i], "x") for i, ids in wanted.items()],
        "doc_id long, ids array<int>, answer_tokens int, offset string",
    )
    pieces = packing.pack_examples(examples, limits, block_tokens=2000).collect()
    _check(pieces, wanted, limits)
    for i, ids in wanted.items():
        own = sum(r.loss_tokens for r in pieces if r.doc_id == i)
        assert own == (len(ids) if answers[i] is None else min(answers[i], len(ids)))


def test_empty_table_gives_no_pieces(spark):
    assert packing.pack_texts(frame(spark, []), default_tokenizer(), 1).count() == 0
