import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from texts import frame, made_up
from tokenizers import Tokenizer

from barworks.llm import hashes
from barworks.llm.token_files import read_token_files, write_token_files
from barworks.llm.tokens import TextEncoder, default_tokenizer, row_runs


@pytest.mark.parametrize("end_id", [2, 70_000])  # the second needs 32 bits for each id
def test_round_trip(spark, workdir, end_id):
    rows = made_up(1)
    write_token_files(frame(spark, rows).repartition(3), workdir, default_tokenizer(), end_id)
    tokenizer, start = Tokenizer.from_file(default_tokenizer()), 0
    found = read_token_files(spark, workdir).orderBy("doc_id").collect()
    for r, (doc_id, text) in zip(found, rows, strict=True):
        wanted = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, start, len(wanted))
        assert np.frombuffer(r.ids, "<u4").tolist() == wanted
        start += len(wanted)


def test_empty_table_round_trip(spark, workdir):
    write_token_files(frame(spark, []), workdir, default_tokenizer(), 2)
    assert read_token_files(spark, workdir).count() == 0


def test_long_words_are_not_remembered():
    """Lines without spaces, made up for the test, are one long word each."""
    encoder = TextEncoder(default_tokenizer())
    texts = [("\u65e5\u672c\u8a9e" * 40 + str(i)).encode() for i in range(5)] + [b"a short text"]
    alone = [encoder.tokenizer.encode(t.decode(), add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)] == alone
    list(encoder.encode([b"another"]))
    assert set(encoder.words) == {b"a", b"short", b"text", b"another"}


def test_a_worker_remembers_the_words_of_one_step():
    """Encoding and hashing take turns in one process, even between two texts."""
    encoder = TextEncoder(default_tokenizer())
    texts = [b"one text", b"and another one"]
    alone = list(encoder.encode(texts))
    assert encoder.words and not hashes._WORDS
    ids = encoder.encode(texts)
    found = [next(ids)]
    before = hashes.word_hashes([b"one", b"word"]).tolist()
    assert not encoder.words and set(hashes._WORDS) == {b"one", b"word"}
    assert [*found, *ids] == alone
    assert list(encoder.encode(texts)) == alone and not hashes._WORDS
    assert hashes.word_hashes([b"one", b"word"]).tolist() == before


def test_few_words_are_objects_at_a_time():
    texts = [b"a few words " * 100] * 4000
    encoder = TextEncoder(default_tokenizer())
    tracemalloc.start()
    try:
        for _ in encoder.encode(texts):
            pass
        assert tracemalloc.get_traced_memory()[1] < 30_000_000
    finally:
        tracemalloc.stop()


def test_full_memory_keeps_the_words_at_hand():
    encoder = TextEncoder(default_tokenizer(), max_words=4)
    for texts in ([b"one two three"], [b"three four five", b"four three"], [b"one five six seven eight"]):
        alone = [encoder.tokenizer.encode(t.decode(), add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)] == alone
        assert set(encoder.words) == set(b" ".join(texts).split())


def test_row_runs_keep_every_row_in_order():
    batches = [pa.record_batch({"n": list(range(a, b))}) for a, b in ((0, 5), (5, 5), (5, 8))]
    runs = [run.column(0).to_pylist() for run in row_runs(batches, 2)]
    assert runs == [[0, 1], [2, 3], [4], [5, 6], [7]]
