"""Stupid-backoff scores of documents under n-gram counts of the whole corpus.

The corpus is dealt into chunks of documents. Each chunk sends its distinct
n-grams with their counts to tables partitioned by hash; a table adds up what
all chunks sent and answers each with how often its n-grams occur in the others. The answers
join the chunk's documents, whose words are then scored and summed.

n-grams travel as packed arrays, one row for each chunk and table that share any,
so there are never more rows than n-grams and mostly far fewer. Each array is in order, so the
steps between its keys take about half as many bytes as the keys. A chunk counts its
own repetitions first, so a very frequent word costs a table one number for each
chunk.

A document's own n-grams are taken out of the totals it is scored with, so text
that nothing else resembles backs off to shorter n-grams.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashes import run_hashes, word_hashes

BACKOFF = 0.4
CHUNK_CHARS = 5_000_000
SCORE_SCHEMA = "doc_id long, n_words long, log10_prob double, perplexity double"
# Bytes of an n-gram's key within its table. A table holds a few million, so hardly two share one.
KEY_BYTES = 6


class ChunkGrams:
    """The n-grams of a chunk's texts, for n from 1 to ``order``, as 64-bit hashes; words are in lower case.

    ``flat`` holds them all, those of one ``n`` after another, each at the word in ``starts``. ``doc`` is each word's text.
    """

    def __init__(self, texts: list[str | None], order: int):
        hashes = [word_hashes((t or "").lower().encode().split()) for t in texts]
        self.order, self.sizes = order, np.array([len(h) for h in hashes], np.int64)
        words = np.concatenate([np.empty(0, np.uint64), *hashes])
        self.doc = np.repeat(np.arange(len(texts), dtype=np.int32), self.sizes)
        starts, grams = [], []
        for n in range(1, order + 1):
            runs = run_hashes(words, n)
            starts.append(np.flatnonzero(self.doc[: len(runs)] == self.doc[n - 1 :][: len(runs)]).astype(np.int32))
            grams.append(runs[starts[-1]])
        self.ends = np.cumsum([len(s) for s in starts])
        self.flat, self.starts = np.concatenate(grams), np.concatenate(starts)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct n-grams in order, and how often each occurs."""
        return np.unique(self.flat, return_counts=True)

    def places(self) -> np.ndarray:
        """Where each n-gram stands among the distinct ones."""
        order = np.argsort(self.flat)
        in_order = self.flat[order]
        new = np.zeros(len(order), np.int32)
        new[1:] = in_order[1:] != in_order[:-1]
        place = np.empty(len(order), np.int32)
        place[order] = np.cumsum(new, dtype=np.int32)
        return place

    def own_counts(self, place: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs in its text."""
        bits = int(len(place)).bit_length()
        at = place.astype(np.int64)
        at <<= bits
        at |= np.arange(len(place))
        at.sort()  # by n-gram, then by position, so equal n-grams of one text stand together
        at &= (1 << bits) - 1
        text, gram = self.doc[self.starts[at]], place[at]
        new = np.ones(len(at), bool)
        new[1:] = (text[1:] != text[:-1]) | (gram[1:] != gram[:-1])
        sizes = np.diff([*np.flatnonzero(new), len(at)]) if len(at) else np.empty(0, np.int64)
        own = np.empty(len(at), np.int32)
        own[at] = np.repeat(sizes, sizes)
        return own

    def by_word(self, values: np.ndarray, missing: int) -> list[np.ndarray]:
        """Values of the n-grams as one array for each n, at the words that they start at."""
        out = []
        for begin, end in zip([0, *self.ends], self.ends):
            column = np.full(len(self.doc), missing, np.int64)
            column[self.starts[begin:end]] = values[begin:end]
            out.append(column)
        return out


def _packed(*columns: tuple[np.ndarray, int]) -> bytes:
    """Columns of numbers below ``256 ** width``, byte by byte of their places, compressed."""
    parts = [np.ascontiguousarray(c.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes() for c, width in columns]
    return zstandard.compress(b"".join(parts), 1)


def _unpacked(data: bytes, *widths: int) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(sum(widths), -1)
    out = []
    for width in widths:
        column = np.zeros((planes.shape[1], 8), np.uint8)
        column[:, :width], planes = planes[:width].T, planes[width:]
        out.append(column.view("<u8").ravel())
    return out


def _tables(distinct: np.ndarray, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of n-grams by table and then by key, with each one's table and key in that order."""
    table = distinct % np.uint64(tables)
    order = np.argsort(table.astype(np.uint16 if tables <= 1 << 16 else np.uint32), kind="stable")
    unused = max(0, ((1 << 64) // tables).bit_length() - 8 * KEY_BYTES)
    return order, table[order].astype(np.int64), (distinct[order] // np.uint64(tables)) >> np.uint64(unused)


def _bounds(table: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    own, starts = np.unique(table, return_index=True)
    return own, list(zip(starts, [*starts[1:], len(table)]))


def score_words(found: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """log10 of each word's score.

    ``found`` holds how often the n-grams that start at each word occur elsewhere, -1 where the text
    ends before, and ``words`` the number of words elsewhere.
    """
    score = np.maximum(found[0], 1) / np.maximum(words, 1)
    for n in range(2, len(found) + 1):
        at = np.flatnonzero(found[n - 1] >= 0)
        count, context = found[n - 1][at], found[n - 2][at]
        score[at + n - 1] = np.where(count > 0, count / np.maximum(context, 1), BACKOFF * score[at + n - 1])
    return np.log10(score)


def _count(order: int, tables: int):
    """A chunk's distinct n-grams and their counts, one row for each table that has any."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        grams = ChunkGrams(rows["text"].tolist(), order)
        distinct, counts = grams.distinct()
        by_table, table, keys = _tables(distinct, tables)
        counts = counts[by_table]
        own, bounds = _bounds(table)
        return pd.DataFrame(
            {
                "table": own,
                "chunk": rows["chunk"].iloc[0],
                "grams": [_packed((np.diff(keys[a:b], prepend=np.uint64(0)), KEY_BYTES), (counts[a:b], 4)) for a, b in bounds],
            }
        )

    return count


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """How often the n-grams that each chunk sent occur in the others, in their order."""
    steps, counts = zip(*(_unpacked(g, KEY_BYTES, 4) for g in rows["grams"]))
    keys, flat = np.concatenate([np.cumsum(s) for s in steps]), np.concatenate(counts).astype(np.int64)
    _, place = np.unique(keys, return_inverse=True)
    others = np.bincount(place, flat).astype(np.int64)[place] - flat
    ends = np.cumsum([len(s) for s in steps])
    return pd.DataFrame(
        {
            "table": rows["table"],
            "chunk": rows["chunk"],
            "others": [_packed((others[a:b], 8)) for a, b in zip([0, *ends], ends)],
        }
    )


def _score(order: int, tables: int, words: int):
    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"doc_id": [], "n_words": [], "log10_prob": [], "perplexity": []})
        grams = ChunkGrams(rows["text"].tolist(), order)
        distinct, totals = grams.distinct()
        by_table, _, _ = _tables(distinct, tables)
        del distinct
        others = [_unpacked(o, 8)[0] for o in answers.sort_values("table")["others"]]
        totals[by_table] += np.concatenate([np.empty(0, "<u8"), *others]).astype(np.int64)
        place = grams.places()
        elsewhere = totals[place] - grams.own_counts(place)
        scores = score_words(grams.by_word(elsewhere, -1), words - grams.sizes[grams.doc])
        sums = np.bincount(grams.doc, scores, minlength=len(rows))
        with np.errstate(invalid="ignore", divide="ignore"):
            perplexity = 10.0 ** -(sums / grams.sizes)
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"].to_numpy(),
                "n_words": grams.sizes,
                "log10_prob": sums,
                "perplexity": pd.Series([p if n else None for p, n in zip(perplexity.tolist(), grams.sizes)], dtype="Float64"),
            }
        )

    return score


def _words(batches):
    """The number of words in a task's texts."""
    n = sum(len((t or "").lower().encode().split()) for batch in batches for t in batch.column(0).to_pylist())
    yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64())], ["n"])


def score_documents(docs: DataFrame, order: int = 3) -> DataFrame:
    """``doc_id, n_words, log10_prob, perplexity`` for each row of ``doc_id, text``.

    Words are what white space parts. ``log10_prob`` sums the words' scores; a
    null text or one without words has 0 and no perplexity. Other columns are
    ignored; repeated rows are scored each and count for each other.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    words = docs.select("text").mapInArrow(_words, "n long").agg(F.sum("n")).first()[0] or 0
    chunks = -(-size // CHUNK_CHARS) or 1
    chunked = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk"),
    )
    sent = chunked.groupBy("chunk").applyInPandas(_count(order, chunks), "table int, chunk int, grams binary")
    answers = sent.groupBy("table").applyInPandas(_answer, "table int, chunk int, others binary")
    return (
        chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(_score(order, chunks, words), SCORE_SCHEMA)
    )
