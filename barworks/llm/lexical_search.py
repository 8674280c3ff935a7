"""Ranks all documents for many queries at once, sharing the work that the queries have in common.

A document's score for a query is a sum over the query's terms, so queries that
hold the same set of terms share its part of the sum. The steps:

1. Shared term sets are mined among the queries: the pair of sets that most queries
   hold becomes a set of its own, again and again, until no two queries share a pair.
   This leaves a graph in which every set is the sum of two smaller ones, down to
   single terms, and every query the sum of a few sets.
2. One pass over the documents counts how many have each term, and their lengths.
3. A second pass scores blocks of documents. Each shared set's part of the score is
   worked out once for a block, in the order of the graph, and added up into the queries.
   A task keeps only the best documents for each query, and these are merged.

Queries come in batches of a bounded size, each with its own graph.

Scores are whole numbers, so they don't depend on the order of addition. With ``N``
documents that have a term, ``L`` terms in all of them, ``n`` in this document, a term
in ``df`` documents and ``tf`` times in this one::

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    length = 75 + 25 * n * N div L
    score  = sum over terms of weight * (1e9 * tf div (1000 * tf + 12 * length))
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tokens import slices, text_bytes

# Text of the queries that are planned together.
BATCH_CHARS = 2_000_000
# Scores held at once by a task.
BLOCK_SCORES = 6_000_000
# Tasks whose best documents are merged together first.
MERGED_TASKS = 500
# Terms of a query among which pairs are sought; a longer query is searched in parts of this size.
PAIR_TERMS = 200

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_TERM_BYTES = bytes.maketrans(
    _SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz"
)
# Keys of the corpus figures among the document frequencies of terms.
DOCUMENTS, LENGTH = -1, -2


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of any other characters; A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


@dataclass
class SharedSets:
    """The graph of term sets that queries share.

    Sets are numbered: first the single ``terms``, then those in ``sums``, where each row
    holds the two sets that a further one is made of. ``queries`` holds the sets of each query.
    """

    terms: dict[bytes, int]
    sums: list[tuple[int, int]]
    queries: list[list[int]]

    @property
    def size(self) -> int:
        return len(self.terms) + len(self.sums)


def _pairs(held: Iterable[int], common: set[int]) -> Iterator[tuple[int, int]]:
    shared = sorted(s for s in held if s in common)
    for start in range(0, len(shared), PAIR_TERMS):
        yield from combinations(shared[start : start + PAIR_TERMS], 2)


def mine_shared_sets(queries: list[list[bytes]]) -> SharedSets:
    """Merge the pairs of sets that several queries hold, those that most hold first."""
    numbers: dict[bytes, int] = {}
    for word in sorted({w for query in queries for w in query}):
        numbers[word] = len(numbers)
    # A repeated term is held outside the sets, once for each repetition.
    held = [{numbers[w] for w in query} for query in queries]
    repeated = [[numbers[w] for w, n in Counter(query).items() for _ in range(n - 1)] for query in queries]
    holders: dict[int, set[int]] = defaultdict(set)
    for q, own in enumerate(held):
        for s in own:
            holders[s].add(q)
    sums: list[tuple[int, int]] = []
    while True:
        common = {s for s, own in holders.items() if len(own) > 1}
        counts = Counter(pair for own in held for pair in _pairs(own, common))
        shared = sorted((-n, pair) for pair, n in counts.items() if n > 1)
        if not shared:
            break
        for _, (a, b) in shared:
            both = holders[a] & holders[b]
            if len(both) < 2:  # taken apart by a pair before this one
                continue
            new = len(numbers) + len(sums)
            sums.append((a, b))
            holders[new] = both
            for s in (a, b):
                holders[s] = holders[s] - both
            for q in both:
                held[q] -= {a, b}
                held[q].add(new)
    return SharedSets(numbers, sums, [[*sorted(own), *more] for own, more in zip(held, repeated)])


def _levels(plan: SharedSets) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sums that can be worked out together: the sets and the two parts of each."""
    depth = [0] * len(plan.terms)
    for a, b in plan.sums:
        depth.append(max(depth[a], depth[b]) + 1)
    out = []
    for level in range(1, max(depth, default=0) + 1):
        sets = [s for s in range(len(plan.terms), plan.size) if depth[s] == level]
        parts = np.array([plan.sums[s - len(plan.terms)] for s in sets])
        out.append((np.array(sets), parts[:, 0], parts[:, 1]))
    return out


def _occurrences(texts: list[bytes], numbers: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """Each text's number of terms, and for every query term in a text: the text, the term and how often."""
    lengths, found = [], []
    for text in texts:
        words = terms(text)
        lengths.append(len(words))
        found.append(np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words)))
    flat = np.concatenate([np.empty(0, np.int64), *found])
    keys = np.repeat(np.arange(len(texts)), lengths) * len(numbers) + flat
    keys, often = np.unique(keys[flat >= 0], return_counts=True)
    return np.array(lengths, np.int64), keys // max(len(numbers), 1), keys % max(len(numbers), 1), often


def _frequencies(numbers: dict[bytes, int]):
    """How many of a task's documents hold each term; also how many have any, and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = length = 0
        frequencies = np.zeros(len(numbers), np.int64)
        for batch in batches:
            texts = text_bytes(batch.column(0))
            for start, end in slices(texts):
                lengths, _, term, _ = _occurrences(texts[start:end], numbers)
                documents, length = documents + int((lengths > 0).sum()), length + int(lengths.sum())
                frequencies += np.bincount(term, minlength=len(numbers))
        held = np.flatnonzero(frequencies)
        keys = [DOCUMENTS, LENGTH, *held.tolist()]
        values = [documents, length, *frequencies[held].tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(values, pa.int64())], ["term", "n"])

    return count


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, equal ones by document."""
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < k
    return query[kept], doc[kept], score[kept]


class BlockScorer:
    """Scores blocks of documents for the queries of a plan and keeps the best ``k`` for each."""

    def __init__(self, plan: SharedSets, weights: np.ndarray, documents: int, length: int, k: int):
        self.plan, self.weights, self.documents, self.length, self.k = plan, weights, documents, length, k
        self.levels = _levels(plan)
        self.block = max(1, BLOCK_SCORES // (plan.size + len(plan.queries) + 1))
        self.best = tuple(np.empty(0, np.int64) for _ in range(3))
        self.least = np.zeros(len(plan.queries), np.int64)  # a new document must reach this score

    def _scores(self, texts: list[bytes]) -> np.ndarray:
        """The score of each text for each query."""
        lengths, doc, term, often = _occurrences(texts, self.plan.terms)
        norm = 75 + 25 * lengths * self.documents // max(self.length, 1)
        sets = np.zeros((self.plan.size, len(texts)), np.int64)
        sets[term, doc] = self.weights[term] * (10**9 * often // (1000 * often + 12 * norm[doc]))
        for level, a, b in self.levels:
            sets[level] = sets[a] + sets[b]
        scores = np.empty((len(self.plan.queries), len(texts)), np.int64)
        for query, own in enumerate(self.plan.queries):
            scores[query] = sets[own].sum(axis=0)
        return scores

    def add(self, ids: np.ndarray, texts: list[bytes]) -> None:
        for start in range(0, len(texts), self.block):
            scores = self._scores(texts[start : start + self.block])
            query, at = np.nonzero((scores > 0) & (scores >= self.least[:, None]))
            new = (query, ids[start + at], scores[query, at])
            self.best = _best(*(np.concatenate(pair) for pair in zip(self.best, new)), self.k)
            full = np.flatnonzero(np.bincount(self.best[0], minlength=len(self.least)) == self.k)
            self.least[full] = self.best[2][np.searchsorted(self.best[0], full, "right") - 1]


def _search(plan: SharedSets, weights: np.ndarray, documents: int, length: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = BlockScorer(plan, weights, documents, length, k)
        for batch in batches:
            texts, ids = text_bytes(batch.column(1)), batch.column(0).to_numpy()
            for start, end in slices(texts):
                scorer.add(ids[start:end], texts[start:end])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in scorer.best], ["query", "doc_id", "score"])

    return search


def _first(rows: DataFrame, groups: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.col("score").desc(), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_batch(texts: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """``query, rank, doc_id, score`` for the items of one batch, ``query`` being the place in ``items``."""
    plan = mine_shared_sets([terms((text or "").encode()) for _, text in items])
    counted = texts.select("text").mapInArrow(_frequencies(plan.terms), "term long, n long")
    counts = {r.term: r.n for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}  # one for each query term
    documents, length = counts.get(DOCUMENTS, 0), counts.get(LENGTH, 0)
    weights = np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(plan.terms))],
        np.int64,
    )
    found = texts.where("doc_id is not null").mapInArrow(
        _search(plan, weights, documents, length, k), "query long, doc_id long, score long"
    )
    found = found.withColumn("task", F.floor(F.spark_partition_id() / MERGED_TASKS))
    return _first(_first(found, ["query", "task"], k).drop("rank", "task"), ["query"], k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of all documents for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Ranks count from 1, equal scores by ascending ``doc_id``. Documents that score 0
    aren't listed, so an item without terms has no rows. A null text has no terms; a document
    without ``doc_id`` counts in the corpus but isn't listed; repeated documents and items rank each
    for itself.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    batches = -(-size // BATCH_CHARS) or 1
    dealt = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(batches)).alias("batch"))
    kind = T.StructType([T.StructField("query", T.LongType()), items.schema["item_id"]])
    results = []
    for batch in range(batches):
        own = [(r.item_id, r.text) for r in dealt.where(F.col("batch") == batch).collect()]  # BATCH_CHARS of text
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(own)], kind)
        results.append(_search_batch(texts, own, k).join(names, "query"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
