"""Near duplicates: documents whose word shingles overlap by a given Jaccard share.

Every link is found, and components are exact, without forming all pairs:

1. Documents with the same set of shingles become one.
2. Sets that link share one of their rarest shingles: of a set's shingles, in order
   of how many documents have them, as many as it may lack in a linked set, and one
   more. Documents with such a shingle in common form a candidate group, so the
   groups hold all links. Passages that many documents share are not rare, so they
   bring no documents together.
3. Each group is searched through inverted lists for sets that share enough
   shingles (T-occurrence search). A set looks up the lists of its shingles:
   the short ones are merged through a heap, which gives the few sets that may
   still reach the threshold, and these are sought in the long ones by
   bisection (DivideSkip). Sets that are connected already are passed over.

Rare shingles can chain many sets that are not alike, such as pages of one
template with different entries. A group too large for one task is therefore
formed anew: of the sets with a rare shingle in common, only those stay together
whose parity bits allow a link. The bits give a lower bound for how many shingles
two sets do not share, so no link is lost.

A group that is still large is dealt into blocks. Each block is searched by itself;
one set of each block visits the first block, which connects what is alike; then
only the sets outside the group's largest component visit the other blocks.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import storage
from ..sources.layers import new_run_dir
from .components import connected_components
from .hashes import run_hashes, word_hashes

BLOCK_SHINGLES = 150_000  # shingles in the sets of one task
CHUNK_CHARS = 8_000_000  # text of the documents that are counted together
PARITY_BITS = 2048  # at most, for each set
LIST_SETS = 5_000  # sets with a shingle in common whose parity bits are compared; more stay together


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``width`` words, A-Z in lower case.

    A text of fewer words is one run; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(run_hashes(word_hashes(words), min(width, len(words))))


def _sets(rows: pd.DataFrame, width: int) -> list[np.ndarray]:
    return [shingle_set(text or b"", width) for text in rows["text"]]


def _places(shingles: np.ndarray, tables: int) -> np.ndarray:
    """Each shingle's table and its 32-bit key there, as one number.

    Shingles seldom share a key. If they do, they are counted together, which
    keeps their order the same for all documents.
    """
    table, key = shingles % np.uint64(tables), (shingles // np.uint64(tables)) & np.uint64(0xFFFFFFFF)
    return (table << np.uint64(32)) | key


def _count(width: int, tables: int):
    """A chunk's keys and in how many of its documents they are, a row for each table."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        places = _places(np.concatenate([np.empty(0, np.uint64), *_sets(rows, width)]), tables)
        found, counts = np.unique(places, return_counts=True)
        own, starts = np.unique(found >> np.uint64(32), return_index=True)
        keys, counts = found.astype("<u4"), counts.astype("<u4")
        bounds = list(zip(starts, [*starts[1:], len(found)]))
        return pd.DataFrame(
            {
                "table": own.astype(np.int64),
                "chunk": rows["chunk"].iloc[0],
                "keys": [keys[a:b].tobytes() for a, b in bounds],
                "counts": [counts[a:b].tobytes() for a, b in bounds],
            }
        )

    return count


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Which of each chunk's keys in a table are in several documents, and in how many."""
    keys = np.frombuffer(b"".join(rows["keys"]), "<u4")
    _, place = np.unique(keys, return_inverse=True)
    totals = np.bincount(place, np.frombuffer(b"".join(rows["counts"]), "<u4")).astype("<u8")[place]
    ends = np.cumsum([len(own) // 4 for own in rows["keys"]])
    out = []
    for table, chunk, a, b in zip(rows["table"], rows["chunk"], [0, *ends], ends):
        several = totals[a:b] > 1
        if several.any():
            out.append((table, chunk, keys[a:b][several].tobytes(), totals[a:b][several].tobytes()))
    return pd.DataFrame(out, columns=["table", "chunk", "keys", "totals"])


def rare_shared(
    sets: list[np.ndarray], tables: int, shared: np.ndarray, totals: np.ndarray, percent: int
) -> list[np.ndarray]:
    """Those of each set's rarest shingles that other documents have too; linked sets have one in common.

    ``shared`` holds, in order, the places of shingles in several documents, ``totals`` in how many.
    A linked set has at least ``percent`` of a set's shingles, so it has one of the others and one more.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    flat, owner = np.concatenate([np.empty(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), sizes)
    if not len(shared):
        return [flat[:0]] * len(sets)
    places = _places(flat, tables)
    at = np.minimum(np.searchsorted(shared, places), len(shared) - 1)
    count = np.where(shared[at] == places, totals[at], 1)
    order = np.lexsort((flat, count, owner))
    rank = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rare = order[(rank < (sizes - -(-percent * sizes // 100) + 1)[owner]) & (count[order] > 1)]
    return np.split(flat[rare], np.searchsorted(owner[rare], np.arange(1, len(sets))))


def parity_bits(shingles: np.ndarray) -> bytes:
    """For each of some places, whether an odd number of the shingles falls there.

    Two sets differ in at least as many shingles as their bits differ. There are
    two to four places for each shingle, and a power of two, up to ``PARITY_BITS``.
    """
    places = min(PARITY_BITS, max(64, 1 << (2 * len(shingles) - 1).bit_length()))
    at = (shingles >> np.uint64(32)) & np.uint64(places - 1)
    odd = np.bincount(at.astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _summaries(width: int, tables: int, percent: int):
    """Each document's set: size, digest, and its rare shingles in common with others, if any, with the whole set."""

    def summarise(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        sets = _sets(rows, width)
        tables_, keys = answers["table"].to_numpy(np.uint64), [np.frombuffer(b, "<u4") for b in answers["keys"]]
        shared = np.concatenate([np.empty(0, np.uint64), *((t << np.uint64(32)) | k for t, k in zip(tables_, keys))])
        totals = np.frombuffer(b"".join(answers["totals"]), "<u8")
        order = np.argsort(shared)
        rare = rare_shared(sets, tables, shared[order], totals[order], percent) if sets else []
        packed = [s.tobytes() for s in sets]
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"].to_numpy(),
                "n_shingles": np.array([len(s) for s in sets], np.int64),
                "set_digest": [xxhash.xxh3_128_digest(p) for p in packed],
                "shingles": [p if len(r) else None for p, r in zip(packed, rare)],
                "rare": [r.view(np.int64) if len(r) else None for r in rare],
                "parity": [parity_bits(s) if len(r) else None for s, r in zip(sets, rare)],
            }
        )

    return summarise


class Links:
    """Inverted lists of the sets added so far, and which of these are connected."""

    def __init__(self, percent: int):
        self.percent = percent
        self.lists: dict[int, list[int]] = defaultdict(list)
        self.sizes: list[int] = []
        self.parent: list[int] = []

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def add(self, shingles: list[int]) -> int:
        i = len(self.sizes)
        self.sizes.append(len(shingles))
        self.parent.append(i)
        for h in shingles:
            self.lists[h].append(i)
        return i

    def search(self, shingles: list[int]) -> list[int]:
        """One linked set of each component that has any."""
        size = len(shingles)
        least = -(-self.percent * size // 100)  # the overlap is at least this share of either set
        lists = sorted((self.lists[h] for h in shingles if h in self.lists), key=len)
        if len(lists) < max(least, 1):
            return []
        skipped = min(least - 1, int(least / (0.0085 * math.log2(len(lists[-1]) + 1) + 1)))
        short, long = lists[: len(lists) - skipped], lists[len(lists) - skipped :]
        found: dict[int, int] = {}
        for i, run in groupby(heapq.merge(*short)):
            count = sum(1 for _ in run)
            if count < least - skipped or (root := self.root(i)) in found:
                continue
            for probes, own in enumerate(long):
                if count + len(long) - probes < least:
                    break
                at = bisect_left(own, i)
                count += at < len(own) and own[at] == i
            else:
                if 100 * count >= self.percent * (size + self.sizes[i] - count):
                    found[root] = i
        return list(found.values())


def _unpacked(column: pd.Series) -> list[list[int]]:
    return [np.frombuffer(b, "<u8").tolist() for b in column]


def _search_block(percent: int):
    """Links within a block: each set and one that it links to, for every component it joins."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc"], kind="stable")
        links, docs, out = Links(percent), rows["doc"].tolist(), []
        for doc, shingles in zip(docs, _unpacked(rows["shingles"])):
            others = links.search(shingles)
            i = links.add(shingles)
            for other in others:
                out.append((doc, docs[other]))
                links.parent[links.root(other)] = i
        return pd.DataFrame(out, columns=["a", "b"])

    return search


def _search_visitors(percent: int):
    """Links between a block's visitors and its own sets of other components."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        own, visitors = rows[~rows["visits"]], rows[rows["visits"]]
        links, docs, first, out = Links(percent), own["doc"].tolist(), {}, []
        for component, shingles in zip(own["component"], _unpacked(own["shingles"])):
            i = links.add(shingles)
            links.parent[i] = first.setdefault(component, i)
        for doc, component, shingles in zip(visitors["doc"], visitors["component"], _unpacked(visitors["shingles"])):
            out += [(doc, docs[i]) for i in links.search(shingles) if own["component"].iat[i] != component]
        return pd.DataFrame(out, columns=["a", "b"])

    return search


def _labelled(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``sets`` with the component of each, itself where it has no link."""
    found = connected_components(links, "a", "b").withColumnRenamed("node", "doc")
    return sets.drop("component").join(found, "doc", "left").withColumn("component", F.coalesce("component", "doc"))


def _visits(members: DataFrame, visitors: DataFrame, percent: int) -> DataFrame:
    """Links between ``visitors`` (with a ``block`` to visit and a ``share``) and the blocks' members."""
    keys = ["group", "block", "share"]
    shares = visitors.select(keys).distinct()
    columns = [*keys, "doc", "component", "shingles", "visits"]
    own = members.join(shares, ["group", "block"]).withColumn("visits", F.lit(False)).select(columns)
    rows = own.unionByName(visitors.withColumn("visits", F.lit(True)).select(columns))
    return rows.groupBy(keys).applyInPandas(_search_visitors(percent), "a long, b long")


def _links_between_blocks(members: DataFrame, links: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links that connect the blocks of large groups."""
    spark = members.sparkSession
    members = _labelled(members, links)
    # The largest component of a block sends the set with the smallest id to the group's first block.
    local = members.groupBy("group", "block", "component").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc"))
    envoys = local.groupBy("group", "block").agg(F.max_by("doc", "n").alias("doc")).where("block > 0").select("doc")
    visitors = members.join(envoys, "doc").withColumns({"block": F.lit(0), "share": F.lit(0)})
    path = storage.join(folder, "envoys")
    _visits(members, visitors, percent).write.parquet(path)
    links = links.unionByName(spark.read.parquet(path))
    members = _labelled(members, links)
    counts = members.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("group").agg(F.max_by("component", "n").alias("main"))
    outside = members.join(main, "group").where("component != main")
    shares = outside.groupBy("group").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("shares")
    )
    visitors = (
        outside.join(shares, "group")
        .withColumn("share", F.pmod(F.xxhash64("doc", F.lit(1)), "shares").cast("int"))
        .withColumn("from", F.col("block"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("block != from")
    )
    path = storage.join(folder, "outside")
    _visits(members, visitors, percent).write.parquet(path)
    return links.unionByName(spark.read.parquet(path))


def _neighbours(batches):
    """Pairs of documents next to each other in the runs of rows with the same shingle."""
    last_shingle, last_doc = None, None
    for batch in batches:
        shingle, doc = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(shingle):
            continue
        before_shingle = np.concatenate([[shingle[0] if last_shingle is None else last_shingle], shingle[:-1]])
        before_doc = np.concatenate([[doc[0] if last_doc is None else last_doc], doc[:-1]])
        same = (before_shingle == shingle) & (before_doc != doc)
        pairs = np.unique(np.stack([before_doc[same], doc[same]]), axis=1)
        last_shingle, last_doc = shingle[-1], doc[-1]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def allowed_links(
    shingle: np.ndarray, size: np.ndarray, parity: list[bytes], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all sets with the same shingle whose parity bits allow a link.

    The rows are in order of shingle and size. Sets that earlier pairs connect are passed over.
    """
    n, length = len(size), np.array([len(p) for p in parity], np.int64)
    width = int(length.max(initial=8))
    bits = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parity), "<u8").reshape(n, width // 8)
    # A set of up to twice as many places is compared with half of them, each standing for two.
    halved = np.zeros_like(bits)
    for places in np.unique(length[length > 8]):
        rows, half = length == places, places // 16
        halved[rows, :half] = bits[rows, :half] ^ bits[rows, half : 2 * half]
    ends = np.searchsorted(shingle, shingle, side="right")
    label, left, found = np.arange(n), np.arange(n), [np.empty((2, 0), np.int64)]
    for distance in range(1, n):
        left = left[left + distance < ends[left]]
        left = left[percent * size[left + distance] <= 100 * size[left]]
        if not len(left):
            break
        i = left[label[left] != label[left + distance]]
        j = i + distance
        other = np.where((length[i] == length[j])[:, None], bits[j], halved[j])
        differ = np.bitwise_count(bits[i] ^ other).sum(axis=1, dtype=np.int64)
        links = ((100 + percent) * differ <= (100 - percent) * (size[i] + size[j])) | (length[j] > 2 * length[i])
        if links.any():
            i, j = i[links], j[links]
            found.append(np.stack([i, j]))
            np.minimum.at(label, np.maximum(label[i], label[j]), np.minimum(label[i], label[j]))
            while (label != (further := label[label])).any():
                label = further
    return tuple(np.concatenate(found, axis=1))


def _allowed(percent: int):
    """``allowed_links`` over a partition in order of shingle and size, some whole shingles at a time."""

    def search(batches):
        table = None
        for batch in chain(batches, [None]):
            if batch is not None:
                rows = pa.Table.from_batches([batch])
                table = rows if table is None else pa.concat_tables([table, rows])
            if table is None or not len(table):
                continue
            shingle = table["shingle"].to_numpy()
            end = len(table) if batch is None else int(np.searchsorted(shingle, shingle[-1]))
            whole, table = table.slice(0, end), table.slice(end)
            i, j = allowed_links(shingle[:end], whole["size"].to_numpy(), whole["parity"].to_pylist(), percent)
            doc = whole["doc"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(doc[i]), pa.array(doc[j])], names=["a", "b"])

    return search


def _regrouped(large: DataFrame, percent: int, folder: str) -> DataFrame:
    """``doc, group`` for sets of large groups; a set that can link with no other is left out.

    ``large`` has ``doc, size, rare, parity``.
    """
    rows = large.select("doc", "size", "parity", F.explode("rare").alias("shingle"))
    path = storage.join(folder, "long-lists")
    lists = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("first"))
    lists.where(F.col("n") > LIST_SETS).select("shingle", "first").write.parquet(path)
    long = large.sparkSession.read.parquet(path)
    together = rows.select("doc", "shingle").join(long, "shingle").select(F.col("doc").alias("a"), F.col("first").alias("b"))
    short = rows.join(long, "shingle", "left_anti").select("shingle", "size", "doc", "parity")
    allowed = short.repartition("shingle").sortWithinPartitions("shingle", "size", "doc").mapInArrow(
        _allowed(percent), "a long, b long"
    )
    return _groups(allowed.unionByName(together))


def _groups(pairs: DataFrame) -> DataFrame:
    found = connected_components(pairs, "a", "b")
    return found.select(F.col("node").alias("doc"), F.col("component").alias("group"))


def _with_blocks(groups: DataFrame, sizes: DataFrame, folder: str, name: str) -> DataFrame:
    """``doc, group, size, blocks``: in how many blocks of a bounded size each group is searched."""
    sized = groups.join(sizes, "doc")
    blocks = sized.groupBy("group").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    path = storage.join(folder, name)
    sized.join(blocks, "group").select("doc", "group", "size", "blocks").write.parquet(path)
    return groups.sparkSession.read.parquet(path)


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document.

    Two documents link when their sets of ``width``-word shingles share at
    least ``percent`` of their union. ``component_id`` is the smallest ``doc_id``
    that links lead to. ``doc_id`` is unique and not null; a null text or one
    without words links with nothing; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = -(-size // CHUNK_CHARS) or 1
    chunked = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("long").alias("chunk"),
    ).groupBy("chunk")
    counts = chunked.applyInPandas(_count(width, chunks), "table long, chunk long, keys binary, counts binary")
    answers = counts.groupBy("table").applyInPandas(_answer, "table long, chunk long, keys binary, totals binary")
    path = storage.join(folder, "sets")
    chunked.cogroup(answers.groupBy("chunk")).applyInPandas(
        _summaries(width, chunks, percent),
        "doc_id long, n_shingles long, set_digest binary, shingles binary, rare array<long>, parity binary",
    ).write.parquet(path)
    sets = spark.read.parquet(path)
    summaries = sets.select("doc_id", "n_shingles", "set_digest")

    # Equal sets: the smallest id stands for all.
    first = summaries.groupBy("set_digest").agg(F.min("doc_id").alias("doc"), F.min("n_shingles").alias("size"))
    first = first.where("size > 0")
    candidates = sets.where("rare is not null").withColumnRenamed("doc_id", "doc")
    rare = candidates.select("doc", F.explode("rare").alias("shingle")).join(first.select("doc"), "doc")
    pairs = rare.select("shingle", "doc").repartition("shingle").sortWithinPartitions("shingle", "doc").mapInArrow(
        _neighbours, "a long, b long"
    )
    # Groups of sets that may link.
    sizes = first.select("doc", "size")
    sized = _with_blocks(_groups(pairs), sizes, folder, "groups")
    large = sized.where("blocks > 1")
    if not large.isEmpty():
        large = candidates.select("doc", "rare", "parity").join(large.select("doc", "size"), "doc")
        regrouped = _with_blocks(_regrouped(large, percent, folder), sizes, folder, "regrouped")
        sized = sized.where("blocks = 1").unionByName(regrouped)
    sized = sized.withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
    path = storage.join(folder, "members")
    candidates.select("doc", "shingles").join(sized, "doc").write.parquet(path)
    members = spark.read.parquet(path)
    path = storage.join(folder, "links")
    members.groupBy("group", "block").applyInPandas(_search_block(percent), "a long, b long").write.parquet(path)
    links = spark.read.parquet(path)
    large = members.where("blocks > 1")
    if not large.isEmpty():
        links = links.unionByName(_links_between_blocks(large, links, percent, folder))

    found = connected_components(links, "a", "b").withColumnRenamed("node", "doc")
    classes = first.join(found, "doc", "left").select("set_digest", F.coalesce("component", "doc").alias("component"))
    return summaries.join(classes, "set_digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
