"""Near duplicates by SimHash fingerprints that differ in few bits, found through anchor points.

A document's 64-bit fingerprint has the bits that most of its shingles' hashes have, so
similar texts get fingerprints with few differing bits. All pairs within a distance are found like this:

1. The fingerprint is cut into segments that each take a share of the distance, so that two
   linked fingerprints keep to the share in one segment at least. With a distance of 4 the
   shares are 1, 1 and 0, as no pair can exceed all three.
2. Anchors are the words of a covering code: every value of a segment is within the code's
   radius of one, its home. The code is a Hamming code over 15 bits, with radius 1, and the
   other bits as they are. A segment with share 0 needs no neighbours: all its values are anchors.
3. A fingerprint goes to every anchor within the radius plus the share. So it meets all that
   it links to at their home anchors, and only a home's own fingerprints are compared there
   with all that came.

Equal fingerprints are one from the start. A crowded anchor is dealt into cells that hold a bounded
number of rows, and a group of fingerprints that are all alike gives a few links, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import storage
from ..sources.layers import new_run_dir
from .components import connected_components
from .tokens import text_bytes

SEED = 42
CODE_BITS = 15  # length of the Hamming code; its check has 4 bits
RADIUS = 1
CELL_ROWS = 20_000  # rows of an anchor that are compared in one go
PAIRS = 2_000_000  # comparisons made together
COUNTED = 50_000  # hashes whose bits are counted together


def fingerprint(text: bytes, width: int = 4) -> int:
    """The bits set in over half of the XXH64 hashes of a text's runs of ``width`` words, repeats included.

    Words are parted by ASCII white space, with A-Z in lower case. Fewer words are one run; none give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(width, len(words)) - 1 :]
    runs = map(joined.__getitem__, map(slice, starts[: len(last)].tolist(), last.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), "<u8", len(last))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), COUNTED):
        bits = np.unpackbits(hashes[start : start + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(width: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, width) for t in text_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return task


def segments(distance: int) -> list[tuple[int, int, int]]:
    """First bit, number of bits and share of ``distance`` for each segment."""
    shares = [1] * ((distance + 1) // 2) + [0] * ((distance + 1) % 2)
    bounds = [64 * i // len(shares) for i in range(len(shares) + 1)]
    return [(a, b - a, share) for a, b, share in zip(bounds, bounds[1:], shares)]


@lru_cache
def _checks() -> np.ndarray:
    """The check of each value of the code's bits; it is 0 for words of the code."""
    values, check = np.arange(1 << CODE_BITS), np.zeros(1 << CODE_BITS, np.int64)
    for bit in range(CODE_BITS):
        check ^= ((values >> bit) & 1) * (bit + 1)
    return check


@lru_cache
def _steps(bits: int, reach: int) -> list[np.ndarray]:
    """For each check, the changes of up to ``reach`` bits that lead to an anchor, the nearest first."""
    found: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for changed in range(reach + 1):
        for places in combinations(range(bits), changed):
            change = sum(1 << p for p in places)
            found[_checks()[change & ((1 << CODE_BITS) - 1)]].append(change)
    return [np.array(own, np.uint64) for own in found]


def anchors(prints: np.ndarray, first: int, bits: int, share: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors that fingerprints go to in a segment: the fingerprint's place, the anchor, and whether it's home."""
    own = (prints >> np.uint64(first)) & np.uint64((1 << bits) - 1)
    if not share or bits < CODE_BITS:  # every value is an anchor
        changes = _steps(CODE_BITS, 0)[:1] if not share else [np.array([0, *(1 << b for b in range(bits))], np.uint64)]
        check = np.zeros(len(own), np.int64)
    else:
        changes, check = _steps(bits, RADIUS + share), _checks()[own & np.uint64((1 << CODE_BITS) - 1)]
    parts = []
    for value, change in enumerate(changes):
        at = np.flatnonzero(check == value)
        home = np.tile(np.arange(len(change)) == 0, len(at))
        parts.append((np.repeat(at, len(change)), (own[at][:, None] ^ change).ravel(), home))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _replicate(distance: int):
    """A row for each segment and anchor that a fingerprint goes to."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, prints = (batch.column(i).to_numpy() for i in (0, 1))
            for number, segment in enumerate(segments(distance)):
                at, anchor, home = anchors(prints.view(np.uint64), *segment)
                columns = [np.full(len(at), number, np.int32), anchor.view(np.int64), docs[at], prints[at], home]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["segment", "anchor", "doc", "bits", "home"])

    return task


def join_alike(docs: np.ndarray, prints: np.ndarray, home: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect each home fingerprint with all within ``distance``, without those that close a circle."""
    label, out = np.arange(len(docs)), []
    for i in np.flatnonzero(home):
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= distance)
        labels, at = np.unique(label[near], return_index=True)
        if len(labels) > 1:
            out += [(int(docs[i]), int(docs[near[j]])) for j, own in zip(at, labels) if own != label[i]]
            label[np.isin(label, labels)] = labels[0]
    return out


def _compare(docs: np.ndarray, prints: np.ndarray, home: np.ndarray, starts: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within the groups of rows that begin at ``starts``."""
    sizes = np.diff([*starts, len(docs)])
    homes = np.add.reduceat(home.astype(np.int64), starts)
    work, out = homes * sizes, []
    small = work <= PAIRS
    for g in np.flatnonzero(~small):
        own = slice(starts[g], starts[g] + sizes[g])
        out += join_alike(docs[own], prints[own], home[own], distance)
    group = np.repeat(np.arange(len(starts)), sizes)
    rows = np.flatnonzero(home & small[group] & (sizes[group] > 1))
    batch = np.cumsum(sizes[group[rows]]) // PAIRS
    for own in np.split(rows, np.flatnonzero(np.diff(batch)) + 1):
        others = sizes[group[own]]
        a = np.repeat(own, others)
        b = np.arange(len(a)) - np.repeat(np.cumsum(others) - others, others) + np.repeat(starts[group[own]], others)
        linked = (np.bitwise_count(prints[a] ^ prints[b]) <= distance) & (a != b)
        a, b = a[linked], b[linked]
        links = np.bincount(group[a], minlength=len(starts))
        crowded = links > 2 * sizes
        out += zip(docs[a[~crowded[group[a]]]].tolist(), docs[b[~crowded[group[a]]]].tolist())
        for g in np.flatnonzero(crowded):
            near = np.unique(np.concatenate([a[group[a] == g], b[group[a] == g]]))
            out += join_alike(docs[near], prints[near], np.isin(near, own), distance)
    return out


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Rows in order of their first ``keys`` columns, cut only between groups, and where each group begins."""
    held = None
    for batch in batches:
        rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(batch.num_columns)]
        rows = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
        if not len(rows[0]):
            continue
        begins = np.concatenate([[True], np.any([key[1:] != key[:-1] for key in rows[:keys]], axis=0)])
        starts = np.flatnonzero(begins)
        if len(starts) > 1:
            yield [column[: starts[-1]] for column in rows], starts[:-1]
        held = [column[starts[-1] :] for column in rows]
    if held is not None:
        yield held, np.zeros(1, np.int64)


def _links(distance: int):
    """Links among the rows of a task."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (*_, docs, prints, home), starts in _whole_groups(batches, 4):
            found = np.array(_compare(docs, prints.view(np.uint64), home, starts, distance), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return task


def _cells(rows: DataFrame) -> DataFrame:
    """Deal the rows of crowded anchors into cells, in which a part of the homes meets a part of all rows."""
    counts = rows.groupBy("segment", "anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CELL_ROWS)
    crowded = counts.select("segment", "anchor", F.ceil(2 * F.col("n") / CELL_ROWS).cast("int").alias("parts"))
    dealt = rows.join(crowded, ["segment", "anchor"], "left")
    alone = dealt.where("parts is null").withColumns({"part": F.lit(0), "other": F.lit(0)})
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    many = dealt.where("parts is not null")
    homes = many.where("home").withColumn("part", own).withColumn("other", each)
    guests = many.withColumn("other", own).withColumn("part", each).withColumn("home", F.lit(False))
    columns = ["segment", "anchor", "part", "other", "doc", "bits", "home"]
    return alone.select(columns).unionByName(homes.select(columns)).unionByName(guests.select(columns))


def simhash_components(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each document.

    Two documents link when their fingerprints (see :func:`fingerprint`) differ in at most ``distance``
    bits. ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own included.
    ``fingerprint`` is in hexadecimal digits. A null text counts as empty; texts without words have fingerprint 0 and
    link like others. Repeated rows are returned each; a row without ``doc_id`` has no component. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "simhash")
    path = storage.join(folder, "fingerprints")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    texts.mapInArrow(_fingerprints(width), "doc_id long, bits long").write.parquet(path)
    prints = spark.read.parquet(path)

    # Of equal fingerprints, the smallest id stands for all.
    first = prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("doc"))
    rows = first.select("doc", "bits").mapInArrow(
        _replicate(distance), "segment int, anchor long, doc long, bits long, home boolean"
    )
    groups = ["segment", "anchor", "part", "other"]
    found = _cells(rows).repartition(*groups).sortWithinPartitions(*groups).mapInArrow(_links(distance), "a long, b long")
    components = connected_components(found, "a", "b").withColumnRenamed("node", "doc")
    classes = first.join(components, "doc", "left").select("bits", F.coalesce("component", "doc").alias("component_id"))
    return prints.join(classes, "bits", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
