"""Exact duplicates of whole texts, batch by batch against an immutable snapshot.

A snapshot is a folder that is written once and never changed:

* ``entries``: one row for each distinct text so far, with its digest, the
  document that stays and the number of documents;
* ``filters``: a static filter over the digests of each bucket of entries;
* ``texts``: the folders that hold the texts themselves, one for each batch, so
  that a new snapshot does not copy the texts of the earlier ones.

A new batch is first grouped among itself. The filters screen the groups'
digests; most new texts end there. The rest join the stored texts of their
digest and their bytes are compared. The result is the next snapshot.

Texts are equal when they are identical without white space. Of equal texts
the longest original stays, then the smallest ``doc_id``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import storage
from . import fuse_filter

WHITE_SPACE = " \t\n\v\f\r"
# Digests whose filter one task builds, and digests that one task screens.
BUCKET_ROWS = 500_000


def squeezed(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as 32 bytes."""
    return F.unhex(F.sha2(squeezed(text), 256))


def _best(length: Column, doc_id: Column) -> Column:
    """Orders documents by length, then by smallest id; the greatest stays."""
    return F.struct(length.alias("length"), (-doc_id).alias("minus_id"))


def group_batch(docs: DataFrame) -> DataFrame:
    """One row for each distinct text of a batch; copies collapse before the shuffle."""
    return (
        docs.select(
            text_digest(F.col("text")).alias("digest"),
            squeezed(F.col("text")).alias("body"),
            _best(F.length(F.coalesce("text", F.lit(""))), F.col("doc_id").cast("long")).alias("best"),
        )
        .groupBy("digest", "body")
        .agg(F.max("best").alias("best"), F.count(F.lit(1)).alias("size"))
        .withColumn("check", F.xxhash64("body"))
    )


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(d[:8]) for d in digests), "<u8")


def _write_snapshot(entries: DataFrame, texts: list[str], path: str) -> None:
    """Write ``digest, check, best, size`` rows, their filters and the folders of their texts."""
    spark = entries.sparkSession
    entries.select("digest", "check", "best", "size").write.parquet(storage.join(path, "entries"))
    spark.createDataFrame([(folder,) for folder in texts], "folder string").write.parquet(storage.join(path, "texts"))
    stored = spark.read.parquet(storage.join(path, "entries")).select("digest")
    buckets = -(-stored.count() // BUCKET_ROWS) or 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": rows["bucket"][:1], "filter": [fuse_filter.build(_keys(rows["digest"]))]})

    (
        stored.withColumn("bucket", _bucket(buckets))
        .groupBy("bucket")
        .applyInPandas(build, "bucket int, filter binary")
        .withColumn("buckets", F.lit(buckets))
        .write.parquet(storage.join(path, "filters"))
    )


def screen(groups: DataFrame, path: str) -> DataFrame:
    """``digest, seen`` for each group: false is certain, true still has to be compared."""
    filters = groups.sparkSession.read.parquet(storage.join(path, "filters"))
    known = filters.select("buckets").first()
    if known is None:
        return groups.select("digest", F.lit(False).alias("seen"))
    # A batch may be larger than the snapshot: as many tasks share a filter as it takes.
    shares = -(-groups.count() // (BUCKET_ROWS * known.buckets)) or 1
    incoming = groups.select(
        "digest",
        _bucket(known.buckets).alias("bucket"),
        F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(shares)).cast("int").alias("share"),
    )
    filters = filters.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

    def check(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        own = found["filter"].iloc[0] if len(found) else b""
        return pd.DataFrame({"digest": rows["digest"], "seen": fuse_filter.contains(bytes(own), _keys(rows["digest"]))})

    return (
        incoming.groupBy("bucket", "share")
        .cogroup(filters.groupBy("bucket", "share"))
        .applyInPandas(check, "digest binary, seen boolean")
    )


def first_snapshot(docs: DataFrame, path: str) -> None:
    """Write the snapshot of a first batch of ``doc_id, text`` rows."""
    staged = storage.join(path, "batch")
    group_batch(docs).write.parquet(staged)
    _write_snapshot(docs.sparkSession.read.parquet(staged), [staged], path)


def add_batch(docs: DataFrame, path: str, next_path: str) -> None:
    """Merge a batch of ``doc_id, text`` rows into the snapshot at ``path`` as a new one."""
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(storage.join(next_path, name))
        return spark.read.parquet(storage.join(next_path, name))

    groups = stored(group_batch(docs), "batch")
    seen = stored(screen(groups, path).where("seen").select("digest").distinct(), "seen")
    folders = [r.folder for r in spark.read.parquet(storage.join(path, "texts")).collect()]  # one for each batch
    texts = spark.read.parquet(*folders).select("digest", "body").join(seen, "digest", "left_semi")
    # Equal digests and equal bytes: the stored entry takes the batch's documents in.
    known = stored(
        groups.join(seen, "digest", "left_semi")
        .join(texts, ["digest", "body"], "left_semi")
        .select("digest", "check", F.col("best").alias("new_best"), F.col("size").alias("new_size")),
        "known",
    )
    merged = spark.read.parquet(storage.join(path, "entries")).join(known, ["digest", "check"], "left").select(
        "digest",
        "check",
        F.greatest("best", "new_best").alias("best"),
        (F.col("size") + F.coalesce("new_size", F.lit(0))).alias("size"),
    )
    added = groups.select("digest", "check", "best", "size").join(known, ["digest", "check"], "left_anti")
    _write_snapshot(merged.unionByName(added), [*folders, storage.join(next_path, "batch")], next_path)


def label_documents(docs: DataFrame, path: str) -> DataFrame:
    """Each document's class in a snapshot: ``doc_id, digest, keep_id, group_size, kept``."""
    entries = docs.sparkSession.read.parquet(storage.join(path, "entries"))
    classes = entries.select(
        "digest", "check", (-F.col("best.minus_id")).alias("keep_id"), F.col("size").alias("group_size")
    )
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_digest(F.col("text")).alias("digest"),
        F.xxhash64(squeezed(F.col("text"))).alias("check"),
    )
    return rows.join(classes, ["digest", "check"]).select(
        "doc_id", "digest", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept")
    )


def dedup_in_batches(batches: list[DataFrame], path: str) -> DataFrame:
    """Label the documents of all batches after taking them in one after another.

    ``doc_id`` is unique and not null; a null text counts as empty; other columns are ignored.
    """
    first, *rest = batches
    now = storage.join(path, "snapshot-0")
    first_snapshot(first, now)
    for i, batch in enumerate(rest, 1):
        after = storage.join(path, f"snapshot-{i}")
        add_batch(batch, now, after)
        now = after
    docs = first.select("doc_id", "text")
    for batch in rest:
        docs = docs.unionByName(batch.select("doc_id", "text"))
    return label_documents(docs, now)
