"""Stored layers: Parquet tables for bronze, silver and gold, and key upserts.

Silver and gold are rebuilt in full by the batch jobs. The incremental and
streaming jobs instead *upsert*: they write the new content of the partitions
that a change touches to a folder of its own, ``load=<id>``, and then add a small
version file that names the current folder of every partition. Readers take
the newest version, so a job that stops at any point leaves the state before it
whole, and earlier versions stay readable. :func:`superseded_loads` lists the
folders that no recent version needs, for the cluster's own clean-up.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import storage

MONTH_PARTITION = "month"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder to stage data in")
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work root for one run's outputs."""
    path = storage.join(work_root(spark), "barworks-runs", f"{label}-{uuid.uuid4().hex[:12]}")
    storage.mkdirs(spark, path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's reliable checkpoints at the work root when none is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(storage.join(work_root(spark), "rdd-checkpoints"))


def exists(spark: SparkSession, path: str) -> bool:
    """True when a layer has been written at ``path`` (data files or a stream's log)."""
    return any(not n.startswith((".", "_")) or n == "_spark_metadata" for n in storage.list_names(spark, path))


VERSIONS = "_versions"


def versions(spark: SparkSession, path: str) -> list[int]:
    """Versions of an upserted layer, the newest last; empty for other layers."""
    return [int(n) for n in storage.list_names(spark, storage.join(path, VERSIONS)) if n.isdigit()]


def _version(spark: SparkSession, path: str, version: int) -> dict:
    return json.loads(storage.read_text(spark, storage.join(path, VERSIONS, f"{version:010d}")))


def _partitions(spark: SparkSession, path: str, version: int | None = None) -> dict[str, str]:
    """The folder of every partition in a version, the newest by default; version 0 is empty."""
    version = (versions(spark, path) or [0])[-1] if version is None else version
    return _version(spark, path, version)["partitions"] if version else {}


def version_named(spark: SparkSession, path: str, name: str) -> int | None:
    """The version that an upsert named ``name`` made, if it has finished."""
    return next((v for v in reversed(versions(spark, path)) if _version(spark, path, v)["name"] == name), None)


def _read_partitions(spark: SparkSession, path: str, schema: T.StructType, partition: str, folders: dict[str, str]) -> DataFrame:
    """Rows of the given partitions, with the partition column as text."""
    full = T.StructType([f for f in schema.fields if f.name != partition] + [T.StructField(partition, T.StringType())])
    if not folders:
        return spark.createDataFrame([], full)
    paths = [storage.join(path, load, name) for name, load in sorted(folders.items())]
    return spark.read.option("basePath", path).schema(full).parquet(*paths).select(*full.fieldNames())


def read_layer(spark: SparkSession, path: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """A whole layer with exactly its schema's columns; a layer not written yet is empty.

    Partition columns of the storage layout are not part of the layer. ``version``
    gives an earlier state of an upserted layer.
    """
    folders = _partitions(spark, path, version)
    if folders:
        partition = next(iter(folders)).split("=", 1)[0]
        return _read_partitions(spark, path, schema, partition, folders).select(*schema.fieldNames())
    if versions(spark, path) or not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def superseded_loads(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Folders of an upserted layer that none of its last ``keep`` versions names."""
    known = versions(spark, path)[-keep:]
    needed = {load for version in known for load in _partitions(spark, path, version).values()}
    return [storage.join(path, n) for n in storage.list_names(spark, path) if n.startswith("load=") and n not in needed]


def overwrite_layer(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    """Replace a layer in full and return how many rows were written.

    The count is observed during the write itself, so the plan runs once.
    """
    seen = Observation("rows")
    observed = df.observe(seen, F.count(F.lit(1)).alias("n"))
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(seen.get["n"])


def upsert_partitions(
    updates: DataFrame,
    path: str,
    schema: T.StructType,
    merge,
    partition: str = MONTH_PARTITION,
    touched: DataFrame | None = None,
    name: str | None = None,
) -> DataFrame:
    """Merge ``updates`` into a layer kept in partitions of ``partition``; returns the new rows of those touched.

    Only the partitions named in ``touched`` (by default those of ``updates``) are read and written anew.
    ``merge(existing_rows, updates)`` returns their new content (both inputs carry ``schema`` plus the
    partition column). A partition left without rows leaves the layer. ``name`` is kept with the new version.
    """
    spark = updates.sparkSession
    columns = list(dict.fromkeys([*schema.fieldNames(), partition]))
    updates = updates.withColumn(partition, F.col(partition).cast("string")).select(*columns)
    # One value for each partition that is about to be written anew.
    values = [r[0] for r in (updates if touched is None else touched).select(F.col(partition).cast("string")).distinct().collect()]
    names = {f"{partition}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values}
    folders = _partitions(spark, path)
    if not folders and any(not n.startswith((".", "_", "load=")) for n in storage.list_names(spark, path)):
        raise ValueError(f"{path} was written in full; upserts need a folder of their own")
    existing = _read_partitions(spark, path, schema, partition, {n: f for n, f in folders.items() if n in names})
    load = f"load={uuid.uuid4().hex}"
    (
        merge(existing.select(*columns), updates)
        .select(*columns)
        .hint("rebalance", partition)  # AQE coalesces small output partitions and splits skewed ones
        .write.partitionBy(partition)
        .parquet(storage.join(path, load))
    )
    written = {n: load for n in storage.list_names(spark, storage.join(path, load)) if n.startswith(f"{partition}=")}
    folders = {**{n: f for n, f in folders.items() if n not in names}, **written}
    version = (versions(spark, path) or [0])[-1] + 1
    storage.mkdirs(spark, storage.join(path, VERSIONS))
    storage.write_text(spark, storage.join(path, VERSIONS, f"{version:010d}"), json.dumps({"name": name, "partitions": folders}))
    return _read_partitions(spark, path, schema, partition, written)


def replace_keys(keys: tuple[str, ...], changed: DataFrame | None = None):
    """A merge that replaces the rows of the ``changed`` keys (by default those of the updates) with the updates."""

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        own = (updates if changed is None else changed).select(*[F.col(k).alias(f"_{k}") for k in keys])
        kept = existing.join(own, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_anti")
        return kept.unionByName(updates)

    return merge
