"""Token files: flat unsigned ids, 64-bit document offsets, memory-mapped reads.

A corpus is a folder with three files for each part and one index:

* ``part-00000.ids``: the ids of the part's documents, one after another, as
  little-endian unsigned integers (16 bits when the vocabulary allows, else 32);
* ``part-00000.offsets``: where each document starts in the part, and the end,
  as little-endian 64-bit integers;
* ``part-00000.docs``: the documents' ids, as little-endian 64-bit integers;
* ``index.json``: the width of an id and each part's documents and tokens.

Parts follow the order of document ids. A token's position in the corpus is its
position in the part plus the part's base, the sum of the parts before it.

Each task writes its part under a name of its own and then renames it, so a
repeated task leaves the same files.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import storage
from .tokens import text_bytes, text_encoder

READ_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def _store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path and the path in it; ``file:`` paths are local."""
    if "://" not in path or path.startswith("file:"):
        return pafs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return pafs.FileSystem.from_uri(path)


def _name(part: int, kind: str) -> str:
    return f"part-{part:05d}.{kind}"


def _write_part(path: str, tokenizer: str, end_id: int):
    def write(batches):
        context = TaskContext.get()
        part, attempt = context.partitionId(), context.taskAttemptId()
        fs, root = _store(path)
        fs.create_dir(root, recursive=True)
        encoder = text_encoder(tokenizer)
        dtype = np.dtype("<u4" if end_id >> 16 else encoder.dtype)
        end = np.array([end_id], dtype).tobytes()
        offsets, docs = [0], []
        temporary = {k: f"{root}/.{_name(part, k)}-{attempt}" for k in ("ids", "offsets", "docs")}
        with fs.open_output_stream(temporary["ids"]) as out:
            for batch in batches:
                docs += batch.column("doc_id").to_pylist()
                for ids in encoder.encode(text_bytes(batch.column("text"))):
                    own = np.frombuffer(ids, encoder.dtype).astype(dtype, copy=False)
                    out.write(own.tobytes() + end)
                    offsets.append(offsets[-1] + len(own) + 1)
        for kind, values in (("offsets", offsets), ("docs", docs)):
            with fs.open_output_stream(temporary[kind]) as out:
                out.write(np.array(values, "<i8").tobytes())
        for kind, name in temporary.items():
            fs.move(name, f"{root}/{_name(part, kind)}")
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "docs": [len(docs)], "tokens": [offsets[-1]], "dtype": [dtype.str]}
        )

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``doc_id, text`` rows in ascending ``doc_id`` order into a new folder.

    A null text counts as empty; each document ends with ``end_id``. Other
    columns are ignored. Rows that share a ``doc_id`` follow in order of text.
    """
    spark = docs.sparkSession
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    parts = ordered.mapInArrow(
        _write_part(path, tokenizer, end_id), "part int, docs long, tokens long, dtype string"
    ).collect()  # one row for each part
    dtype = next((p.dtype for p in parts), "<u4")  # the same for all
    index = {"dtype": dtype, "parts": [[p.part, p.docs, p.tokens] for p in sorted(parts)]}
    storage.write_text(spark, storage.join(path, "index.json"), json.dumps(index))


def _mapped(fs: pafs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's values: mapped into memory when it is local, else read."""
    if not fs.get_file_info(path).size:
        return np.empty(0, dtype)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with fs.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype)


def _read_parts(path: str, dtype: str, parts: list[list[int]], rows: int = 1000):
    bases = np.concatenate([[0], np.cumsum([p[2] for p in parts], dtype=np.int64)])

    def read(batches):
        fs, root = _store(path)
        for i in (i for batch in batches for i in batch.column(0).to_pylist()):
            ids, offsets, docs = (
                _mapped(fs, os.path.join(root, _name(parts[i][0], kind)), t)
                for kind, t in (("ids", dtype), ("offsets", "<i8"), ("docs", "<i8"))
            )
            for at in range(0, len(docs), rows):
                starts = np.asarray(offsets[at : at + rows + 1])
                own = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.asarray(docs[at : at + rows])),
                        pa.array(starts[:-1] + bases[i]),
                        pa.array(np.diff(starts)),
                        pa.array(own, pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return read


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document: where it starts in the corpus and its ids.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    index = json.loads(storage.read_text(spark, storage.join(path, "index.json")))
    n = len(index["parts"])
    return spark.range(0, n, 1, max(n, 1)).mapInArrow(
        _read_parts(path, index["dtype"], index["parts"]), READ_SCHEMA
    )
