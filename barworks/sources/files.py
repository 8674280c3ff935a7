"""Input tables and file formats: the CSV history, landed responses, snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..functions.values import utc_now
from ..schemas import API_RESPONSE, CSV_TEXT, HISTORY_COLUMNS, TOPIC_RECORD
from . import storage


class Tables:
    """Named input tables stored as Parquet under one folder (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return storage.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def price_messages(self) -> DataFrame:
        return self.read("price_messages").select(*TOPIC_RECORD.fieldNames())

    def dead_letters(self) -> DataFrame:
        return self.read("dead_letters").select(*TOPIC_RECORD.fieldNames())

    def bar_csv(self) -> DataFrame:
        return self.read("bar_csv")

    def api_responses(self) -> DataFrame:
        return self.read("api_responses").select(*API_RESPONSE.fieldNames())


# CSV as most tools write it: a quote within quotes is doubled, white space counts.
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# What an empty text in quotes reads as, unlike an empty cell.
_EMPTY = "\x00"
# In a snapshot's folder when a ticker holds a line break. Such files can't be split among tasks.
_LINE_BREAKS = "_LINE_BREAKS"
# In a snapshot's folder: how many rows it holds.
_ROWS = "_ROWS"


def _read_csv(spark: SparkSession, paths, line_breaks: bool = False, *more) -> DataFrame:
    """Headed CSV with every cell as text, and ``more`` columns of the file source."""
    reader = spark.read.options(**_CSV, inferSchema=False, enforceSchema=False, emptyValue=_EMPTY, multiLine=line_breaks)
    rows = reader.csv(paths)

    def cell(name: str):
        text = F.col(f"`{name}`")
        return F.when(text == _EMPTY, "" if name == "symbol" else None).otherwise(text).alias(name)

    return rows.select(*map(cell, rows.columns), *more)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with every cell as text, columns bound by header name.

    Extra columns are kept; an empty cell is null, but an empty ticker in quotes is empty text. Fails if the path is
    missing, or if the headers of several files differ; see :func:`read_csv_files` for those.
    """
    return _read_csv(spark, path, storage.exists(spark, storage.join(path, _LINE_BREAKS)))


def read_csv_files(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """Headed CSV files as one DataFrame for each distinct header, with a ``file`` column."""
    by_header: dict[str, list[str]] = {}
    for path in paths:
        by_header.setdefault(storage.first_line(spark, path), []).append(path)
    return [_read_csv(spark, own, False, F.col("_metadata.file_path").alias("file")) for own in by_header.values()]


def read_history_text(spark: SparkSession, path: str | None) -> DataFrame:
    """The CSV history as text; a missing or empty history is an empty table."""
    if path is None:
        return spark.createDataFrame([], CSV_TEXT)
    try:
        df = read_csv_text(spark, path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], CSV_TEXT)
        raise
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in CSV_TEXT.fieldNames()])


def write_history_snapshot(history: DataFrame, root: str, label: str | None = None) -> tuple[str, int]:
    """Write the history as a new headed CSV snapshot, sorted by symbol then date.

    A snapshot's name starts with the time, so the newest is the last by name.
    Snapshots are never rewritten in place: each is written to a folder of its own, which gets
    its name under ``root`` once it is complete. Returns the snapshot path and the rows written (observed above
    the sort, whose sampling pass would otherwise be counted too).
    """
    spark = history.sparkSession
    name = "-".join([utc_now().strftime("%Y%m%dT%H%M%S.%fZ"), *([label] if label else [])])
    path, staged = storage.join(root, f"snapshot={name}"), storage.join(root, f"_staged-{uuid.uuid4().hex}")
    seen = Observation(f"history-{name}")
    (
        history.select(*HISTORY_COLUMNS)
        .orderBy("symbol", "date", *[c for c in HISTORY_COLUMNS if c not in ("symbol", "date")])  # splits undated rows too
        .observe(seen, F.count(F.lit(1)).alias("n"), F.count_if(F.col("symbol").rlike("[\\r\\n]")).alias("broken"))
        .write.options(**_CSV, dateFormat="yyyy-MM-dd")
        .csv(staged)
    )
    storage.write_text(spark, storage.join(staged, _ROWS), str(seen.get["n"]))
    if seen.get["broken"]:
        storage.write_text(spark, storage.join(staged, _LINE_BREAKS), "")
    storage.rename(spark, staged, path)
    return path, int(seen.get["n"])


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest complete snapshot under ``root``, or None."""
    done = [
        n for n in storage.list_names(spark, root)
        if n.startswith("snapshot=") and storage.exists(spark, storage.join(root, n, "_SUCCESS"))
    ]
    return storage.join(root, done[-1]) if done else None


def snapshot_rows(spark: SparkSession, path: str) -> int | None:
    """How many rows a history snapshot holds, or None for other files."""
    note = storage.join(path, _ROWS)
    return int(storage.read_text(spark, note)) if storage.exists(spark, note) else None


def read_landed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses landed as one file each under ``symbol=<X>/`` folders, ``X`` being the URL-encoded ticker requested.

    A file, or a folder that holds it alone, may be named after the fetch time (UTC) and id, like
    ``20260102T030405.000006Z-17``. Otherwise the time is that of the file's modification, and the id a hash of its path.
    """

    def decoded(text):
        return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))  # a plus sign stands for itself

    raw = spark.read.text(storage.join(root, "symbol=*", "*"), wholetext=True)
    path, stamp = F.col("_metadata.file_path"), r"/[^/]*?(\d{8}T\d{6}\.\d{6})Z-(\d+)(?:[./]|$)"
    folder = decoded(F.regexp_extract(path, r"symbol=([^/]+)/", 1))
    time, number = (F.regexp_extract(path, stamp, i) for i in (1, 2))
    return raw.select(
        F.when(number != "", number.cast("long")).otherwise(F.xxhash64(path)).alias("response_id"),
        F.coalesce(decoded(folder), folder).alias("symbol"),
        F.when(time != "", F.to_timestamp(F.concat(time, F.lit("+00:00")), "yyyyMMdd'T'HHmmss.SSSSSSXXX"))
        .otherwise(F.col("_metadata.file_modification_time")).alias("fetched_at"),
        F.col("value").alias("body"),
    )
