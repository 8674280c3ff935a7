"""Quality rules: word and line counts, and compression bands.

Text that compresses far better than prose repeats itself; text that hardly
compresses is noise such as encoded binaries. How well prose compresses depends
on its length, so each band holds from a number of bytes up. A document is
judged as a whole and, when it is longer than a chunk, by chunks that cover all
of it, which finds a repetitive or incompressible part that the rest would hide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import text_bytes

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character
RULES_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, n_chunks long, n_bad_chunks long, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class Band:
    """From ``size`` bytes up, the compressed share that prose keeps within."""

    size: int
    low: float
    high: float


# Below the first band a text is too short to tell. The lower limits lie just below what prose of the languages
# that use Latin letters reaches, even with few different words; text that repeats phrases compresses better.
# The upper limits lie between prose and noise: base64 from 192 bytes up, and random letters from 1024 bytes up.
# Shorter random letters compress as well as prose does.
BANDS = (
    Band(128, 0.5, 0.95),
    Band(192, 0.5, 0.9),
    Band(256, 0.57, 0.84),
    Band(384, 0.535, 0.79),
    Band(512, 0.518, 0.74),
    Band(768, 0.5, 0.67),
    Band(1024, 0.482, 0.605),
    Band(1536, 0.46, 0.59),
    Band(2048, 0.455, 0.57),
    Band(3072, 0.444, 0.57),
    Band(4096, 0.42, 0.55),
    Band(8192, 0.408, 0.55),
    Band(12288, 0.385, 0.55),
    Band(16384, 0.375, 0.5),
    Band(20480, 0.35, 0.5),
    Band(32768, 0.32, 0.5),
)


def band(size: int, bands: Sequence[Band] = BANDS) -> Band | None:
    """The band that holds for a text of ``size`` bytes."""
    return next((b for b in reversed(bands) if size >= b.size), None)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, covered = 0, 0  # words before ``covered`` are counted already
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def compression(
    compressor: zstandard.ZstdCompressor, text: bytes, chunk_bytes: int, bands: Sequence[Band]
) -> tuple[float | None, int, int, bool]:
    """The whole text's ratio, its chunks, those out of their band, and whether the text is out.

    The last chunk ends with the text, so it may overlap the one before.
    """
    if not text:
        return None, 0, 0, False
    ratio = len(compressor.compress(text)) / len(text)
    limits = band(len(text), bands)
    out = limits is not None and not limits.low <= ratio <= limits.high
    chunks = [*range(0, len(text) - chunk_bytes, chunk_bytes), len(text) - chunk_bytes] if len(text) > chunk_bytes else []
    limits = band(chunk_bytes, bands)
    bad = 0
    if limits:
        bad = sum(
            not limits.low * chunk_bytes <= len(compressor.compress(text[i : i + chunk_bytes])) <= limits.high * chunk_bytes
            for i in chunks
        )
    return ratio, len(chunks), bad, out


@dataclass(frozen=True)
class Rules:
    """What a document has to satisfy; see ``judge_quality``."""

    min_words: int = 50
    max_repeated: float = 0.5
    bands: Sequence[Band] = BANDS
    chunk_bytes: int = 1024
    max_bad_chunks: float = 0.25

    def judge(self, texts: list[bytes]) -> list[pa.Array]:
        """The columns of ``RULES_SCHEMA`` for UTF-8 texts."""
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
        rows = []
        for text in texts:
            counts = text_counts(text)
            ratio, chunks, bad, out = compression(compressor, text, self.chunk_bytes, self.bands)
            failed = counts[0] < self.min_words or counts[4] > self.max_repeated * counts[0]
            kept = not failed and not out and bad <= self.max_bad_chunks * chunks
            rows.append((*counts, ratio, chunks, bad, failed, kept))
        types = [pa.int64()] * 5 + [pa.float64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
        return [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types)]


def judge_quality(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Counts and verdict for each document, by ``doc_id``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than a share of ``max_repeated`` of their words in repeated windows.
    ``kept`` is false for those, for texts out of their band and for texts with
    more than ``max_bad_chunks`` of their chunks out. A null text has no words.
    Other columns are ignored; repeated rows are judged each.
    """
    names = [field.split()[0] for field in RULES_SCHEMA.split(", ")]

    def judge(batches):
        for batch in batches:
            found = rules.judge(text_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], names=["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        judge, f"doc_id long, {RULES_SCHEMA}"
    )


def keep_quality(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` the rules keep."""
    at = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            yield batch.filter(rules.judge(text_bytes(batch.column(at).cast(pa.large_binary())))[-1])

    return docs.mapInArrow(keep, docs.schema)
