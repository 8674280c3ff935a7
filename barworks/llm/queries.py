"""Named corpus queries over a folder of tables (``<dir>/<table>.parquet``).

Each function takes ``(spark, tables_dir)``, applies one operator of this
package to a whole table and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import storage
from ..sources.layers import new_run_dir
from . import (
    exact_dedup,
    language_model,
    lexical_search,
    line_classifier,
    line_dedup,
    near_duplicates,
    packing,
    pieces,
    quality_rules,
    simhash,
    token_files,
    url_filters,
    whitening,
)
from .tokens import default_tokenizer


# Whole domains and sections to block, with exceptions.
URL_RULES = (
    url_filters.Rule("net", "/", "block"),
    url_filters.Rule("example.net", "/en/", "allow"),
    url_filters.Rule("example.com", "/de/", "block"),
    url_filters.Rule("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.join(tables_dir, f"{name}.parquet"))


def exact_text_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts.

    The documents arrive in two batches, split by a hash of their ids: the
    first makes the snapshot, the second is screened against it.
    """
    docs = _table(spark, tables_dir, "documents")
    half = F.xxhash64("doc_id") < 0
    classes = exact_dedup.dedup_in_batches([docs.where(half), docs.where(~half)], new_run_dir(spark, "exact-dedup"))
    return classes.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of near duplicates: 3-word shingles, Jaccard 0.9 or more."""
    return near_duplicates.near_duplicate_components(_table(spark, tables_dir, "documents"), width=3, percent=90)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each document ending with id 1."""
    packed = packing.pack_texts(_table(spark, tables_dir, "documents"), default_tokenizer(), end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts, compression figures and the verdict for every document."""
    return quality_rules.judge_quality(_table(spark, tables_dir, "documents"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files, each ending with id 2, and read back."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, default_tokenizer(), end_id=2)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one but for a word."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict for every page."""
    pages = _table(spark, tables_dir, "pages")
    return url_filters.judge_urls(pages.select("page_id", "url"), url_filters.page_links(pages), URL_RULES)


def sentencepiece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding gives the text back."""
    return pieces.encode_pieces(_table(spark, tables_dir, "documents"), pieces.default_model())


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's stupid-backoff score under the counts of words, pairs and triples in all others."""
    return language_model.score_documents(_table(spark, tables_dir, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of documents that no classifier learns from, for measuring it."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality from 0 to 1, learned from ``labels`` without the held-out fifth."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = line_classifier.train(docs, _table(spark, tables_dir, "labels").where(~held_out()))
    return line_classifier.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= line_classifier.GOOD).cast("int").alias("predicted")
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's whitened projections on the 16 main directions."""
    return whitening.whiten_embeddings(_table(spark, tables_dir, "embeddings"))


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, with its component of fingerprints that differ in 4 bits or fewer."""
    return simhash.simhash_components(_table(spark, tables_dir, "documents"))
