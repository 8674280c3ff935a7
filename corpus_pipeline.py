"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. All but the last
return documents; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm import line_classifier, line_dedup, near_duplicates, packing, quality_rules
from barworks.llm.queries import held_out
from barworks.llm.tokens import default_tokenizer
from barworks.sources import storage
from barworks.sources.layers import new_run_dir


def _quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out short, repetitive and incompressible documents."""
    return quality_rules.keep_quality(docs)


def _quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier takes for bad, learned from ``labels``."""
    labels = spark.read.parquet(storage.join(sf_dir, "labels.parquet"))
    model = line_classifier.train(docs, labels.where(~held_out()))
    return line_classifier.score_quality(docs, model).where(F.col("score") >= line_classifier.GOOD).select(docs.columns)


def _line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts; documents left without a word go."""
    kept = line_dedup.dedup_lines(docs).where("n_dropped = 0 or text rlike '[^ \\\\t\\\\n\\\\x0B\\\\f\\\\r]'")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def _near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    classes = near_duplicates.near_duplicate_components(docs)
    copies = classes.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def _packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences."""
    return packing.pack_texts(docs, default_tokenizer(), end_id=1)


STAGES = [
    ("quality rules", _quality_rules),
    ("quality classifier", _quality_classifier),
    ("line dedup", _line_dedup),
    ("n-gram Jaccard join", _near_duplicates),
    ("packing", _packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(storage.join(sf_dir, "documents.parquet"))
    folder = new_run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = storage.join(folder, f"stage-{i}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
