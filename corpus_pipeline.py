"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with their columns; the last returns the packed pieces instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import decontamination, quality, queries, simhash, toxicity
from staylens.sources import read_table
from staylens.sources.tables import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are probably bad by the learned vote of the quality rules."""
    return quality.keep_good_documents(docs)


def toxicity_filter(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that score as toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts and packs the documents' tokens into training sequences."""
    return queries.packed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity_filter),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to the documents; each but the last is written to the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, tables_dir)
