"""From raw documents to packed training sequences, in five stages.

Every stage but the last takes and returns a table with the columns of
``documents``. Each is written as Parquet and read again before the next, so a
lost executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import decontamination, near_duplicates, packing, personal_data, quality_rules
from touchline.session import join_path, new_work_dir
from touchline.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Generalise personal data and the terms that reveal it."""
    return personal_data.sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every token of every document its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = join_path(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
