"""Turn the raw ``documents`` table into packed training sequences.

Each stage is a function of (spark, docs, sf_dir) that gets what the one before it kept.
``run`` writes every stage's result as a table and reads it again, so a failure repeats
one stage and not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.benchmarks import drop_benchmark_documents
from macrolens.llm.packing import pack_table
from macrolens.llm.personal import mask_personal
from macrolens.llm.quality import keep_good_documents
from macrolens.llm.simhash import drop_near_duplicates
from macrolens.session import materialize, read_table


def keep_usual_writing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word statistics are unlike their language and source."""
    return keep_good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_benchmark_documents(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by placeholders and count the characters anew."""
    return mask_personal(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into training sequences, a row for each piece."""
    return pack_table(docs)


STAGES = [
    ("quality", keep_usual_writing),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_test_items),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, f"corpus-{name}")
    return docs
