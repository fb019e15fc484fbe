"""From raw documents to packed training sequences.

Each stage works on all that its predecessor kept and takes (spark, documents,
folder of tables). ``run`` writes each stage's result as Parquet under
``spark.checkpoint.dir`` and reads it again, so that a lost executor costs one
stage's tasks at most. What a stage stored on the way is removed once its result is written.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from market_breadth.llm.decontamination import without_benchmark_passages
from market_breadth.llm.line_dedup import without_repeated_lines
from market_breadth.llm.near_dedup import without_near_duplicates
from market_breadth.llm.packing import byte_tokenizer, packed_pieces
from market_breadth.llm.quality_ledger import passing_documents
from market_breadth.llm.tables import saved_alone


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule of the latest policy."""
    return passing_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with each group of alike lines kept once in the whole corpus."""
    return without_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, placed in sequences of equal length."""
    vocabulary = os.environ["TOKENIZER_DIR"]
    return packed_pieces(docs, lambda: byte_tokenizer(vocabulary))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved_alone(partial(stage, spark, docs, folder), name.replace(" ", "_"))
    return docs
