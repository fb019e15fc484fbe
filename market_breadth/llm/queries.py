"""Each operator applied to the whole of its stored table, with its production parameters.

Functions take (spark, folder of tables), each table stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_breadth.llm.decontamination import benchmark_overlaps
from market_breadth.llm.gated_lm import document_log_likelihoods
from market_breadth.llm.license_scan import license_notices
from market_breadth.llm.line_dedup import repeated_lines
from market_breadth.llm.near_dedup import near_duplicate_groups
from market_breadth.llm.packing import byte_tokenizer, packed_pieces
from market_breadth.llm.personal_data import personal_data
from market_breadth.llm.perspectives import rotated_dialogues
from market_breadth.llm.quality_ledger import apply_policy, quality_ledger
from market_breadth.llm.top_products import top_products


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats an earlier one, with the line that stays."""
    return repeated_lines(_table(spark, folder, "documents"))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue as training text from each participant's point of view."""
    return rotated_dialogues(_table(spark, folder, "conversations"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one that stays."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a passage of a benchmark item."""
    return benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict."""
    ledger = apply_policy(quality_ledger(_table(spark, folder, "documents")), "v1").withColumnRenamed("kept", "base_kept")
    return apply_policy(ledger).selectExpr("* EXCEPT (base_kept)", "NOT base_kept AS base_failed")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences; the vocabulary lies in TOKENIZER_DIR."""
    vocabulary = os.environ["TOKENIZER_DIR"]
    return packed_pieces(_table(spark, folder, "documents"), lambda: byte_tokenizer(vocabulary)).drop("ids")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-likelihood under the recurrent model and under word counts."""
    return document_log_likelihoods(_table(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return license_notices(_table(spark, folder, "documents"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, in steps of 1/256, the five others with the largest inner products."""
    finite = lambda x: F.abs(x) < float("inf")  # not so for NaN, which counts as the largest number
    steps = F.transform("embedding", lambda x: F.when(finite(x), F.floor(256 * x.cast("double"))))
    vectors = _table(spark, folder, "embeddings").select("vec_id", steps.alias("vector"))
    return top_products(vectors, F.col("id") % 50 == 0)
