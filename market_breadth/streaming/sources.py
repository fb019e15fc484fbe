"""Streams of landed price lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_breadth.schemas import PRICE_LINES
from market_breadth.sources.price_lines import root_path, split_whole_files

#: Longer than any archive: files are read however late they land.
ANY_AGE = "36500d"


def landed_line_stream(
    spark: SparkSession,
    path: str,
    files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """A stream of line records (``file_name, line_no, line, arrived_at``) landing as Parquet files.

    New files under ``path`` (searched recursively) are picked up oldest first;
    ``files_per_trigger`` bounds a micro-batch. No file is skipped for its age,
    unless ``max_file_age`` says how much older than the newest one it may be.
    """
    reader = spark.readStream.schema(PRICE_LINES).option("recursiveFileLookup", True).option("maxFileAge", max_file_age)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def price_file_stream(
    spark: SparkSession, path: str, files_per_trigger: int | None = None, max_file_age: str = ANY_AGE
) -> DataFrame:
    """A stream of the lines of raw price files landing under ``path``.

    Each file is read whole, so it is split into lines with exact 1-based line
    numbers in one task; price files hold a month of a group of symbols and
    stay small. ``file_name`` is the path below ``path`` and ``arrived_at``
    the file's modification time. Files and folders whose names start with
    '.' or '_' (partial uploads, temporary folders) are never read.
    """
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True).option("maxFileAge", max_file_age)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return split_whole_files(reader.load(path), root_path(spark, path))
