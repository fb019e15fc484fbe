"""Raw price lines: reading, splitting, typing and rejecting.

A price file is unquoted comma-separated text:
``exchange,stock_symbol,date,open,high,low,close,volume,adj_close``. Files
carry header lines (at the top and repeated mid-file), blank lines and
malformed lines. Everything here works on a *lines* DataFrame with columns
``file_name, line_no, line, arrived_at``, which either comes from a table of
landed lines (:func:`read_price_lines_table`) or straight from the files
(:func:`read_price_files`).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from market_breadth.functions.parse import parse_decimal, parse_line_date
from market_breadth.functions.text import field, is_blank, is_header_line, is_hidden_path, split_fields
from market_breadth.schemas import NUMERIC_FIELDS, PRICE_FIELDS
from market_breadth.sources.text_tables import split_price_lines

LINE_COLUMNS = ("file_name", "line_no", "line", "arrived_at")


def read_price_rows(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Typed price rows stored as a Parquet table, such as the one :func:`ingest_price_lines` feeds.

    With ``year``, a table partitioned by ``year`` is pruned to that
    partition, and the date range reaches the scan as a pushed filter.
    """
    rows = spark.read.parquet(path)
    if year is not None:
        if "year" in rows.columns:
            rows = rows.where(F.col("year") == F.lit(year))
        start, end = datetime.date(year, 1, 1), datetime.date(year + 1, 1, 1)
        rows = rows.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    return rows.drop("year")


def read_price_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of landed lines (``file_name, line_no, line, arrived_at``)."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def read_price_files(spark: SparkSession, path: str, whole_files: bool = True) -> DataFrame:
    """Lines of the price files under ``path`` (a folder, searched recursively, or a glob), numbered within each file.

    ``file_name`` is the path below the folder (or below the glob's fixed
    prefix) and ``arrived_at`` the file's modification time. Spark's file
    index skips names starting with '.' or '_'.

    With ``whole_files`` (the default) each file is read as one value and
    split into lines in one task: a single pass with exact line numbers,
    right for price files, which hold a month for a group of symbols. Files
    too large for one value (over a few hundred MB) need ``whole_files=False``:
    lines are then read split by split and numbered from their position in
    the split plus the line counts of the file's earlier splits, which takes
    a second pass over the files and a join with the per-split counts (one
    row per split, broadcast by adaptive execution only when its measured
    size allows).
    """
    root = root_path(spark, path)
    reader = spark.read.option("recursiveFileLookup", True)
    if whole_files:
        return split_whole_files(reader.text(path, wholetext=True), root)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("address"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("address", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n_lines")
    )
    earlier = Window.partitionBy("address").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "address",
        _relative_name(F.col("address"), root).alias("file_name"),
        "block_start",
        "first_id",
        F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)).alias("lines_before"),
    )
    return raw.join(offsets, ["address", "block_start"]).select(
        "file_name",
        (F.col("lines_before") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "line",
        "arrived_at",
    )


# Line ends as Hadoop's line reader knows them.
LINE_END = r"\r\n|\n|\r"


def split_whole_files(files: DataFrame, root: str) -> DataFrame:
    """Lines of whole-file rows (``value`` plus ``_metadata``), numbered from 1 within each file.

    A final line end does not start another line, and a byte order mark at the start is not text. ``file_name`` is the part
    of the file's path after the folder path ``root``.
    """
    content = F.regexp_replace("value", "^\ufeff", "")
    parts = F.split(content, LINE_END, -1)
    trailing = F.when(content.rlike(r"(\r\n|\n|\r)$") | (content == F.lit("")), 1).otherwise(0)
    numbered = files.select(
        _relative_name(F.col("_metadata.file_path"), root).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.posexplode(F.slice(parts, 1, F.size(parts) - trailing)).alias("pos", "line"),
    )
    return numbered.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line", "arrived_at")


def _relative_name(path: Column, root: str) -> Column:
    """The path below ``root``, or the file's own name if ``root`` is the file itself.

    Spark reports whole addresses, percent-encoded ('+' stays as it is), while ``root`` is a plain path:
    the scheme and the host or bucket come off first, whatever their names are.
    """
    plain = F.url_decode(F.replace(F.regexp_replace(path, "^[^:/]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    below = F.substring(plain, F.lit(len(root) + 2), F.lit(1 << 30))
    return F.when(plain.startswith(root + "/"), below).otherwise(F.substring_index(plain, "/", -1))


def root_path(spark: SparkSession, path: str) -> str:
    """The path part (no scheme or authority) of the folder above which names are reported.

    For a glob, that is the folder before its first wildcard component.
    """
    parts = path.rstrip("/").split("/")
    fixed = []
    for part in parts:
        if any(ch in part for ch in "*?[{"):
            break
        fixed.append(part)
    folder = "/".join(fixed) or "/"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toUri().getPath()).rstrip("/")


def _fields(line: Column) -> list[Column]:
    parts = split_fields(line)
    return [field(parts, i).alias(name) for i, name in enumerate(PRICE_FIELDS)]


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Every line with its raw text fields, its kind and its typed values.

    Adds ``hidden``, ``blank``, ``header``, the nine raw fields prefixed
    ``raw_``, the parsed ``date`` and the parsed prices. Later steps select
    what they need and Catalyst prunes the rest.
    """
    raw = lines.select(
        *[c for c in lines.columns if c in LINE_COLUMNS],
        *[c.alias("raw_" + n) for c, n in zip(_fields(F.col("line")), PRICE_FIELDS)],
    )
    return raw.select(
        *[c for c in raw.columns],
        is_hidden_path(F.col("file_name")).alias("hidden"),
        is_blank(F.col("line")).alias("blank"),
        is_header_line(F.col("line")).alias("header"),
        parse_line_date(F.col("line")).alias("date"),
        *[parse_decimal(F.col("raw_" + n)).alias(n) for n in NUMERIC_FIELDS],
    )


def scan_price_files(lines: DataFrame) -> DataFrame:
    """Nine positional text fields per non-empty line of a visible file, headers and junk kept.

    Split at every comma, no white space removed; a missing or empty field is
    null and fields past the ninth are dropped.
    """
    visible = lines.where(~is_hidden_path(F.col("file_name"))).select("file_name", "line_no", "line")
    return split_price_lines(visible)


def _data_lines(lines: DataFrame, year: int | None) -> DataFrame:
    visible = lines.where(~is_hidden_path(F.col("file_name")))
    if year is not None:
        # Exact prefilter: a line dated in `year` holds the text "<year>-". The
        # byte search runs before the split and drops most other years cheaply.
        visible = visible.where(F.col("line").contains(f"{year:04d}-"))
    parsed = parse_price_lines(visible).where(~F.col("header"))
    if year is not None:
        # Also drops undated lines, so callers need no separate null test.
        parsed = parsed.where(F.year("date") == F.lit(year))
    return parsed


def ingest_price_lines(lines: DataFrame, year: int | None = None) -> DataFrame:
    """Typed price rows from raw lines: hidden files, headers and undated lines skipped, repeats kept.

    ``exchange`` and ``stock_symbol`` keep their exact text; the date must be
    a real day written yyyy-MM-dd (white space around it allowed); a price
    that is not a decimal number or NaN becomes null. With ``year``, only rows
    dated in that calendar year are kept. ``arrived_at`` is carried along
    when the lines have it, for merges by arrival.
    """
    rows = _data_lines(lines, year)
    if year is None:
        rows = rows.where(F.col("date").isNotNull())
    return rows.select(
        "file_name",
        "line_no",
        F.col("raw_exchange").alias("exchange"),
        F.col("raw_stock_symbol").alias("stock_symbol"),
        "date",
        *NUMERIC_FIELDS,
        *[c for c in ("arrived_at",) if c in lines.columns],
    )


def price_line_rejects(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be used, with a reason, for repair and reload.

    Considered: lines of visible files that are neither headers nor blank.
    ``bad_date`` when the date is missing, malformed or impossible (such a
    line gives no price row); ``bad_price`` when the row's open or close is
    null. NaN is a number, so a NaN close is not a reject.
    """
    parsed = _data_lines(lines, None).where(~F.col("blank"))
    reason = F.when(F.col("date").isNull(), F.lit("bad_date")).when(
        F.col("stock_price_open").isNull() | F.col("stock_price_close").isNull(), F.lit("bad_price")
    )
    return parsed.select("file_name", "line_no", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
