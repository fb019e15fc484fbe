"""Benchmark passages in training documents, found by spaced seeds that tolerate changed words.

A seed hashes some words of a short window and ignores the others, by a fixed
mask. A document that repeats a benchmark passage with words replaced still shares
seeds with it wherever the changed words fall on ignored places. Each shared seed
says how the two texts line up; the words around it are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_breadth.llm.native_text import with_value, words_of
from market_breadth.llm.tables import broadcast_if_small, saved

#: 1: the word is hashed, 0: ignored. Between them they hit a passage in which every third word, or any later one, is replaced.
MASKS = ("111011", "1101101", "11001011")
#: A passage is repeated if, of this many aligned words (or of the whole item, if shorter), PERCENT are equal.
PASSAGE_WORDS = 16
PERCENT = 75


def _hashed_words(text: str) -> Column:
    return with_value(words_of(F.lower(F.col(text))), lambda words: F.transform(words, lambda w: F.xxhash64(w)))


def _seeds(hashes: Column, at: Column) -> Column:
    """One key per mask for the window at ``at``; null where the window passes the end."""
    chosen = [[k for k, c in enumerate(mask) if c == "1"] for mask in MASKS]
    return F.array(
        *[
            F.when(at + len(mask) <= F.size(hashes), F.xxhash64(F.lit(n), *[F.get(hashes, at + k) for k in offsets]))
            for n, (mask, offsets) in enumerate(zip(MASKS, chosen))
        ]
    )


def _seeded(texts: DataFrame, id: str, at: str) -> DataFrame:
    places = texts.select(id, "words", F.posexplode("words").alias(at, "word"))
    return places.select(id, at, F.explode(_seeds(F.col("words"), F.col(at))).alias("seed")).where("seed IS NOT NULL")


def _best_window(equal: Column) -> Column:
    """(equal words, start) of the best window of PASSAGE_WORDS flags, the first of the best; over all flags if there are fewer."""
    width = F.least(F.lit(PASSAGE_WORDS), F.size(equal))
    starts = F.sequence(F.lit(0), F.size(equal) - width)
    counted = F.transform(
        starts,
        lambda i: F.struct(F.aggregate(F.slice(equal, i + 1, width), F.lit(0), lambda n, x: n + x).alias("equal"), (-i).alias("back")),
    )
    return F.array_max(counted)


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document and benchmark item of which it repeats a passage.

    id, item_id, start_word (where the best matching passage starts in the document), equal_words and
    compared_words. Words are runs without white space, compared without regard to case.

    Texts that are null, empty or shorter than the shortest mask (six words) match nothing, on either side. Rows
    without an id cannot be named and give no row; rows that repeat an id are searched each for itself and
    give one row per item. Other columns are ignored.
    """
    words = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("doc"), _hashed_words(text).alias("words"))
    items = saved(
        benchmark.where(F.col(item_id).isNotNull()).select(F.col(item_id).alias("item"), _hashed_words(item_text).alias("words"))
        .distinct(),
        "benchmark_words",
    )
    seeds = saved(_seeded(items, "item", "item_at").distinct(), "benchmark_seeds")
    hits = saved(
        _seeded(words, "doc", "doc_at").join(broadcast_if_small(seeds), "seed")
        .select("doc", "item", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct(),
        "seed_hits",
    )
    aligned = (
        words.join(broadcast_if_small(hits), "doc")
        .join(items.withColumnRenamed("words", "item_words"), "item")
        .select("doc", "item", "shift", F.transform(
            "item_words", lambda w, i: F.when((i + F.col("shift") >= 0) & (F.get("words", i + F.col("shift")) == w), 1).otherwise(0)
        ).alias("flags"))
    )
    compared = F.least(F.lit(PASSAGE_WORDS), F.size("flags"))
    best = aligned.select("doc", "item", "shift", compared.alias("compared"), F.inline(F.array(with_value(F.col("flags"), _best_window))))
    return (
        best.where(F.col("equal") * 100 >= F.col("compared") * PERCENT)
        .groupBy("doc", "item")
        .agg(F.max(F.struct("equal", (-F.greatest(F.col("shift") - F.col("back"), F.lit(0))).alias("back"), "compared")).alias("best"))
        .select(
            F.col("doc").alias(id), F.col("item").alias(item_id), (-F.col("best.back")).cast("long").alias("start_word"),
            F.col("best.equal").alias("equal_words"), F.col("best.compared").alias("compared_words"),
        )
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that repeat a benchmark passage, all columns unchanged."""
    found = saved(benchmark_overlaps(docs, benchmark, id, text).select(id).distinct(), "contaminated")
    return docs.join(broadcast_if_small(found), id, "left_anti").select(docs.columns)
