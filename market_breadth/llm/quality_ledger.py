"""Quality rules kept as a ledger: one failure bit per rule, the measurements, and policies applied later.

Measuring is the expensive part, so every rule is evaluated once and its outcome
stored as a bit. A policy is a set of rules under a version name. Applying another
version, or asking what a rule costs, only combines stored bits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_breadth.llm.native_text import SPACE, with_value, words_of

#: Rule names in bit order (the first is bit 0) with the condition that fails a document.
#: New rules go at the end, so that stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}
BASE_RULES = ("few_words", "repeated_words")
#: Versioned policies: the rules that reject a document.
POLICIES = {
    "v1": BASE_RULES,
    "v2": tuple(RULES),
}
LATEST = "v2"


def rule_mask(rules: Iterable[str]) -> int:
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in set(rules))


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs twice or more in the text, all occurrences included.

    Windows are sorted by hash, so that equal ones are neighbours; each repeated
    window then adds those of its three words that the one before it did not cover.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )

    def repeated(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])

    covered = F.aggregate(
        F.sort_array(with_value(F.sort_array(windows), repeated)),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("total")),
        lambda seen, i: F.struct(i.alias("last"), (seen["total"] + F.least(F.lit(3), i - seen["last"])).alias("total")),
        lambda seen: seen["total"],
    )
    return F.when(F.size(words) < 4, 0).otherwise(covered)


def quality_ledger(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, the measurements (long) and ``failed``, the bits of the rules it fails.

    n_words; word_chars (characters in words); n_symbols (characters of ``#*$%&|<>``); n_lines (lines with a
    word); n_dup_lines (those equal to an earlier one); n_repeat_words (words in repeated three-word windows).

    Null and empty texts measure 0 everywhere and fail ``few_words``. Repeated rows are measured each for
    itself, a null id stays null, and other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    measures = with_value(
        F.struct(words_of(body).alias("words"), lines.alias("lines")),
        lambda x: F.struct(
            F.size(x["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(x["words"], "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(body, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.size(x["lines"]).cast("long").alias("n_lines"),
            (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
            with_value(x["words"], _repeated_words).cast("long").alias("n_repeat_words"),
        ),
    )
    # A generator, so that filters on the measurements use them instead of measuring again.
    measured = docs.select(id, F.inline(F.array(measures)))
    bits = [F.when(F.expr(rule), 1 << k).otherwise(0) for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def apply_policy(ledger: DataFrame, version: str = LATEST) -> DataFrame:
    """``ledger`` with ``kept``: true if the document fails no rule of the policy."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(rule_mask(POLICIES[version])) == 0)


def ablations(ledger: DataFrame, version: str = LATEST) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects (kept again without it).

    Documents are first counted by their failure bits, at most one row per combination of rules.
    """
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).alias("bit")) for r in POLICIES[version]])
    counts = ledger.groupBy(F.col("failed").bitwiseAND(rule_mask(POLICIES[version])).alias("failed")).count()
    return (
        counts.select("failed", "count", F.inline(rules)).groupBy("rule").agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("rejected_by_it_alone"),
        )
    )


def passing_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", version: str = LATEST) -> DataFrame:
    """The rows of ``docs`` that the policy keeps, all columns unchanged; judged row by row, without a join."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(id).alias("id"), F.col(text).alias("text"))
    ledger = quality_ledger(whole.select(F.struct("row", "id").alias("key"), "text"), "key", "text")
    return apply_policy(ledger, version).where("kept").select("key.row.*")
