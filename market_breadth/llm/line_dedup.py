"""Fuzzy duplicate lines across documents.

Lines are normalised (case, punctuation and spacing), so that most repeats
become equal. The others are found by runs of neighbouring words. Few edits leave most
runs untouched, so alike lines share a known number of them. Each line leaves out
one less than that of its most common runs and still meets every line that it is
like; none is missed. So a phrase that many different lines quote does not make them meet. Lines that meet are compared by small summaries, and their edit
similarity decides.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_breadth.llm.grouping import matching_pairs, similar_groups
from market_breadth.llm.tables import BROADCAST_ROWS, broadcast_if_small, saved
from market_breadth.llm.words import for_each_text, mixed

#: Lines are alike if this share of the longer one's words stays when words are inserted, deleted or replaced, and their numbers are equal.
PERCENT = 90
#: No shorter line can be like a different one: a single edit is more than the rest of the longer line allows.
LEAST_WORDS = 9
#: Lines with fewer letters and digits, such as short headings or brackets, stay in a text however often they repeat.
LEAST_CHARS = 10
#: Neighbouring words in a run. Longer runs are rarely shared by chance, but each edit parts more of them.
RUN_WORDS = 3
#: Documents whose runs are counted to learn the common ones, at least, and one in how many of a large table.
SAMPLED_DOCUMENTS, SAMPLED_SHARE = 8_000, 64
#: Lines among them that share a common run, and the number of common runs that each task holds in memory, at most.
COMMON_TIMES, COMMON_RUNS = 4, 200_000
#: Bits of a line's summary.
PARITY_BITS = 64
#: Runs that a task deals out at once. They go to DEALT_PARTS parts, or to more if a part would get those of more than PART_LINES lines.
RUNS_AT_ONCE, DEALT_PARTS, PART_LINES = 500_000, 1024, 100_000
#: Words whose runs a task works out at once, and different lines that it remembers.
WORDS_AT_ONCE, LINES_KNOWN = 200_000, 200_000

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_DIGIT = re.compile("[0-9]")
_ASCII_DIGIT = re.compile(b"[0-9]")
#: A random number for each byte, from which words get their hashes.
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) << np.uint64(32))


def normalised_lines(text: bytes | None) -> list[bytes]:
    """Each line's words with a space between, A-Z in lower case and no ASCII punctuation; a line of punctuation alone keeps it."""
    text = text or b""
    lines = zip(text.translate(_LOWER, _PUNCTUATION).split(b"\n"), text.split(b"\n"))
    return [b" ".join(plain.split() or line.split()) for plain, line in lines]


class Words(NamedTuple):
    """The words of several lines in order: their hashes, bytes and lines, and how many each line has."""

    hashes: np.ndarray
    sizes: np.ndarray
    owner: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(lines: list[bytes]) -> Words:
        data = np.frombuffer(b" ".join(lines) + b" ", np.uint8)
        ends = np.flatnonzero(data == ord(" "))
        starts = np.append(0, ends[:-1] + 1)
        spans = ends + 1 - starts
        powers = np.multiply.accumulate(np.full(spans.max(), 0x9E3779B97F4A7C15, np.uint64))
        place = np.arange(len(data)) - np.repeat(starts, spans)
        lengths = np.array([line.count(b" ") + 1 for line in lines])
        hashes = mixed(np.add.reduceat(_BYTES[data] * powers[place], starts))
        return Words(hashes, (spans - 1).astype(np.uint64), np.repeat(np.arange(len(lines)), lengths), lengths)


def _edits(words: np.ndarray) -> np.ndarray:
    """Edits that a line of so many words allows at most."""
    return (100 - PERCENT) * words // 100


def shared_runs(words: np.ndarray) -> np.ndarray:
    """Runs that a line of so many words shares with every line that it is like, at least.

    Each edit parts at most RUN_WORDS runs of the longer line, which may allow more edits than this one.
    """
    longest = 100 * words // PERCENT
    # The number falls where the longer line allows one more edit, so the least lies there or at the ends.
    more = np.minimum(longest, -(-(100 * (_edits(words) + 1)) // (100 - PERCENT)))
    return np.minimum.reduce([n - RUN_WORDS + 1 - RUN_WORDS * _edits(n) for n in (words, more, longest)])


def line_runs(words: Words, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of RUN_WORDS words, and its line.

    ``numbers`` has a hash of each line's numbers, which alike lines share. A run's size takes the first bits, so that sorting puts
    runs of few bytes first.
    """
    at = np.flatnonzero(words.owner[RUN_WORDS - 1 :] == words.owner[: 1 - RUN_WORDS])
    line = words.owner[at]
    run, size = numbers[line], np.zeros(len(at), np.uint64)
    for k in range(RUN_WORDS):
        run = mixed(run * np.uint64(0x9E3779B97F4A7C15) + words.hashes[at + k])
        size += words.sizes[at + k]
    return np.minimum(size, np.uint64(255)) << np.uint64(56) | run >> np.uint64(8), line


def run_keys(words: Words, numbers: np.ndarray, common: np.ndarray) -> list[np.ndarray]:
    """For each line (of LEAST_WORDS or more), the hashes of the runs by which it is found.

    A line is found by its last runs in an order that is the same for all lines: first those in ``common`` (sorted), then those of few bytes.
    Any order finds every alike line; this one leaves out runs that many lines share. A run that repeats in a line counts each time, as a run of its own.
    """
    run, line = line_runs(words, numbers)
    if len(common):
        known = common[np.minimum(np.searchsorted(common, run), len(common) - 1)] == run
        run = np.where(known, run & np.uint64((1 << 56) - 1), run)
    bits = len(words.lengths).bit_length()
    order = np.argsort(line.astype(np.uint64) << np.uint64(64 - bits) | run >> np.uint64(bits))
    run, line = run[order], line[order]
    place = np.arange(len(run))
    again = np.append(False, (run[1:] == run[:-1]) & (line[1:] == line[:-1]))
    times = place - np.maximum.accumulate(np.where(again, 0, place))
    firsts = np.searchsorted(line, np.arange(len(words.lengths)))
    chosen = place >= (firsts + shared_runs(words.lengths) - 1)[line]
    keys, line = mixed(run[chosen] + times[chosen].astype(np.uint64)).view(np.int64), line[chosen]
    return np.split(keys, np.searchsorted(line, np.arange(1, len(words.lengths))))


def common_runs(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Hashes of the runs that many lines share, sorted, from a part of the documents: all of SAMPLED_DOCUMENTS, or one in SAMPLED_SHARE of very many.

    They only set the order in which :func:`run_keys` chooses, so that a phrase that many lines quote does not make them all meet.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = {line for body in batch.column(0).to_pylist() for line in normalised_lines(body) if line.count(b" ") + 1 >= LEAST_WORDS}
            if lines:
                lines = list(lines)
                runs, _ = line_runs(Words.of(lines), np.array([_numbers_hash(line) for line in lines], np.uint64))
                runs, times = np.unique(runs, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(times)], ["run", "times"])

    share = max(1, min(SAMPLED_SHARE, docs.count() // SAMPLED_DOCUMENTS))
    some = docs.select(F.col(text).cast("binary").alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
    runs = some.mapInArrow(counted, "run long, times long").groupBy("run").agg(F.sum("times").alias("times")).where(F.col("times") >= COMMON_TIMES)
    found = runs.orderBy(F.desc("times"), "run").limit(COMMON_RUNS).select("run").toArrow().column(0).to_numpy()
    return np.sort(found.view(np.uint64))


def parities(words: Words) -> np.ndarray:
    """For each line, whether an odd number of its words falls on each of PARITY_BITS places, in 64-bit numbers.

    Each inserted or deleted word changes one place, each replaced one at most two.
    """
    places = (words.hashes % np.uint64(PARITY_BITS)).astype(np.int64)
    counts = np.bincount(words.owner * PARITY_BITS + places, minlength=len(words.lengths) * PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64).reshape(len(words.lengths), -1)


def word_edits(a: list[str], b: list[str], most: int | None = None) -> int:
    """Words to insert, delete or replace to turn one line into the other; a larger number than ``most`` may be too small.

    After equal ends are cut off, a column of the edit table is held as the
    bits of two integers: where it rises and where it falls.
    """
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    end = next((k for k, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full, last = (1 << len(a)) - 1, 1 << len(a) - 1
    rise, fall, edits = full, 0, len(a)
    for left, word in zip(range(len(b) - 1, -1, -1), b):
        same = places.get(word, 0)
        level = (((same & rise) + rise) ^ rise) | same
        up, down = fall | full & ~(level | rise), rise & level
        edits += bool(up & last) - bool(down & last)
        if most is not None and edits - left > most:
            return edits - left
        up, down = (up << 1 | 1) & full, down << 1 & full
        rise, fall = down | full & ~(same | fall | up), up & (same | fall)
    return edits


def _numbers(words: list[str]) -> list[str]:
    """The words with an ASCII digit."""
    return [word for word in words if _DIGIT.search(word)]


def _numbers_hash(line: bytes) -> int:
    numbers = [word for word in line.split() if _ASCII_DIGIT.search(word)] if _ASCII_DIGIT.search(line) else []
    return xxhash.xxh3_64_intdigest(b" ".join(numbers))


def alike(a: list[str], b: list[str]) -> bool:
    """Whether two different lines say the same in almost the same words."""
    most = (100 - PERCENT) * max(len(a), len(b)) // 100
    return _numbers(a) == _numbers(b) and word_edits(a, b, most) <= most


def _dealt(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of lines (node, keys), a row for each part that gets some of the keys: they and their nodes, packed as 64-bit numbers."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bytes]] = []
        waiting = 0
        for batch in itertools.chain(batches, [None]):
            for node, keys in zip(*(c.to_pylist() for c in batch.columns)) if batch else ():
                held.append((node, keys))
                waiting += len(keys) // 8
                if waiting >= RUNS_AT_ONCE:
                    yield packed(held)
                    held, waiting = [], 0
        if held:
            yield packed(held)

    def packed(held: list[tuple[int, bytes]]) -> pa.RecordBatch:
        nodes, keys = zip(*held)
        nodes, keys = np.repeat(np.array(nodes, np.int64), [len(k) // 8 for k in keys]), np.frombuffer(b"".join(keys), np.int64)
        part = (keys.view(np.uint64) % np.uint64(parts)).astype(np.min_scalar_type(parts))
        order = np.argsort(part, kind="stable")
        filled, sizes = np.unique(part, return_counts=True)
        ends = pa.py_buffer(np.append(0, np.cumsum(8 * sizes)).astype(np.int32))
        columns = [pa.Array.from_buffers(pa.binary(), len(filled), [None, ends, pa.py_buffer(x[order])]) for x in (keys, nodes)]
        return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *columns], ["part", "keys", "nodes"])

    return deal


def _met_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows as :func:`_dealt` makes them, in order of their part, each different (key, node) whose key has more than one node."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, part in itertools.groupby(rows, lambda row: row[0]):
        _, keys, nodes = zip(*part)
        keys, nodes = (np.frombuffer(b"".join(x), np.int64) for x in (keys, nodes))
        # Most keys occur once. They go first, so that few pairs are left to sort.
        ordered = np.sort(keys)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(again):
            wanted = again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys
            keys, nodes = keys[wanted], nodes[wanted]
            order = np.lexsort((nodes, keys))
            keys, nodes = keys[order], nodes[order]
            fresh = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))
            keys, nodes = keys[fresh], nodes[fresh]
            same = keys[1:] == keys[:-1]
            shared = np.append(False, same) | np.append(same, False)
            yield pa.RecordBatch.from_arrays([pa.array(keys[shared]), pa.array(nodes[shared])], ["key", "node"])


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", least_chars: int = 0) -> DataFrame:
    """One row per line that repeats an earlier one: id, line_no (from 0), and first_id and first_line_no of the one that stays.

    Of each connected group of alike lines the first stays, in order of id and line number. Lines with different numbers
    are never alike. Lines of fewer than LEAST_WORDS words are alike only if they are equal. Lines with fewer than ``least_chars``
    characters besides ASCII punctuation and white space belong to no group. Lines are told apart by 64-bit hashes of
    their normalised words: among a billion different lines, the chance that any two share one is about 3%.

    Null and empty texts and lines of white space have no repeats. Rows without an id are ignored. Rows that repeat an id count as
    one document: equal lines at the same place are one line. An empty table gives no rows. Other columns are ignored.
    """

    def counted(line: bytes) -> bool:
        return not least_chars or len(line.translate(None, _PUNCTUATION + b" ").decode("utf-8", "replace")) >= least_chars

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every line; the first of equal ones that a task meets also with its summary and keys."""
        known: set[int] = set()
        held: list[tuple[int, int, int]] = []
        fresh: list[tuple[int, bytes]] = []
        waiting = 0

        def packed() -> pa.RecordBatch:
            signs, keys = [None] * len(held), [None] * len(held)
            if fresh:
                places, lines = zip(*fresh)
                words, numbers = Words.of(lines), np.array([_numbers_hash(line) for line in lines], np.uint64)
                for place, length, odd, found in zip(places, words.lengths.tolist(), parities(words), run_keys(words, numbers, common)):
                    signs[place], keys[place] = [length, *odd.tolist()], found.tobytes()
            columns = [*(zip(*held) if held else ([], [], [])), signs, keys]
            held.clear(), fresh.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(columns, schema)], schema=schema)

        for batch in batches:
            for doc, body in zip(*(c.to_pylist() for c in batch.columns)):
                for k, line in enumerate(normalised_lines(body)):
                    if line and counted(line):
                        node = xxhash.xxh3_64_intdigest(line) - (1 << 63)
                        if node not in known and (length := line.count(b" ") + 1) >= LEAST_WORDS:
                            known.add(node)
                            fresh.append((len(held), line))
                            waiting += length
                        held.append((doc, k, node))
                        if waiting > WORDS_AT_ONCE or len(held) > WORDS_AT_ONCE:
                            yield packed()
                            waiting = 0
                            if len(known) > LINES_KNOWN:
                                known.clear()
        yield packed()

    schema = pa.schema([("doc", pa.int64()), ("line", pa.int32()), ("node", pa.int64()), ("sign", pa.list_(pa.int64())), ("keys", pa.binary())])
    narrow = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    common = common_runs(narrow)
    lines = saved(
        narrow.select("doc", F.col("text").cast("binary")).mapInArrow(digested, "doc long, line int, node long, sign array<long>, keys binary"), "lines"
    )

    def close(x: Column, y: Column) -> Column:
        """Lengths and parities allow the similarity; keys are only shared by lines with equal numbers."""
        differing = reduce(add, (F.bit_count(x[k].bitwiseXOR(y[k])) for k in range(1, 1 + PARITY_BITS // 64)))
        return 100 * (differing + F.abs(x[0] - y[0])) <= 2 * (100 - PERCENT) * F.greatest(x[0], y[0])

    def confirmed(pairs: DataFrame) -> DataFrame:
        nodes = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "line_nodes")
        first = lines.join(broadcast_if_small(nodes), "node").groupBy("node").agg(F.min(F.struct("doc", "line")).alias("at"))
        places = saved(first.groupBy("at.doc").agg(F.collect_list(F.struct("at.line", "node")).alias("places")), "line_places")
        few = (places.agg(F.sum(F.size("places"))).first()[0] or 0) <= BROADCAST_ROWS

        def spelled(places: list[dict], body: bytes | None) -> Iterator[tuple]:
            found = normalised_lines(body)
            for place in places:
                # Another text with the same id may lack the line, or have another one there.
                if place["line"] < len(found) and xxhash.xxh3_64_intdigest(line := found[place["line"]]) - (1 << 63) == place["node"]:
                    yield place["node"], line.decode("utf-8", "replace")

        chosen = narrow.join(F.broadcast(places) if few else places, "doc")
        texts = saved(for_each_text(chosen, ["places"], "text", "node long, words string", spelled), "line_texts")
        return matching_pairs(pairs, texts, ["words"], str.split, alike)

    # Most runs occur in one line only. They go first, in one shuffle of packed numbers, so that little is left to group.
    parts = max(DEALT_PARTS, lines.count() // PART_LINES)
    runs = lines.where("keys IS NOT NULL").select("node", "keys").mapInArrow(_dealt(parts), "part int, keys binary, nodes binary")
    met = runs.repartition("part").sortWithinPartitions("part").mapInArrow(_met_again, "key long, node long")
    met = saved(met, "shared_runs")
    signs = lines.where("sign IS NOT NULL").join(broadcast_if_small(saved(met.select("node").distinct(), "met_lines")), "node", "left_semi")
    signs = saved(signs.groupBy("node").agg(F.first("sign").alias("sign")), "line_signs")
    groups = saved(similar_groups(met, signs, close, confirmed), "line_groups")
    grouped = lines.select("doc", "line", "node").join(broadcast_if_small(groups), "node", "left").select(
        "doc", "line", F.coalesce("component", "node").alias("component")
    )
    # Of a component with a single line there is nothing to report.
    firsts = grouped.groupBy("component").agg(F.min(F.struct("doc", "line")).alias("first"), F.max(F.struct("doc", "line")).alias("last"))
    firsts = saved(firsts.where("first <> last").drop("last"), "first_lines")
    return (
        grouped.join(broadcast_if_small(firsts), "component")
        .where("doc <> first.doc OR line <> first.line").select(
            F.col("doc").alias(id), F.col("line").alias("line_no"), F.col("first.doc").alias(f"first_{id}"), F.col("first.line").alias("first_line_no")
        ).distinct()
    )


def without_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", keep_empty: bool = False) -> DataFrame:
    """``docs`` with each group of alike lines kept once, all columns in place; n_chars, if there, is the new length.

    Lines with fewer than LEAST_CHARS letters and digits always stay. A document that loses every line with a word goes, unless ``keep_empty``. Documents that lose no line are unchanged.
    """
    lost = saved(
        repeated_lines(docs, id, text, LEAST_CHARS).groupBy(F.col(id).alias("_lossy")).agg(F.collect_set("line_no").alias("_lost")), "lost_lines"
    )
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda _, k: ~F.array_contains("_lost", k)), "\n")
    # Where few lines go, their numbers travel to the texts rather than the texts to them.
    few = (lost.agg(F.sum(F.size("_lost"))).first()[0] or 0) <= BROADCAST_ROWS
    joined = docs.join(F.broadcast(lost) if few else lost, F.col(id) == F.col("_lossy"), "left").withColumn(text, F.when(F.col("_lost").isNull(), F.col(text)).otherwise(kept))
    if not keep_empty:
        joined = joined.where(F.col("_lost").isNull() | F.col(text).rlike(r"[^ \t-\r]"))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_lost").isNull(), F.col("n_chars")).otherwise(F.length(text)).cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns)
