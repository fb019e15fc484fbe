"""Rare spellings next to the common word that they most likely stand for.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such an edit changes the
word's letter counts by two at most. The words of each length lie in a k-d tree over their letter counts. A word
searches the trees of its own length and of the next one, only in boxes within that distance, and
the order of the letters then decides.

A small tree from a sample deals the words into cells of bounded size, which are searched in parallel.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_breadth.llm.tables import saved

LETTERS = "A-Za-zÀ-ÿ"
#: A near word is taken for the right form if it is at least so many times as frequent.
RATIO = 5
#: Letters are counted by the last bits of their code points. Letters that share a count can only seem closer.
BINS = 32
#: Words from which the dealing tree is made; it decides the cells' sizes, not the result.
SAMPLE = 50_000
#: Words in a cell, words in a leaf of its tree, and letters held at once as a matrix.
CELL, LEAF, CELL_LETTERS = 8_000, 128, 1 << 21
#: Larger letter counts are compared as this one.
MOST_COUNTED = 255
#: Different words that a task counts before it hands them on.
COUNTED = 200_000


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): the runs of LETTERS in all texts with A-Z in lower case, of at least that length and frequency."""
    runs = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for body in batch.column(0).to_pylist():
                if body:
                    counts.update(runs.findall(body.lower().decode("utf-8", "replace")))
                if len(counts) > COUNTED:
                    yield packed()
                    counts.clear()
        yield packed()

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _letters(words: list[str], length: int) -> np.ndarray:
    """One row of code points per word."""
    return np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    places = letters % BINS + BINS * np.arange(len(letters), dtype=np.uint32)[:, None]
    return np.bincount(places.ravel(), minlength=BINS * len(letters)).reshape(-1, BINS).astype(np.int32)


def grown(points: np.ndarray, most: int, leaf: Callable[[np.ndarray], object], rows: np.ndarray | None = None) -> tuple:
    """A k-d tree: (bin, cut, lower part, upper part) or (``leaf`` of the rows there,) for up to ``most`` rows or equal ones."""
    rows = np.arange(len(points)) if rows is None else rows
    here = points[rows]
    if len(rows) <= most or not (spread := here.var(axis=0)).any():
        return (leaf(rows),)
    bin = int(spread.argmax())
    cut = int(np.median(here[:, bin]))
    cut -= cut == here[:, bin].max()
    below = here[:, bin] <= cut
    return bin, cut, grown(points, most, leaf, rows[below]), grown(points, most, leaf, rows[~below])


def within(tree: tuple, points: np.ndarray, added: int, removed: int) -> Iterator[tuple[object, np.ndarray]]:
    """Each leaf with the rows of ``points`` that reach its box with so many letters added and removed at most."""
    none = np.zeros(len(points), np.int32)
    stack = [(tree, np.arange(len(points)), none, none, {})]
    while stack:
        tree, rows, plus, minus, box = stack.pop()
        if len(tree) == 1:
            yield tree[0], rows
            continue
        bin, cut, *sides = tree
        low, high = box.get(bin, (-1, 1 << 30))
        values = points[rows, bin]
        for side, (a, b) in zip(sides, ((low, cut), (cut + 1, high))):
            more = plus + np.maximum(a - values, 0) - np.maximum(low - values, 0)
            less = minus + np.maximum(values - b, 0) - np.maximum(values - high, 0)
            near = np.flatnonzero((more <= added) & (less <= removed))
            if len(near):
                stack.append((side, rows[near], more[near], less[near], {**box, bin: (a, b)}))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one letter is replaced, or inserted if the rows of ``b`` are one longer, between rows of code points."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    before, after = a != b[:, :-1], a != b[:, 1:]
    first = np.where(before.any(axis=1), before.argmax(axis=1), a.shape[1])
    last = np.where(after.any(axis=1), a.shape[1] - 1 - after[:, ::-1].argmax(axis=1), -1)
    return last < first


def near_pairs(tree: tuple, members: np.ndarray, counts: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``asked`` and of ``members`` (code points, with the tree over their letter counts) that are one edit apart."""
    same = asked.shape[1] == members.shape[1]
    points = letter_counts(asked)
    # One edit changes at most two counts, by one each. For such changes the squared distance is the summed one, and
    # a matrix product gives it. Up to MOST_COUNTED all its terms are exact as floats.
    p, m = (np.minimum(x, MOST_COUNTED).astype(np.float32) for x in (points, counts))
    p_square, m_square = (p**2).sum(axis=1), (m**2).sum(axis=1)
    found = []
    for leaf, rows in within(tree, points, 1, int(same)):
        for part in np.array_split(rows, -(-len(rows) * len(leaf) // 1_000_000)):
            apart = p_square[part, None] + m_square[leaf] - 2 * (p[part] @ m[leaf].T)
            a, b = np.nonzero(apart <= 1 + same)
            a, b = part[a], leaf[b]
            step = max(1, CELL_LETTERS // members.shape[1])
            for at in range(0, len(a), step):
                near = one_edit(asked[a[at : at + step]], members[b[at : at + step]])
                found.append((a[at : at + step][near], b[at : at + step][near]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


def _cell_size(length: int) -> int:
    return max(1, min(CELL, CELL_LETTERS // length))


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Each length with the places of its words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(rows):
            yield int(lengths[rows[0]]), rows


def _dealing_trees(words: DataFrame) -> dict[int, tuple]:
    """For each length in a sample, a tree whose leaves are (first cell, number of cells). Equal letter counts share cells."""
    n = words.count()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_pylist()
            for length, rows in _by_length(found):
                points = letter_counts(_letters([found[k] for k in rows], length))
                yield pa.RecordBatch.from_arrays([pa.array([length] * len(rows), pa.int32()), pa.array(list(points))], ["length", "counts"])

    sample = words.select("word").where(F.pmod(F.xxhash64("word"), F.lit(n)) < SAMPLE).mapInArrow(counted, "length int, counts array<int>").toArrow()
    lengths, points = sample.column(0).to_numpy(), sample.column(1).combine_chunks().flatten().to_numpy().reshape(-1, BINS)
    weight = max(1.0, n / SAMPLE)
    trees = {}
    for length in np.unique(lengths).tolist():
        cells, most = 0, _cell_size(length)

        def numbered(rows: np.ndarray) -> tuple[int, int]:
            nonlocal cells
            cells += (own := max(1, -(-int(len(rows) * weight) // (2 * most))))
            return cells - own, own

        trees[length] = grown(points[lengths == length], max(1, int(most / weight)), numbered)
    return trees


def _dealt(words: DataFrame) -> DataFrame:
    """Every word once in its own cell (searching false), and in every cell that may hold near words of its length or the next."""
    trees, single = _dealing_trees(words), ((0, 1),)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_numpy()
            for length, own in _by_length(found):
                points = letter_counts(_letters(found[own].tolist(), length))
                for target, added, removed, searching in ((length, 0, 0, False), (length, 1, 1, True), (length + 1, 1, 0, True)):
                    for (first, cells), rows in within(trees.get(target, single), points, added, removed):
                        rows = own[rows]
                        share = np.fromiter((zlib.crc32(w.encode()) % cells for w in found[rows]), np.int64, len(rows))
                        for cell in range(cells):
                            chosen = rows if searching else rows[share == cell]
                            if len(chosen):
                                same = [np.full(len(chosen), x) for x in (target, first + cell, searching)]
                                yield pa.RecordBatch.from_arrays(
                                    [*(pa.array(x, kind) for x, kind in zip(same, (pa.int32(), pa.int32(), pa.bool_()))),
                                     pa.array(found[chosen], pa.string()), pa.array(n[chosen])],
                                    ["length", "cell", "searching", "word", "n"],
                                )

    return words.mapInArrow(run, "length int, cell int, searching boolean, word string, n long")


def _summed_up(rows: np.ndarray, near: np.ndarray, words: list[str], others: list[str], n: np.ndarray) -> pa.RecordBatch:
    """For each word with near words, their number and the most frequent of them (of equals, the first)."""
    place = np.argsort(np.argsort(np.array(others)))
    order = np.lexsort((place[near], -n[near], rows))
    first, start, count = np.unique(rows[order], return_index=True, return_counts=True)
    best = near[order][start]
    columns = [[words[k] for k in first], count, n[best], [others[k] for k in best]]
    kinds = pa.string(), pa.int64(), pa.int64(), pa.string()
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """For each of the words (word, n) that has near ones: word, n_near, and form and form_n of the most frequent of them."""
    dealt = _dealt(words).repartition("length", "cell").sortWithinPartitions("length", "cell", "searching")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[str], np.ndarray]]:
        """Rows of one batch with equal (length, cell, searching)."""
        for batch in batches:
            keys = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
            found, n, at = batch.column(3).to_pylist(), batch.column(4).to_numpy(), 0
            for key, rows in groupby(keys):
                end = at + sum(1 for _ in rows)
                yield key, found[at:end], n[at:end]
                at = end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (length, _), cell in groupby(stretches(batches), lambda x: x[0][:2]):
            members, numbers, tree = [], [], None
            for (_, _, searching), asked, n in cell:
                if not searching:
                    members += asked
                    numbers.append(n)
                    continue
                if not members:
                    continue
                if tree is None:
                    letters, frequency = _letters(members, length), np.concatenate(numbers)
                    counts = letter_counts(letters)
                    tree = grown(counts, LEAF, lambda rows: rows)
                for size, rows in _by_length(asked):
                    for at in range(0, len(rows), _cell_size(size)):
                        part = rows[at : at + _cell_size(size)]
                        own = [asked[k] for k in part]
                        a, b = near_pairs(tree, letters, counts, _letters(own, size))
                        if len(a):
                            yield _summed_up(a, b, own, members, frequency)
                            if size < length:
                                yield _summed_up(b, a, members, own, n[part])

    parts = dealt.mapInArrow(run, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends. Each step doubles the distance followed."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not moved.where("moved").limit(1).count():
            return moved.drop("moved")
        roots = moved.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """One row per word of all texts: word, form, root, n, n_near and form_n.

    Words are runs of LETTERS with A-Z in lower case, of ``least_length`` letters and ``least_count`` occurrences (n) at
    least. n_near counts the near words. form is the most frequent of them (of equals, the first by code points) if it
    occurs RATIO times as often as the word, and form_n its frequency; else both are null. root is where following the forms ends, the word
    itself if it has none.

    Null and empty texts have no words. Repeated rows count each time. An empty table gives no rows. Other columns are ignored.
    """
    words = saved(word_counts(docs, text, least_length, least_count), "words")
    if not words.limit(1).count():
        return words.selectExpr("word", "word AS form", "word AS root", "n", "n AS n_near", "n AS form_n")
    near = words.join(near_words(words), "word", "left")
    right = F.col("form_n") >= RATIO * F.col("n")
    formed = saved(
        near.select("word", F.when(right, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(right, F.col("form_n")).alias("form_n")),
        "word_forms",
    )
    return formed.join(_roots(formed.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
