"""Words, shingles and their hashes, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
_ODD = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5],
    dtype=np.uint64,
)


def lowered_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text (runs without ASCII white space), with A-Z in lower case."""
    return (text or b"").lower().split()


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingle_hashes(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles; a shorter text is one shingle, an empty one none."""
    hashes = word_hashes(lowered_words(text))
    if not len(hashes):
        return hashes
    span = min(width, len(hashes))
    total = np.full(len(hashes) - span + 1, span, np.uint64)
    for k in range(span):
        total += hashes[k : len(hashes) - span + 1 + k] * _ODD[k % len(_ODD)] * np.uint64(2 * (k // len(_ODD)) + 1)
    return np.unique(mixed(total))


def for_each_text(
    docs: DataFrame, keys: list[str], text: str, schema: str, rows: Callable[..., Iterable[tuple]]
) -> DataFrame:
    """One call of ``rows(*keys, text as UTF-8 bytes or None)`` per document; the tuples it gives become rows of ``schema``."""
    kind = docs.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *ids, texts = (c.to_pylist() for c in batch.columns)
            yield from record_batches((row for key in zip(*ids, texts) for row in rows(*key)), kind)

    return docs.select(*keys, F.col(text).cast("binary").alias("text")).mapInArrow(run, kind)


def record_batches(rows: Iterable[tuple], schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Tuples packed into Arrow batches of at most ``size`` rows."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _packed(held, arrow)
            held = []
    if held:
        yield _packed(held, arrow)


def _packed(rows: list[tuple], arrow: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), arrow)], schema=arrow
    )
