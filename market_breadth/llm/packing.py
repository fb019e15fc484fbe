"""Token sequences of a fixed length with as little padding as possible.

Whole windows are cut off each document first, which leaves one remainder
shorter than a window. How remainders share windows depends only on how many there are of
each length, so the plan is made from that histogram: for window after window,
subset sums over the lengths still left find the fullest possible filling. The
same filling is repeated while counts last, so the plan has at most one entry
per distinct length, however many documents there are. Each remainder then looks
up its place by its rank among those of its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from market_breadth.llm.tables import saved
from market_breadth.llm.words import record_batches

WINDOW = 2048
END_ID = 1
#: How the vocabulary's own tokenizer splits text before merging bytes; possessive, so that it never backtracks.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256


def byte_tokenizer(folder: str) -> Callable[[str], bytes]:
    """Text to the ids of the byte-level vocabulary in ``folder``, as little-endian 32-bit values."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        "byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: SPECIAL_ID}
    )
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


def fill_windows(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, dict[int, int]]]:
    """How to fill windows with pieces: (times, {length: pieces per window}), until no piece is left.

    Each window starts with the longest piece left, and the rest is filled as closely to
    capacity as the remaining multiset allows. Bit s of a mask is set if some pieces add up to s. Lengths enter
    longest first, their counts split into powers of two, and walking back
    through the masks tells how many of each were used.
    """
    left, plan = {length: n for length, n in counts.items() if n}, []
    while left:
        longest = max(left)
        room = window - longest
        sums, steps = 1, []
        for length in sorted(left, reverse=True):
            spare = min(left[length] - (length == longest), room // length)
            part = 1
            while spare > 0 and not sums >> room & 1:
                part = min(part, spare)
                steps.append((sums, length, part))
                sums = (sums | sums << length * part) & ((1 << room + 1) - 1)
                spare, part = spare - part, part * 2
        total, used = sums.bit_length() - 1, {longest: 1}
        for before, length, part in reversed(steps):
            if not before >> total & 1:
                used[length] = used.get(length, 0) + part
                total -= length * part
        times = min(left[length] // n for length, n in used.items())
        plan.append((times, used))
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> dict[int, tuple[list[int], list[tuple[int, int, int]]]]:
    """Per length: the first rank of each of the plan's entries that use it, and (first sequence, pieces per window, offset)."""
    places: dict[int, tuple[list[int], list[tuple[int, int, int]]]] = {}
    served: dict[int, int] = {}
    sequence = 0
    for times, used in plan:
        offset = 0
        for length, n in used.items():
            ranks, rows = places.setdefault(length, ([], []))
            ranks.append(served.get(length, 0))
            rows.append((sequence, n, offset))
            served[length] = served.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return places


def packed_pieces(
    docs: DataFrame, tokenizer: Callable[[], Callable[[str], bytes]], id: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row per piece: id, start, length, ids (little-endian 32-bit), ids_crc32, doc_tokens, sequence_id and offset.

    ``tokenizer()`` is called once per task and returns a function from text to ids; END_ID follows each document.

    Null and empty texts are a document of END_ID alone. Repeated rows and rows without an id are packed each for
    itself. Other columns are ignored, and an empty table gives no rows.
    """
    kind = docs.select(F.col(id).alias("doc")).schema.simpleString()[7:-1]
    schema = docs.sparkSession.createDataFrame(
        [], f"{kind.replace('doc:', 'doc ')}, start long, length long, ids binary, ids_crc32 long, doc_tokens long, part int, place long"
    ).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokenizer(), np.array([END_ID], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), [0] * (window + 1)

        def pieces():
            for batch in batches:
                for doc, body in zip(*(c.to_pylist() for c in batch.columns)):
                    ids = encode(body or "") + end
                    for at in range(0, len(ids), 4 * window):
                        piece = ids[at : at + 4 * window]
                        length = len(piece) // 4
                        yield doc, at // 4, length, piece, zlib.crc32(piece), len(ids) // 4, part, seen[length]
                        seen[length] += 1

        yield from record_batches(pieces(), schema, 5_000)

    pieces = saved(docs.select(F.col(id).alias("doc"), F.col(text).alias("text")).mapInArrow(cut, schema), "pieces")
    # A piece's rank among those of its length: its place in its task, after all of earlier tasks.
    per_task = pieces.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_task = saved(per_task.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"), "count"), "ranks")
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most one row per length
    places = docs.sparkSession.sparkContext.broadcast(_places(fill_windows(counts, window)))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length, rank):
        import pandas as pd

        def place(size: int, k: int) -> tuple[int, int]:
            ranks, rows = places.value[size]
            entry = bisect_right(ranks, k) - 1
            sequence, n, offset = rows[entry]
            window_no, slot = divmod(k - ranks[entry], n)
            return sequence + window_no, offset + slot * size

        return pd.DataFrame([place(*x) for x in zip(length, rank)], columns=["sequence_id", "offset"])

    ranked = pieces.join(per_task.select("length", "part", "before"), ["length", "part"])
    return ranked.withColumn("at", placed("length", F.col("place") + F.col("before"))).select(
        F.col("doc").alias(id), "start", "length", "ids", "ids_crc32", "doc_tokens", "at.sequence_id", "at.offset"
    )
