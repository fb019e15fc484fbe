"""Near-duplicate documents by compressed minimum-hash registers, confirmed on whole shingle sets.

A document is the set of its five-word shingles. The set's hashes are dealt into
buckets, and each bucket keeps a short code of its smallest hash: the count of
leading zeros and the first bits after them. Equal codes mean, almost always,
that two documents share that shingle. Bands of several codes propose pairs, small
summaries rule out most that are not alike, the codes' agreement estimates the
Jaccard similarity of the others, and the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_breadth.llm.grouping import matching_pairs, similar_groups
from market_breadth.llm.tables import broadcast_if_small, saved
from market_breadth.llm.words import for_each_text, mixed, shingle_hashes

#: Documents are near duplicates if 100 * shared shingles >= PERCENT * all their shingles.
PERCENT = 75
#: At exactly that similarity, all bands miss a pair with probability (1 - 0.75**5)**50, about one in a million.
BANDS, BAND_WIDTH = 50, 5
BUCKETS = BANDS * BAND_WIDTH
MANTISSA_BITS = 10
EMPTY = np.uint16(0xFFFF)
PARITY_BITS = 1024


def registers(shingles: np.ndarray) -> np.ndarray:
    """Per bucket, the smallest hash as leading-zero count and first mantissa bits in 16 bits; EMPTY without a hash."""
    scrambled = mixed(shingles ^ np.uint64(0x5851F42D4C957F2D))
    lowest = np.full(BUCKETS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(lowest, (scrambled % np.uint64(BUCKETS)).astype(np.intp), scrambled // np.uint64(BUCKETS))
    fraction, bits = np.frexp(lowest.astype(np.float64))
    mantissa = (np.maximum(fraction * 2 - 1, 0) * (1 << MANTISSA_BITS)).astype(np.uint16)
    codes = ((57 - np.minimum(bits, 57)).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa
    return np.where(lowest == np.iinfo(np.uint64).max, EMPTY, codes)


@lru_cache(1)
def _donor_order() -> np.ndarray:
    """For each bucket, all buckets in a fixed random order of its own."""
    random = np.random.default_rng(20)
    return np.array([random.permutation(BUCKETS) for _ in range(BUCKETS)], np.uint16)


def filled_registers(codes: np.ndarray) -> np.ndarray:
    """Empty buckets take the code of the first filled bucket in their donor order, so that documents with few
    shingles agree in as many codes as their similarity says. One row per document, each with a filled bucket."""
    filled = codes.copy()
    row, bucket = np.nonzero(codes == EMPTY)
    for turn in range(BUCKETS):
        if not len(row):
            break
        found = codes[row, _donor_order()[bucket, turn]]
        filled[row, bucket] = found
        row, bucket = row[found == EMPTY], bucket[found == EMPTY]
    return filled


def band_keys(codes: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of filled registers, for each row."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(codes), 1))
    for k in range(BAND_WIDTH):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + codes.reshape(-1, BANDS, BAND_WIDTH)[:, :, k])
    return keys.view(np.int64)


def low_bits(codes: np.ndarray) -> np.ndarray:
    """The last bit of each filled register, in four 64-bit numbers per row. Of unequal codes half agree in it."""
    return np.packbits(np.pad(codes & 1, ((0, 0), (0, -BUCKETS % 64))).astype(np.uint8), axis=1).view(np.int64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of PARITY_BITS places, in 64-bit numbers.

    A place differs between two documents only if a shingle that just one of them has falls on it, so they
    have at least as many such shingles as places that differ.
    """
    places = mixed(shingles ^ np.uint64(0x2545F4914F6CDD1D)) % np.uint64(PARITY_BITS)
    return np.packbits((np.bincount(places.astype(np.intp), minlength=PARITY_BITS) & 1).astype(np.uint8)).view(np.int64)


def estimated_jaccard(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> tuple[float, int]:
    """The similarity that two documents' registers suggest, and the number of buckets it rests on.

    Different hashes get equal codes by chance. With n_a and n_b shingles the
    smallest hashes are exponential with these rates, and a code covers on
    average 0.72 * 2**-MANTISSA_BITS of its value; the product of both gives the chance,
    which is taken off the agreement.
    """
    used = int(np.count_nonzero((a != EMPTY) | (b != EMPTY)))
    equal = int(np.count_nonzero((a == b) & (a != EMPTY)))
    chance = 0.72 * n_a * n_b / (n_a + n_b) ** 2 / (1 << MANTISSA_BITS)
    return (equal - used * chance) / (used * (1 - chance)), used


def _may_match(a: tuple[int, bytes], b: tuple[int, bytes]) -> bool:
    """False only if the estimate lies five standard errors below the threshold."""
    estimate, used = estimated_jaccard(np.frombuffer(a[1], np.uint16), np.frombuffer(b[1], np.uint16), a[0], b[0])
    least = PERCENT / 100
    return estimate >= least - 5 * (least * (1 - least) / used) ** 0.5


def _do_match(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, n_shingles, component_id and kept.

    component_id is the smallest id reachable over links between near duplicates, the
    document itself included; kept says that this is the document itself.

    Null and empty texts have no shingles and no links. A text of fewer than
    five words is one shingle. Rows that repeat an id are one document: they
    share its links and are kept or not together. A row without an id links to nothing; its component_id
    is null and it is kept. Other columns are ignored. An empty table gives no rows.
    """

    def signed(key, body):
        shingles = shingle_hashes(body)
        if len(shingles):
            yield key, len(shingles), xxhash.xxh3_128_digest(shingles), registers(shingles).tobytes(), parities(shingles).tolist()
        else:
            yield key, 0, None, None, None

    narrow = docs.select(F.col(id).cast("long").alias("node"), F.col(text).alias("text"))
    schema = "node long, n long, content binary, registers binary, parities array<long>"
    signatures = saved(for_each_text(narrow, ["node"], "text", schema, signed), "signatures")
    # Equal shingle sets are one class, compared through its smallest document alone.
    classes = saved(
        signatures.where("content IS NOT NULL AND node IS NOT NULL").groupBy("content").agg(F.min("node").alias("first")),
        "classes",
    )
    classed = saved(
        signatures.select("node", "n", "content").join(classes, "content", "left").select("node", "n", "first"), "classed"
    )
    firsts = saved(classes.select(F.col("first").alias("node")).distinct(), "first_documents")
    signs = saved(
        signatures.where("content IS NOT NULL").join(broadcast_if_small(firsts), "node", "left_semi").select("node", "n", "registers", "parities"), "signs"
    )
    # Texts that share an id are one document, so their classes belong together.
    repeated = broadcast_if_small(saved(classed.groupBy("node").agg(F.min("first").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated_ids"))
    same_document = classed.join(repeated, "node").where("first <> a").select("a", F.col("first").alias("b"))
    classed = classed.join(repeated, "node", "left").select("node", "n", F.coalesce("a", "first").alias("first"))

    def registers_of(batch: pa.RecordBatch) -> np.ndarray:
        codes = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16)
        return filled_registers(codes.reshape(-1, BUCKETS))

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = band_keys(registers_of(batch)).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))], ["key", "node"])

    def summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odd = batch.column("parities").flatten().to_numpy().reshape(batch.num_rows, -1)
            values = np.hstack([batch.column("n").to_numpy()[:, None], low_bits(registers_of(batch)), odd])
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(list(values), pa.list_(pa.int64()))], ["node", "sign"])

    def differing(x: Column, y: Column, first: int, end: int) -> Column:
        return reduce(add, (F.bit_count(x[k].bitwiseXOR(y[k])) for k in range(first, end)))

    def may_be_near(x: Column, y: Column) -> Column:
        """Sizes and parities allow the similarity, and no more last bits differ than five standard errors above its mean.

        Documents with fewer shingles than registers repeat their codes, so their last bits vary more and do not count.
        """
        chance = (1 - PERCENT / 100) / 2
        most = int(BUCKETS * chance + 5 * (BUCKETS * chance * (1 - chance)) ** 0.5)
        return (
            (100 * F.least(x[0], y[0]) >= PERCENT * F.greatest(x[0], y[0]))
            & ((F.least(x[0], y[0]) < BUCKETS) | (differing(x, y, 1, 5) <= most))
            & ((100 + PERCENT) * differing(x, y, 5, 5 + PARITY_BITS // 64) <= (100 - PERCENT) * (x[0] + y[0]))
        )

    keys = signs.select("node", "registers").mapInArrow(banded, "key long, node long")
    summaries = saved(signs.mapInArrow(summed_up, "node long, sign array<long>"), "summaries")

    def confirmed(pairs: DataFrame) -> DataFrame:
        likely = saved(matching_pairs(pairs, signs, ["n", "registers"], lambda *x: x, _may_match), "likely_pairs")
        return matching_pairs(likely, narrow, ["text"], lambda x: shingle_hashes(x and x.encode()), _do_match)

    components = similar_groups(keys, summaries, may_be_near, confirmed, same_document).withColumnRenamed("node", "first")
    component = F.when(F.col("node").isNotNull(), F.coalesce("component", "first", "node"))
    return classed.join(components, "first", "left").select(
        F.col("node").alias(id), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("node") == component, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged."""
    dropped = saved(near_duplicate_groups(docs, id, text).where("NOT kept").select(id).distinct(), "near_duplicates")
    return docs.join(broadcast_if_small(dropped), id, "left_anti").select(docs.columns)
