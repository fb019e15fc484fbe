"""The vectors with the largest inner products, exactly, for many queries at once.

Vectors are read by falling length. A rotation from the singular vectors of a sample puts most of
their length into the first components. The product over these components and, by Cauchy-Schwarz, the lengths of the
rest give an upper bound of each product. Only pairs whose bound reaches a query's k-th best product so
far are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_breadth.llm.tables import saved

#: Vectors from which the rotation is made. It decides the speed alone, not the result.
SAMPLE = 5_000
#: The longest vectors, which give every query its first bound.
LONGEST = 5_000
#: Components of all queries that are sent to every task at once, and products that a task holds at once.
QUERY_VALUES, PRODUCTS = 1 << 20, 1 << 21
#: The part of the components that the first bound uses.
PART = 4
#: Below every product.
LOWEST = -(1 << 62)


@dataclass
class Queries:
    """Query vectors and, for each, the product and id of its k-th best vector so far."""

    ids: np.ndarray
    vectors: np.ndarray
    rotation: np.ndarray
    k: int
    least: np.ndarray
    least_id: np.ndarray


def _ranked(query: np.ndarray, score: np.ndarray, id: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best rows of each query, in order; of equal scores the smaller ids."""
    order = np.lexsort((id, -score, query))
    sorted_ = query[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_, sorted_) < k]


def best_products(blocks: Iterator[tuple[np.ndarray, np.ndarray]], queries: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For blocks of (ids, vectors), each query's best vectors that reach its bound: place of the query, score and id."""
    least, least_id = queries.least.copy(), queries.least_id.copy()
    held = tuple(np.empty(0, np.int64) for _ in range(3))
    lengths = np.sqrt((queries.vectors.astype(float) ** 2).sum(1))
    turned = queries.vectors @ queries.rotation
    part = -(-turned.shape[1] // PART)
    rest = np.sqrt((turned[:, part:] ** 2).sum(1))
    size = max(64, PRODUCTS // max(1, len(lengths)))
    for ids, vectors in ((i[at : at + size], v[at : at + size]) for i, v in blocks for at in range(0, len(i), size)):
        long = np.sqrt((vectors.astype(float) ** 2).sum(1))
        slack = 1e-9 * (1 + lengths * long.max())
        live = np.flatnonzero(lengths * long.max() + slack >= least)
        if not len(live):
            continue
        y = vectors @ queries.rotation
        bound = turned[live, :part] @ y[:, :part].T + np.outer(rest[live], np.sqrt((y[:, part:] ** 2).sum(1)))
        row, column = np.nonzero(bound + slack[live, None] >= least[live, None])
        # Whole numbers below 2**53 are exact as floats, which multiply much faster.
        kind = float if lengths.max() * long.max() < 1 << 53 else np.int64
        q, x = queries.vectors[live].astype(kind), vectors.astype(kind)
        if 8 * len(row) < bound.size:
            score = np.concatenate([np.einsum("ij,ij->i", q[row[k : k + size]], x[column[k : k + size]]) for k in range(0, len(row), size)] or [np.empty(0)])
            fits = (score >= least[live[row]]) & (ids[column] != queries.ids[live[row]])
        else:
            products = q @ x.T
            products[ids[None, :] == queries.ids[live, None]] = LOWEST
            floor = least[live]
            if len(ids) > queries.k:
                floor = np.maximum(floor, np.partition(products, -queries.k, axis=1)[:, -queries.k])
            row, column = np.nonzero((products >= floor[:, None]) & (products > LOWEST))
            score, fits = products[row, column], slice(None)
        query, score, id = live[row[fits]], score[fits].astype(np.int64), ids[column[fits]]
        fits = (score > least[query]) | (id <= least_id[query])
        held = tuple(np.concatenate(x) for x in zip(held, (query[fits], score[fits], id[fits])))
        held = tuple(x[chosen] for chosen in [_ranked(*held, queries.k)] for x in held)
        last = np.flatnonzero(np.arange(len(held[0])) - np.searchsorted(held[0], held[0]) == queries.k - 1)
        least[held[0][last]], least_id[held[0][last]] = held[1][last], held[2][last]
    return held


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _found(vectors: DataFrame, queries: Queries) -> DataFrame:
    """(query_id, id, score): the k best of each task for each query."""
    width = queries.vectors.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = ((b.column(0).to_numpy(), _matrix(b.column(1), width)) for b in batches if b.num_rows)
        query, score, id = best_products(blocks, queries)
        yield pa.RecordBatch.from_arrays([pa.array(queries.ids[query]), pa.array(id), pa.array(score)], ["query_id", "id", "score"])

    return vectors.select("id", "vector").mapInArrow(run, "query_id long, id long, score long")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(table: DataFrame, asked: Column, k: int = 5, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For each row that ``asked`` selects by its id, the ``k`` rows with the largest inner products: query_id, rank (from 1), id and score.

    Vectors hold whole numbers, and scores are exact if they fit into 64 bits. Of equal scores the smaller id comes first, and a row is
    never its own result. With fewer than ``k`` other rows, all are returned. Rows without an id, null vectors and vectors that
    hold a null take no part. Of rows that repeat an id the one with the smallest vector counts. Shorter vectors are
    filled up with zeros. An empty table, or one with a single vector, gives no rows. Other columns are ignored.

    The vectors are read once for each set of queries of bounded size; every task then returns at most ``k`` rows for each.
    """
    spark = table.sparkSession
    whole = (
        table.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"))
        .where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
        .groupBy("id").agg(F.min("vector").alias("vector"))
    )
    whole = saved(whole.withColumn("asked", F.coalesce(asked, F.lit(False))), "vectors")
    n, n_asked, width = whole.agg(F.count("*"), F.count_if("asked"), F.max(F.size("vector"))).first()
    if not n_asked or n < 2:
        return spark.createDataFrame([], f"query_id long, rank int, {id} long, score long")
    width = max(width, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    ordered = saved(
        whole.select("id", "asked", filled.alias("vector"), length.alias("length")).repartitionByRange(F.desc("length"))
        .sortWithinPartitions(F.desc("length")), "vectors_by_length",
    )
    picked = lambda rows, of: F.pmod(F.xxhash64("id"), F.lit(of)) < rows
    sample = _matrix(ordered.where(picked(SAMPLE, n)).select("vector").toArrow().column(0).combine_chunks(), width).astype(float)
    rotation = np.linalg.svd(sample.T @ sample)[0] if len(sample) else np.eye(width)
    cut = ordered.agg(F.percentile_approx("length", F.lit(max(0.0, 1 - LONGEST / n)), F.lit(10_000))).first()[0]

    sets = -(-n_asked * width // QUERY_VALUES)
    results = []
    for part in range(sets):
        chosen = ordered.where("asked").where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(sets)) == part).select("id", "vector").toArrow()
        if not chosen.num_rows:
            continue
        ids = chosen.column(0).to_numpy()
        nothing = np.full(len(ids), LOWEST), np.full(len(ids), np.iinfo(np.int64).max)
        queries = Queries(ids, _matrix(chosen.column(1).combine_chunks(), width), rotation, k, *nothing)
        first = _top(_found(ordered.where(F.col("length") >= cut), queries), k).where(F.col("rank") == k).select("query_id", "score", "id").toArrow()
        places = np.argsort(ids)[np.searchsorted(np.sort(ids), first.column(0).to_numpy())]
        queries.least[places], queries.least_id[places] = first.column(1).to_numpy(), first.column(2).to_numpy()
        results.append(saved(_found(ordered, queries), "products"))
    return _top(reduce(DataFrame.union, results), k).select("query_id", "rank", F.col("id").alias(id), "score")
