"""Largest inner products against brute force on random and odd vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from market_breadth.llm import top_products as module
from market_breadth.llm.top_products import LOWEST, Queries, best_products, top_products

SCHEMA = "vec_id long, vector array<long>, score string, id string"


def _plain(vectors, k):
    found = []
    for q, a in vectors.items():
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), c) for c, b in vectors.items() if c != q)
            found += [(q, rank, c, -score) for rank, (score, c) in enumerate(scores[:k], 1)]
    return sorted(found)


def _vectors(kind):
    random.seed(8)
    if kind == "even":
        return {k: [random.randint(-60, 60) for _ in range(12)] for k in range(900)}
    if kind == "one direction":
        return {k: [random.randint(0, 9) * (100 if x < 2 else 1) * (1 + k % 7) for x in range(12)] for k in range(900)}
    if kind == "copies":
        return {k: [3, 1, -2] if k % 3 else [random.randint(-4, 4) for _ in range(3)] for k in range(-300, 300)}
    if kind == "large":
        return {k: [random.randint(-(10**9), 10**9) for _ in range(4)] for k in range(200)}
    return {0: [1, 2], 5: [2], 7: [], 9: [-3, 0, 5]}


@pytest.mark.parametrize("kind", ["even", "one direction", "copies", "large", "few"])
@pytest.mark.parametrize("small", [False, True])
def test_products_equal_brute_force(spark, monkeypatch, kind, small):
    if small:  # several sets of queries and first bounds from a few vectors
        for name, value in {"SAMPLE": 50, "LONGEST": 40, "QUERY_VALUES": 600}.items():
            monkeypatch.setattr(module, name, value)
    vectors = _vectors(kind)
    rows = [(k, v, "clash", "clash") for k, v in vectors.items()]
    rows += [(None, [1, 2], None, None), (1_000_000, None, None, None), (1_000_005, [1, None], None, None), *rows[:9]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = top_products(table, F.col("id") % 5 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    width = max(map(len, vectors.values()))
    assert sorted(map(tuple, found.collect())) == _plain({k: v + [0] * (width - len(v)) for k, v in vectors.items()}, 5)


def test_blocks_are_pruned_without_loss(monkeypatch):
    monkeypatch.setattr(module, "PRODUCTS", 64)
    random.seed(9)
    vectors = np.array(sorted(([random.randint(-9, 9) * (1 + k // 100) for _ in range(8)] for k in range(1_000)), key=lambda v: -sum(x * x for x in v)))
    ids = np.arange(1_000)
    asked = ids[::50]
    queries = Queries(asked, vectors[asked], np.linalg.svd(vectors.T @ vectors)[0], 3, np.full(20, LOWEST), np.full(20, 1_000))
    place, score, id = best_products(iter([(ids[:300], vectors[:300]), (ids[300:], vectors[300:])]), queries)
    plain = [sorted((-int(vectors[q] @ vectors[c]), c) for c in ids if c != q)[:3] for q in asked]
    assert list(zip(place, -score, id)) == [(k, *row) for k, rows in enumerate(plain) for row in rows]


def test_no_vectors_give_no_rows(spark):
    table = spark.createDataFrame([(5, [1, 2], "", "")], SCHEMA)
    assert not top_products(table, F.col("id") % 5 == 0).collect() and not top_products(table.limit(0), F.lit(True)).collect()
