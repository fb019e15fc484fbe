"""Connected groups against a plain search."""

import random

import pytest

from market_breadth.llm import grouping


@pytest.mark.parametrize("task_links", [500_000, 40])
def test_components_are_the_smallest_reachable_nodes(spark, monkeypatch, task_links):
    monkeypatch.setattr(grouping, "TASK_LINKS", task_links)
    random.seed(2)
    links = [(k, k + 1) for k in range(0, 90)] + [(random.randint(100, 900), random.randint(100, 900)) for _ in range(350)] + [(7, 7), (1_000, 950), (950, 1_000)]
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for start in sorted(near):
        stack = [start] if start not in expected else []
        while stack:
            if (node := stack.pop()) not in expected:
                expected[node] = start
                stack += near[node]
    random.shuffle(links)
    found = grouping.connected_components(spark.createDataFrame(links, "a long, b long").repartition(12)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == set(expected.items())
    assert not grouping.connected_components(spark.createDataFrame([], "a long, b long")).collect()
