"""Connected groups of similar items, found without comparing every pair."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_breadth.llm.tables import BROADCAST_ROWS, broadcast_if_small, saved
from market_breadth.llm.words import record_batches

#: Links that a task connects in memory.
TASK_LINKS = 500_000
#: Pairs that the first round compares, for each row of the shared keys. Few are enough to join most of a large group.
PAIRS_PER_ROW = 1
#: How many times as many nodes the next round compares with all, at least.
GROWTH = 30
#: Members that share one copy of the value they are compared with.
BLOCK = 500


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task as links from each node to the smallest one that they connect it with."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := above.get(node, node)) != node:
            above[node] = node = above.get(up, up)
        return node

    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            low, high = sorted((root(a), root(b)))
            above[high] = low
            above.setdefault(low, low)
    nodes = [node for node in above if root(node) != node]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([root(x) for x in nodes], pa.int64())], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for each node of ``links`` (a, b), a stored table; component is the smallest node reachable.

    First every task connects up to TASK_LINKS links on its own. If there is more than one
    task, two steps then alternate until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The graph
    ends as stars around the smallest nodes after a number of rounds that is
    logarithmic in practice. Only minima are grouped, so a node with very
    many links costs one row per task. Minima are no more than the links, so few links
    mean that they can be broadcast.
    """
    tasks = -(-links.count() // TASK_LINKS)
    edges = saved(links.where("a <> b").select("a", "b").coalesce(max(1, tasks)).mapInArrow(_stars, "a long, b long"), "edges")
    before = None
    while tasks > 1 and (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before and now[0]:
        before = now
        small = F.broadcast if now[0] <= BROADCAST_ROWS else (lambda minima: minima)
        both = edges.union(edges.select("b", "a"))
        low = small(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        down = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = small(down.groupBy("a").agg(F.min("b").alias("low")))
        level = down.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = saved(level.where("a <> b").distinct(), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def matching_pairs(
    pairs: DataFrame, values: DataFrame, columns: list[str], load: Callable, test: Callable[..., bool]
) -> DataFrame:
    """The pairs (a, b) for which ``test(load(*columns of a), load(*columns of b))`` holds.

    ``values`` has ``node`` and ``columns``. Members are grouped around b in
    blocks, each with its own copy of b's value, and stream past it, so
    memory holds two values at a time and a b with very many partners is
    spread over tasks. Both ``pairs`` and ``values`` must be stored tables.
    """
    n = pairs.count()
    blocks = pairs.groupBy("b").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocked = pairs.join(F.broadcast(blocks) if n <= BROADCAST_ROWS else blocks, "b").select("a", "b", F.pmod(F.xxhash64("a"), "blocks").cast("int").alias("block"))
    centres = blocked.select(F.col("b").alias("node"), "b", "block", F.lit(False).alias("member")).distinct()
    wanted = saved(centres.union(blocked.select(F.col("a"), "b", "block", F.lit(True))), "members")
    rows = (
        values.select("node", *columns).join(broadcast_if_small(wanted), "node")
        .repartition("b", "block").sortWithinPartitions("b", "block", "member")
        .select("node", "b", "block", "member", *columns)
    )
    schema = pairs.sparkSession.createDataFrame([], "a long, b long").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            centre, held = None, None
            for batch in batches:
                for node, b, block, member, *value in zip(*(c.to_pylist() for c in batch.columns)):
                    if not member:
                        centre, held = (b, block), load(*value)
                    elif centre == (b, block) and test(load(*value), held):
                        yield node, b

        yield from record_batches(found(), schema)

    return rows.mapInArrow(run, schema).distinct()


def similar_groups(
    keys: DataFrame,
    signs: DataFrame,
    possible: Callable[[Column, Column], Column],
    confirm: Callable[[DataFrame], DataFrame],
    known: DataFrame | None = None,
) -> DataFrame:
    """Group nodes that share a key and are similar: (node, component), for nodes with a confirmed link.

    ``keys`` has (key, node) and ``signs`` (node, sign), a small summary of each node.
    ``possible`` rules out pairs by their signs, as they are found; ``confirm`` takes the
    other candidate pairs (a, b) and returns those that are similar. ``known`` has pairs (a, b) that
    belong together in any case.

    Each node is first compared with one other: the smallest node of the keys
    it shares most often. That joins most groups, however large, at one pair
    per node. Later rounds compare only nodes that share a key and are still in
    different components. If a round would need too many pairs, it compares
    everything with a part of the nodes and leaves the rest to the next round,
    which has fewer components. It ends when no two nodes that share a key are
    both unconnected and uncompared, so no link that could join two components
    is missed.
    """
    low = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    shared = saved(keys.join(low, "key").select("key", "node", "low").distinct().join(signs, "node"), "shared_keys")
    nearest = (
        shared.where("node <> low").groupBy(F.col("node").alias("a"), F.col("low").alias("b"))
        .agg(F.count("*").alias("keys"), F.first("sign").alias("sign"))
        .join(signs.select(F.col("node").alias("b"), F.col("sign").alias("other")), "b")
        .where(possible(F.col("sign"), F.col("other")))
        .groupBy("a").agg(F.max_by("b", F.struct("keys", -F.col("b"))).alias("b"))
    )
    compared = saved(nearest, "pairs")
    links = confirm(compared)
    links = saved(links.union(known) if known else links, "links")
    size, share = shared.count(), 0.0
    while True:
        components = saved(connected_components(links), "components")
        if share >= 1:
            return components
        labelled = shared.join(broadcast_if_small(components), "node", "left").select(
            "key", "node", "sign", F.coalesce("component", "node").alias("component")
        )
        sizes = labelled.groupBy("key", "component").count().groupBy("key").agg(
            (F.pow(F.sum("count"), F.lit(2.0)) - F.sum(F.pow("count", F.lit(2.0)))).alias("pairs"), F.count("*").alias("n")
        )
        split = saved(sizes.where("n > 1"), "split_keys")
        pairs = split.agg(F.sum("pairs")).first()[0]
        if not pairs:
            return components
        share = min(1.0, max(GROWTH * share, PAIRS_PER_ROW * size / pairs))
        rows = saved(labelled.join(broadcast_if_small(split.select("key")), "key"), "split_rows")
        chosen = rows.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < share * (1 << 20))
        fresh = (
            rows.alias("x").join(chosen.alias("y"), F.expr("x.key = y.key AND x.component <> y.component"))
            .where(possible(F.col("x.sign"), F.col("y.sign")))
            .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()
            .join(compared, ["a", "b"], "left_anti")
        )
        fresh = saved(fresh, "pairs")
        compared = compared.union(fresh)
        # What is connected already stays so through one link per node.
        links = saved(components.select("node", "component").union(confirm(fresh)).toDF("a", "b"), "links")
