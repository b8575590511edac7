"""Links within groups of similar rows, and connected components, as joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import stored

# Nodes compared by one task, for each of two blocks.
BLOCK_NODES = 1000


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches: ``node``, ``component``.

    Every round links larger neighbours, then smaller ones, to the least neighbour, until
    nothing changes; the rounds grow with the logarithm of the longest path."""
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    links, before = stored(pairs, "component-links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()[:]
        if now == before or not now[0]:
            break
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.unionByName(least.withColumnRenamed("m", "v")).distinct(), "component-links")
    roots = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return stored(links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots), "components")


def linked_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the links among rows that share a group: ``node``, ``component``.

    ``members`` has ``key`` (a group) and ``node``; ``sets`` has the sorted hashes of each node.
    First, every group compares its least node with the others: one comparison for each copy.
    Groups that are then in one component are done. The nodes of the rest, apart from those
    already linked, are compared in blocks of bounded size, so that no link is missed."""
    members = stored(members.select("key", "node").distinct(), "group-members")
    label = members.select("node").distinct().withColumn("component", F.col("node"))
    pivots = members.groupBy("key").agg(F.min("node").alias("a"))
    pairs = members.join(pivots, "key").where("a != node").select("a", F.col("node").alias("b")).distinct()
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    links = pairs.join(a, "a").join(b, "b").select("a", "b", "x", "y").mapInArrow(_similar(percent), "a long, b long")
    links = stored(links, "group-links")

    def labelled() -> DataFrame:
        named = label.select("node").join(components(links), "node", "left")
        return stored(named.select("node", F.coalesce("component", "node").alias("component")), "group-labels")

    first = labelled()
    known = members.join(first, "node")
    rest = known.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.min("node").alias("least")).where("x != y")
    rest = stored(members.join(rest.select("key", "least"), "key"), "open-members")
    if rest.isEmpty():
        return first
    clusters = components(rest.select(F.col("node").alias("a"), F.col("least").alias("b")))
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "component").select(
        F.col("component").alias("cluster"), "node", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")
    )
    # Each block meets every other block of its cluster, and itself.
    meets = placed.join(first, "node").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    meets = meets.withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")})
    found = (
        meets.join(sets, "node")
        .select("cluster", "x", "y", "block", "node", "component", "shingles")
        .groupBy("cluster", "x", "y")
        .applyInPandas(_block_links(percent), "a long, b long")
    )
    links = links.unionByName(stored(found, "block-links"))
    return labelled()


def is_similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of all they hold."""
    both = np.sort(np.concatenate((x, y)), kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("x"), batch.column("y"))
            keep = [is_similar(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair), percent) for pair in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _block_links(percent: int):
    """Links within a block, or between two, that join different components.

    Sets that differ much also differ in how many hashes fall into each of 256 buckets; only
    the others are compared."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows.shingles]
        sizes = np.array([len(s) for s in sets])
        spread = np.array([np.minimum(np.bincount(s >> np.uint64(56), minlength=256), 255) for s in sets], np.int16)
        label, block, nodes = rows.component.to_numpy().copy(), rows.block.to_numpy(), rows.node.to_numpy()
        across, out = rows.x.iloc[0] != rows.y.iloc[0], []
        for i in range(len(sets) - 1):
            most = (sizes[i] + sizes[i + 1 :]) * (100 - percent) // (100 + percent)
            near = (np.abs(sizes[i + 1 :] - sizes[i]) <= most) & (label[i + 1 :] != label[i])
            near = np.flatnonzero(near & (block[i + 1 :] != block[i]) if across else near)
            near = near[np.abs(spread[near + i + 1] - spread[i]).sum(axis=1) <= most[near]] + i + 1
            for j in near:
                if label[i] != label[j] and is_similar(sets[i], sets[j], percent):
                    label[label == label[j]] = label[i]
                    out.append((nodes[i], nodes[j]))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return run
