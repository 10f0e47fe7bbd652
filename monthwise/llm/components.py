"""Connected components of a link table, by joins and groupings over links that tasks have contracted first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.stages import stage

# Links that a task contracts at a time.
CONTRACTED = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links(a long, b long)``; the component is its smallest node.

    Tasks first replace the links that they hold by stars, which settles small tables at once. Then, in every step, each node passes its smallest neighbour to its larger neighbours and then to
    its smaller ones, until each component is a star around its smallest node. The number of steps grows with the
    logarithm of the longest chain. Links of a node with itself keep it as a component of its own; an
    empty table gives an empty result.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stage(ordered.mapInArrow(_contracted, "a long, b long").distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b")
            ).groupBy("node").agg(F.min("component").alias("component"))
        before = state
        both = stars.union(stars.select("b", "a")).toDF("a", "b")
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = low.select("a", F.col("low").alias("b"))
        large = large.union(own).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
        stars = stage(small.distinct(), "links")


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of some links with the smallest node that it reaches through them."""
    waiting: list[np.ndarray] = []
    for batch in batches:
        waiting.append(np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("a", "b")]))
        if sum(x.shape[1] for x in waiting) >= CONTRACTED:
            yield _stars(np.concatenate(waiting, axis=1))
            waiting = []
    if waiting:
        yield _stars(np.concatenate(waiting, axis=1))


def _stars(links: np.ndarray) -> pa.RecordBatch:
    nodes, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(links.shape)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], ["a", "b"])
