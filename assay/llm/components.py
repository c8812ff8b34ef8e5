"""Connected components of a large graph, and of the pairs that one task compares."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.llm.stored import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Every edge (a, b) with ``low``, the smallest of a and its neighbours.

    The minimum is summed up before it moves and joined back, so a node of any degree is split over tasks.
    """
    lows = edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
    return (edges.join(lows, F.col("a") == F.col("of"))
            .select("a", "b", F.least("a", "low").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node of the links ``a`` - ``b``.

    Nodes are of any type that sorts, and not null. In turns, larger and smaller neighbours of each node
    are linked to the smallest, until every component is a star; the turns grow with the logarithm of
    the size of the largest component. Each turn is written to shared storage.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        near = _nearest(large)
        small = near.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.unionByName(near.select("a", F.col("low").alias("b"))).distinct(), "links")
        # In a forest of stars no node has two links upwards, and none links to a node that has one itself.
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        open_ = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1")
        if open_.isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def spanning_pairs(near: np.ndarray) -> list[tuple[int, int]]:
    """Few of the marked pairs of a row and a column, which connect whatever all of them connect."""
    links, left = [], near.any(1)
    columns_left = np.ones(near.shape[1], bool)
    while left.any():
        rows = np.array([np.argmax(left)])
        left[rows] = False
        while len(rows):
            columns = np.flatnonzero(near[rows].any(0) & columns_left)
            columns_left[columns] = False
            links += zip(rows[near[np.ix_(rows, columns)].argmax(0)].tolist(), columns.tolist())
            reached = np.flatnonzero(near[:, columns].any(1) & left)
            left[reached] = False
            links += zip(reached.tolist(), columns[near[np.ix_(reached, columns)].argmax(1)].tolist() if len(reached) else [])
            rows = reached
    return links
