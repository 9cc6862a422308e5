"""Connected components of a graph given as a table of links.

Each round, every node points to the neighbour (or itself) whose hash for
that round is smallest, and links are redrawn between the nodes pointed to.
Nodes that nothing points to disappear, so the graph shrinks by a constant
factor per round whatever its shape; long chains take logarithmically many
rounds.  Labels are then handed back through the rounds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``, long).

    The component is its smallest node.  Links to oneself and links with a
    null end are ignored; without any link the result is empty.
    """
    graph = _simple(links.select(F.col("a").cast("long"), F.col("b").cast("long")))
    graph = stored(graph, "links")
    rounds: list[DataFrame] = []
    while not graph.isEmpty():
        ends = graph.select(F.explode(F.expr(
            "array(struct(a, b), struct(b AS a, a AS b), struct(a, a AS b), struct(b AS a, b))"
        )).alias("x")).select("x.*")
        order = F.xxhash64("b", F.lit(len(rounds)))
        chosen = ends.groupBy(F.col("a").alias("node")).agg(F.min_by("b", order).alias("next"))
        chosen = stored(chosen, "chosen")
        rounds.append(chosen)
        start = chosen.select(F.col("node").alias("a"), F.col("next").alias("next_a"))
        end = chosen.select(F.col("node").alias("b"), F.col("next").alias("next_b"))
        redrawn = graph.join(start, "a").join(end, "b")
        graph = stored(_simple(redrawn.select(F.col("next_a").alias("a"), F.col("next_b").alias("b"))), "links")
    if not rounds:
        return links.sparkSession.createDataFrame([], "node long, component long")

    labels = rounds.pop().select("node", F.col("next").alias("label"))
    while rounds:
        later = labels.withColumnRenamed("node", "next")
        labels = rounds.pop().join(later, "next", "left").select(
            "node", F.coalesce("label", "next").alias("label")
        )
    labels = stored(labels, "labels")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")


def _simple(links: DataFrame) -> DataFrame:
    """Each link between two different nodes once, smaller end first."""
    return (
        links.where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def local_roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index linked to each of ``size`` items, directly or not.

    For links found inside one task: returning each item's root instead of
    all pairs keeps what the task emits linear in its items.
    """
    roots = np.arange(size)
    while len(i):
        low = np.minimum(roots[i], roots[j])
        before = roots.copy()
        np.minimum.at(roots, roots[i], low)
        np.minimum.at(roots, roots[j], low)
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        if np.array_equal(before, roots):
            break
    return roots
