"""Near-duplicate embeddings by an epsilon grid order join.

On unit vectors, a cosine of at least ``c`` is a distance of at most
``epsilon = sqrt(2 - 2c)``.  Vectors are projected on their leading principal
directions, which never lengthens a distance, and sorted by the grid cells of
width epsilon that they fall in.  The sorted sequence is cut into blocks; two
blocks are compared only if their bounding boxes come within epsilon, and
inside a pair of blocks the sequences are halved again and again, skipping
halves that are provably too far apart.

Equal vectors are joined once and counted with their copies, and a pair of
blocks yields one row per vector, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.components import connected_components, local_roots
from sparkledger.llm.storage import stored

AXES = 8
BLOCK = 512
LEAF = 128
#: Vectors that the principal directions are fitted on, at most.  They steer only how much is skipped.
FIT_ROWS = 2048
#: Room for rounding in distances, far above the error of double precision.
SLACK = 1e-9


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack([np.asarray(v, np.float64) for v in vectors])
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def principal_axes(classes: DataFrame) -> np.ndarray:
    """Leading principal directions (columns) of the most frequent vector length."""
    top = classes.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    if top is None:
        return np.zeros((0, 0))
    rows = (
        classes.where(F.col("width") == top.width)
        .orderBy(F.xxhash64("id")).limit(FIT_ROWS).select("embedding").toPandas()
    )
    units = _unit(rows["embedding"])
    return np.linalg.eigh(units.T @ units)[1][:, ::-1][:, :AXES]


def _projected(axes: np.ndarray, epsilon: float):
    @F.pandas_udf("array<double>")
    def at(vectors: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in vectors:
            points = []
            for v in batch:
                unit = _unit([v])[0]
                # Any orthonormal projection keeps the bound; other lengths use their first components.
                point = unit @ axes if len(unit) == len(axes) else unit[:AXES]
                points.append(np.pad(point, (0, AXES - len(point))))
            yield pd.Series(points)

    return at


def grid_blocks(classes: DataFrame, epsilon: float) -> DataFrame:
    """The vectors in epsilon grid order, cut into blocks with their bounding boxes."""
    cells = F.transform("point", lambda x: F.floor(x / epsilon).cast("int"))
    placed = classes.withColumn("point", _projected(principal_axes(classes), epsilon)("embedding"))
    ordered = placed.withColumn("cells", cells)
    parts = max(1, int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = ordered.repartitionByRange(parts, "label", "width", "cells").sortWithinPartitions(
        "label", "width", "cells", "id"
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, width), group in batch.groupby(["label", "width"], sort=False):
                for start in range(0, len(group), BLOCK):
                    rows = group.iloc[start : start + BLOCK]
                    points = np.stack(rows["point"])
                    yield pd.DataFrame([{
                        "block": int(rows["id"].iloc[0]), "label": label, "width": width,
                        "ids": rows["id"].to_numpy(), "copies": rows["copies"].to_numpy(),
                        "points": points.tobytes(), "vectors": _unit(rows["embedding"]).tobytes(),
                        "low": points.min(axis=0), "high": points.max(axis=0),
                    }])

    return ordered.drop("cells").mapInPandas(
        cut,
        "block long, label long, width int, ids array<long>, copies array<long>, points binary, "
        "vectors binary, low array<double>, high array<double>",
    )


def block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks (``a <= b``) whose boxes come within epsilon.

    Boxes meet in the cells of the first two axes; a pair is kept only in the
    first cell that both cover, so it appears once.
    """

    def cell(side: str, axis: int, shift: int) -> Column:
        return F.floor(F.col(side)[axis] / epsilon).cast("int") + shift

    def covered(name: str, reach: int) -> DataFrame:
        first, second = (
            F.sequence(cell("low", axis, -reach), cell("high", axis, reach)) for axis in (0, 1)
        )
        return blocks.select(
            F.col("block").alias(name), "label", "width",
            F.col("low").alias(f"low_{name}"), F.col("high").alias(f"high_{name}"),
            cell("low", 0, -reach).alias(f"x_{name}"), cell("low", 1, -reach).alias(f"y_{name}"),
            F.explode(first).alias("x"), second.alias("ys"),
        ).withColumn("y", F.explode("ys")).drop("ys")

    gap = sum(
        F.pow(F.greatest(
            F.lit(0.0), F.col("low_a")[k] - F.col("high_b")[k], F.col("low_b")[k] - F.col("high_a")[k]
        ), 2)
        for k in range(AXES)
    )
    return (
        covered("a", 0).join(covered("b", 1), ["label", "width", "x", "y"])
        .where("a <= b AND x = greatest(x_a, x_b) AND y = greatest(y_a, y_b)")
        .where(gap <= (epsilon + SLACK) ** 2)
        .select("a", "b")
    )


def near_rows(
    left: np.ndarray, right: np.ndarray, left_points: np.ndarray, right_points: np.ndarray,
    cosine: float, same: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two sequences of unit vectors with at least that cosine.

    With ``same``, both are one sequence and each pair comes once, i < j.
    """
    reach = math.sqrt(2 - 2 * cosine) + SLACK
    found = []
    waiting = [(0, len(left), 0, len(right))]
    while waiting:
        a, b, c, d = waiting.pop()
        p, q = left_points[a:b], right_points[c:d]
        gap = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)))
        if (same and d <= a) or np.linalg.norm(gap) > reach:
            continue
        if max(b - a, d - c) > LEAF:
            m, n = (a + b) // 2 if b - a > 1 else b, (c + d) // 2 if d - c > 1 else d
            halves = [(lo, hi) for lo, hi in ((a, m), (m, b)) if hi > lo]
            others = [(lo, hi) for lo, hi in ((c, n), (n, d)) if hi > lo]
            waiting += [(*x, *y) for x in halves for y in others]
            continue
        i, j = np.nonzero(left[a:b] @ right[c:d].T >= cosine)
        found.append((i + a, j + c))
    i, j = (np.concatenate(side) if found else np.empty(0, int) for side in (zip(*found) if found else ((), ())))
    return (i[i < j], j[i < j]) if same else (i, j)


def _joined(cosine: float):
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                sides = []
                for s in ("a", "b"):
                    ids = np.asarray(getattr(r, f"ids_{s}"))
                    shape = (len(ids), -1)
                    sides.append((
                        ids, np.asarray(getattr(r, f"copies_{s}")),
                        np.frombuffer(getattr(r, f"vectors_{s}")).reshape(shape),
                        np.frombuffer(getattr(r, f"points_{s}")).reshape(shape),
                    ))
                (ids, copies, left, p), (more, more_copies, right, q) = sides
                i, j = near_rows(left, right, p, q, cosine, same=r.a == r.b)
                if r.a != r.b:
                    ids, copies, j = np.concatenate((ids, more)), np.concatenate((copies, more_copies)), j + len(ids)
                links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                linked = np.flatnonzero(links)
                roots = local_roots(len(ids), i, j)
                yield pd.DataFrame({
                    "id": ids[linked], "links": links[linked].astype("int64"), "root": ids[roots[linked]]
                })

    return join


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Rows are linked when their labels are equal and not null and the cosine of
    their ``embedding`` arrays is at least ``cosine``.  A vector that is null,
    empty or zero, or holds a null or non-finite component, links with nothing.
    ``kept`` marks the smallest vec_id of each component.
    """
    epsilon = math.sqrt(2 - 2 * cosine)
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    usable = rows.where("vec_id IS NOT NULL AND label IS NOT NULL").where(_usable(F.col("embedding")))
    classes = stored(
        usable.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("width", F.size("embedding")),
        "distinct-vectors",
    )
    blocks = stored(grid_blocks(classes, epsilon), "grid-blocks")

    def side(name: str) -> DataFrame:
        kept = ("ids", "copies", "points", "vectors")
        return blocks.select(F.col("block").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in kept])

    pairs = block_pairs(blocks, epsilon).join(side("a"), "a").join(side("b"), "b")
    partial = stored(pairs.mapInPandas(_joined(cosine), "id long, links long, root long"), "vector-links")
    counted = partial.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(partial.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (
        classes.join(counted, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label", "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
