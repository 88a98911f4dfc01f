"""Approximate nearest neighbours through stable low-dimensional projections.

Distances in a random projection follow a chi-square law around the true
ones. Vectors are kept in kd-trees of their projections; a query takes
projected neighbours from near to far, verifies each by its true distance, and
stops when the law says that a nearer vector would already have come, up to a
small chance. How far the test may go is fitted on sample queries, so that it
finds a stated share of the true neighbours. The vectors are dealt over cells
of a coarse kd-tree, so every task holds one cell, and a query visits its own
cell first and then only those cells that the same test cannot rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir

DIMENSIONS = 16  # of the projections; even, for the closed form of the chi-square law
CONFIDENCE = 0.95

# Share of the sample queries' true neighbours that the stopping test must let through, and the number of such queries.
FOUND_SHARE = 0.94
SAMPLE_QUERIES = 300

CELL_ROWS = 20_000
LEAF_ROWS = 128

# Rows that place the cells' borders and fit the test: so many, or more if there are many cells. All rows are indexed.
SAMPLE_ROWS = 20_000
SAMPLE_ROWS_PER_CELL = 4


def chi_square_law(distance: np.ndarray) -> np.ndarray:
    """Chance that a vector at distance one is projected no farther than ``distance`` away."""
    half = np.minimum(np.square(distance) / 2, 700)
    return 1 - np.exp(-half) * sum(np.power(half, i) / math.factorial(i) for i in range(DIMENSIONS // 2))


# How far a vector at distance one is projected at most, with CONFIDENCE.
FARTHEST = float(np.interp(CONFIDENCE, chi_square_law(np.linspace(0, 10, 10_001)), np.linspace(0, 10, 10_001)))


def surely_past(projected: np.ndarray | float, true: float) -> np.ndarray | bool:
    """Whether a vector within distance ``true`` would hardly be projected as far as ``projected`` away."""
    return projected > FARTHEST * true


def fitted_scale(sample: np.ndarray, k: int) -> float:
    """Factor of projected distances with which the stopping test finds ``FOUND_SHARE`` of the ``k`` nearest in the sample.

    Above one it stops earlier than the law alone would, as most of the
    neighbours are nearer than the farthest of them.
    """
    if len(sample) <= k + 1:
        return 1.0
    points, ratios = sample @ projection(sample.shape[1]), []
    for i in range(min(SAMPLE_QUERIES, len(sample))):
        away = np.sqrt(np.square(sample - sample[i]).sum(axis=1))
        near = np.argsort(away, kind="stable")[1 : k + 1]
        if away[near[-1]]:
            ratios.append(np.sqrt(np.square(points[near] - points[i]).sum(axis=1)) / away[near[-1]])
    return float(FARTHEST / np.quantile(np.concatenate(ratios), FOUND_SHARE)) if ratios else 1.0


def projection(size: int) -> np.ndarray:
    """The random directions for vectors of ``size`` components."""
    return np.random.default_rng(5).standard_normal((size, DIMENSIONS))


def kd_leaves(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Rows of ``points`` in leaves of at most ``most``, halved again and again on the widest axis."""
    waiting, leaves = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= most:
            leaves.append(rows)
            continue
        own = points[rows]
        axis = np.argmax(np.ptp(own, axis=0))
        order = rows[np.argsort(own[:, axis], kind="stable")]
        waiting += [order[: len(order) // 2], order[len(order) // 2 :]]
    return leaves


def box_distances(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance from a point to each box; zero inside."""
    return np.sqrt(np.square(np.maximum(np.maximum(low - point, point - high), 0)).sum(axis=1))


class Cells:
    """A coarse kd-tree over the projections: borders from a sample, cells without gaps."""

    def __init__(self, sample: np.ndarray, count: int) -> None:
        low, high = np.full((1, DIMENSIONS), -np.inf), np.full((1, DIMENSIONS), np.inf)
        members = [sample]
        # The tree: a node's axis (-1: a cell), border and children; the node of each cell.
        axes, borders, children, nodes = [-1], [0.0], [(0, 0)], [0]
        while len(members) < count:
            largest = max(range(len(members)), key=lambda i: len(members[i]))
            own = members[largest]
            if len(own) < 2 or not np.ptp(own, axis=0).any():
                break
            axis = np.argmax(np.ptp(own, axis=0))
            border = np.median(own[:, axis])
            if border == own[:, axis].min():
                border = own[own[:, axis] > border, axis].min()
            low, high = np.vstack([low, low[largest]]), np.vstack([high, high[largest]])
            high[largest, axis] = low[-1, axis] = border
            left = own[:, axis] < border
            members[largest] = own[left]
            members.append(own[~left])
            parent, first = nodes[largest], len(axes)
            axes[parent], borders[parent], children[parent] = int(axis), float(border), (first, first + 1)
            axes, borders, children = axes + [-1, -1], borders + [0.0, 0.0], children + [(0, 0), (0, 0)]
            nodes[largest] = first
            nodes.append(first + 1)
        self.low, self.high = low, high
        self.axes, self.borders, self.children = np.array(axes), np.array(borders), np.array(children)
        self.cells = np.zeros(len(axes), np.int64)
        self.cells[nodes] = np.arange(len(nodes))

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point, found by descending the tree."""
        at = np.zeros(len(points), np.int64)
        while len(inner := np.flatnonzero(self.axes[at] >= 0)):
            node = at[inner]
            right = points[inner, self.axes[node]] >= self.borders[node]
            at[inner] = self.children[node, right.astype(int)]
        return self.cells[at]


def search_cell(queries: pd.DataFrame, rows: pd.DataFrame, k: int, scale: float) -> pd.DataFrame:
    """The ``k`` nearest found among ``rows`` for each query; ``reach`` is a distance that already holds ``k``.

    A row without ``vec_id`` has the number of vectors compared in ``score``.
    """
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query": [], "vec_id": [], "score": []}).astype({"query": "int64", "vec_id": "Int64", "score": "float64"})
    vectors, ids = np.stack(rows["vector"]).astype(float), rows["vec_id"].to_numpy()
    directions = projection(vectors.shape[1])
    points = vectors @ directions
    leaves = kd_leaves(points, LEAF_ROWS)
    low = np.array([points[leaf].min(axis=0) for leaf in leaves])
    high = np.array([points[leaf].max(axis=0) for leaf in leaves])
    out = []
    for query, vector, reach in zip(queries["query"], queries["vector"], queries["reach"], strict=True):
        vector = np.asarray(vector, float)
        place = vector @ directions
        away = scale * box_distances(place, low, high)
        compared = 0
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        nearest, at, take = np.argsort(away, kind="stable"), 0, 1
        while at < len(nearest):
            bound = min(reach, best[k - 1] if len(best) >= k else np.inf)
            if surely_past(away[nearest[at]], bound):
                break
            own = np.concatenate([leaves[leaf] for leaf in nearest[at : at + take]])
            at, take = at + take, 2 * take  # ever more leaves together, as the bound changes less and less
            if np.isfinite(bound):
                own = own[~surely_past(scale * np.sqrt(np.square(points[own] - place).sum(axis=1)), bound)]
            compared += len(own)
            score = np.sqrt(np.square(vectors[own] - vector).sum(axis=1))
            near = score <= bound
            best_ids, best = np.append(best_ids, ids[own][near]), np.append(best, score[near])
            order = np.lexsort((best_ids, best))[:k]
            best_ids, best = best_ids[order], best[order]
        found = pd.array([*best_ids.tolist(), None], "Int64")
        out.append(pd.DataFrame({"query": query, "vec_id": found, "score": np.append(best, compared)}))
    return pd.concat(out)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` without nulls, zero vectors, non-finite components and unusual lengths."""
    own = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where("vec_id IS NOT NULL")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    own = own.where(finite & F.exists("vector", lambda x: x != 0))
    return own.where(F.size("vector") == own.agg(F.mode(F.size("vector"), True)).scalar())


def nearest_neighbours(
    vectors: DataFrame, every: int = 100, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other vectors found for each vector whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance; ties go to the smaller id. ``compared`` is the share of
    the indexed vectors whose distance the query took. Vectors that are null,
    zero, or have null or non-finite components, or a length other than the
    table's most common one, take no part. Rows that repeat an id and vector
    count once. Equal vectors are searched for once, and only as many of them
    are indexed as a result can show, which changes no result.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    alike = Window.partitionBy("vector").orderBy("vec_id")
    good = usable_vectors(vectors, id_col, vector_col)
    indexed = good.distinct().withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    rows = indexed.count()
    asked = good.where(F.col("vec_id") % every == 0).distinct()
    queries = asked.groupBy("vector").agg(F.min("vec_id").alias("query")).checkpoint()

    n_cells = -(-rows // CELL_ROWS)
    share = min(1.0, max(SAMPLE_ROWS, SAMPLE_ROWS_PER_CELL * n_cells) / max(1, rows))
    picked = F.shiftrightunsigned(F.xxhash64("vec_id"), 33) / float(1 << 31) < share
    sample = indexed.where(picked).select("vector").toPandas()["vector"]
    size = len(sample.iloc[0]) if len(sample) else 1
    sample = np.stack(sample).astype(float) if len(sample) else np.zeros((0, size))
    scale = fitted_scale(sample[:SAMPLE_ROWS], k)
    cells = spark.sparkContext.broadcast(Cells(sample @ projection(size), n_cells))

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=cells.value.of(np.stack(batch["vector"]).astype(float) @ projection(size)))

    def onward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query once for every further cell that may hold nearer vectors."""
        for batch in batches:
            for row in batch.itertuples():
                away = scale * box_distances(np.asarray(row.vector, float) @ projection(size), cells.value.low, cells.value.high)
                open_cells = np.flatnonzero(~surely_past(away, row.reach)) if np.isfinite(row.reach) else np.arange(len(away))
                found = open_cells[open_cells != row.cell]
                if len(found):
                    yield pd.DataFrame({"query": row.query, "vector": [row.vector] * len(found), "reach": row.reach, "cell": found})

    def searched(asking: DataFrame) -> DataFrame:
        return asking.groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(
            lambda q, r: search_cell(q, r, k + 1, scale), "query long, vec_id long, score double"
        )

    placed = indexed.mapInPandas(dealt, "vec_id long, vector array<double>, cell long")
    home = queries.mapInPandas(dealt, "vector array<double>, query long, cell long").withColumn("reach", F.lit(float("inf")))
    near = searched(home).checkpoint()
    reach = near.where("vec_id IS NOT NULL").groupBy("query").agg(F.max("score").alias("farthest"), F.count(F.lit(1)).alias("found"))
    reach = reach.select("query", F.when(F.col("found") > k, F.col("farthest")).otherwise(float("inf")).alias("reach"))
    further = home.drop("reach").join(reach, "query").select("query", "vector", "reach", "cell").mapInPandas(
        onward, "query long, vector array<double>, reach double, cell long"
    )
    by_distance = Window.partitionBy("query").orderBy("score", "vec_id")
    everything = near.union(searched(further)).checkpoint()
    compared = everything.where("vec_id IS NULL").groupBy("query").agg((F.sum("score") / max(1, rows)).alias("compared"))
    best = everything.where("vec_id IS NOT NULL").withColumn("place", F.row_number().over(by_distance)).where(F.col("place") <= k + 1).drop("place")

    asking = asked.join(queries, "vector").join(compared, "query").select(F.col("vec_id").alias("query_id"), "query", "compared")
    others = asking.join(best, "query").where(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", "compared")
