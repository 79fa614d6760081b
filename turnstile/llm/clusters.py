"""Clustering vectors around centroids, with a vantage-point tree over the centroids.

Each round builds the tree anew and sends it to the tasks. A node of the tree has a
centroid as its vantage point and splits the others into a near and a far half; it knows
how near and how far each half lies. By the triangle inequality that bounds the distance
from a vector to any centroid of a half. Every vector goes down the part with the lowest
bound first, and stops when no part is left whose bound reaches its best distance. A part
at exactly that distance is still searched, since it may hold a tie with a smaller number.

Components are whole numbers and distances are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.frames import packed, settle
from turnstile.llm.vectors import usable

LEAF_CENTROIDS = 4
SEARCHED_ROWS = 4096
SLACK = 1e-9  # more than the rounding of a square root


def largest(width: int) -> float:
    """Squared distances of vectors with smaller components fit into 64 bits."""
    return 2**30 / width**0.5


class VantageTree:
    """Nearest centroid of many vectors, ties to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.points: list[np.ndarray] = []  # centroids to compare with at each node
        self.parts: list[list[tuple[int, float, float]]] = []  # child, its least and its largest distance from the first point
        self.build(np.arange(len(centroids)))

    def build(self, members: np.ndarray) -> int:
        at = len(self.points)
        self.points.append(members)
        self.parts.append([])
        if len(members) > LEAF_CENTROIDS:
            self.points[at] = members[:1]
            away = np.sqrt(squares(self.centroids[members[1:]], self.centroids[members[0]]))
            order = np.argsort(away, kind="stable")
            for half in np.array_split(order, 2):
                self.parts[at].append((self.build(np.sort(members[1:][half])), away[half].min(), away[half].max()))
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector and its squared distance."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.zeros(len(vectors), dtype=np.int64)
        bounds = np.full((len(vectors), len(self.points)), np.inf)
        bounds[:, 0] = 0.0
        going = np.arange(len(vectors))
        while len(going):
            node = bounds[going].argmin(axis=1)
            reach = np.sqrt(best[going].astype(np.float64)) * (1 + SLACK)
            open_ = bounds[going, node] <= reach
            going, node = going[open_], node[open_]
            bounds[going, node] = np.inf
            for n in np.unique(node).tolist():
                rows = going[node == n]
                for c in self.points[n].tolist():
                    away = squares(vectors[rows], self.centroids[c])
                    better = (away < best[rows]) | ((away == best[rows]) & (c < number[rows]))
                    best[rows[better]], number[rows[better]] = away[better], c
                for child, low, high in self.parts[n]:  # only nodes with one point have parts
                    root = np.sqrt(away)
                    bounds[rows, child] = np.maximum(0, np.maximum(low - root, root - high)) * (1 - SLACK) - SLACK * root
            going = going[np.isfinite(bounds[going].min(axis=1))]
        return number, best


def squares(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Squared distances of ``vectors`` from ``centre``."""
    apart = vectors - centre
    return np.einsum("ij,ij->i", apart, apart)


def blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, SEARCHED_ROWS):
            part = batch.slice(at, SEARCHED_ROWS)
            yield part, part["vector"].flatten().to_numpy().reshape(-1, width)


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place: the floor of the exact mean of its vectors, its own place if it has none."""
    width = centroids.shape[1]
    tree = rows.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, vectors in blocks(batches, width):
            number, _ = tree.value.nearest(vectors)
            clusters = np.unique(number)
            sums = np.stack([vectors[number == c].sum(axis=0) for c in clusters])
            counts = np.bincount(number)[clusters]
            yield pa.RecordBatch.from_pydict({"cluster": clusters, "count": counts, "sums": pa.array(list(sums), pa.list_(pa.int64()))})

    parts = rows.select("vector").mapInArrow(add_up, "cluster long, count long, sums array<long>")
    total = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"c{i}") for i in range(width)]
    out = centroids.copy()
    for r in parts.groupBy("cluster").agg(F.sum("count").alias("count"), *total).collect():  # a row for each centroid
        out[r["cluster"]] = [int(r[f"c{i}"]) // r["count"] for i in range(width)]
    tree.destroy()
    return out


def cluster_vectors(df: DataFrame, clusters: int, width: int, rounds: int, scale: int = 1024, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Put every vector of ``df`` (``vec_id``, ``vector``) into the cluster of its nearest centroid.

    Components become the whole numbers floor(``scale`` * x). Vectors take part if they
    have ``width`` components, all finite and, as whole numbers, below ``largest(width)``.
    The first centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``,
    so equal vectors may be several centroids, of which all but the first stay
    empty and keep their place. Fewer vectors than ``clusters`` give fewer centroids,
    and an empty table gives an empty result. Rows without a vec_id take part
    like others; repeated rows count each time.

    Returns the row in a struct ``row``, with ``cluster`` and ``distance`` (squared),
    and the centroids.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    rows = df.filter(usable(F.col("vector")) & (F.size("vector") == width))
    rows = rows.filter(F.forall("vector", lambda x: F.abs(x.cast("double") * scale) < largest(width)))
    rows = settle(rows.select(packed(df.drop("vector")).alias("row"), whole.alias("vector")))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.vec_id").cast("string"), F.lit("")))
    first = rows.orderBy(F.sha2(name, 256), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, width)
    if not len(centroids):
        return rows.select("row", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        before, centroids = centroids, moved(rows, centroids)
        if np.array_equal(before, centroids):
            break  # further rounds would change nothing
    tree = rows.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in blocks(batches, width):
            number, distance = tree.value.nearest(vectors)
            yield pa.RecordBatch.from_arrays([part["row"], pa.array(number.astype(np.int32)), pa.array(distance)], ["row", "cluster", "distance"])

    schema = rows.select("row", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    return settle(rows.mapInArrow(assign, schema)), centroids


def centroid_digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def embedding_clusters(
    spark: SparkSession, sf_dir: str, clusters: int = 8, width: int = 64, rounds: int = 10
) -> DataFrame:
    """Every embedding's cluster, how far it lies from the centroid, and how tight the clusters are."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    found, centroids = cluster_vectors(vectors, clusters, width, rounds)
    spread = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())  # a row for each centroid
    table = [(i, int(spread.get(i, 0)), int(sum(spread.values(), Decimal(0))), centroid_digest(c)) for i, c in enumerate(centroids)]
    table = spark.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select(
        "row.vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
