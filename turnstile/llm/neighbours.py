"""Approximate nearest neighbours with balanced posting lists.

Centroids come from halving a bounded sample until each piece is small, so the
lists are of like size. They stay in memory with a graph of their neighbours, and
a greedy walk finds the nearest ones. Each vector enters the list of its nearest
centroid and of those that are hardly farther, so neighbours across a boundary
still share a list. A query reads the lists whose centroids are within a ratio of
the distance to its nearest one, and scores their vectors exactly. How wide that
ratio must be depends on the size and shape of the table, so it is taken from the
true neighbours of some of the queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.frames import first_rows
from turnstile.llm.vectors import best_of_each, matrix, top_rows, usable

SAMPLE = 32_768  # vectors that the centroids are fitted on, or more where there are many lists
SAMPLE_OF_LIST = 32
SAMPLE_VALUES = 2**23
LIST_VECTORS = 256
MOST_LISTS = 4096  # beyond that, lists grow and are searched in parts
COPIES = 4
COPY_RATIO = 1.08
SEARCH_RATIO = 1.22  # at least
RECALL = 0.95  # share of the trial queries' true neighbours that the search must reach
TRIALS = 256
LINKS = 16
PART_ROWS = 2048
PLACED = "list int, vec_id long, vector binary"


@dataclass(frozen=True)
class Centroids:
    """Unit vectors, each with links to its nearest others."""

    points: np.ndarray
    links: np.ndarray

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` near centroids of each unit vector with their distances, nearest first.

        Walks the graph from evenly spread centroids, always on from the nearest
        one not yet visited, until all of the ``width`` best are visited. Where that
        would be a good part of all centroids, it compares with every one.
        """
        n, total = len(vectors), len(self.points)
        width, row = min(width, total), np.arange(n)[:, None]
        if 8 * width >= total:
            near = vectors @ self.points.T
            at = np.argsort(-near, axis=1, kind="stable")[:, :width]
            return at, np.sqrt(np.maximum(0, 2 - 2 * near[row, at]))
        at = np.tile(np.linspace(0, total - 1, width).astype(np.int64), (n, 1))
        near = vectors @ self.points[at[0]].T
        seen = np.zeros((n, total), dtype=bool)
        seen[row, at] = True
        open_ = np.ones_like(at, dtype=bool)
        while open_.any():
            step = np.where(open_, near, -np.inf).argmax(axis=1)
            moving = open_[row[:, 0], step]
            open_[row[:, 0], step] = False
            new = self.links[at[row[:, 0], step]]
            fresh = ~seen[row, new] & moving[:, None]
            seen[row, new] |= moving[:, None]
            score = np.where(fresh, np.einsum("nkd,nd->nk", self.points[new], vectors), -np.inf)
            at, near, open_ = np.hstack([at, new]), np.hstack([near, score]), np.hstack([open_, fresh])
            best = np.argpartition(-near, width - 1, axis=1)[:, :width]
            at, near, open_ = at[row, best], near[row, best], open_[row, best]
        order = np.argsort(-near, axis=1, kind="stable")
        return at[row, order], np.sqrt(np.maximum(0, 2 - 2 * near[row, order]))


def fit_centroids(sample: np.ndarray, lists: int, seed: int = 42) -> Centroids:
    """Halve the sample of unit vectors into about ``lists`` pieces of equal size."""
    rng, pieces = np.random.default_rng(seed), [np.arange(len(sample))]
    while len(pieces) < min(lists, len(sample)):
        halves = []
        for piece in pieces:
            if len(piece) == 1:
                halves.append(piece)
                continue
            a, b = sample[rng.choice(piece, 2, replace=False)]
            for _ in range(5):
                order = piece[np.argsort(-(sample[piece] @ (a - b)), kind="stable")]
                left, right = np.array_split(order, 2)
                a, b = sample[left].mean(axis=0), sample[right].mean(axis=0)
            halves += [left, right]
        pieces = halves
    points = np.stack([sample[p].mean(axis=0) for p in pieces])
    points /= np.maximum(np.linalg.norm(points, axis=1), 1e-12)[:, None]
    order = lambda some: np.argsort(-(some @ points.T), axis=1, kind="stable")[:, 1 : LINKS + 1].copy()
    links = np.vstack([order(points[at : at + 256]) for at in range(0, len(points), 256)])
    spread = (np.arange(len(points))[:, None] * 31 + np.arange(1, 5) * 7919) % len(points)  # far links keep it connected
    return Centroids(points, np.hstack([links, spread]))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def gathered(df: DataFrame, width: int) -> np.ndarray:
    """All vectors of a small ``df`` by ``place``, which never become single Python numbers on the way."""
    vectors = df.toArrow().sort_by("place")["vector"].combine_chunks()
    out = np.zeros((len(vectors), width))
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def lists_of(centroids: Centroids, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest lists of each unit vector, and which of them it enters."""
    lists, distance = centroids.nearest(vectors, 16)
    return lists[:, :COPIES], (distance <= distance[:, :1] * COPY_RATIO + 1e-12)[:, :COPIES]


def needed_ratio(df: DataFrame, is_query: Column, k: int, centroids: Centroids, width: int) -> float:
    """The search ratio that reaches ``RECALL`` of the true neighbours of up to ``TRIALS`` queries."""
    trials = first_rows(df.filter(is_query), F.xxhash64("vec_id", F.lit("trial")), TRIALS).toPandas()
    if trials.empty:
        return SEARCH_RATIO
    trial_ids, asked = trials["vec_id"].to_numpy(np.int64), unit(matrix(trials["vector"], width, np.float64))
    far = np.sqrt(np.maximum(0, 2 - 2 * asked @ centroids.points.T))
    far = (far + 1e-12) / (far.min(axis=1, keepdims=True) + 1e-12)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "ratio": []})
        for batch in batches:
            ids, vectors = batch["vec_id"].to_numpy(np.int64), unit(matrix(batch["vector"], width, np.float64))
            near = asked @ vectors.T
            near[trial_ids[:, None] == ids] = -np.inf
            top = np.argpartition(-near, min(k, len(ids)) - 1, axis=1)[:, :k]
            used, place = np.unique(top, return_inverse=True)
            lists, enters = (x[place.reshape(top.shape)] for x in lists_of(centroids, vectors[used]))
            row = np.arange(len(asked))[:, None]
            ratio = np.where(enters, far[row[:, :, None], lists], np.inf).min(axis=2)
            found = {"query_id": np.repeat(trial_ids, top.shape[1]), "vec_id": ids[top].ravel(), "score": near[row, top].ravel(), "ratio": ratio.ravel()}
            found = pd.DataFrame(found)[near[row, top].ravel() > -np.inf]
            best = pd.concat([best, found]) if len(best) else found
            best = best.sort_values("score", ascending=False).drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
        yield best

    true = df.mapInPandas(compare, "query_id long, vec_id long, score double, ratio double")
    true = true.groupBy("query_id", "vec_id").agg(F.max(F.struct("score", "ratio")).alias("best"))
    order = Window.partitionBy("query_id").orderBy(F.desc("best.score"), "vec_id")
    true = true.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    ratios = [r[0] for r in true.select("best.ratio").collect()]  # ``k`` of each trial query
    return max([SEARCH_RATIO, *np.quantile(ratios, [RECALL], method="higher")]) if ratios else SEARCH_RATIO


def nearest_neighbours(df: DataFrame, is_query: Column, k: int) -> DataFrame:
    """About the ``k`` nearest other vectors of every query by cosine.

    ``df`` has ``vec_id`` and ``vector``, an array of floats. Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``, the cosine of the original vectors; ties go
    to the smaller vec_id. Rows without an id and zero or unusable vectors take no
    part. Vectors of different size are filled up with zeros. Rows that share a
    vec_id count as one vector with the better score, and never meet their own
    query.
    """
    nonzero = F.exists("vector", lambda x: x != 0)
    df = df.filter(F.col("vec_id").isNotNull() & usable(F.col("vector")) & nonzero).select("vec_id", "vector")
    width, rows = df.agg(F.coalesce(F.max(F.size("vector")), F.lit(1)), F.count(F.lit(1))).first()
    count = max(1, min(MOST_LISTS, rows // LIST_VECTORS))
    enough = max(SAMPLE, min(SAMPLE_OF_LIST * count, SAMPLE_VALUES // max(1, width)))
    placed = df.withColumn("place", F.monotonically_increasing_id())  # a fixed order, which the fitting depends on
    sample = first_rows(placed, F.xxhash64("vec_id"), enough)  # bounded by SAMPLE or SAMPLE_VALUES
    centroids = fit_centroids(unit(gathered(sample, width)) if rows else np.eye(1, width), count)
    ratio = needed_ratio(df, is_query, k, centroids, width)

    def to_search(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists, distance = centroids.nearest(vectors, len(centroids.points))
        return lists, distance <= distance[:, :1] * ratio + 1e-9

    def place(batches: Iterator[pd.DataFrame], choose: Callable) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                ids = batch["vec_id"].to_numpy(np.int64)[at : at + 1024]
                vectors = matrix(batch["vector"][at : at + 1024], width, np.float64)
                lists, chosen = choose(unit(vectors))
                row, column = np.nonzero(chosen)
                packed = np.array([v.tobytes() for v in vectors], dtype=object)
                yield pd.DataFrame({"list": lists[row, column], "vec_id": ids[row], "vector": packed[row]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, vectors, query_ids, queries in batch[["ids", "vectors", "query_ids", "queries"]].itertuples(index=False):
                ids, query_ids = np.asarray(ids), np.asarray(query_ids)
                vectors = np.frombuffer(b"".join(vectors)).reshape(-1, width)
                queries = np.frombuffer(b"".join(queries)).reshape(-1, width)
                near = unit(queries) @ unit(vectors).T
                near[query_ids[:, None] == ids] = -np.inf
                distinct = near[:, np.unique(ids, return_index=True)[1]]
                full = distinct.shape[1] >= k
                least = np.partition(distinct, -k, axis=1)[:, -k] if full else np.full(len(queries), -2.0)
                row, column = np.nonzero(near >= np.maximum(least, -2)[:, None] - 1e-9)
                a, b = queries[row], vectors[column]
                exact = (a * b).sum(axis=1) / (np.linalg.norm(queries, axis=1)[row] * np.linalg.norm(vectors, axis=1)[column])
                yield top_rows(query_ids, row, ids[column], exact, k)

    def in_parts(placed: DataFrame, ids: str, vectors: str) -> DataFrame:
        """Rows of up to about PART_ROWS vectors of one list, also for lists with most of the vectors."""
        sizes = placed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
        part = F.pmod(F.xxhash64("vec_id"), "parts").alias("part")
        rows = placed.join(F.broadcast(sizes), "list").select("list", part, F.struct("vec_id", "vector").alias("one"))
        rows = rows.groupBy("list", "part").agg(F.collect_list("one").alias("all"))
        return rows.select("list", F.col("all.vec_id").alias(ids), F.col("all.vector").alias(vectors))

    queries = df.filter(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = queries.mapInPandas(lambda b: place(b, to_search), PLACED)
    lists = df.mapInPandas(lambda b: place(b, lambda v: lists_of(centroids, v)), PLACED)
    # A query is in many lists, which size estimates miss: neither side may be broadcast.
    pairs = in_parts(lists, "ids", "vectors").join(in_parts(asked, "query_ids", "queries").hint("merge"), "list")
    return best_of_each(pairs.mapInPandas(search, "query_id long, vec_id long, score double"), k)


def embedding_neighbours(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The nearest other embeddings of every 50th one."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(table.select("vec_id", F.col("embedding").alias("vector")), F.col("vec_id") % 50 == 0, k)
