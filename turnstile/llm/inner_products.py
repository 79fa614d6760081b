"""Exact search for the highest inner products.

Vectors are processed by descending length. The longest ones give every query
its first k scores, and so a threshold. A block of vectors is skipped for a query
if length times length cannot reach it. In the others, both sides are turned into
the axes of a singular value decomposition, where the first coordinates carry most
of the product; the rest is at most the product of the remaining lengths
(Cauchy-Schwarz). Pairs that may still reach the threshold are scored exactly, and
what they score raises it for the shorter vectors that follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.frames import first_rows
from turnstile.llm.vectors import best_of_each, matrix, usable

BLOCK_VECTORS = 2048
LONGEST = 4096  # vectors that give the first thresholds and the rotation
STEPS = 4
TILE = 256  # vectors compared at a time
GATHERED = 2**21  # numbers copied at a time for exact products
PACKED = "lane int, ids binary, vectors binary"


def pairs_that_may_reach(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose product may be ``least`` or more; both sides are rotated."""
    width = queries.shape[1]
    cuts = [width * i // STEPS for i in range(STEPS + 1)]
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0) + 1e-6
    rows, columns, sums = np.arange(len(queries)), np.arange(len(vectors)), np.zeros((len(queries), len(vectors)))
    for a, b in zip(cuts, cuts[1:], strict=False):
        some, others = queries[rows], vectors[columns]
        sums += some[:, a:b] @ others[:, a:b].T
        rest = np.linalg.norm(some[:, b:], axis=1)[:, None] * np.linalg.norm(others[:, b:], axis=1)
        alive = sums + rest >= (least - slack)[rows, None]
        row, column = alive.any(axis=1), alive.any(axis=0)
        rows, columns, sums, alive = rows[row], columns[column], sums[row][:, column], alive[row][:, column]
    row, column = np.nonzero(alive)
    return rows[row], columns[column]


def products(queries: np.ndarray, vectors: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Exact products of the pairs, some at a time."""
    step = max(1, GATHERED // queries.shape[1])
    parts = [np.einsum("ij,ij->i", queries[row[i : i + step]], vectors[column[i : i + step]]) for i in range(0, len(row), step)]
    return np.concatenate([np.zeros(0, dtype=np.int64), *parts])


def first_thresholds(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, longest: np.ndarray, k: int) -> np.ndarray:
    """The k-th best score of each query among the ``longest`` vectors, whose ids are distinct."""
    least = np.full(len(queries), -np.inf)
    for i in range(0, len(queries) if len(ids) > k else 0, TILE):
        part = slice(i, i + TILE)
        scores = np.where(ids == query_ids[part, None], -np.inf, queries[part].astype(float) @ longest.T)
        least[part] = np.partition(scores, -k, axis=1)[:, -k]
    return least


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, turn: np.ndarray, k: int
) -> pd.DataFrame:
    """The ``k`` best vectors of each query (``row``, ``vec_id``, ``score``) among those that may reach ``least``.

    Vectors come by falling length. Every tile of them may raise the thresholds, and
    the search ends when no vector that is left can reach one.
    """
    found = pd.DataFrame({"row": [], "vec_id": [], "score": []}, dtype=np.int64)
    turned, least = queries @ turn, least.copy()
    reach, lengths = np.linalg.norm(turned, axis=1), np.linalg.norm(vectors, axis=1)
    for at in range(0, len(ids), TILE):
        some = np.flatnonzero(reach * lengths[at:].max() * (1 + 1e-9) >= least)
        if not len(some):
            break
        row, column = pairs_that_may_reach(turned[some], vectors[at : at + TILE] @ turn, least[some])
        row, column = some[row], column + at
        other = ids[column] != query_ids[row]
        row, column = row[other], column[other]
        new = pd.DataFrame({"row": row, "vec_id": ids[column], "score": products(queries, vectors, row, column)})
        found = pd.concat([found, new]).sort_values(["row", "score", "vec_id"], ascending=[True, False, True])
        found = found.drop_duplicates(["row", "vec_id"])
        place = found.groupby("row").cumcount()
        last = found[place == k - 1]
        least[last["row"]] = np.maximum(least[last["row"]], last["score"])
        found = found[place < k]
    return found


def highest_products(df: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    ``df`` has ``vec_id`` and ``vector``, an array of whole numbers. Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the smaller
    vec_id. Rows without an id or with an unusable vector take no part. Vectors of
    different size are compared over the shorter one. Rows that share a vec_id
    count as one vector with the better score, and never meet their own query.
    """
    df = df.filter(F.col("vec_id").isNotNull() & usable(F.col("vector"))).select("vec_id", "vector")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    df = df.withColumn("length", F.sqrt(length))
    width, rows = df.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count(F.lit(1))).first()
    width = max(1, width)
    top = first_rows(df, -F.col("length"), LONGEST).toPandas()  # bounded by LONGEST
    first_ids, first = top["vec_id"].to_numpy(np.int64), matrix(top["vector"], width, np.int64)
    turn = np.linalg.svd(first.T @ first.astype(np.float64))[0]
    lanes = max(1, rows // (16 * BLOCK_VECTORS))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                part = batch[at : at + BLOCK_VECTORS]
                ids = part["vec_id"].to_numpy(np.int64)
                vectors = matrix(part["vector"], width, np.int64)
                yield pd.DataFrame({"lane": [int(ids[0] % lanes)], "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        distinct = np.unique(first_ids, return_index=True)[1]  # a repeated id counts once
        longest = first[distinct].astype(float)
        for batch in batches:
            for _, ids, vectors, query_ids, queries in batch.itertuples(index=False):
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                vectors = np.frombuffer(vectors, np.int64).reshape(-1, width)
                queries = np.frombuffer(queries, np.int64).reshape(-1, width)
                least = first_thresholds(query_ids, queries, first_ids[distinct], longest, k)
                found = search_block(query_ids, queries, ids, vectors, least, turn, k)
                yield pd.DataFrame({"query_id": query_ids[found["row"]], "vec_id": found["vec_id"], "score": found["score"]})

    by_length = df.repartitionByRange(F.desc("length"), F.xxhash64("vec_id")).sortWithinPartitions(F.desc("length"))
    blocks = by_length.mapInPandas(pack, PACKED)
    queries = df.filter(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = queries.mapInPandas(pack, PACKED).select(
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries"),
    )
    found = blocks.join(queries, "lane").mapInPandas(search, "query_id long, vec_id long, score long")
    return best_of_each(found, k)


def embedding_products(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The highest products of every 50th embedding, in whole steps of 1/256."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    steps = F.when(usable(F.col("embedding")), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))
    return highest_products(table.select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0, k)
