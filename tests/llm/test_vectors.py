"""Vector searches against brute force over small made-up vectors."""

import math
import os
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from turnstile.llm import inner_products, neighbours

ODD = [(900, None), (901, []), (902, [None, 1.0]), (903, [float("nan"), 1.0]), (None, [1.0, 1.0]), (904, [float("inf"), 0.0])]


def ranked(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def brute(vectors, queries, k, score):
    found = {q: sorted((-score(vectors[q], v), i) for i, v in vectors.items() if i != q)[:k] for q in queries}
    return {q: [(i, -s) for s, i in best] for q, best in found.items()}


def test_highest_products(spark):
    rng = np.random.default_rng(0)
    vectors = {i: (rng.normal(size=6) * rng.integers(1, 40)).astype(int).tolist() for i in range(300)}
    vectors |= {300 + i: vectors[7] for i in range(40)}  # ties
    rows = list(vectors.items()) + [(i, v) for i, v in vectors.items() if i < 20]  # repeated rows
    df = spark.createDataFrame(rows + [(990, None), (None, [1] * 6)], "vec_id long, vector array<long>")
    got = ranked(inner_products.highest_products(df, F.col("vec_id") % 20 == 0, 5).collect())
    assert got == brute(vectors, range(0, 340, 20), 5, lambda a, b: sum(x * y for x, y in zip(a, b, strict=True)))
    assert inner_products.highest_products(df.limit(0), F.lit(True), 5).count() == 0


def test_products_of_all_embeddings(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "embeddings.parquet")).to_pylist()
    whole = lambda v: [math.floor(256 * x) for x in v]
    vectors = {r["vec_id"]: whole(r["embedding"]) for r in rows if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    got = ranked(inner_products.embedding_products(spark, odd_dir).collect())
    queries = [i for i in vectors if i % 50 == 0]
    assert got == brute(vectors, queries, 5, lambda a, b: sum(x * y for x, y in zip(a, b)))


def test_wide_blocks_need_little_memory():
    pick, ids = np.random.default_rng(2), np.arange(2048)
    vectors = pick.integers(-300, 300, (2048, 1024))
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    tracemalloc.start()
    found = inner_products.search_block(ids, vectors, ids, vectors, np.full(2048, -np.inf), np.eye(1024), 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    exact = vectors.astype(float) @ vectors.T.astype(float)
    np.fill_diagonal(exact, -np.inf)
    assert np.array_equal(found["score"].to_numpy().reshape(-1, 5), -np.sort(-exact, axis=1)[:, :5]) and peak < 500e6


def test_many_centroids_need_little_memory():
    sample = neighbours.unit(np.random.default_rng(4).normal(size=(4096, 8)))
    tracemalloc.start()
    fitted = neighbours.fit_centroids(sample, 4096)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    near = fitted.points[:50] @ fitted.points.T
    assert np.array_equal(fitted.links[:50, :3], np.argsort(-near, axis=1)[:, 1:4]) and peak < 100e6


def test_neighbours_recall_and_scores(spark):
    rng = np.random.default_rng(0)
    vectors = {i: rng.normal(size=16).tolist() for i in range(1500)}
    df = spark.createDataFrame(list(vectors.items()) + ODD, "vec_id long, vector array<double>")
    got = ranked(neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0, 5).collect())
    cosine = lambda a, b: float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))
    right = brute(vectors, range(0, 1500, 50), 5, cosine)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in best}) for q, best in right.items())
    assert hits >= 0.9 * 5 * len(right)
    assert all(abs(s - cosine(vectors[q], vectors[i])) < 1e-12 for q, found in got.items() for i, s in found)
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True), 5).count() == 0


def test_neighbours_recall_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_VECTORS", 4)  # as many lists as a far larger table has
    vectors = np.random.default_rng(3).normal(size=(6000, 64))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    got = ranked(neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0, 5).collect())
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    near = vectors[::50] @ vectors.T
    near[np.arange(120), np.arange(0, 6000, 50)] = -1
    right = np.argsort(-near, axis=1)[:, :5]
    assert sum(len({i for i, _ in got[50 * q]} & set(best)) for q, best in enumerate(right.tolist())) >= 0.9 * 5 * 120
