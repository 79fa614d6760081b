"""Clustering against comparing every vector with every centroid."""

import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from turnstile.llm import clusters


@pytest.mark.parametrize(("count", "span"), [(1, 5), (8, 100), (60, 3), (300, 50)])
def test_tree_finds_the_nearest_and_the_first_of_ties(count, span):
    pick = np.random.default_rng(count)
    centroids, vectors = pick.integers(-span, span + 1, (count, 4)), pick.integers(-span, span + 1, (3000, 4))
    away = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    number, best = clusters.VantageTree(centroids).nearest(vectors)
    assert np.array_equal(number, away.argmin(axis=1)) and np.array_equal(best, away.min(axis=1))


def expected(rows, count=8, width=64, rounds=10):
    kept = [r for r in rows if r["embedding"] is not None and len(r["embedding"]) == width]
    kept = [r for r in kept if all(x is not None and np.isfinite(x) for x in r["embedding"])]
    vectors = np.array([[int(np.floor(1024 * float(x))) for x in r["embedding"]] for r in kept])
    names = [hashlib.sha256(f"3:{r['vec_id']}".encode()).hexdigest() for r in kept]
    centroids = vectors[np.argsort(names)[:count]]
    away = lambda: ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        number = away().argmin(axis=1)
        centroids = np.array([vectors[number == c].sum(axis=0) // max(1, (number == c).sum()) if (number == c).any() else x for c, x in enumerate(centroids)])
    number, best = away().argmin(axis=1), away().min(axis=1)
    for r, c, d in zip(kept, number.tolist(), best.tolist(), strict=True):
        digest = hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
        yield r["vec_id"], c, d, int(best[number == c].sum()), int(best.sum()), digest


def test_clusters_of_all_embeddings(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "embeddings.parquet")).to_pylist()
    assert sorted(map(tuple, clusters.embedding_clusters(spark, odd_dir).collect())) == sorted(expected(rows))


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, [9.0, 9.0]), (3, None), (4, [1.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [1e30, 0.0])]
    found, centroids = clusters.cluster_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>"), 5, 2, 3)
    assert sorted(r["row"]["vec_id"] for r in found.collect()) == [1, 1, 2] and len(centroids) == 3
    assert {r["distance"] for r in found.collect()} == {0}
