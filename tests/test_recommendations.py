"""Film recommendations against plain Python over the same log."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations
from math import sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.test_warehouse import clean
from turnstile.domains import MOVIES
from turnstile.operators import recommendations
from turnstile.plans import streams


def expected(data_dir):
    films, shared, total = defaultdict(set), defaultdict(int), defaultdict(int)
    for r in brute.silver(data_dir, MOVIES):
        if clean(r["user"]) and clean(r["movie"]):
            films[clean(r["user"])].add(clean(r["movie"]))
    for booked in films.values():
        for film in booked:
            total[film] += 1
        for pair in permutations(booked, 2):
            shared[pair] += 1
    near = defaultdict(dict)
    for (a, b), n in shared.items():
        near[a][b] = Decimal(n / sqrt(total[a] * total[b]))
    for user, booked in films.items():
        scores = defaultdict(Decimal)
        for film in booked:
            for other, similarity in near[film].items():
                if other not in booked:
                    scores[other] += similarity
        rounded = [(-s.quantize(Decimal("0.000001"), ROUND_HALF_UP), film) for film, s in scores.items()]
        for rank, (score, film) in enumerate(sorted(r for r in rounded if r[0])[:5], 1):
            yield user, rank, film, -float(score)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_recommendations(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert sorted(map(tuple, streams.movies_recommendations(spark, data_dir).collect())) == sorted(expected(data_dir))


def test_customers_with_most_of_the_catalogue(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "TILE", 100)
    monkeypatch.setattr(recommendations, "CELLS", 5000)
    monkeypatch.setattr(recommendations, "GROUP", 150)
    booked = np.random.default_rng(5).random((400, 450)) < 0.7  # a row for each pair of these films would take minutes
    rows = [(f"u{u}", f"{film:03}") for u, film in zip(*map(np.ndarray.tolist, np.nonzero(booked)), strict=True)]
    customers = recommendations.baskets(spark.createDataFrame(rows, "user string, movie string")).persist()
    catalogue = recommendations.numbered(customers.select(F.explode("films").alias("movie"))).persist()
    choices = recommendations.choices_of(customers, catalogue).persist()
    best = recommendations.recommend(choices, recommendations.film_similarities(choices, 450), 450)
    got = {(r["user"], r["rank"]): (r["film"], r["score"]) for r in customers.join(best, "basket").collect()}

    shared = booked.T.astype(float) @ booked
    near = shared / np.sqrt(np.outer(shared.diagonal(), shared.diagonal()))
    scores = np.where(booked, 0, np.round(booked @ near, 6))
    order = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert got == {(f"u{u}", rank + 1): (film, scores[u, film]) for u in range(400) for rank, film in enumerate(order[u].tolist())}
