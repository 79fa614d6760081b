"""Films to recommend to cinema customers, from what others with the same films booked."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXACT = "decimal(19,18)"
CELLS = 2**23  # of a matrix in a task
TILE = 256  # films that a task scores
GROUP = 16_384  # choices that a task scores


def baskets(bookings: DataFrame) -> DataFrame:
    """The films of each customer in order, with a digest that names this choice of films.

    ``bookings`` holds ``user`` and ``movie``. Rows that lack one are left out and
    repeats count once. A list holds at most the whole catalogue.
    """
    films = F.array_sort(F.collect_set("movie"))
    return (
        bookings.dropna(subset=["user", "movie"])
        .groupBy("user")
        .agg(films.alias("films"))
        .withColumn("basket", F.unhex(F.sha2(F.to_json("films"), 256)))
    )


def numbered(films: DataFrame) -> DataFrame:
    """The distinct titles in ``movie`` with their places in code-point order, from 0, as ``film``."""
    ordered = films.select("movie").distinct().orderBy("movie").rdd.zipWithIndex()
    return films.sparkSession.createDataFrame(ordered.map(lambda found: (found[0][0], found[1])), "movie string, film int")


def choices_of(customers: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each distinct choice of films once, as film numbers, with its number of ``customers``."""
    choices = customers.groupBy("basket").agg(F.first("films").alias("films"), F.count(F.lit(1)).alias("customers"))
    one = choices.select("basket", "customers", F.explode("films").alias("movie")).join(catalogue, "movie")
    return one.groupBy("basket", "customers").agg(F.collect_list("film").alias("films"))


def marked(films: pd.Series, count: int) -> np.ndarray:
    """A row for each list of film numbers, with 1 for the films in it."""
    out = np.zeros((len(films), count))
    out[np.repeat(np.arange(len(films)), films.map(len)), np.concatenate(films.to_list())] = 1
    return out


def film_similarities(choices: DataFrame, count: int) -> DataFrame:
    """Cosine similarity of every two films that some customer booked both.

    ``choices`` are those of :func:`choices_of`, over a catalogue of ``count`` films. Each
    task counts the pairs of many choices at once, as a product of matrices, so long
    lists of films never become a row for each of their pairs.
    """
    step = max(1, CELLS // max(1, count))

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch[at : at + step]
                booked = marked(part["films"], count)
                weighted = booked * part["customers"].to_numpy()[:, None]
                for low in range(0, count, TILE):
                    shared = weighted[:, low : low + TILE].T @ booked[:, low:]
                    film, other = np.nonzero(np.triu(shared))
                    yield pd.DataFrame({"film": film + low, "other": other + low, "shared": shared[film, other].astype(np.int64)})

    pairs = choices.select("films", "customers").mapInPandas(count_pairs, "film int, other int, shared long")
    pairs = pairs.groupBy("film", "other").agg(F.sum("shared").alias("shared")).persist()
    totals = pairs.filter("film = other").select("film", F.col("shared").alias("total"))
    others = totals.select(F.col("film").alias("other"), F.col("total").alias("other_total"))
    size = F.sqrt(F.col("total").cast("double") * F.col("other_total"))
    half = pairs.filter("film != other").join(totals, "film").join(others, "other").select("film", "other", (F.col("shared") / size).alias("similarity"))
    return half.union(half.select("other", "film", "similarity"))


def recommend(choices: DataFrame, similarities: DataFrame, count: int, limit: int = 5) -> DataFrame:
    """The ``limit`` films with the highest score that the customers of each choice have not booked.

    A film's score is the sum of its similarities to the films of the choice, rounded half
    up to six decimals; ties go by film number. Sums are exact decimals, so they do not
    depend on their order. Every task scores a group of choices against ``TILE`` films.
    """
    exact, billion = F.col("similarity").cast(EXACT), F.lit(10**9)
    rest = ((exact % F.lit(Decimal("0.000000001"))).cast(EXACT) * billion).cast(EXACT) * billion
    near = similarities.select("film", "other", F.floor(exact * billion).cast("long").alias("high"), rest.cast("long").alias("low"))
    near = near.groupBy("film", F.floor(F.col("other") / TILE).cast("int").alias("tile"))
    near = near.agg(*[F.collect_list(F.struct("other", "high", "low")).alias("near")])
    near = near.select("film", "tile", *[F.col(f"near.{c}").alias(c) for c in ("other", "high", "low")])
    groups = choices.count() // GROUP + 1
    asked = choices.select("basket", "films", F.pmod(F.xxhash64("basket"), F.lit(groups)).alias("group"))
    asked = asked.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(max(0, count - 1) // TILE))))
    near = near.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    step = max(1, CELLS // max(1, count))

    def score(key: tuple, asked: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        first, found = int(key[1]) * TILE, [pd.DataFrame({"basket": [], "film": [], "score": []})]
        high, low = np.zeros((2, count, min(TILE, count - first)))
        for film, other, *digits in near[["film", "other", "high", "low"]].itertuples(index=False):
            high[film, other - first], low[film, other - first] = digits
        for at in range(0, len(asked) if len(near) else 0, step):
            part = asked[at : at + step]
            booked = marked(part["films"], count)
            millionths, more = np.divmod((booked @ high).astype(np.int64), 1000)
            millionths += (more * 10**9 + (booked @ low).astype(np.int64) + 5 * 10**11) // 10**12
            millionths[booked[:, first : first + TILE] > 0] = 0
            best = np.argsort(-millionths, axis=1, kind="stable")[:, :limit]
            scores = np.take_along_axis(millionths, best, axis=1)
            row, column = np.nonzero(scores)
            baskets = part["basket"].to_numpy()[row]
            found.append(pd.DataFrame({"basket": baskets, "film": best[row, column] + first, "score": scores[row, column] / 1e6}))
        return pd.concat(found[1:] or found)

    pairs = asked.groupBy("group", "tile").cogroup(near.groupBy("group", "tile"))
    scored = pairs.applyInPandas(score, "basket binary, film int, score double")
    best = Window.partitionBy("basket").orderBy(F.desc("score"), "film")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= limit)
