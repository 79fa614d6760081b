"""Shared steps of the two vector searches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector without missing, NaN or infinite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def matrix(vectors: pd.Series, width: int, kind: type) -> np.ndarray:
    """One row for each vector; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), dtype=kind)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def best_of_each(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with ranks from 1, ties to the smaller vec_id."""
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_rows(query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best of the scored pairs of each query (``rows`` index ``query_ids``)."""
    found = pd.DataFrame({"row": rows, "vec_id": ids, "score": scores})
    found = found.sort_values(["row", "score", "vec_id"], ascending=[True, False, True])
    found = found.drop_duplicates(["row", "vec_id"])
    found = found[found.groupby("row").cumcount() < k]
    return pd.DataFrame({"query_id": query_ids[found["row"]], "vec_id": found["vec_id"], "score": found["score"]})
