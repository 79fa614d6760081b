"""Near copies by SimHash, found through an anchor-point covering.

Two fingerprints that differ in at most ``4`` of 64 bits differ in at most one
bit of some third of them. Inside each third the words of the binary Golay code
serve as anchors: every point lies within 3 bits of one. A fingerprint goes to
all anchors within 3 + 1 bits, so two that link always meet at an anchor, where
they are compared over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from turnstile.llm.components import connected_components
from turnstile.llm.frames import packed, settle

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
THIRDS = ((0, 21), (21, 21), (42, 22))
CODE_BITS = 23
COVERING_RADIUS = 3
GENERATOR = 0b101011100011  # of the binary Golay code, as a polynomial
CELL_ROWS = 20_000

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles; 0 for a text without words."""
    found = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()  # splits at ASCII white space
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    count = max(1, len(found) - words + 1)
    last = ends[-count:] - 1
    shingles = map(line.__getitem__, map(slice, starts[:count].tolist(), last.tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_OFFSETS).ravel(), minlength=2048)
    set_bits = (seen.reshape(8, 256) @ BITS_OF_BYTE).ravel() * 2 > count
    return int(np.packbits(set_bits, bitorder="little").view(np.uint64)[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    found = np.fromiter(map(fingerprint, texts), np.uint64, len(texts))
    return pd.Series(found.view(np.int64))


def remainder(points: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit point by the generator; code words have 0."""
    points = points.copy()
    for bit in range(CODE_BITS - 1, 10, -1):
        points ^= np.where(points >> bit & 1, GENERATOR << (bit - 11), 0)
    return points


@lru_cache
def offsets_to_anchors(radius: int) -> np.ndarray:
    """For each remainder, the flips of up to ``radius`` bits that end on an anchor (padded with -1)."""
    flips = np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(CODE_BITS), n)])
    ends = remainder(flips)
    order = np.argsort(ends, kind="stable")
    flips, ends = flips[order], ends[order]
    place = np.arange(len(ends)) - np.searchsorted(ends, ends)
    table = np.full((2048, place.max() + 1), -1, dtype=np.int64)
    table[ends, place] = flips
    return table


def at_anchors(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    table = offsets_to_anchors(COVERING_RADIUS + most // len(THIRDS))
    for batch in batches:
        points = batch["fingerprint"].to_numpy().view(np.uint64)
        for third, (first, bits) in enumerate(THIRDS):
            part = (points >> np.uint64(first)).astype(np.int64) & ((1 << bits) - 1)
            flips = table[remainder(part)]
            row, column = np.nonzero(flips >= 0)
            anchor = part[row] ^ flips[row, column]
            yield pd.DataFrame({"anchor": (third << CODE_BITS) + anchor, "fingerprint": points[row].view(np.int64)})


def spanning_links(points: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect all points reachable from each other, one for each point at most."""
    step = max(1, 2**21 // max(1, len(points)))
    near = lambda some, rest: np.bitwise_count(some[:, None] ^ rest) <= most
    paired = [near(points[i : i + step], points).sum(axis=1) > 1 for i in range(0, len(points), step)]
    rest = points[np.concatenate(paired)] if paired else points
    links = []
    while len(rest):
        root, reached, rest = rest[0], rest[:1], rest[1:]
        while len(reached) and len(rest):
            found = near(reached[:64], rest).any(axis=0)
            links += [(int(root), int(x)) for x in rest[found].view(np.int64)]
            reached, rest = np.concatenate([reached[64:], rest[found]]), rest[~found]
    return [(a - 2**64 if a >= 2**63 else a, b) for a, b in links]


def link_fingerprints(points: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``most`` bits."""
    meetings = points.mapInPandas(lambda batches: at_anchors(batches, most), "anchor long, fingerprint long")
    # An anchor with very many fingerprints is split; every two parts meet in a cell of their own.
    full = meetings.groupBy("anchor").count().filter(F.col("count") > CELL_ROWS)
    parts = F.coalesce(F.ceil(F.col("count") / CELL_ROWS), F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), "parts")
    cells = (
        meetings.join(full, "anchor", "left")
        .withColumn("parts", parts)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("anchor", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "fingerprint")
    )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        found = spanning_links(cell["fingerprint"].to_numpy().view(np.uint64), most)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return cells.groupBy("anchor", "low", "high").applyInPandas(compare, "a long, b long")


def near_copies(docs: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Fingerprint and group of every document.

    ``docs`` has ``doc_id`` and ``text``; it returns ``row`` (the other columns
    and ``doc_id``), ``fingerprint`` and ``component_id``, the smallest doc_id
    that links of at most ``most`` bits reach. Null texts and texts without words
    have fingerprint 0 and link like others. Repeated rows stay repeated. Where no
    document of a group has an id, ``component_id`` is null.
    """
    marked = docs.select(packed(docs.drop("text")).alias("row"), fingerprints("text").alias("fingerprint"))
    marked = settle(marked)
    points = settle(marked.groupBy("fingerprint").agg(F.min("row.doc_id").alias("first")))
    groups = connected_components(link_fingerprints(points.select("fingerprint"), most))
    joined = points.join(groups, F.col("fingerprint") == F.col("node"), "left")
    joined = joined.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    firsts = joined.groupBy("group").agg(F.min("first").alias("component_id"))
    of_point = joined.join(firsts, "group").select("fingerprint", "group", "component_id")
    return marked.join(of_point, "fingerprint")


def keep_one_of_each(docs: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies: the smallest doc_id."""
    key = F.xxhash64(packed(docs))
    found = near_copies(docs.select("doc_id", "text", key.alias("key")), most)
    first = F.min(F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "row.key"))
    kept = found.groupBy("group").agg(first.alias("first")).select("first.doc_id", "first.key")
    rows = docs.select(packed(docs).alias("row"), key.alias("key"), F.col("doc_id").alias("id"))
    one = Window.partitionBy("id", "key").orderBy(F.lit(1))  # of rows that are equal in every column
    return (
        rows.join(kept.toDF("kept_id", "kept_key"), F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key")), "left_semi")
        .withColumn("copy", F.row_number().over(one))
        .filter("copy = 1")
        .select("row.*")
    )


def documents_in_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_copies(docs).select("row.doc_id", digits.alias("fingerprint"), "component_id")
