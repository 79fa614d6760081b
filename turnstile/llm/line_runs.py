"""Removing repeated runs of lines with a suffix array over line numbers.

The corpus is one long sequence of lines. Its suffixes are ranked by their first
line, then by prefix doubling: the rank for 2n lines follows from the pair of
ranks of the first and the second n lines. Suffixes that no other shares are done
and leave the work. Suffixes with equal rank form an interval of the suffix array
whose common prefix is at least that long, so they are the copies of one run.

A run counts if it has ``min_words`` words. The shortest such runs that begin or
end at each line cover every longer one, so ranks are needed for at most
``min_words`` lines, however long the copied passages are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh3_128_intdigest

from turnstile.llm.frames import packed, settle

MIN_WORDS = 50
RANK_SPAN = 2**17
LINES = "doc long, twin long, line int, major long, minor long, ahead int, back int"
PLACE = ("doc", "twin", "line")


def shortest_runs(weights: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines in the shortest run of weight ``enough`` that begins, and that ends, at each line (0: none)."""
    sums = np.concatenate([[0], np.cumsum(weights)])
    lines = np.arange(len(weights))
    end = np.searchsorted(sums, sums[:-1] + enough)
    start = np.searchsorted(sums, sums[1:] - enough, side="right") - 1
    return np.where(end <= len(weights), end - lines, 0), np.where(start >= 0, lines + 1 - start, 0)


def number_lines(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    """A row for each line: its place, a 127-bit number for its content, its shortest runs."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            out = []
            for doc, twin, text in batch[at : at + 500].itertuples(index=False):
                lines = text.split("\n")
                # A line without words weighs 1, so that runs stay short.
                weights = np.fromiter((max(1, len(x.split())) for x in lines), np.int64, len(lines))
                if weights.sum() < min_words:
                    continue
                numbers = [xxh3_128_intdigest(x.encode("utf-8", "surrogatepass")) for x in lines]
                ahead, back = shortest_runs(weights, min_words)
                out.append((doc, twin, numbers, ahead, back))
            if out:
                sizes = [len(x[2]) for x in out]
                numbers = [n for x in out for n in x[2]]
                yield pd.DataFrame(
                    {
                        "doc": np.repeat([x[0] for x in out], sizes),
                        "twin": np.repeat([x[1] for x in out], sizes),
                        "line": np.concatenate([np.arange(n, dtype=np.int32) for n in sizes]),
                        "major": [n >> 65 for n in numbers],
                        "minor": [n & (2**63 - 1) for n in numbers],
                        "ahead": np.concatenate([x[3] for x in out]).astype(np.int32),
                        "back": np.concatenate([x[4] for x in out]).astype(np.int32),
                    }
                )


def rank_groups(groups: DataFrame, base: str, order: list[str], span: Column) -> DataFrame:
    """Add ``rank``: the place in the suffix array where each group begins.

    Groups of one ``base`` stand from there on, by ``order``. ``span`` cuts them
    into consecutive stretches, so that one base with most suffixes is no one
    task's work.
    """
    groups = groups.withColumn("span", span)
    sizes = groups.groupBy(base, "span").agg(F.sum("count").alias("size"))
    before = Window.partitionBy(base).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(base, "span", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(base, "span").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        groups.withColumn("inner", F.coalesce(F.sum("count").over(within), F.lit(0)))
        .join(starts, [base, "span"])
        .withColumn("rank", F.col(base) + F.col("start") + F.col("inner"))
        .drop("span", "start", "inner")
    )


def suffix_intervals(lines: DataFrame, longest: int) -> DataFrame:
    """Ranks (``level``, place, ``rank``) of all suffixes that share their first 2^level lines."""
    groups = lines.groupBy("major", "minor").count().filter("count > 1").withColumn("first", F.lit(0).cast("long"))
    groups = rank_groups(groups, "first", ["major", "minor"], F.shiftright("major", 63 - 14))
    ranks = settle(lines.join(groups.select("major", "minor", "rank"), ["major", "minor"]).select(*PLACE, "rank"))
    levels, size = [ranks.withColumn("level", F.lit(0))], 1
    while 2 * size <= longest and not ranks.isEmpty():
        second = ranks.select("doc", "twin", (F.col("line") - size).alias("line"), F.col("rank").alias("next"))
        pairs = ranks.join(second, list(PLACE))
        groups = pairs.groupBy("rank", "next").count().filter("count > 1").withColumnRenamed("rank", "first")
        groups = rank_groups(groups, "first", ["next"], F.floor(F.col("next") / RANK_SPAN))
        groups = groups.select(F.col("first").alias("was"), F.col("next").alias("was_next"), F.col("rank").alias("now"))
        same = (F.col("rank") == F.col("was")) & (F.col("next") == F.col("was_next"))
        ranks = settle(pairs.join(groups, same).select(*PLACE, F.col("now").alias("rank")))
        size *= 2
        levels.append(ranks.withColumn("level", F.lit(len(levels))))
    out = levels[0]
    for level in levels[1:]:
        out = out.union(level)
    return out


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of runs: ``doc``, ``twin`` and ``runs``, an array of (start, lines).

    ``docs`` has ``doc``, ``twin`` and ``text``; the copy with the smallest
    (doc, twin, line) is the first. Rows that repeat a (doc, twin) are one document.
    """
    lines = docs.filter("text is not null").mapInPandas(lambda b: number_lines(b, min_words), LINES)
    if not docs.groupBy("doc", "twin").count().filter("count > 1").isEmpty():
        lines = lines.dropDuplicates(list(PLACE))  # rows that repeat would be joined with each other
    lines = settle(lines)
    ranks = suffix_intervals(lines, min_words)
    ahead = lines.filter("ahead > 0").select("doc", "twin", "line", F.col("ahead").alias("lines"))
    back = lines.filter("back > 1").select("doc", "twin", F.expr("line - back + 1"), "back")
    level = F.floor(F.log2("lines") + 1e-9).cast("int")
    runs = ahead.union(back).withColumn("level", level)
    # A run has the ranks of its first and its last 2^level lines, which overlap.
    ends = ranks.select("level", "doc", "twin", F.col("line").alias("last"), F.col("rank").alias("end"))
    runs = (
        runs.join(ranks, ["level", *PLACE])
        .withColumn("last", F.expr("line + lines - shiftleft(1, level)"))
        .join(ends, ["level", "doc", "twin", "last"])
    )
    place = F.struct(*PLACE)
    firsts = runs.groupBy("lines", "rank", "end").agg(F.min(place).alias("first"))
    later = runs.join(firsts, ["lines", "rank", "end"]).filter(place > F.col("first"))
    return later.groupBy("doc", "twin").agg(F.array_sort(F.collect_set(F.struct("line", "lines"))).alias("runs"))


@F.pandas_udf(StringType())
def without_runs(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """The texts without the lines of ``runs``; null where there are none."""

    def cut(text: str | None, spans: list[dict] | None) -> str | None:
        if text is None or spans is None:
            return None
        lines, keep, done = text.split("\n"), [], 0
        for span in spans:
            keep += lines[done : span["line"]] if span["line"] > done else []
            done = max(done, span["line"] + span["lines"])
        return "\n".join(keep + lines[done:])

    return pd.Series([cut(t, s) for t, s in zip(texts, runs, strict=True)])


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of line runs of ``min_words`` words or more.

    Returns ``row`` (all columns of ``docs``), ``kept_text`` and ``runs``, the
    removed (start, lines), null where nothing was removed. The copy in the
    document with the smallest doc_id stays; documents without an id come last.
    A document that is a copy as a whole keeps an empty text. Rows equal in both
    doc_id and text are one document and get the same result. Null and empty texts
    stay as they are.
    """
    keyed = docs.select(
        packed(docs).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64("text").alias("twin"),
    )
    runs = repeated_runs(keyed.select("doc", "twin", "row.text"), min_words)
    joined = keyed.join(runs, ["doc", "twin"], "left")
    touched = F.when(F.col("runs").isNotNull(), F.col("row.text"))
    return joined.select("row", F.coalesce(without_runs(touched, "runs"), "row.text").alias("kept_text"), "runs")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the remaining text in ``text`` and its length in ``n_chars``."""
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return remove_repeated_lines(docs).select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("row.doc_id", F.col("kept_text").alias("text"), "runs")
