"""Naming the language of documents from several kinds of evidence.

Letter triples give each text a likelihood under every language. The corpus itself
then tells how far the language declared in the markup, the ending of the address
and the host can be trusted: grouped sums of the text evidence for each of their
values. A host's prior is smoothed with its parent domain, and that with the whole
corpus, so a host with few documents says little. Bayes' rule joins the evidence.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from turnstile.llm.frames import packed, settle
from turnstile.llm.url_rules import url_host

SAMPLE_TEXTS = 500  # of each language, to fit the letter model on
TRIPLES = 2**16
TEXT_WEIGHT = 100.0  # a text counts as this many independent triples at most
SMOOTHING = 20.0
MARGIN = 3.0  # how much less likely than any fitted text a letter triple may be on average
SMALL_TABLE = 100_000

# Letters in lower case; all other ASCII characters count as a gap.
FOLDED = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], dtype=np.int64)


def triples(text: str) -> np.ndarray:
    """The numbers of all letter triples of a text, without gaps in a row."""
    letters = FOLDED[np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    letters = letters[np.concatenate([[True], (letters[1:] != 32) | (letters[:-1] != 32)])]
    return (letters[:-2] * 40_503 + letters[1:-1] * 2_741 + letters[2:] * 31) % TRIPLES


@dataclass(frozen=True)
class LetterModel:
    """Log-likelihoods of letter triples, and the least average that fitted texts have."""

    languages: tuple[str, ...]
    logs: np.ndarray
    least: float

    def scores(self, text: str | None) -> list[float]:
        """Weighted log-likelihood under each language; empty if the text is in none of them."""
        found = triples(text or "")
        if not len(found):
            return []
        means = np.bincount(found, minlength=TRIPLES) @ self.logs if len(found) > TRIPLES // 4 else self.logs[found].sum(axis=0)
        means = means / len(found)
        if means.max() < self.least:
            return []
        return (means * (len(found) / (1 + len(found) / TEXT_WEIGHT))).tolist()


def language_code(label: Column) -> Column:
    """The primary code of a language label: ``en`` for ``EN`` and ``en-US``; null if there is none."""
    code = F.lower(F.regexp_extract(label, r"^\s*([^\s_-]+)", 1))
    return F.when(code != "", code)


def fit_language(texts: pd.DataFrame) -> pd.DataFrame:
    """Log-likelihoods of the letter triples in one language's texts, and the least average of a text."""
    found = [triples(t) for t in texts["text"]]
    counts = np.bincount(np.concatenate(found), minlength=TRIPLES)
    logs = np.log((counts + 0.05) / (counts.sum() + 0.05 * TRIPLES))
    least = min((logs[f].mean() for f in found if len(f) >= 20), default=np.inf)
    return pd.DataFrame({"language": texts["language"].iloc[:1], "logs": [logs.tobytes()], "least": [least]})


def fit_letters(labelled: DataFrame, sample: int = SAMPLE_TEXTS) -> LetterModel:
    """Fit on up to ``sample`` different texts of each language (columns ``text``, ``language``)."""
    labelled = labelled.select(language_code(F.col("language")).alias("language"), "text", F.xxhash64("text").alias("key"))
    labelled = labelled.filter("language is not null and text <> ''")
    first = Window.partitionBy("language").orderBy("key")
    chosen = labelled.select("language", "key").distinct().withColumn("place", F.row_number().over(first))
    chosen = chosen.filter(F.col("place") <= sample).drop("place")  # ``sample`` numbers for each language
    texts = labelled.join(F.broadcast(chosen), ["language", "key"]).groupBy("language", "key").agg(F.min("text").alias("text"))
    fitted = texts.groupBy("language").applyInPandas(fit_language, "language string, logs binary, least double")
    models = sorted(fitted.collect())  # one row for each language
    if not models:
        return LetterModel(("und",), np.full((TRIPLES, 1), -np.log(TRIPLES)), -np.inf)
    least = min(r["least"] for r in models)
    logs = np.stack([np.frombuffer(r["logs"]) for r in models], axis=1)
    return LetterModel(tuple(r["language"] for r in models), logs, least - MARGIN if least < np.inf else -np.inf)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, not for each element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def total_of(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def posterior(logs: Column) -> Column:
    """Probabilities from unscaled log-probabilities."""
    grown = let(F.array_max(logs), lambda most: F.transform(logs, lambda x: F.exp(x - most)))
    return let(grown, lambda g: let(total_of(g), lambda t: F.transform(g, lambda x: x / t)))


def summed(df: DataFrame, shares: str, *keys: str) -> DataFrame:
    """The arrays ``shares`` added up place by place for each value of ``keys``, as ``sums``."""
    parts = df.select(*keys, F.posexplode(shares).alias("at", "part")).groupBy(*keys, "at").agg(F.sum("part").alias("part"))
    parts = parts.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("at", "part"))).alias("parts"))
    return parts.select(*keys, F.col("parts.part").alias("sums"))


def joined(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join that sends ``table`` to all tasks only while it is known to be small."""
    table = settle(table)
    return df.join(F.broadcast(table) if table.count() <= SMALL_TABLE else table, key, "left")


def identify_languages(df: DataFrame, model: LetterModel) -> DataFrame:
    """``df`` in a struct ``row``, with ``language`` and ``confidence``.

    ``df`` has ``text``, ``declared`` (the markup's language) and ``host``; the last
    two may be null and then say nothing. ``language`` is null where the text has no
    letters or is in none of the model's languages, whatever else speaks for one.
    """
    names, n = model.languages, len(model.languages)

    @F.pandas_udf(ArrayType(DoubleType()))
    def letter_scores(texts: pd.Series) -> pd.Series:
        return texts.map(model.scores)

    known = lambda c: F.when(F.trim(c) != "", F.lower(F.trim(c)))
    rows = df.select(packed(df).alias("row"), language_code(F.col("declared")).alias("declared"), known(F.col("host")).alias("host"))
    rows = rows.withColumn("suffix", F.when(F.contains("host", F.lit(".")), F.substring_index("host", ".", -1)))
    rows = rows.withColumn("logs", letter_scores("row.text"))

    # What the texts alone say, summed up for each value of the other evidence.
    told = rows.filter("size(logs) > 0").select("declared", "host", "suffix", posterior(F.col("logs")).alias("share"))
    told = settle(summed(told, "share", "declared", "host", "suffix"))
    total = np.array(summed(told, "sums").first()[0] or [0.0] * n) + 1.0  # one number for each language
    overall = F.array(*[F.lit(float(x)) for x in total / total.sum()])

    def likelihood(key: str) -> DataFrame:
        """log P(value | language), smoothed towards a value that tells nothing."""
        table = summed(told.filter(F.col(key).isNotNull()), "sums", key)
        even = F.zip_with("sums", overall, lambda s, p: (s + SMOOTHING * p) / p)
        logs = let(total_of(F.col("sums")) + SMOOTHING, lambda t: F.transform(even, lambda x: F.log(x / t)))
        return table.select(key, logs.alias(f"of_{key}"))

    parent = F.when(F.contains("host", F.lit(".")), F.expr("substring(host, instr(host, '.') + 1)"))
    hosts = summed(told.filter("host is not null"), "sums", "host").withColumn("parent", parent)
    smooth = lambda own, prior: let(total_of(own) + SMOOTHING, lambda t: F.zip_with(own, prior, lambda s, p: (s + SMOOTHING * p) / t))
    parents = summed(hosts.filter("parent is not null"), "sums", "parent")
    parents = parents.select("parent", smooth(F.col("sums"), overall).alias("above"))
    priors = hosts.join(parents, "parent", "left").select(
        "host", smooth(F.col("sums"), F.coalesce("above", overall)).alias("prior")
    )

    for key, table in (("host", priors), ("declared", likelihood("declared")), ("suffix", likelihood("suffix"))):
        rows = joined(rows, table, key)
    flat = F.array(*[F.lit(0.0)] * n)
    logs = F.zip_with("logs", F.coalesce("prior", overall), lambda a, b: a + F.log(b))
    for key in ("of_declared", "of_suffix"):
        logs = F.zip_with(logs, F.coalesce(key, flat), lambda a, b: a + b)
    rows = rows.withColumn("share", F.when(F.size("logs") > 0, posterior(logs)))
    best = F.array_position("share", F.array_max("share")).cast("int")
    language = F.when(F.size("logs") > 0, F.element_at(F.array(*[F.lit(x) for x in names]), best))
    return rows.select("row", language.alias("language"), F.array_max("share").alias("confidence"))


def in_documents(docs: DataFrame) -> DataFrame:
    """Languages of documents that declare one in ``lang`` and name their ``source``."""
    model = fit_letters(docs.select("text", F.col("lang").alias("language")))
    evidence = docs.select(packed(docs).alias("document"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    return identify_languages(evidence, model).select("row.document", "language", "confidence")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text is in no language that the corpus has."""
    return in_documents(docs).filter("language is not null").select("document.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; null for text in none."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    found = in_documents(docs)
    return found.select("document.doc_id", F.col("document.lang").alias("declared"), "language", "confidence")


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("text", F.col("lang").alias("language"))
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    shown = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1)
    evidence = pages.select("page_id", shown.alias("text"), declared.alias("declared"), url_host(F.col("url")).alias("host"))
    return identify_languages(evidence, fit_letters(docs)).select("row.page_id", "row.declared", "language", "confidence")
