"""Judging urls by host and path rules with a sorted sweep.

A rule covers a host with all its subdomains and every path that begins with
the rule's. Written with the host reversed (``org.example/es/``) each rule is a
prefix, and so an interval of the sorted keys; intervals of prefixes are either
nested or apart. Every url enters the sweep once for each ancestor host that has
rules. In key order, the rules that can enclose a url are the last rule before
it and the rules around that one. Each rule carries these as its stack, so the
sweep only has to remember the last one it met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.frames import packed

SWEEP_ROWS = 100_000

RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """From the first ``://`` to the path, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with all rules that enclose it, itself last."""
    keyed = rules.groupBy("host", F.coalesce("path", F.lit("")).alias("path")).agg(
        F.max("verdict").alias("verdict")  # block wins over allow
    )
    keyed = keyed.withColumn("zone", reversed_host(F.split("host", r"\.")))
    inner = keyed.select(
        "zone",
        "path",
        F.explode(F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n))).alias("start"),
    )
    outer = keyed.select(
        F.col("zone").alias("outer_zone"),
        F.col("path").alias("outer_path"),
        F.struct(F.length("path").alias("size"), "path", "host", "verdict").alias("outer"),
    )
    return (
        inner.join(outer, (F.col("zone") == F.col("outer_zone")) & (F.col("start") == F.col("outer_path")))
        .groupBy("zone", "path")
        .agg(F.sort_array(F.collect_list("outer")).alias("stack"))
    )


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a column ``url``.

    Of all fitting rules the longest wins (then the one with the longer host).
    ``rules`` has ``host``, ``path`` and ``verdict``; of equal rules, block wins.
    Urls that no rule fits, null and broken ones too, get a null rule and the
    verdict ``otherwise``. Repeated urls are judged once and joined back. Columns
    of ``urls`` with the added names are replaced.
    """
    own = urls.drop("host", "path", "rule", "verdict")
    urls = own.select(packed(own).alias("row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    stacks = rule_stacks(rules)
    zones = stacks.groupBy("zone").agg(F.max(F.size(F.split("zone", r"\."))).alias("depth"))
    depth = zones.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]  # one number

    labels = F.split("host", r"\.")
    ancestors = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, depth)))),
        lambda n: reversed_host(F.slice(labels, -n, n)),
    )
    entries = (
        urls.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(ancestors).alias("zone"))
        .join(zones.select("zone"), "zone", "left_semi")
    )
    # A zone with many urls is swept in several parts, each with all its rules.
    parts = entries.groupBy("zone").agg(F.ceil(F.count(F.lit(1)) / SWEEP_ROWS).alias("parts"))
    none = F.lit(None)
    events = (
        entries.join(parts, "zone")
        .select("zone", F.pmod(F.xxhash64("host", "path"), "parts").alias("part"), "path", "host", none.alias("stack"))
        .unionByName(
            stacks.join(parts, "zone").select(
                "zone", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "path", none.alias("host"), "stack"
            )
        )
    )
    sweep = Window.partitionBy("zone", "part").orderBy("path", F.col("host").isNotNull())
    fitting = F.filter(F.last("stack", ignorenulls=True).over(sweep), lambda r: F.startswith(F.col("path"), r["path"]))
    found = (
        events.withColumn("fit", F.try_element_at(fitting, F.lit(-1)))
        .filter("host is not null and fit is not null")
        .groupBy("host", "path")
        .agg(
            F.max(
                F.struct(
                    (F.length("fit.host") + F.length("fit.path")).alias("size"),
                    F.length("fit.host").alias("host_size"),
                    F.concat("fit.host", "fit.path").alias("rule"),
                    "fit.verdict",
                )
            ).alias("best")
        )
    )
    verdict = F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    return urls.join(found, ["host", "path"], "left").select("row.*", "host", "path", F.col("best.rule").alias("rule"), verdict)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
