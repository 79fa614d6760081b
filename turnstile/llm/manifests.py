"""A Merkle manifest of a dataset, computed level by level with lag and lead windows.

The rows of a group are its leaves. On each level runs of ``FANOUT`` nodes in a row
become one node, the digest of their digests. A node's place in its group tells its slot
in the run and how long the run is, so the columns at fixed offsets before and after it,
masked by both, are its siblings; the run's first row hashes all of them into the parent.
Runs never cross a border at a multiple of ``FANOUT``, so a window needs to hold only a
stretch of the group, and a group with most of the rows is the work of many tasks.

The roots of the groups are the leaves of one more tree, whose root stands for the
dataset. Going down again, every node takes its parent's path, so that each row ends
with the digests that prove it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.frames import packed, settle

FANOUT = 3
STRETCH = FANOUT**8  # nodes that one window holds
STEP = "array<struct<left:string,right:string>>"


def digest(*parts: Column | str) -> Column:
    """Lowercase hex SHA-256 of the texts in a row."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to when hashed with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings(path: Column) -> Column:
    """The digests in ``path`` in a row, from the leaf's level up, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``left`` and ``right``, the digests beside each node in its run.

    ``nodes`` has ``group``, ``place``, the group's ``size`` and ``node``.
    """
    window = Window.partitionBy("group", F.floor(F.col("place") / STRETCH)).orderBy("place")
    slot = F.col("place") % FANOUT
    run = F.least(F.lit(FANOUT), F.col("size") - F.col("place") + slot)
    before = [F.when(slot >= k, F.lag("node", k).over(window)) for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + k < run, F.lead("node", k).over(window)) for k in range(1, FANOUT)]
    text = lambda columns: F.concat(*[F.coalesce(c, F.lit("")) for c in columns])
    return nodes.select("*", text(before).alias("left"), text(after).alias("right"))


def placed(leaves: DataFrame, key: str) -> DataFrame:
    """``leaves`` with each one's ``place`` in its ``group`` by ``key`` and the group's ``size``.

    Rows are sorted across the cluster, and a row's place follows from where its
    task's part of the group begins. Rows with equal keys stand in any order.
    """
    order = ["group", key, "tie"]
    rows = leaves.withColumn("tie", F.monotonically_increasing_id())
    rows = settle(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie", key))
    rows = rows.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("group", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("group")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "group", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size")
    )
    return rows.join(parts, ["group", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def grow(leaves: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """The levels of all groups' trees below their roots, and the roots that stand on each level, lowest first."""
    levels, roots, nodes = [], [leaves.filter("size = 1")], leaves.filter("size > 1")
    while not nodes.isEmpty():
        levels.append(settle(with_siblings(nodes)))
        parents = levels[-1].filter(F.col("place") % FANOUT == 0).select(
            "group",
            F.floor(F.col("place") / FANOUT).alias("place"),
            F.ceil(F.col("size") / FANOUT).alias("size"),
            digest("node", "right").alias("node"),
        )
        roots.append(parents.filter("size = 1"))
        nodes = parents.filter("size > 1")
    return levels, roots


def descend(levels: list[DataFrame], roots: list[DataFrame], above: DataFrame | None) -> DataFrame:
    """Every leaf with its ``path``, one step for each level that it passes.

    ``above`` has the ``path`` that goes on from each ``group``'s root; without it
    paths end there.
    """

    def with_path(nodes: DataFrame) -> DataFrame:
        if above is None:
            return nodes.withColumn("path", F.array().cast(STEP))
        return nodes.join(above.select("group", "path"), "group")

    known = with_path(roots[-1])
    for level, ended in zip(reversed(levels), reversed(roots[:-1]), strict=True):
        parents = known.select("group", F.col("place").alias("parent"), F.col("path").alias("rest"))
        lower = level.withColumn("parent", F.floor(F.col("place") / FANOUT)).join(parents, ["group", "parent"])
        lower = lower.withColumn("path", F.concat(F.array(F.struct("left", "right")), "rest"))
        known = lower.drop("parent", "rest", "left", "right").unionByName(with_path(ended))
    return known


def prove_rows(df: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """The Merkle tree over all rows of ``df``: rows of a ``group`` by ``key``, then the groups by name.

    ``leaf`` holds each row's digest. Returns the row in a struct ``row``, with its
    ``leaf``, its ``path`` to the root, the ``subroot`` of its group and the ``root``.
    Rows without a group are one group, which comes first; rows without a key come
    first in theirs, and rows with equal keys in the order of their leaves, so that
    repeated rows are interchangeable. A group of one row has its leaf as subroot. An
    empty table gives an empty result.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))  # sorts as the group does, null first
    leaves = settle(df.select(packed(df).alias("row"), name.alias("group"), F.col(leaf).alias("node"), F.struct(key, leaf).alias("key")))
    levels, roots = grow(placed(leaves, "key"))
    tops = reduce(DataFrame.unionByName, [r.select("group", "node") for r in roots])
    tops = settle(tops.select(F.lit("").alias("group"), "node", F.col("group").alias("key"), F.struct("group").alias("row")))
    top_levels, top_roots = grow(placed(tops, "key"))
    root = top_roots[-1].first()
    above = descend(top_levels, top_roots, None).select("row.group", "path")
    found = descend(levels, roots, above)
    # All groups lie equally deep in the upper tree.
    own = F.slice("path", 1, F.size("path") - len(top_levels))
    return found.select(
        "row",
        F.col("node").alias("leaf"),
        "path",
        folded(F.col("node"), own).alias("subroot"),
        F.lit(root["node"] if root else None).cast("string").alias("root"),
    )


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's proof in the manifest of its source and the corpus.

    Half of the documents are altered on the way, by deleting their line ends; the
    proof holds for those that this leaves as they were.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    leaves = docs.select(
        "doc_id",
        "source",
        leaf_digest(*values, F.col("text")).alias("leaf"),
        F.when(altered, leaf_digest(*values, F.replace("text", F.lit("\n"), F.lit("")))).alias("altered"),
    )
    proofs = prove_rows(leaves, "source", "doc_id", "leaf")
    found = proofs.withColumn("folded_root", folded(F.coalesce("row.altered", "leaf"), F.col("path")))
    return found.select(
        "row.doc_id",
        "leaf",
        "subroot",
        "root",
        digest(siblings(F.col("path"))).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
