"""Gold aggregates, their ranking and the read-back report.

A gold table is computed from *parts*: per group, the 64-bit sums of the
columns its measures need and the row count. Parts from different batches add
up, and every mean is derived from summed parts and rounded once at the end,
so batch tables and cumulative streaming tables agree exactly. Spark runs the
aggregation as partial (map-side) then final hash aggregation, which also
absorbs hot keys: a key holding a third of all rows costs one partial row per
input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.domains import Domain, GoldSpec
from turnstile.functions import avg_half_up

COUNT_PART = "rows"


def part_name(column: str) -> str:
    return f"sum_{column}"


def part_columns(spec: GoldSpec) -> list[str]:
    """Names of the parts a spec needs, in a stable order."""
    names: list[str] = []
    for m in spec.measures:
        if m.kind in ("sum", "avg2") and part_name(m.column) not in names:
            names.append(part_name(m.column))
    names.append(COUNT_PART)
    return names


def part_expressions(spec: GoldSpec) -> list[Column]:
    """Aggregates over silver rows that give the parts."""
    exprs = []
    for name in part_columns(spec):
        if name == COUNT_PART:
            exprs.append(F.count(F.lit(1)).alias(COUNT_PART))
        else:
            exprs.append(F.sum(F.col(name[len("sum_"):]).cast("long")).alias(name))
    return exprs


def gold_parts(silver: DataFrame, spec: GoldSpec) -> DataFrame:
    """Per group: summed parts and row count over silver rows."""
    return silver.groupBy(spec.key).agg(*part_expressions(spec))


def domain_keys(domain: Domain) -> list[str]:
    """The columns that a domain's gold tables group by; two tables may share one."""
    return list(dict.fromkeys(spec.key for spec in domain.gold))


def domain_parts(silver: DataFrame, domain: Domain, *also: str) -> DataFrame:
    """The parts of all gold tables of a domain, in one pass with one shuffle.

    A row for each value of each key; ``grouped_by`` names the key, the other key
    columns are null. Columns in ``also`` split every group further.
    """
    keys = domain_keys(domain)
    sums = {name: part for spec in domain.gold for name, part in zip(part_columns(spec), part_expressions(spec), strict=True)}
    label = F.coalesce(*[F.when(F.grouping(k) == 0, F.lit(k)) for k in keys])
    sets = silver.groupingSets([[*also, k] for k in keys], *also, *keys)
    return sets.agg(label.alias("grouped_by"), *sums.values()).select("grouped_by", *also, *keys, *sums)


def merge_parts(parts: DataFrame, domain: Domain) -> DataFrame:
    """Add up parts of the same group (from several batches or days)."""
    groups = ["grouped_by", *domain_keys(domain)]
    sums = sorted({c for spec in domain.gold for c in part_columns(spec)})
    return parts.groupBy(*groups).agg(*[F.sum(c).cast("long").alias(c) for c in sums])


def gold_from_parts(parts: DataFrame, spec: GoldSpec, stamp: Column | None = None) -> DataFrame:
    """One gold table from a domain's merged parts, unsorted."""
    return finish_gold(parts.filter(F.col("grouped_by") == spec.key), spec, stamp)


def finish_gold(parts: DataFrame, spec: GoldSpec, stamp: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Columns to ``keep``, then the measures from parts in the spec's order, plus the update stamp."""
    stamp = F.current_timestamp() if stamp is None else stamp
    cols: list[Column] = [F.col(c) for c in (*keep, spec.key)]
    for m in spec.measures:
        if m.kind == "count":
            cols.append(F.col(COUNT_PART).alias(m.name))
        elif m.kind == "sum":
            cols.append(F.col(part_name(m.column)).alias(m.name))
        else:
            cols.append(avg_half_up(part_name(m.column), COUNT_PART).alias(m.name))
    cols.append(stamp.alias("gold_updated_at"))
    return parts.select(*cols)


def sort_order(spec: GoldSpec) -> list[Column]:
    """Descending measure with the key as tie-breaker, or the key ascending; nulls first."""
    key = F.col(spec.key).asc_nulls_first()
    if spec.sort_by is None:
        return [key]
    return [F.col(spec.sort_by).desc_nulls_last(), key]


def gold_table(silver: DataFrame, spec: GoldSpec, stamp: Column | None = None) -> DataFrame:
    """One gold table over all given silver rows, unsorted."""
    return finish_gold(gold_parts(silver, spec), spec, stamp)


def ranked(gold: DataFrame, spec: GoldSpec) -> DataFrame:
    """The table in its report order."""
    return gold.orderBy(*sort_order(spec))


def top(gold: DataFrame, spec: GoldSpec, n: int | None = None) -> DataFrame:
    """First ``n`` rows in report order (per-partition top-n, then a merge)."""
    return gold.orderBy(*sort_order(spec)).limit(spec.top_n if n is None else n)


def report_rows(gold: DataFrame, spec: GoldSpec, table_name: str, n: int | None = None) -> DataFrame:
    """Top rows of a stored gold table as (gold_table, rank, group_value, sort_value)."""
    head = top(gold, spec, n)
    sort_col = spec.sort_by or spec.key
    order = Window.orderBy(*sort_order(spec))
    return head.select(
        F.lit(table_name).alias("gold_table"),
        F.row_number().over(order).cast("int").alias("rank"),
        F.col(spec.key).cast("string").alias("group_value"),
        F.col(sort_col).cast("long").alias("sort_value"),
    )
