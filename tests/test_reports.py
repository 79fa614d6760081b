from collections import Counter, defaultdict

import pytest

from turnstile.domains import DOMAINS
from turnstile.plans import gold as G
from turnstile.plans import layers, streams


@pytest.mark.parametrize("domain", DOMAINS, ids=lambda d: d.name)
def test_report_lists_top_rows_of_stored_tables(spark, data_dir, domain):
    got = defaultdict(list)
    for r in getattr(streams, f"{domain.name}_report")(spark, data_dir).collect():
        got[r["gold_table"]].append(r)
    assert set(got) == {f"{domain.name}_{s.name}" for s in domain.gold}
    for spec in domain.gold:
        rows = sorted(got[f"{domain.name}_{spec.name}"], key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        table = getattr(G, f"{domain.name}_{spec.name}")(spark, data_dir).collect()
        head = table[: spec.top_n]
        sort_col = spec.sort_by or spec.key
        assert [r["group_value"] for r in rows] == [None if t[spec.key] is None else str(t[spec.key]) for t in head]
        assert [r["sort_value"] for r in rows] == [t[sort_col] for t in head]
        if spec.sort_by:
            values = [r["sort_value"] for r in rows]
            assert values == sorted(values, reverse=True)


def test_stored_layer_counts_partition_bronze(spark, data_dir):
    counts = {(r["domain"], r["layer"]): r["rows"] for r in streams.layer_row_counts(spark, data_dir).collect()}
    assert len(counts) == 12
    for d in DOMAINS:
        assert counts[(d.name, "landing")] == counts[(d.name, "bronze")]
        assert counts[(d.name, "silver")] + counts[(d.name, "rejects")] == counts[(d.name, "bronze")]


def test_compaction_keeps_every_row(spark, data_dir):
    got = Counter(tuple(r) for r in streams.layer_compaction(spark, data_dir).collect())
    assert got == Counter(tuple(r) for r in layers.movies_landing(spark, data_dir).collect())


def test_inspection_describes_every_stored_table(spark, data_dir):
    found = defaultdict(list)
    for r in streams.layer_inspection(spark, data_dir).collect():
        found[r["table_name"]].append(r)
    assert len(found) == 21
    assert all(len({r["rows"] for r in columns}) == 1 for columns in found.values())
    silver = layers.movies_silver(spark, data_dir)
    described = sorted(found["movies_silver"], key=lambda r: r["position"])
    assert [(r["column_name"], r["data_type"]) for r in described] == silver.dtypes
    assert next(r["nulls"] for r in described if r["column_name"] == "city") == silver.filter("city is null").count()


def test_all_topics_reach_the_batch_gold_tables(spark, data_dir):
    got = defaultdict(set)
    for r in streams.all_topics_to_gold(spark, data_dir).collect():
        got[r["gold_table"]].add((r["group_value"], r["first_total"]))
    for d in DOMAINS:
        for spec in d.gold:
            table = getattr(G, f"{d.name}_{spec.name}")(spark, data_dir).collect()
            assert got[f"{d.name}_{spec.name}"] == {(None if r[0] is None else str(r[0]), r[1]) for r in table}
