from collections import Counter

import pytest

from tests import brute
from turnstile.domains import DOMAINS
from turnstile.plans import inputs
from turnstile.plans import layers as L
from turnstile.operators.layers import bronze_schema, silver_schema


@pytest.mark.parametrize("domain", DOMAINS, ids=lambda d: d.name)
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_bronze_and_silver_match_row_by_row_rules(spark, request, domain, which):
    folder = request.getfixturevalue(which)
    expected = brute.bronze(folder, domain)
    cols = ["topic", "partition", "offset", "key", *domain.fields[:6], domain.time_col]
    got = inputs.bronze_of(spark, folder, domain).select(*cols).collect()
    assert len(got) == len(expected)
    exp_c = Counter(tuple(_norm(r[c]) for c in cols) for r in expected)
    got_c = Counter(tuple(_norm(r[c]) for c in cols) for r in got)
    assert exp_c == got_c

    scols = [*domain.fields[:6], domain.revenue, domain.time_col] + [
        f"{domain.time_prefix}_{p}" for p in ("year", "month", "day", "hour")
    ]
    exp_s = Counter(tuple(_norm(r[c]) for c in scols) for r in brute.silver(folder, domain))
    got_s = Counter(tuple(_norm(r[c]) for c in scols) for r in inputs.silver_of(spark, folder, domain).select(*scols).collect())
    assert exp_s == got_s


def _norm(v):
    import datetime as dt

    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            # Spark hands back naive local times; compare instants.
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("domain", DOMAINS, ids=lambda d: d.name)
def test_schemas_and_partition_of_bronze(spark, data_dir, domain):
    bronze = inputs.bronze_of(spark, data_dir, domain)
    assert [f.name for f in bronze.schema.fields] == [f.name for f in bronze_schema(domain).fields]
    silver = inputs.silver_of(spark, data_dir, domain)
    assert [(f.name, f.dataType) for f in silver.schema.fields] == [(f.name, f.dataType) for f in silver_schema(domain).fields]
    rejects = getattr(L, f"{domain.name}_rejects")(spark, data_dir)
    n_log = inputs.log_of(spark, data_dir, domain).count()
    assert bronze.count() == n_log
    assert silver.count() + rejects.count() == n_log
    exp = Counter()
    for r in brute.bronze(data_dir, domain):
        b = brute.broken_rules(r, domain)
        if b:
            exp[b[0]] += 1
    got = Counter(r["reason"] for r in rejects.collect())
    assert got == exp
