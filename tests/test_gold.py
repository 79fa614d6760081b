import pytest

from tests import brute
from turnstile.domains import DOMAINS
from turnstile.plans import gold as G

CASES = [(d, spec) for d in DOMAINS for spec in d.gold]


@pytest.mark.parametrize("domain,spec", CASES, ids=lambda x: getattr(x, "name", None))
def test_gold_tables_match_brute_force_in_order(spark, data_dir, domain, spec):
    fn = getattr(G, f"{domain.name}_{spec.name}")
    df = fn(spark, data_dir)
    assert df.columns == spec.columns
    got = [tuple(r)[:-1] for r in df.collect()]
    exp = brute.gold(brute.silver(data_dir, domain), spec)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert all(brute.close(a, b) for a, b in zip(g, e)), (g, e)
    stamps = {r["gold_updated_at"] for r in df.select("gold_updated_at").collect()}
    assert len(stamps) == 1


def test_half_up_rounding_is_exact(spark):
    from pyspark.sql import functions as F

    from turnstile.functions import half_up_ratio

    rows = [(23, 40), (1, 3), (2, 3), (5, 2), (7, 8), (10**18, 3), (9_007_199_254_740_993, 1), (0, 5), (1, 0)]
    df = spark.createDataFrame(rows, "s long, n long").select("s", "n", half_up_ratio("s", "n").alias("r"))
    for s, n, r in df.collect():
        assert r == (brute.avg2(s, n) if n else None), (s, n, r)
    assert df.filter(F.col("r").isNull()).count() == 1
