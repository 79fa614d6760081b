"""The sales warehouse against plain Python over the same logs."""

import re
import unicodedata
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import brute
from turnstile.domains import DOMAINS
from turnstile.operators.warehouse import clean_name, latest_sales
from turnstile.plans import streams

#: All characters that Unicode counts as white space; Python adds four separators.
WHITE_SPACE = re.compile("[" + "".join(chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F) + "]+")


def clean(name):
    return None if name is None else brute.tidy(WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", name))) or None


def expected_sales(data_dir):
    latest = {}
    for d in DOMAINS:
        item, detail, place = {"movies": ("movie", "user", "city"), "ipl": ("team1", "team2", "stadium")}.get(d.name, ("artist", "event_type", "location"))
        for r in brute.silver(data_dir, d):
            key, at = (d.name, r[d.id_col]), (r["kafka_timestamp"], r["partition"], r["offset"])
            row = (*key, r[d.time_col], clean(r[item]), clean(r[detail]), clean(r[place]), r[d.quantity], r["price"], r[d.revenue])
            latest[key] = max(latest.get(key, (at, row)), (at, row), key=lambda x: x[0])
    return [row for _, row in latest.values()]


def in_utc(row):
    return tuple(v.astimezone(brute.UTC) if hasattr(v, "astimezone") else v for v in row)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_sales_of_all_domains(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = [in_utc(r) for r in streams.sales_warehouse(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(map(in_utc, expected_sales(data_dir)), key=str)


def test_names_are_cleaned(spark):
    names = ["  cafe" + chr(0x301) + chr(0xA0) + " NOIR ", "CAF" + chr(0xC9) + " noir", "a" + chr(0x2003) + "b", " \t ", "", None, "o'BRIEN"]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(clean_name("name")).collect()
    assert [r[0] for r in rows] == ["Caf" + chr(0xE9) + " Noir"] * 2 + ["A B", None, None, None, "O'brien"] == [clean(n) for n in names]


def test_loads_in_any_split_keep_every_key(spark, odd_dir, tmp_path):
    sales = streams.all_sales(spark, odd_dir).persist()
    whole = streams.load_sales(sales, str(tmp_path / "whole"))
    for part in (0, 1, 1):
        parts = streams.load_sales(sales.filter(F.col("offset") % 2 == part), str(tmp_path / "parts"))
    for name, table in whole.items():
        rows = sorted(map(str, table.read().collect()))
        assert rows == sorted(map(str, parts[name].read().collect())) and len(rows) == len(set(rows))
    stored = whole["sales"].read()
    for role, table in (("item", "names"), ("detail", "names"), ("place", "places"), ("date", "dates")):
        keys = whole[table].read().select(F.col("key").alias(f"{role}_key"))
        assert stored.join(keys, f"{role}_key").count() == stored.count() == latest_sales(sales).count()
    sales.unpersist()


def test_cube_has_every_subtotal(spark, odd_dir):
    groups = defaultdict(list)
    for domain, _, sold_at, item, _, place, quantity, _, revenue in expected_sales(odd_dir):
        month = sold_at and sold_at.date().replace(day=1)
        for without in product((False, True), repeat=3):
            key = tuple(None if out else v for v, out in zip((domain, place, month), without, strict=True))
            groups[key + without].append(((domain, item) if item else None, quantity, revenue))
    expected = [(*k, len(v), len({i for i, _, _ in v if i}), sum(q for _, q, _ in v), sum(r for _, _, r in v)) for k, v in groups.items()]
    assert sorted(map(tuple, streams.sales_cube(spark, odd_dir).collect()), key=str) == sorted(expected, key=str)
