import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests import brute
from turnstile.domains import DOMAINS, IPL
from turnstile.plans import gold as G
from turnstile.plans import monitoring as M


@pytest.fixture(scope="module")
def logs(data_dir):
    out = []
    for d in DOMAINS:
        out += pq.read_table(f"{data_dir}/{d.log_table}.parquet").to_pylist()
    return out


@pytest.fixture(scope="module")
def commits(data_dir):
    return pq.read_table(f"{data_dir}/offset_commits.parquet").to_pylist()


def as_set(df):
    return Counter(tuple(r) for r in df.collect())


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False


def test_route_topics(spark, data_dir, logs):
    got = {(r["topic"], r["partition"], r["offset"]): r for r in M.route_topics(spark, data_dir).collect()}
    assert len(got) == len(logs)
    for r in logs:
        g = got[(r["topic"], r["partition"], r["offset"])]
        value = brute.decode(r["value"])
        assert g["key"] == brute.decode(r["key"]) and g["value"] == value
        assert g["is_object"] == is_object(value)
        assert g["is_known"] and g["label"] in ("MOVIE BOOKING", "IPL MATCH", "EVENT BOOKING")


def test_offset_report_and_regressions(spark, data_dir, logs, commits):
    ends = defaultdict(int)
    for r in logs:
        ends[(r["topic"], r["partition"])] = max(ends[(r["topic"], r["partition"])], r["offset"] + 1)
    latest = {}
    for c in commits:
        k = (c["group_id"], c["topic"], c["partition"])
        if k not in latest or (c["commit_time"], c["committed_offset"]) > latest[k]:
            latest[k] = (c["commit_time"], c["committed_offset"])
    got = {(r[0], r[1], r[2]): r for r in M.offset_report(spark, data_dir).collect()}
    assert set(got) == set(latest)
    for k, (t, off) in latest.items():
        end = ends.get((k[1], k[2]), 0)
        g = got[k]
        assert (g["committed_offset"], g["log_end_offset"], g["lag"]) == (off, end, end - off)
        assert g["last_commit_time"].replace(tzinfo=None) == t.replace(tzinfo=None) or g["last_commit_time"].timestamp() == t.timestamp()

    uniq = {(c["group_id"], c["topic"], c["partition"], c["commit_time"], c["committed_offset"]) for c in commits}
    seq = defaultdict(list)
    for g, t, p, ct, off in uniq:
        seq[(g, t, p)].append((ct, off))
    exp = Counter()
    for k, items in seq.items():
        items.sort()
        for (t0, o0), (t1, o1) in zip(items, items[1:]):
            if o1 < o0:
                exp[(k, t1.timestamp(), o0, o1, o0 - o1)] += 1
    got_r = Counter(
        ((r[0], r[1], r[2]), r["commit_time"].timestamp(), r["previous_offset"], r["committed_offset"], r["rewind"])
        for r in M.commit_regressions(spark, data_dir).collect()
    )
    assert got_r == exp and len(exp) > 0


def test_duplicates_skew_hot_keys_ingest(spark, data_dir, logs):
    by_topic = defaultdict(list)
    for r in logs:
        by_topic[r["topic"]].append(r)
    silver_ids = {d.topic: [x[d.id_col] for x in brute.silver(data_dir, d)] for d in DOMAINS}
    exp = Counter()
    for t, rs in by_topic.items():
        nulls = sum(1 for r in rs if r["value"] is None)
        distinct = len({r["value"] for r in rs if r["value"] is not None})
        ids = silver_ids[t]
        exp[(t, len(rs), nulls, distinct, len(rs) - nulls - distinct, len(ids) - len(set(ids)))] += 1
    assert as_set(M.duplicate_deliveries(spark, data_dir)) == exp

    for r in M.partition_skew(spark, data_dir).collect():
        rs = [x for x in by_topic[r["topic"]] if x["partition"] == r["partition"]]
        assert r["messages"] == len(rs)
        assert r["distinct_keys"] == len({x["key"] for x in rs if x["key"] is not None})
        assert r["keyless"] == sum(1 for x in rs if x["key"] is None)
        assert r["end_offset"] == max(x["offset"] for x in rs) + 1
        assert abs(r["share"] - len(rs) / len(by_topic[r["topic"]])) < 1e-12

    exp_hot = Counter()
    for t, rs in by_topic.items():
        c = Counter(brute.decode(x["key"]) for x in rs if x["key"] is not None)
        for rank, (k, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10], 1):
            exp_hot[(t, rank, k, n, n / len(rs))] += 1
    assert as_set(M.hot_keys(spark, data_dir)) == exp_hot

    hours = defaultdict(lambda: [0, 0, 0])
    for r in logs:
        ts = r["timestamp"]
        w = hours[(r["topic"], int(ts.timestamp()) // 3600)]
        w[0] += 1
        w[1] += len(r["value"]) if r["value"] is not None else 0
        w[2] += r["key"] is None
    got = {(r["topic"], int(r["window_start"].timestamp()) // 3600): (r["messages"], r["value_bytes"], r["keyless"]) for r in M.ingest_rate_per_hour(spark, data_dir).collect()}
    assert got == {k: tuple(v) for k, v in hours.items()}


def json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return {str: "string", dict: "object", list: "array"}[type(v)]


def test_payload_field_census(spark, data_dir, logs):
    seen = defaultdict(lambda: [0, set()])
    for r in logs:
        text = brute.decode(r["value"])
        if not is_object(text):
            continue
        for k, v in json.loads(text).items():
            seen[(r["topic"], k)][0] += 1
            seen[(r["topic"], k)][1].add(json_type(v))
    got = {(r["topic"], r["field"]): (r["messages"], list(r["json_types"])) for r in M.payload_field_census(spark, data_dir).collect()}
    assert got == {k: (n, sorted(t)) for k, (n, t) in seen.items()}


def test_quality_report_and_totals(spark, data_dir):
    got = {(r["domain"], r["rule"]): r["rows"] for r in M.quality_report(spark, data_dir).collect()}
    totals = {r["domain"]: r for r in M.domain_totals(spark, data_dir).collect()}
    for d in DOMAINS:
        bronze = brute.bronze(data_dir, d)
        n = Counter()
        for r in bronze:
            payload = brute.parse_payload(r["value"], d)
            if all(v is None for v in payload):
                n["unreadable"] += 1
            n["missing_id"] += payload[0] is None
            n["missing_text"] += any(r[c] is None for c in d.required_text)
            q, p = r[d.quantity], r["price"]
            n["bad_quantity"] += q is None or q <= 0
            n["bad_price"] += p is None or p <= 0
            n["bad_time"] += r[d.time_col] is None
            n["int32_overflow"] += bool(q and p and q > 0 and p > 0 and q * p > 2147483647)
            if d is IPL:
                n["same_teams"] += r["team1"] is not None and brute.tidy(r["team1"]) == brute.tidy(r["team2"])
        for rule in ("unreadable", "missing_id", "missing_text", "bad_quantity", "bad_price", "bad_time", "int32_overflow", "same_teams"):
            assert got[(d.name, rule)] == n[rule], (d.name, rule)
        silver = brute.silver(data_dir, d)
        t = totals[d.name]
        assert (t["messages"], t["kept"]) == (len(bronze), len(silver))
        assert t["revenue"] == sum(x[d.revenue] for x in silver)
        assert t["quantity"] == sum(x[d.quantity] for x in silver)
        assert t["distinct_ids"] == len({x[d.id_col] for x in silver})
        # Every revenue-bearing gold table adds up to the same revenue and row count.
        for spec in d.gold:
            rows = getattr(G, f"{d.name}_{spec.name}")(spark, data_dir).collect()
            count_col = next(m.name for m in spec.measures if m.kind == "count")
            assert sum(r[count_col] for r in rows) == t["kept"]
            if "total_revenue" in [m.name for m in spec.measures]:
                assert sum(r["total_revenue"] for r in rows) == t["revenue"]


def test_name_variants(spark, data_dir):
    got = as_set(M.name_variants(spark, data_dir))
    exp = Counter()
    for d in DOMAINS:
        groups = defaultdict(lambda: [set(), 0])
        for r in brute.bronze(data_dir, d):
            if brute.broken_rules(r, d):
                continue
            for c in d.text_cols:
                if r[c] is not None:
                    g = groups[(c, brute.tidy(r[c]))]
                    g[0].add(r[c])
                    g[1] += 1
        for (c, tidied), (raw, n) in groups.items():
            if len(raw) > 1:
                exp[(d.name, c, tidied, len(raw), n)] += 1
    assert got == exp
