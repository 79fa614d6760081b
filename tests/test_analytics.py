import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tests import brute
from turnstile.domains import DOMAINS, IPL, LIVE, MOVIES
from turnstile.operators import analytics as A
from turnstile.plans import analytics as Q
from turnstile.plans import inputs, streams


@pytest.fixture(scope="module")
def silvers(data_dir):
    return {d.name: brute.silver(data_dir, d) for d in DOMAINS}


def as_set(df):
    return Counter(tuple(r) for r in df.collect())


def test_daily_and_heatmap(spark, data_dir, silvers):
    exp = Counter()
    rows = defaultdict(lambda: [0, 0, 0])
    heat = defaultdict(lambda: [0, 0])
    for d in DOMAINS:
        for r in silvers[d.name]:
            t = r[d.time_col]
            k = (d.name, t.date() if t else None)
            rows[k][0] += 1
            rows[k][1] += r[d.revenue]
            rows[k][2] += r[d.quantity]
            if t:
                h = heat[(d.name, t.isoweekday(), t.hour)]
                h[0] += 1
                h[1] += r[d.revenue]
    exp = Counter(k + tuple(v) for k, v in rows.items())
    assert as_set(Q.daily_revenue_all_domains(spark, data_dir)) == exp
    assert as_set(Q.weekday_hour_heatmap(spark, data_dir)) == Counter(k + tuple(v) for k, v in heat.items())


def test_monthly_and_distinct_users(spark, data_dir, silvers):
    g = defaultdict(lambda: [0, 0, 0, set()])
    users = defaultdict(lambda: [set(), 0])
    for r in silvers["movies"]:
        v = g[(r["booking_year"], r["booking_month"])]
        v[0] += 1
        v[1] += r["total_amount"]
        v[2] += r["seats"]
        v[3].add(r["movie"])
        users[r["movie"]][0].add(r["user"])
        users[r["movie"]][1] += 1
    assert as_set(Q.movies_monthly_revenue(spark, data_dir)) == Counter(k + (a, b, c, len(s)) for k, (a, b, c, s) in g.items())
    exact = Counter((m, len(u), n) for m, (u, n) in users.items())
    assert as_set(Q.movies_distinct_users_per_movie(spark, data_dir)) == exact
    for movie, est, n in Q.approx_distinct_users_per_movie(spark, data_dir).collect():
        true = len(users[movie][0])
        assert n == users[movie][1] and est <= n and abs(est - true) <= 0.05 * true


def test_top_per_group(spark, data_dir, silvers):
    agg = defaultdict(lambda: [0, 0])
    for r in silvers["movies"]:
        agg[(r["city"], r["movie"])][0] += r["total_amount"]
        agg[(r["city"], r["movie"])][1] += 1
    per_city = defaultdict(list)
    for (city, movie), (rev, n) in agg.items():
        per_city[city].append((-rev, movie, rev, n))
    exp = Counter()
    for city, items in per_city.items():
        for rank, (_, movie, rev, n) in enumerate(sorted(items)[:3], 1):
            exp[(city, rank, movie, rev, n)] += 1
    assert as_set(Q.movies_top_movies_per_city(spark, data_dir)) == exp
    got = Q.live_top_artists_per_event_type(spark, data_dir).collect()
    assert max(r["rank"] for r in got) <= 5


def test_team_credit_and_fixtures(spark, data_dir, silvers):
    both = defaultdict(lambda: [0, 0, 0])
    fx = defaultdict(lambda: [0, 0, 0, 0])
    for r in silvers["ipl"]:
        for t in {r["team1"], r["team2"]}:
            both[t][0] += 1
            both[t][1] += r["total_revenue"]
            both[t][2] += r["tickets_sold"]
        a, b = sorted([r["team1"], r["team2"]])
        v = fx[(a, b)]
        v[0] += 1
        v[1] += r["total_revenue"]
        v[2] += r["tickets_sold"]
        v[3] += r["price"]
    assert as_set(Q.ipl_team_revenue_both_sides(spark, data_dir)) == Counter((t,) + tuple(v) for t, v in both.items())
    exp = Counter(k + (m, rev, t, brute.avg2(p, m)) for k, (m, rev, t, p) in fx.items())
    assert as_set(Q.ipl_fixture_revenue(spark, data_dir)) == exp
    total = sum(r["total_revenue"] for r in silvers["ipl"])
    assert sum(v[1] for v in both.values()) <= 2 * total


def test_weighted_price_and_windows(spark, data_dir, silvers):
    g = defaultdict(lambda: [0, 0, 0, 0, 10**9, 0])
    win = defaultdict(lambda: [0, 0, 0])
    for r in silvers["movies"]:
        v = g[r["movie"]]
        v[0] += r["seats"]
        v[1] += r["total_amount"]
        v[2] += r["price"]
        v[3] += 1
        v[4] = min(v[4], r["price"])
        v[5] = max(v[5], r["price"])
        t = r["booking_timestamp"]
        if t:
            w = win[t.replace(minute=0, second=0, microsecond=0)]
            w[0] += 1
            w[1] += r["total_amount"]
            w[2] += r["seats"]
    got = {r["movie"]: r for r in Q.movies_weighted_ticket_price(spark, data_dir).collect()}
    assert set(got) == set(g)
    for m, (seats, rev, psum, n, lo, hi) in g.items():
        r = got[m]
        assert (r["seats"], r["revenue"]) == (seats, rev)
        assert r["weighted_price"] == brute.avg2(rev, seats) and r["mean_price"] == brute.avg2(psum, n)
        assert lo <= r["weighted_price"] <= hi
    got_w = {}
    for r in Q.movies_hourly_revenue_windows(spark, data_dir).collect():
        start = r["window_start"].replace(tzinfo=dt.timezone.utc)
        assert r["window_end"] - r["window_start"] == dt.timedelta(hours=1)
        got_w[start] = (r["bookings"], r["revenue"], r["seats"])
    assert got_w == {k: tuple(v) for k, v in win.items()}


def test_price_quantiles_rank_bounds(spark, data_dir, silvers):
    for r in Q.approx_price_quantiles(spark, data_dir).collect():
        d = next(x for x in DOMAINS if x.name == r["domain"])
        prices = sorted(x["price"] for x in silvers[d.name])
        n = len(prices)
        assert r["n"] == n
        for q, v in ((0.5, r["p50_price"]), (0.9, r["p90_price"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_upsert_latest_delivery_and_split_merges(spark, data_dir):
    rows = Q.upsert_rows(inputs.bronze_of(spark, data_dir, MOVIES))
    whole = streams.movies_bookings_upsert(spark, data_dir)
    best = {}
    for r in rows.collect():
        k = (r["kafka_timestamp"], r["partition"], r["offset"])
        if r["booking_id"] not in best or k > best[r["booking_id"]][0]:
            best[r["booking_id"]] = (k, tuple(r))
    assert as_set(whole) == Counter(v[1] for v in best.values())
    # Merging three disjoint slices one after another, and merging again, changes nothing.
    table = None
    for i in range(3):
        table = A.merge_latest(table, rows.filter(rows["offset"] % 3 == i), "booking_id", Q.UPSERT_ORDER)
    table = A.merge_latest(table, rows, "booking_id", Q.UPSERT_ORDER)
    assert as_set(table) == as_set(whole)


def test_delay_histogram_shares(spark, data_dir, silvers):
    got = Q.event_delay_histogram(spark, data_dir).collect()
    for d in DOMAINS:
        mine = [r for r in got if r["domain"] == d.name]
        assert sum(r["rows"] for r in mine) == sum(1 for x in silvers[d.name] if x[d.time_col])
        assert abs(sum(r["share"] for r in mine) - 1.0) < 1e-9
        assert {r["bucket"] for r in mine} <= set(A.DELAY_BUCKETS)


def test_messages_round_trip(spark, data_dir):
    from pyspark.sql import functions as F

    from turnstile.functions import parse_payload_time, tidy_text
    from turnstile.operators.layers import parse_payload

    for d in (MOVIES, IPL, LIVE):
        silver = inputs.silver_of(spark, data_dir, d)
        msgs = getattr(streams, f"{d.name}_messages")(spark, data_dir)
        assert msgs.count() == silver.count()
        assert msgs.columns == ["topic", "key", "value"]
        back = msgs.select(parse_payload(F.col("value"), d).alias("p")).select("p.*")
        again = back.select(
            *[tidy_text(c).alias(c) if c in d.text_cols else F.col(c) for c in d.fields[:6]],
            parse_payload_time("timestamp").alias(d.time_col),
        )
        cols = [*d.fields[:6], d.time_col]
        assert as_set(again) == as_set(silver.select(*cols))
