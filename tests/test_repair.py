"""Repair of quarantined messages; all messages are made up for these tests."""

import json

from pyspark.sql import functions as F

from turnstile.domains import MOVIES
from turnstile.operators.layers import REJECTS_SCHEMA
from turnstile.operators.repair import repair_rejects
from turnstile.plans import streams
from turnstile.plans.layers import movies_rejects

GOOD = {"booking_id": "b", "user": "ann", "movie": "dune", "city": None, "seats": 2, "price": 100}


def without(field, **more):
    return {k: v for k, v in GOOD.items() if k != field} | more


def test_only_the_two_faults_are_mended(spark):
    cases = [
        (without("seats", Seats=3), (3, 300)),
        (without("seats", seats="4"), (4, 400)),
        (without("seats", SEATS="05"), (5, 500)),
        (without("seats", Seats=3, SEATS=3), None),
        (without("seats", seats=None, Seats=3), None),
        (without("seats", seats=" 4"), None),
        (without("seats", seats="4\n"), None),
        (without("seats", seats="-4"), None),
        (without("seats", seats=2.0), None),
        (without("seats", seats="99999999999"), None),
        (without("seats", seats=2**40), None),
        (without("user", User=5), None),
    ]
    rows = [("movies", 0, i, json.dumps(payload), "why") for i, (payload, _) in enumerate(cases)]
    rows += [("movies", 0, 90, "{broken", "why"), ("movies", 0, 91, None, "why")]
    good, rest = repair_rejects(spark.createDataFrame(rows, REJECTS_SCHEMA), MOVIES)
    want = {i: result for i, (_, result) in enumerate(cases) if result}
    assert {r["offset"]: (r["quantity"], r["revenue"]) for r in good.collect()} == want
    assert {r["offset"] for r in rest.collect()} == {r[2] for r in rows} - want.keys()


def test_recovered_messages_were_rejects(spark, data_dir):
    got = streams.rejects_repair(spark, data_dir)
    assert {r[0] for r in got.select("domain").distinct().collect()} == {"movies", "ipl", "live"}
    place = ["topic", "partition", "offset", "reason"]
    mine = got.filter(F.col("domain") == "movies").select(*place)
    assert mine.count() > 0 and mine.exceptAll(movies_rejects(spark, data_dir).select(*place)).isEmpty()
