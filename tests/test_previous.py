"""Earlier rows of a series equal a plain pass over it, also across its pieces."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from qualitymeter.functions.previous import with_earlier_spread, with_last_marked, with_previous


def hundreds():
    return F.floor(F.col("t") / 100)


def test_matches_lag_on_hot_and_small_series(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):  # one series holds most rows
        rows.append(("hot", i, rng.choice([float(i), float("nan"), None])))
    for s in range(40):
        for i in range(rng.randint(1, 5)):
            rows.append((f"s{s}", i * 250, float(rng.randint(0, 9))))
    rows.append((None, 0, 1.0))
    rows.append((None, 500, 2.0))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t long, v double").repartition(7)
    found = with_previous(df, ["k"], ["t"], hundreds(), ["v"]).collect()
    assert len(found) == len(rows)
    got = {(r.k, r.t): r.previous_v for r in found}
    series = {}
    for k, t, v in rows:
        series.setdefault(k, []).append((t, v))
    for k, pts in series.items():
        pts.sort(key=lambda p: p[0])
        for i, (t, _) in enumerate(pts):
            want = pts[i - 1][1] if i else None
            have = got[(k, t)]
            if want is None or have is None:
                assert want is None and have is None, (k, t, want, have)
            elif math.isnan(want):
                assert math.isnan(have), (k, t)
            else:
                assert have == want, (k, t, want, have)


def test_last_marked_matches_forward_fill(spark):
    rng = random.Random(5)
    rows = []
    for i in range(2500):
        rows.append(("hot", i, rng.random() < 0.01, f"v{i}"))
    for s in range(30):
        for i in range(rng.randint(1, 6)):
            rows.append((f"s{s}", i * 70, rng.random() < 0.4, f"w{s}-{i}"))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t long, m boolean, v string").repartition(5)
    want = {}
    for k in {r[0] for r in rows}:
        last = None
        for _, t, m, v in sorted(r for r in rows if r[0] == k):
            if m:
                last = v
            want[(k, t)] = last
    got = {(r.k, r.t): r.last_v
           for r in with_last_marked(df, ["k"], ["t"], hundreds(), "m", ["v"]).collect()}
    assert got == want


def test_repeated_hour_of_a_clock_change_keeps_its_order(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Every ten minutes around 2026-11-01 06:00 UTC, when 01:00 to 02:00 occurs twice.
        start = int(dt.datetime(2026, 11, 1, 3, tzinfo=dt.timezone.utc).timestamp())
        df = (spark.range(48).select(F.lit("a").alias("k"), F.col("id").alias("v"),
                                     F.timestamp_seconds(F.col("id") * 600 + start).alias("ts")))
        day = F.floor(F.unix_seconds("ts") / 7200)
        got = with_previous(df, ["k"], ["ts"], day, ["v", "ts"]).select(
            "v", "previous_v", (F.unix_seconds("ts") - F.unix_seconds("previous_ts")).alias("gap")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.v: (r.previous_v, r.gap) for r in got} == {
        v: (v - 1, 600) if v else (None, None) for v in range(48)}


def test_earlier_spread_counts_every_earlier_row(spark):
    values = {"steady": [0.1] * 250, "large": [1e9 + i % 7 for i in range(250)],
              "gaps": [None, None, 5.0, None, 7.0, 12.0] * 20, None: [3.0, 4.0, 8.0]}
    df = spark.createDataFrame([(k, i, v) for k, own in values.items() for i, v in enumerate(own)],
                               "k string, t int, v double")
    found = with_earlier_spread(df, ["k"], ["t"], F.floor(F.col("t") / 40), "v").collect()
    assert len(found) == sum(map(len, values.values()))
    for row in found:
        prior = [v for v in values[row.k][:row.t] if v is not None]
        assert row.basis == len(prior)
        if prior:
            assert row.expected == pytest.approx(statistics.mean(prior), rel=1e-15)
        if len(prior) > 1:
            assert row.spread == pytest.approx(statistics.stdev(prior), rel=1e-9, abs=0)
