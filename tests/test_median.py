"""The distributed lower median equals the sorted ceil(n/2)-th value."""

import math
import random

from qualitymeter.functions.median import lower_median


def test_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in [None, *range(12)]:
        n = rng.choice([1, 2, 3, 10, 57, 400])
        for _ in range(n):
            rows.append((g, rng.choice([rng.randint(0, 5), rng.randint(0, 10_000)])))
    rows += [(99, None)]  # a group with no values has no median
    df = spark.createDataFrame(rows, "g int, v long")
    for accuracy in (100, 10_000):
        got = {r.g: (r.n, r.median) for r in lower_median(df, ["g"], "v", accuracy=accuracy).collect()}
        for g in {r[0] for r in rows if r[1] is not None}:
            values = sorted(v for k, v in rows if k == g and v is not None)
            want = values[math.ceil(len(values) / 2) - 1]
            assert got[g] == (len(values), want), (g, accuracy)
        assert 99 not in got


def test_hot_group_with_ties(spark):
    rows = [(1, 0)] * 3000 + [(1, 5)] * 10 + [(1, 9)] * 2991
    df = spark.createDataFrame(rows, "g int, v long")
    assert lower_median(df, ["g"], "v", accuracy=50).first().median == 5
    assert lower_median(df, ["g"], "v").first().median == 5
