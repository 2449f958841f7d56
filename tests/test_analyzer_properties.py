"""Analyzers equal a direct computation on random tables, however they are split."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from qualitymeter.operators.analyzers import (
    Completeness, Compliance, Maximum, Size, distinctness, run_analysis, uniqueness,
)

KEYS = st.sampled_from([None, "a", "b", "", "A"])
PRICES = st.one_of(st.none(), st.sampled_from([float("nan"), -0.0, -1.5, 0.0, 2.0, 7.25]))
ROWS = st.lists(st.tuples(KEYS, KEYS, PRICES), max_size=30)

ANALYZERS = [Size(), Completeness("k1"), distinctness("k1"), uniqueness("k1", "k2"),
             Compliance("k2", "k2 in ('a')"), Maximum("p")]


def _ratio(a, b):
    return None if b == 0 else a / b


def _expected(rows):
    n = len(rows)
    groups1, groups2 = {}, {}
    for k1, k2, _ in rows:
        if k1 is not None:
            groups1[k1] = groups1.get(k1, 0) + 1
        if k1 is not None or k2 is not None:
            groups2[(k1, k2)] = groups2.get((k1, k2), 0) + 1
    prices = [p for _, _, p in rows if p is not None]
    maximum = (None if not prices else
               float("nan") if any(math.isnan(p) for p in prices) else max(prices))
    return {
        "Size": float(n),
        "Completeness": _ratio(sum(r[0] is not None for r in rows), n),
        "Distinctness": _ratio(len(groups1), sum(groups1.values())),
        "Uniqueness": _ratio(sum(c == 1 for c in groups2.values()), sum(groups2.values())),
        "Compliance": _ratio(sum(r[1] == "a" for r in rows), n),
        "Maximum": maximum,
    }


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) < 1e-12


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=5))
def test_matches_direct_computation(spark, rows, parts):
    df = spark.createDataFrame(rows, "k1 string, k2 string, p double").repartition(parts)
    got = {r.name: r.value for r in run_analysis(df, ANALYZERS).collect()}
    want = _expected(rows)
    for name, value in want.items():
        assert _same(got[name], value), (name, got[name], value, rows)
    for name in ("Completeness", "Distinctness", "Uniqueness", "Compliance"):
        assert got[name] is None or 0 <= got[name] <= 1
