"""Approximate queries within their stated error; graph queries against brute force."""

import collections
import json

import pytest

from qualitymeter.operators import prices as pr
from qualitymeter.plans import eventreports as er
from qualitymeter.plans import stagegraph
from tests.oracle import duckdb_over


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_products_within_five_percent(spark, sf_dir):
    exact = dict(duckdb_over(sf_dir).execute(
        "SELECT lojaDescricao, count(DISTINCT produtoIdentificador) FROM price_observations "
        "WHERE lojaDescricao IS NOT NULL GROUP BY 1").fetchall())
    got = {r.lojaDescricao: r.products
           for r in pr.approx_product_distinctness_from(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    for store, n in exact.items():
        assert abs(got[store] - n) <= 0.05 * n, store


def _rank_ok(values, v, q, tol=0.01):
    n = len(values)
    below = sum(x < v for x in values) / n
    at_or_below = sum(x <= v for x in values) / n
    return below <= q + tol and at_or_below >= q - tol


def test_price_quantiles_within_rank_error(spark, sf_dir):
    rows = duckdb_over(sf_dir).execute(
        "SELECT lojaDescricao, precoTratado FROM price_observations WHERE lojaDescricao IS "
        "NOT NULL AND precoTratado IS NOT NULL AND NOT isnan(precoTratado)").fetchall()
    by_store = collections.defaultdict(list)
    for store, price in rows:
        by_store[store].append(price)
    for r in pr.approx_price_quantiles_from(spark, sf_dir).collect():
        values = by_store[r.lojaDescricao]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q), (r.lojaDescricao, q)


def test_task_duration_quantiles_within_rank_error(spark, sf_dir):
    from qualitymeter.plans import eventmetrics as em
    tasks = em.task_metrics_from(spark, sf_dir).where("successful").collect()
    groups = collections.defaultdict(list)
    for t in tasks:
        groups[(t.appId, t.stageId, t.stageAttemptId)].append(t.duration)
    got = er.approx_task_duration_quantiles_from(spark, sf_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.appId, r.stageId, r.stageAttemptId)]
        assert r.tasks == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p95, 0.95)


def _job_graphs(spark, sf_dir):
    from qualitymeter.sources.eventlog import job_starts
    from qualitymeter.tables import read_table
    jobs = job_starts(read_table(spark, sf_dir, "event_log_lines")).collect()
    return [(j.appId, j.jobId, [(s["Stage ID"], list(s["Parent IDs"] or []))
                                for s in j.stageInfos]) for j in jobs]


def _longest(nodes, parents, weight):
    memo = {}

    def dist(v):
        if v not in memo:
            memo[v] = weight(v) + max([dist(p) for p in parents[v]], default=0)
        return memo[v]
    return {v: dist(v) for v in nodes}


def test_depth_matches_brute_force(spark, sf_dir):
    apps = collections.defaultdict(lambda: collections.defaultdict(set))
    for app, _, infos in _job_graphs(spark, sf_dir):
        for stage, parents in infos:
            apps[app][stage].update(parents)
    want = {}
    for app, graph in apps.items():
        parents = {v: [p for p in ps if p in graph] for v, ps in graph.items()}
        for v, d in _longest(graph, parents, lambda v: 1).items():
            want[(app, v)] = d - 1
    got = {(r.appId, r.stageId): r.depth
           for r in stagegraph.stage_dependency_depth_from(spark, sf_dir).collect()}
    assert got == want


def test_critical_path_matches_brute_force(spark, sf_dir):
    from qualitymeter.plans import eventmetrics as em
    done = em.stage_metrics_from(spark, sf_dir).collect()
    weight = {}
    for s in sorted(done, key=lambda s: s.stageAttemptId):
        weight[(s.appId, s.stageId)] = s.stageDuration
    want = {}
    for app, job, infos in _job_graphs(spark, sf_dir):
        listed = {s for s, _ in infos}
        parents = collections.defaultdict(set)
        for s, ps in infos:
            parents[s].update(p for p in ps if p in listed)
        best = _longest(listed, parents, lambda v: weight.get((app, v), 0))
        want[(app, job)] = (max(best.values(), default=0), len(listed))
    got = {(r.appId, r.jobId): (r.criticalPathMs, r.stages)
           for r in stagegraph.stage_critical_path_from(spark, sf_dir).collect()}
    assert got == want
    assert json.dumps(sorted(got)) == json.dumps(sorted(want))


def test_a_cycle_is_reported(spark):
    nodes = spark.createDataFrame([(1, n, 1) for n in "abc"], "g int, node string, weight long")
    edges = spark.createDataFrame([(1, "a", "b"), (1, "b", "a")], "g int, src string, dst string")
    with pytest.raises(RuntimeError, match="cycle"):
        stagegraph.longest_paths(nodes, edges, ["g"])
