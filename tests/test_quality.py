from qualitymeter.operators import pricequality as pq
from tests.oracle import assert_same_rows, duckdb_over


def test_profile_matches_sql(spark, sf001):
    assert_same_rows(pq.dq_analysis_from(spark, sf001), duckdb_over(sf001), pq.DQ_ANALYSIS_SQL)


def test_profile_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same_rows(pq.dq_analysis_from(spark, odd), duckdb_over(odd), pq.DQ_ANALYSIS_SQL)
