"""History, repository, price and storage reports against DuckDB reference SQL."""

import pytest

from qualitymeter.operators import checkhistory as ch
from qualitymeter.operators import prices as pr
from qualitymeter.operators import repository as rp
from qualitymeter.operators import storage as st
from qualitymeter.plans import runs
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    ("quality_history", ch.quality_history_from, ch.QUALITY_HISTORY_SQL),
    ("latest_check_status", ch.latest_check_status_from, ch.LATEST_CHECK_STATUS_SQL),
    ("constraint_failure_streaks", ch.constraint_failure_streaks_from,
     ch.CONSTRAINT_FAILURE_STREAKS_SQL),
    ("constraint_pass_rates", ch.constraint_pass_rates_from, ch.CONSTRAINT_PASS_RATES_SQL),
    ("repository_latest", rp.repository_latest_from, rp.REPOSITORY_LATEST_SQL),
    ("metric_change_flags", rp.metric_change_flags_from, rp.METRIC_CHANGE_FLAGS_SQL),
    ("repository_metric_trend", rp.repository_metric_trend_from,
     rp.REPOSITORY_METRIC_TREND_SQL),
    ("price_key_duplicates", pr.price_key_duplicates_from, pr.PRICE_KEY_DUPLICATES_SQL),
    ("price_conflicting_duplicates", pr.price_conflicting_duplicates_from,
     pr.PRICE_CONFLICTING_DUPLICATES_SQL),
    ("price_daily_store_stats", pr.price_daily_store_stats_from,
     pr.PRICE_DAILY_STORE_STATS_SQL),
    ("price_day_over_day_change", pr.price_day_over_day_change_from,
     pr.PRICE_DAY_OVER_DAY_CHANGE_SQL),
    ("price_outlier_flags", pr.price_outlier_flags_from, pr.PRICE_OUTLIER_FLAGS_SQL),
    ("price_current_upsert", runs.price_current_upsert_from, pr.PRICE_CURRENT_UPSERT_SQL),
    ("retention_plan", st.retention_plan_from, st.RETENTION_PLAN_SQL),
    ("prefix_purge_plan", st.prefix_purge_plan_from, st.PREFIX_PURGE_PLAN_SQL),
    ("mirror_plan", st.mirror_plan_from, st.MIRROR_PLAN_SQL),
    ("storage_usage_by_prefix", st.storage_usage_by_prefix_from,
     st.STORAGE_USAGE_BY_PREFIX_SQL),
    ("duplicate_objects", st.duplicate_objects_from, st.DUPLICATE_OBJECTS_SQL),
    ("storage_bucket_purge", runs.storage_bucket_purge_from, st.BUCKET_PURGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, query, reference):
    tables = f"{data_root}/{scale}"
    assert_same_rows(query(spark, tables), duckdb_over(tables), reference)
