"""Data-quality and run-log jobs agree with their SQL statements run on DuckDB."""

from __future__ import annotations

import pytest

from tillkit.plans import checks, runs
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (checks.check_unique_order_id, checks.CHECK_UNIQUE_ORDER_ID_SQL),
    (checks.check_not_null_ordered_at, checks.CHECK_NOT_NULL_ORDERED_AT_SQL),
    (checks.check_order_customer_exists, checks.CHECK_ORDER_CUSTOMER_EXISTS_SQL),
    (checks.check_item_order_exists, checks.CHECK_ITEM_ORDER_EXISTS_SQL),
    (checks.check_order_total_expression, checks.CHECK_ORDER_TOTAL_EXPRESSION_SQL),
    (checks.customer_dimension_quality, checks.CUSTOMER_DIMENSION_QUALITY_SQL),
    (checks.orphan_items_report, checks.ORPHAN_ITEMS_REPORT_SQL),
    (checks.resent_order_audit, checks.RESENT_ORDER_AUDIT_SQL),
    (runs.job_run_history, runs.JOB_RUN_HISTORY_SQL),
    (runs.job_load_stats, runs.JOB_LOAD_STATS_SQL),
    (runs.failed_runs, runs.FAILED_RUNS_SQL),
    (runs.job_performance_summary, runs.JOB_PERFORMANCE_SUMMARY_SQL),
    (runs.daily_run_outcomes, runs.DAILY_RUN_OUTCOMES_SQL),
    (runs.run_results_logging, runs.RUN_RESULTS_LOGGING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_rows(sf001, sql))


def test_check_suite_reports_31_checks(spark, sf001):
    rows = checks.check_suite(spark, sf001).collect()
    assert len(rows) == 31
    assert {r.check_kind for r in rows} == {"unique", "not_null", "relationships", "textual",
                                            "expression"}
    assert all(r.result == ("pass" if r.failures == 0 else "fail") for r in rows)


def test_staging_build_reports_22_checks(spark, sf001):
    assert checks.staging_build(spark, sf001).count() == 22


def test_textual_catches_only_planted_column(spark, sf001):
    rows = checks.check_textual_columns(spark, sf001).collect()
    assert [(r.model, r.column_name, r.data_type) for r in rows] == [
        ("stg_orders", "order_total", "decimal(16,2)")]
