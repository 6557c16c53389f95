"""Every job whose result SQL can state agrees with DuckDB, on regular and odd tables."""

import pytest

from tests.conftest import assert_matches_sql, duck
from wagewise import jobs, statements

CASES = [
    ("kpi_report", statements.LATEST_KPI_REPORT_SQL),
    ("daily_scoring_run", statements.DAILY_SCORING_RUN_SQL),
    ("scoring_backfill", statements.SCORING_BACKFILL_SQL),
    ("late_data_score_impact", statements.LATE_DATA_SCORE_IMPACT_SQL),
    ("salary_detection_backtest", statements.SALARY_DETECTION_BACKTEST_SQL),
    ("republish_corrected_run", statements.REPUBLISH_CORRECTED_RUN_SQL),
    ("loan_outcome_by_score", statements.LOAN_OUTCOME_BY_SCORE_SQL),
    ("salary_stop_watchlist", statements.SALARY_STOP_WATCHLIST_SQL),
    ("kpi_run_log", statements.KPI_RUN_LOG_SQL),
    ("kpi_history", statements.KPI_HISTORY_SQL),
    ("score_history", statements.SCORE_HISTORY_SQL),
    ("disbursement_by_threshold_per_run", statements.DISBURSEMENT_BY_THRESHOLD_SQL),
    ("eligible_by_product_per_run", statements.ELIGIBLE_BY_PRODUCT_SQL),
    ("load_transactions", statements.LOAD_TRANSACTIONS_SQL),
    ("load_accounts", statements.LOAD_ACCOUNTS_SQL),
    ("load_balances", statements.LOAD_BALANCES_SQL),
    ("load_loans", statements.LOAD_LOANS_SQL),
    ("profile_transactions", statements.PROFILE_TRANSACTIONS_SQL),
    ("validate_transactions", statements.VALIDATE_TRANSACTIONS_SQL),
    ("validate_accounts", statements.VALIDATE_ACCOUNTS_SQL),
    ("validate_scoring_outputs", statements.VALIDATE_SCORING_OUTPUTS_SQL),
    ("control_totals", statements.CONTROL_TOTALS_SQL),
    ("orphan_references", statements.ORPHAN_REFERENCES_SQL),
    ("duplicate_key_report", statements.DUPLICATE_KEY_REPORT_SQL),
    ("late_arrivals", statements.LATE_ARRIVALS_SQL),
    ("product_code_variants", statements.PRODUCT_CODE_VARIANTS_SQL),
    ("monthly_activity_counts", statements.MONTHLY_ACTIVITY_COUNTS_SQL),
    ("customer_exposure", statements.CUSTOMER_EXPOSURE_SQL),
    ("account_score_trend", statements.ACCOUNT_SCORE_TREND_SQL),
    ("score_band_migration", statements.SCORE_BAND_MIGRATION_SQL),
    ("segment_migration_per_run", statements.SEGMENT_MIGRATION_PER_RUN_SQL),
    ("balance_window_stats", statements.BALANCE_WINDOW_STATS_SQL),
    ("salary_income_monthly", statements.SALARY_INCOME_MONTHLY_SQL),
    ("top_accounts_by_volume", statements.TOP_ACCOUNTS_BY_VOLUME_SQL),
    ("dormant_accounts", statements.DORMANT_ACCOUNTS_SQL),
    ("loan_portfolio_by_status", statements.LOAN_PORTFOLIO_BY_STATUS_SQL),
    ("account_profile_latest", statements.ACCOUNT_PROFILE_LATEST_SQL),
    ("branch_portfolio", statements.BRANCH_PORTFOLIO_SQL),
    ("scoring_funnel_per_run", statements.SCORING_FUNNEL_PER_RUN_SQL),
    ("account_status_history", statements.ACCOUNT_STATUS_HISTORY_SQL),
    ("detect_salary", statements.DETECT_SALARY_SQL),
    ("filter_accounts", statements.FILTER_ACCOUNTS_SQL),
    ("build_salary_metrics", statements.BUILD_SALARY_METRICS_SQL),
    ("build_score_fact", statements.BUILD_SCORE_FACT_SQL),
    ("assign_segments", statements.ASSIGN_SEGMENTS_SQL),
    ("score_accounts", statements.SCORE_ACCOUNTS_SQL),
    ("monitor_scores", statements.MONITOR_SCORES_SQL),
    ("salary_flag_agreement", statements.SALARY_FLAG_AGREEMENT_SQL),
    ("distribution_manifest", statements.DISTRIBUTION_MANIFEST_SQL),
    ("report_and_route_run", statements.DISTRIBUTION_MANIFEST_SQL),
    ("group_routing_audit", statements.GROUP_ROUTING_AUDIT_SQL),
    ("archive_run", statements.ARCHIVE_RUN_SQL),
    ("publish_scores", statements.PUBLISH_SCORES_SQL),
    ("backup_layer", statements.BACKUP_LAYER_SQL),
    ("balance_at_salary", statements.BALANCE_AT_SALARY_SQL),
    ("reconcile_rows", statements.RECONCILE_ROWS_SQL),
    ("salary_survival", statements.SALARY_SURVIVAL_SQL),
    ("score_history_rebuild_check", statements.SCORE_HISTORY_REBUILD_CHECK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb_sf001(spark, sf001, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb_odd(spark, odd, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, odd), duck(odd), sql)
