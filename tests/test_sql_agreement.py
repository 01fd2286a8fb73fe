"""Check that every job with a SQL equivalent matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedlens.cli import JOBS
from feedlens.plans.audience import duckdb_sql as audience_sql
from feedlens.plans.audience import jobs as audience
from feedlens.plans.engagement import duckdb_sql as engagement_sql
from feedlens.plans.engagement import jobs as engagement
from feedlens.plans.experiments import duckdb_sql as experiments_sql
from feedlens.plans.experiments import jobs as experiments
from feedlens.plans.loading import duckdb_sql as loading_sql
from feedlens.plans.loading import jobs as loading
from feedlens.plans.messaging import duckdb_sql as messaging_sql
from feedlens.plans.messaging import jobs as messaging
from feedlens.plans.monitoring import duckdb_sql as monitoring_sql
from feedlens.plans.monitoring import jobs as monitoring
from feedlens.plans.reporting import duckdb_sql as reporting_sql
from feedlens.plans.reporting import jobs as reporting
from feedlens.streaming import duckdb_sql as streaming_sql
from feedlens.streaming import jobs as streaming
from tests.comparing import assert_matches_sql
from tests.conftest import LARGE_DATA_SETTINGS

STATEMENTS = {
    reporting.feed_report: reporting_sql.FEED_REPORT,
    reporting.app_report: reporting_sql.APP_REPORT,
    reporting.report_outbox_replay: reporting_sql.REPORTS_AS_SENT,
    reporting.source_query: reporting_sql.NUMBERED_DAILY_ACTIONS,
    reporting.catalog_statement: reporting_sql.RECIPIENTS_IN_FEED,
    reporting.daily_feed_kpis: reporting_sql.DAILY_FEED_KPIS,
    reporting.daily_message_kpis: reporting_sql.DAILY_MESSAGE_KPIS,
    reporting.daily_cross_users: reporting_sql.DAILY_CROSS_USERS,
    reporting.daily_dau: reporting_sql.DAILY_DAU,
    reporting.daily_actions: reporting_sql.DAILY_ACTIONS,
    reporting.daily_ctr: reporting_sql.DAILY_CTR,
    reporting.kpi_changes: reporting_sql.KPI_CHANGES,
    reporting.audience_cube: reporting_sql.AUDIENCE_CUBE,
    reporting.dashboard_feed: reporting_sql.FEED_BY_PERIOD,
    reporting.dashboard_live_feed: reporting_sql.LIVE_FEED,
    reporting.dashboard_feed_messages: reporting_sql.AUDIENCE_BY_SERVICE,
    loading.ingest_feed_lines: loading_sql.PARSED_FEED_LINES,
    loading.ingest_message_lines: loading_sql.PARSED_MESSAGE_LINES,
    loading.daily_slices_load: loading_sql.YESTERDAYS_SLICES,
    loading.slices_backfill_with_restart: loading_sql.ALL_SLICES,
    loading.slices_late_merge: loading_sql.MERGED_SLICES,
    loading.user_state_upsert: loading_sql.USER_STATE,
    loading.user_feed_day: loading_sql.YESTERDAYS_FEED_COUNTERS,
    loading.user_message_day: loading_sql.YESTERDAYS_MESSAGE_COUNTERS,
    loading.user_activity_day: loading_sql.USER_ACTIVITY,
    loading.user_activity_with_receivers: loading_sql.ACTIVITY_WITH_RECEIVERS,
    loading.slices_reconcile: loading_sql.RECEIPT_RECONCILIATION,
    loading.stale_load_days: loading_sql.LOAD_COMPLETENESS,
    loading.log_quality_audit: loading_sql.LOG_QUALITY,
    monitoring.bucket_metrics: monitoring_sql.POLLED_BUCKETS,
    monitoring.anomaly_alert_run: monitoring_sql.LATEST_ALERT_EVALUATIONS,
    monitoring.bucket_refresh: monitoring_sql.REFRESHED_BUCKETS,
    monitoring.bucket_metrics_gap_filled: monitoring_sql.GAP_FILLED_METRICS,
    monitoring.anomaly_bands: monitoring_sql.CENTRED_BANDS,
    monitoring.anomaly_history: monitoring_sql.ALERT_EVALUATION_HISTORY,
    monitoring.slice_anomaly_history: monitoring_sql.SLICE_ALERTS,
    monitoring.alert_polls_replay: monitoring_sql.REPLAYED_POLLS,
    monitoring.metric_change_drivers: monitoring_sql.TOP_MOVERS,
    monitoring.seasonal_anomalies: monitoring_sql.SEASONAL_ANOMALIES,
    monitoring.alert_threshold_tuning: monitoring_sql.WIDTH_SCORES,
    monitoring.incident_impact: monitoring_sql.INCIDENT_IMPACT,
    experiments.experiment_power_plan: experiments_sql.REQUIRED_SIZES,
    experiments.experiment_split_audit: experiments_sql.SPLIT_AUDIT,
    experiments.user_ctr: experiments_sql.USER_CTR,
    experiments.preview_units: experiments_sql.FIRST_UNITS,
    experiments.ctr_mid_ranks: experiments_sql.CTR_MID_RANKS,
    experiments.welch_ttest: experiments_sql.WELCH_TEST,
    experiments.mann_whitney: experiments_sql.MANN_WHITNEY_TEST,
    experiments.linearized_ab_test: experiments_sql.LINEARIZATION_STUDY,
    experiments.experiment_units: experiments_sql.EXPERIMENT_UNITS,
    experiments.arm_summary: experiments_sql.ARM_SUMMARY,
    experiments.ctr_histogram: experiments_sql.CTR_HISTOGRAMS,
    experiments.experiment_quantile_effects: experiments_sql.DECILE_EFFECTS,
    experiments.experiment_scorecard: experiments_sql.SCORECARD,
    experiments.experiment_rank_tests: experiments_sql.RANK_TESTS,
    experiments.experiment_pooled_ctr_test: experiments_sql.POOLED_CTR_TESTS,
    experiments.experiment_daily_trend: experiments_sql.DAILY_TREND,
    experiments.experiment_segment_effects: experiments_sql.SLICE_EFFECTS,
    experiments.experiment_cuped: experiments_sql.ADJUSTED_LIKES_TESTS,
    experiments.experiment_churn_guardrail: experiments_sql.CHURN_TESTS,
    audience.rolling_active_users: audience_sql.ROLLING_AUDIENCES,
    audience.user_churn: audience_sql.AUDIENCE_FLOW,
    audience.dashboard_retention: audience_sql.DAILY_RETENTION,
    audience.cohort_metrics: audience_sql.WEEKLY_COHORT_METRICS,
    audience.activation_funnel: audience_sql.ACTIVATION_STAGES,
    audience.retention_by_first_service: audience_sql.RETENTION_BY_FIRST_SERVICE,
    audience.user_survival: audience_sql.SURVIVAL_CURVES,
    engagement.top_posts_daily: engagement_sql.DAILY_TOP_POSTS,
    engagement.post_performance: engagement_sql.POST_LIFETIMES,
    engagement.like_attribution: engagement_sql.ATTRIBUTED_LIKES,
    engagement.user_sessions: engagement_sql.SESSIONS,
    messaging.message_pairs: messaging_sql.MESSAGE_PAIR_STATS,
    messaging.message_components: messaging_sql.COMPONENTS,
    messaging.experiment_spillover_hops: messaging_sql.HOPS_TO_TREATED,
    streaming.stream_bucket_metrics: streaming_sql.CLOSED_BUCKETS,
    streaming.stream_anomaly_alerts: streaming_sql.CLOSED_BUCKET_ALERTS,
    streaming.stream_user_sessions: streaming_sql.CLOSED_SESSIONS,
    streaming.stream_trending_posts: streaming_sql.TRENDING_POSTS,
    streaming.stream_ingest_feed: streaming_sql.HOURLY_LINE_COUNTS,
    streaming.stream_daily_slices: loading_sql.ALL_SLICES,
    streaming.stream_cross_users: streaming_sql.CROSS_USERS,
    streaming.stream_experiment_monitor: streaming_sql.CURRENT_CTR_TESTS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, rough_dir, empty_dir):
    """Run the selected comparisons concurrently, since each leaves most cores idle."""
    data_dirs = {"sample": sample("sf0.001"), "odd": rough_dir, "empty": empty_dir}

    def run_comparison(job, tables):
        session = spark.newSession()
        if tables == "odd":
            for key, value in LARGE_DATA_SETTINGS.items():
                session.conf.set(key, value)
        assert_matches_sql(
            job(session, data_dirs[tables]), STATEMENTS[job], data_dirs[tables]
        )

    selected = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        item.name: pool.submit(run_comparison, **item.callspec.params)
        for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(request, comparisons, job, tables):
    comparisons[request.node.name].result()


@pytest.mark.parametrize("job", [job for job in JOBS.values() if job not in STATEMENTS])
def test_jobs_without_reference_sql_handle_empty_tables(spark, empty_dir, job):
    expected_row_counts = {
        "aa_split_check": 1,
        "ab_test_report": 1,
        "metric_forecast": 3 * 7 * 96,
    }
    assert len(job(spark, empty_dir).collect()) == expected_row_counts.get(
        job.__name__, 0
    )
