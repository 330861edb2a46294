import os

import pytest

from wordmill.plans import runs as Q
from tests.oracle import assert_matches

CASES = [
    ("latest_step_state", Q.LATEST_STEP_STATE_SQL),
    ("step_durations", Q.STEP_DURATIONS_SQL),
    ("step_metrics_report", Q.STEP_METRICS_REPORT_SQL),
    ("run_cost_by_tier", Q.RUN_COST_BY_TIER_SQL),
    ("scaling_by_tier", Q.SCALING_BY_TIER_SQL),
    ("tier_speed_ratios", Q.TIER_SPEED_RATIOS_SQL),
    ("slow_step_outliers", Q.SLOW_STEP_OUTLIERS_SQL),
    ("failure_summary", Q.FAILURE_SUMMARY_SQL),
    ("queue_wait_by_cluster", Q.QUEUE_WAIT_BY_CLUSTER_SQL),
    ("step_throughput", Q.STEP_THROUGHPUT_SQL),
    ("overlapping_steps", Q.OVERLAPPING_STEPS_SQL),
    ("cluster_instance_hours", Q.CLUSTER_INSTANCE_HOURS_SQL),
    ("step_state_history", Q.STEP_STATE_HISTORY_SQL),
    ("dedupe_gauge_samples", Q.DEDUPE_GAUGE_SAMPLES_SQL),
    ("gauge_period_maximum", Q.GAUGE_PERIOD_MAXIMUM_SQL),
    ("gauge_gaps", Q.GAUGE_GAPS_SQL),
    ("cluster_hourly_utilization", Q.CLUSTER_HOURLY_UTILIZATION_SQL),
    ("step_usage_integral", Q.STEP_USAGE_INTEGRAL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_matches_expected_sql(spark, data_root, scale, name, sql):
    d = os.path.join(data_root, scale)
    assert_matches(getattr(Q, name)(spark, d), d, sql)
