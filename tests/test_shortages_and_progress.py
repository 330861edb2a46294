import os

import pytest

from wordmill.plans import lateness, runs
from tests.oracle import assert_matches

CASES = [(runs.container_shortages, runs.CONTAINER_SHORTAGES_SQL), (lateness.stream_progress_report, lateness.STREAM_PROGRESS_REPORT_SQL)]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, scale, report, sql):
    folder = os.path.join(data_root, scale)
    assert_matches(report(spark, folder), folder, sql)
