import os

import pytest
from wordmill.plans import taxi
from tests.oracle import assert_matches

CASES = [(taxi.taxi_zone_hours, taxi.TAXI_ZONE_HOURS_SQL), (taxi.taxi_wait_by_zone, taxi.TAXI_WAIT_BY_ZONE_SQL)]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, scale, report, sql):
    folder = os.path.join(data_root, scale)
    assert_matches(report(spark, folder), folder, sql)
