import os

import pytest
from pyspark.sql import functions as F

from wordmill.operators.series import lower_median, max_before
from wordmill.plans import lateness as Q
from tests.oracle import assert_matches

CASES = [("late_windowed_files", Q.LATE_WINDOWED_FILES_SQL), ("gauge_late_samples", Q.GAUGE_LATE_SAMPLES_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_matches_expected_sql(spark, data_root, scale, name, sql):
    d = os.path.join(data_root, scale)
    assert_matches(getattr(Q, name)(spark, d), d, sql)


def test_max_before_looks_at_strictly_earlier_times(spark):
    rows = spark.sql("SELECT timestamp_micros(t) AS t, v FROM VALUES (5, 1), (5, 9), (6, 2), (7200000000, 3), (NULL, 50) AS r(t, v)")
    got = {(r.v, r.m) for r in max_before(rows, "t", "v", "m", chunk_seconds=3600).collect()}
    assert got == {(1, None), (9, None), (2, 9), (3, 9), (50, None)}


def test_lower_median_equals_the_middle_of_the_sorted_times(spark):
    times = [7200000001, 3, 3, 5000000, 7200000000, 3600000001, 3600000002, 3600000002, 3600900000]
    for n in range(len(times) + 1):
        df = spark.createDataFrame([(t,) for t in [*times[:n], None]], "us BIGINT").select(F.timestamp_micros("us").alias("t"))
        got = spark.range(1).select(F.unix_micros(lower_median(df, "t"))).first()[0]
        assert got == (sorted(times[:n])[(n - 1) // 2] if n else None)
