import os
import tempfile

from pyspark.sql import functions as F

from wordmill.operators.csvdocs import classify_lines, split_quarantine
from wordmill.operators.joins import broadcast_if_small
from wordmill.sources.tables import read_table


def test_broadcast_if_small_checks_the_row_count(spark):
    small = spark.range(10)
    big = spark.range(100)
    other = spark.range(1000).withColumnRenamed("id", "x")
    plan_small = other.join(broadcast_if_small(small, max_rows=50), other.x == small.id)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastHashJoin" in plan_small
    assert broadcast_if_small(big, max_rows=50) is big


def test_split_quarantine_passes_every_clean_record_once(spark, sf01):
    lines = read_table(spark, sf01, "csv_lines", "shard", "line_no", "line")
    out = os.path.join(tempfile.mkdtemp(), "q")
    clean = split_quarantine(lines, out)
    expected = classify_lines(lines).where(F.col("reason").isNull()).select("shard", "line_no", "doc_id", "text")
    assert clean.exceptAll(expected).count() == 0 and expected.exceptAll(clean).count() == 0
    stored = spark.read.parquet(out)
    assert stored.count() == lines.count()
    assert stored.where(F.col("is_clean").cast("string") == "false").where(F.col("reason").isNull()).count() == 0


def test_gauge_merge_takes_resends_once(spark):
    from wordmill.operators.gauges import dedupe_gauge_samples, merge_gauge_samples
    import datetime as dt
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def at(s):
        return t + dt.timedelta(seconds=s)
    schema = "cluster_id STRING, metric STRING, ts TIMESTAMP, value DOUBLE, received_at TIMESTAMP"
    # Made-up samples: a copy, a resend with a corrected value, and a late NULL resend.
    first = spark.createDataFrame([("c", "m", at(0), 1.0, at(1)), ("c", "m", at(0), 1.0, at(1)),
                                   ("c", "m", at(60), 2.0, at(61))], schema)
    later = spark.createDataFrame([("c", "m", at(0), 5.0, at(90)), ("c", "m", at(60), None, at(95)),
                                   ("c", "m", at(120), 3.0, at(121))], schema)
    stored = dedupe_gauge_samples(first)
    once = merge_gauge_samples(stored, later)
    twice = merge_gauge_samples(once, later)
    expected = dedupe_gauge_samples(first.unionByName(later))
    for got in (once, twice):
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))
