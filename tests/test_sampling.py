"""Sample sizes and percentile rank errors checked against exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from wordmill.plans import corpus, runs
from wordmill.plans.runs import FINAL_STEPS_SQL
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_sample_size_per_collection(spark, tables):
    cand = dict(duck(tables).sql("""
        SELECT split_part(path, '/', 2), count(*) FROM corpus_lines
        WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$') AND regexp_matches(replace(value, chr(160), ' '), '[^ \\t\\n\\x0B\\f\\r]')
        GROUP BY 1""").fetchall())
    sample = corpus.sample_lines_by_collection(spark, tables)
    got = dict((r[0], r[1]) for r in sample.groupBy("collection").count().collect())
    for c, n in cand.items():
        assert abs(got.get(c, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2, (c, got.get(c), n)
    again = corpus.sample_lines_by_collection(spark, tables)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0


def test_percentiles_within_rank_error(spark, tables):
    rows = duck(tables).sql(FINAL_STEPS_SQL + "SELECT job, tier, list_sort(list(duration_s)) FROM runs GROUP BY job, tier").fetchall()
    exact = {(j, t): d for j, t, d in rows}
    got = runs.approx_duration_percentiles(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        durations = exact[(r.job, r.tier)]
        n = len(durations)
        assert r.runs == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(durations) if d == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r.job, r.tier, q, v)
