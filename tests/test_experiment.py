import glob
import os

import pytest

from wordmill.plans import experiment as Q
from tests.oracle import assert_matches

CASES = [("word_count", Q.WORD_COUNT_SQL), ("inverted_index", Q.INVERTED_INDEX_SQL), ("scan_text", Q.SCAN_TEXT_SQL),
         ("scan_text_glob", Q.SCAN_TEXT_GLOB_SQL), ("scan_csv", Q.SCAN_CSV_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, scale, name, sql):
    d = os.path.join(data_root, scale)
    assert_matches(getattr(Q, name)(spark, d), d, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_experiment_totals(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    runs = Q.tier_experiment(spark, d)
    assert runs.where("seconds > 0").count() == 6
    assert_matches(runs.drop("seconds"), d, Q.TIER_EXPERIMENT_SQL)


def test_runs_without_output_are_reported(spark, tmp_path):
    # A listing and lines made up for the test, with nothing to count.
    rows = {"corpus_lines": ("path STRING, line_no BIGINT, value STRING", [("input/wikipedia/a", 1, "the"), ("input/novels/b", 1, None), ("input/corpus/c", 1, "")]),
            "csv_lines": ("shard STRING, line_no BIGINT, line STRING", [("output/csv_clean/part-0", 1, ",")]),
            "bucket_objects": ("object_key STRING, size_bytes BIGINT", [("output/csv_clean/part-0", 1)])}
    for name, (schema, values) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert {(r.job, r.tier, r.output_lines, r.total) for r in Q.tier_experiment(spark, str(tmp_path)).collect()} == {(j, t, 0, 0) for j in ("word_count", "inverted_index") for t in (25, 75, 100)}


def test_a_tier_is_read_by_folder_not_by_file(spark, data_root, monkeypatch):
    read, job = [], Q.jobs.word_count
    monkeypatch.setattr(Q.jobs, "word_count", lambda spark, folder, out: read.append(folder) or job(spark, folder, out))
    assert Q.word_count(spark, os.path.join(data_root, "sf0.001")).count() and all(map(os.path.isdir, glob.glob(read[0])))
