"""Edge cases of the term rule, the readers, the index output, shard tiers and run metrics."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wordmill.functions.terms import terms
from wordmill.operators import steps as S
from wordmill.operators import text as P
from wordmill.operators.tiers import tiers_by_shard_prefix
from wordmill.plans.jobs import inverted_index_frame, word_count_frame
from wordmill.sources.csv import scan_csv
from wordmill.sources.sinks import write_text
from wordmill.sources.text import scan_text, scan_text_glob

TERM_CASES = [
    ("The cat, the CAT; a dog.", ["cat", "cat", "dog"]),
    ("don't re-use foo_bar", ["don", "use", "foo", "bar"]),
    ("canción niño Straße", ["canci", "stra"]),
    ("2024 3.14159 007 42", ["2024", "14159", "007"]),
    ("them they there", ["them", "there"]),
    ("东京 tokyo😀city", ["tokyo", "city"]),
    ("İstanbul", ["stanbul"]),
    ("the and of", []),
    ("", []),
]


@pytest.mark.parametrize("text,expected", TERM_CASES)
def test_term_rule(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t STRING").select(terms("t").alias("w")).first()
    assert row.w == expected


def test_null_text_gives_no_terms(spark):
    df = spark.createDataFrame([(None,)], "text STRING")
    assert P.extract_terms(df).count() == 0


def test_tokenize_then_filters_equal_fused_terms(spark):
    df = spark.createDataFrame([(t,) for t, _ in TERM_CASES], "text STRING")
    staged = P.filter_min_length(P.filter_stopwords(P.tokenize(df)))
    fused = P.extract_terms(df)
    assert sorted(r.word for r in staged.collect()) == sorted(r.word for r in fused.collect())


def test_count_and_index_lines(spark):
    docs = spark.createDataFrame([("2", "cat cat dog"), ("10", "the cat"), ("2", "dog"), (None, "owl cat")],
                                 "doc_id STRING, text STRING")
    counts = sorted(r.value for r in word_count_frame(docs).collect())
    assert counts == ["cat\t4", "dog\t2", "owl\t1"]
    index = sorted(r.value for r in inverted_index_frame(docs).collect())
    assert index == ["cat\t[10, 2]", "dog\t[2]", "owl\t[]"]


def test_index_is_the_same_under_any_partitioning(spark):
    docs = spark.createDataFrame([(str(i % 7), f"word{i % 5} gundra text{i % 3}") for i in range(200)],
                                 "doc_id STRING, text STRING")
    a = sorted(r.value for r in inverted_index_frame(docs.repartition(1)).collect())
    b = sorted(r.value for r in inverted_index_frame(docs.repartition(13)).collect())
    assert a == b


# CSV lines made up for the test: the default dialect's awkward cases.
CSV_LINES = [
    'd2,"gamma, delta"', "d3,alpha,lost words", "d4,", "d5", ",orphan alpha", "", "007,beta", "7,beta",
    'd6,"first half', 'second half,tail"', 'd7,"say ""one, two"" three"', 'd8,"say \\"one, two\\" three"',
]
CSV_ROWS = [("d2", "gamma, delta"), ("d3", "alpha"), ("d4", None), ("d5", None), (None, "orphan alpha"),
            ("007", "beta"), ("7", "beta"), ("d6", "first half"), ("second half", 'tail"'),
            ("d7", '"say ""one'), ("d8", 'say "one, two" three')]


def test_scan_csv_default_dialect(spark):
    d = tempfile.mkdtemp()
    with open(os.path.join(d, "part-00000"), "w") as f:
        f.write("\n".join(CSV_LINES) + "\n")
    got = sorted(map(tuple, scan_csv(spark, d).collect()), key=repr)
    assert got == sorted(CSV_ROWS, key=repr)


def test_scan_csv_standard_quoting_option(spark):
    d = tempfile.mkdtemp()
    with open(os.path.join(d, "part-00000"), "w") as f:
        f.write('d6,"first half\nsecond half,tail"\nd7,"say ""one, two"" three"\n')
    got = sorted(map(tuple, scan_csv(spark, d, multiLine=True, escape='"').collect()))
    assert got == [("d6", "first half\nsecond half,tail"), ("d7", 'say "one, two" three')]


def test_scan_text_line_ends_and_hidden_files(spark):
    d = tempfile.mkdtemp()
    with open(os.path.join(d, "a.txt"), "wb") as f:
        f.write(b"one\r\ntwo\n\nthree")
    with open(os.path.join(d, "_partial.tmp"), "w") as f:
        f.write("hidden\n")
    with open(os.path.join(d, ".editor.swp"), "w") as f:
        f.write("hidden\n")
    got = sorted(r.text for r in scan_text(spark, d).collect())
    assert got == ["", "one", "three", "two"]


def test_scan_text_glob_keeps_collections(spark):
    root = tempfile.mkdtemp()
    for coll, text in (("novels", "a\nb"), ("comments", "c")):
        os.makedirs(os.path.join(root, coll))
        with open(os.path.join(root, coll, "f.txt"), "w") as f:
            f.write(text + "\n")
    got = sorted(map(tuple, scan_text_glob(spark, root).collect()))
    assert got == [("comments", "c"), ("novels", "a"), ("novels", "b")]


def test_write_text_refuses_an_existing_folder(spark):
    out = os.path.join(tempfile.mkdtemp(), "out")
    df = spark.createDataFrame([("x\t1",)], "value STRING")
    write_text(df, out)
    with pytest.raises(Exception):
        write_text(df, out)
    assert [r.value for r in spark.read.text(out).collect()] == ["x\t1"]


def test_project_documents_by_position_and_name(spark):
    df = spark.createDataFrame([(7, "t", "extra")], "_c0 INT, _c1 STRING, _c2 STRING")
    assert P.project_documents(df).first() == ("7", "t")
    assert P.project_documents(df, "_c0", "_c1").schema.simpleString() == "struct<doc_id:string,text:string>"


@pytest.mark.parametrize("n,expected", [(0, (0, 0, 0)), (1, (1, 1, 1)), (3, (1, 2, 3)), (7, (1, 5, 7)),
                                        (20, (5, 15, 20))])
def test_shard_tier_sizes(spark, n, expected):
    shards = spark.createDataFrame([(f"output/csv_clean/part-{i:05d}",) for i in range(n)], "shard STRING")
    counts = dict(tiers_by_shard_prefix(shards).groupBy("tier").count().collect()) if n else {}
    assert tuple(counts.get(t, 0) for t in (25, 75, 100)) == expected


def test_shard_tiers_nest_and_sort_as_strings(spark):
    names = [f"output/csv_clean/part-{i}" for i in (1, 10, 2, 20, 3)]
    tiered = tiers_by_shard_prefix(spark.createDataFrame([(x,) for x in names], "shard STRING"))
    t25 = [r.shard for r in tiered.where("tier = 25").collect()]
    assert t25 == ["output/csv_clean/part-1"]
    t75 = {r.shard for r in tiered.where("tier = 75").collect()}
    assert t75 == {"output/csv_clean/part-1", "output/csv_clean/part-10", "output/csv_clean/part-2"}


T = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)


def ts(seconds):
    return T + dt.timedelta(seconds=seconds)


RUN_SCHEMA = ("step_id STRING, cluster_id STRING, name STRING, state STRING, action_on_failure STRING, "
              "args ARRAY<STRING>, created_at TIMESTAMP, started_at TIMESTAMP, ended_at TIMESTAMP, "
              "polled_at TIMESTAMP, failure_reason STRING")


def step(step_id, state, created, started, ended, cluster="c1"):
    args = ["spark-submit", "--deploy-mode", "cluster", "s3://b/jobs/word_count.py", "s3://b/tiers/raw_25/*/*"]
    return (step_id, cluster, "wc", state, "CONTINUE", args, created, started, ended, ts(100000), None)


def test_run_duration_boundaries(spark):
    rows = [
        step("s1", "COMPLETED", ts(0), ts(0.9), ts(2.1)),
        step("s2", "FAILED", ts(0), None, ts(60)),
        step("s3", "CANCELLED", ts(0), ts(1), ts(5)),
        step("s4", "COMPLETED", ts(0), ts(1), None),
    ]
    got = {r.step_id: r.duration_s for r in S.run_durations(spark.createDataFrame(rows, RUN_SCHEMA)).collect()}
    assert got == {"s1": 1, "s2": 60, "s3": None, "s4": None}


def test_peak_window_and_costs(spark):
    # Made-up gauge samples around a run from 1000 s to 1003 s on cluster c1.
    runs = spark.createDataFrame([step("s1", "COMPLETED", ts(1000), ts(1000), ts(1003)),
                                  step("s2", "COMPLETED", ts(1000), ts(1000), ts(1000)),
                                  step("s3", "COMPLETED", ts(1000), ts(1000), ts(1003), cluster="c9")], RUN_SCHEMA)
    gauges = spark.createDataFrame([
        ("c1", "ContainerAllocated", ts(700), 2.5),
        ("c1", "ContainerAllocated", ts(1303), 99.0),
        ("c1", "MemoryAllocatedMB", ts(1001), 4.0),
        ("c9", "ContainerAllocated", ts(1001), 0.0),
    ], "cluster_id STRING, metric STRING, ts TIMESTAMP, value DOUBLE")
    m = {r.step_id: r for r in S.run_resource_seconds(S.run_peak_usage(S.run_durations(runs), gauges)).collect()}
    assert m["s1"].peak_containers == 2.5 and m["s1"].container_seconds == 7
    assert m["s1"].mb_seconds == 12
    assert m["s2"].duration_s == 0 and m["s2"].container_seconds == 0
    assert m["s3"].peak_containers == 0.0 and m["s3"].container_seconds is None
    assert m["s3"].peak_memory_mb is None and m["s3"].mb_seconds is None
