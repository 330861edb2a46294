"""Held-out quality of the learning jobs."""

import os

import pytest
from pyspark.sql import functions as F

from wordmill.functions.terms import terms
from wordmill.operators.corpus import visible_lines
from wordmill.operators.learning import file_tfidf_vectors
from wordmill.plans import learning as Q
from wordmill.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_collection_classifier_accuracy(spark, tables):
    scored = Q.collection_classifier(spark, tables)
    n, acc = scored.agg(F.count(F.lit(1)), F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()
    assert n > 0 and acc >= 0.6
    held = scored.select(F.pmod(F.crc32(F.col("path").cast("binary")), F.lit(5)).alias("b")).distinct().collect()
    assert [r.b for r in held] == [0]
    lines = visible_lines(read_table(spark, tables, "corpus_lines", "path", "line_no", "value"))
    examples = lines.where((F.size(terms("value")) >= 5) & (F.crc32(F.col("path").cast("binary")) % 5 == 0))
    assert n == examples.count() and examples.join(scored, ["path", "line_no"], "left_anti").count() == 0


def test_duration_model_error(spark, tables):
    scored = Q.duration_model(spark, tables)
    n, err = scored.agg(F.count(F.lit(1)),
                        F.expr("percentile(abs(predicted - label) / label, 0.5)")).first()
    assert n > 0 and err <= 0.25
    assert scored.where(~F.substring("step_id", -1, 1).isin("0", "1", "2")).count() == 0


def test_kmeans_assigns_every_visible_file(spark, tables):
    clusters = Q.kmeans_file_clusters(spark, tables)
    files = visible_lines(read_table(spark, tables, "corpus_lines", "path", "value")) \
        .where(F.size(F.regexp_extract_all(F.lower("value"), F.lit("[a-z0-9]{3,}"), 0)) > 0).select("path").distinct()
    assert clusters.select("path").distinct().count() == clusters.count()
    assert clusters.join(files, "path", "left_anti").count() == 0
    assert clusters.select("cluster").distinct().count() <= 4


def test_file_vectors_never_pass_through_python(spark, capsys):
    lines = [("input/novels/a.txt", "whale whale ship"), ("input/novels/b.txt", "ship garden"), ("input/corpus/c.txt", "garden rose rose")]
    vectors = file_tfidf_vectors(spark.createDataFrame(lines, "path string, value string"), 1 << 10)
    got = {r.path: r.features for r in vectors.collect()}
    assert {path: len(v.indices) for path, v in got.items()} == {path: 2 for path, _ in lines}
    assert all(abs(v.norm(2) - 1) < 1e-9 and list(v.indices) == sorted(v.indices) for v in got.values())
    capsys.readouterr()
    file_tfidf_vectors(spark.createDataFrame(lines, "path string, value string").where("true")).select("path", "features").explain()
    assert "EvalPython" not in capsys.readouterr().out.replace("normalize", "")
