from pyspark.sql import functions as F

from wordmill.llm.quality_rules import document_quality, score_quality, statistics, tree_rules


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = document_quality(spark, sf01).join(labels, "doc_id").where("held_out").select("predicted", "quality", "score").collect()
    assert len(rows) > 50 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= 0.93 * len(rows)


def test_statistics_of_small_texts(spark):
    docs = spark.createDataFrame([(1, "a a A b."), (2, "b. B. c"), (3, None), (4, ""), (5, "x")], "doc_id long, text string")
    got = {r.doc_id: r for r in statistics(docs).collect()}
    assert (got[1].repeats, got[2].repeats, got[5].repeats) == (0.5, 1 / 3, 0)
    assert (got[1].ends, got[2].capitals, got[5].word_length) == (0.25, 1 / 7, 1)
    assert got[3][1:] == got[4][1:] == (0,) * 10


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "word " * 99_999)], "doc_id long, text string").withColumn("label", F.lit("x"))
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, none).collect()] == [0.5] * 3
    one = spark.createDataFrame([(1, 1), (1, None), (None, 0)], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, one).collect()] == [1.0] * 3
    assert score_quality(docs.limit(0), one).count() == 0


def test_rules_are_paths():
    text = "  Tree 0\n    If (feature 0 <= 0.5)\n     Predict: 0.0\n    Else (feature 0 > 0.5)\n     If (feature 1 <= 2.0)\n      Predict: 1.0\n"
    assert tree_rules(text, ["a", "b"]) == ["a <= 0.5D", "a > 0.5D", "a > 0.5D AND b <= 2.0D"]
