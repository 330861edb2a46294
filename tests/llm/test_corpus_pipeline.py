import random

import pytest

from corpus_pipeline import STAGES, cut_repeated_strings, keep_one_of_each_group, run
from wordmill.session import store


def made_up(seed, n=120):
    """Words made up for the test, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n))


def test_repeated_rows_are_kept_once(spark):
    passage = made_up(9, 40)
    rows = [(1, made_up(1)), (1, made_up(1)), (2, made_up(2)), (3, made_up(2)), (3, made_up(2)), (4, made_up(4)), (4, made_up(5)),
            (5, made_up(6) + " changed"), (5, made_up(6)), (6, made_up(7) + " " + passage), (6, made_up(7) + " " + passage), (7, made_up(8) + " " + passage), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 4, 5, 6, 7, 8]
    left = [(r.doc_id, (r.text or "").strip()) for r in cut_repeated_strings(spark, kept, "").collect()]
    assert sorted(i for i, _ in left) == [1, 2, 4, 4, 5, 6, 7, 8]
    assert {(1, made_up(1)), (2, made_up(2)), (4, made_up(4)), (4, made_up(5)), (6, made_up(7)), (7, made_up(8))} <= set(left)


def documents(spark, rows):
    """Rows as the table has them, and columns whose names the stages use themselves."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return docs.selectExpr("*", "'made up' AS source", "length(text) AS n_chars", "1 AS component", "2 AS rest", "3 AS score")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up texts in two made-up languages, with near copies, a shared passage and a leaked question."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(3)
    languages = {"aa": ["kalo", "miro", "santu", "velo", "paka", "dorna"], "bb": ["schwig", "trock", "hupf", "knall", "zwerst", "brumm"]}

    def text(lang, n=60):
        return " ".join(rng.choice(languages[lang]) + rng.choice("aeiou") * (lang == "aa") + str(rng.choice(["", rng.randrange(99)])) for _ in range(n))
    question = "A merchant weighs seven silver coins against one golden crown in the old harbour and asks which is heavier today"
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    passage = text("aa", 50)
    rows += [(100, rows[0][1] + " extra", "aa"), (101, rows[0][1], "aa"), (101, rows[0][1], "aa"), (102, text("aa") + " " + passage, "aa"), (103, text("aa") + " " + passage, "aa"),
             (104, text("bb") + " " + question, "bb"), (105, None, None), (106, "", "aa"), (107, "12 34 !", "bb"), (None, text("bb"), "bb")]
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def test_each_stage(spark, corpus):
    folder, rows = corpus
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in STAGES[:-1]:
        kept = store(stage(spark, docs, folder))
        assert kept.columns == docs.columns
        seen.append({r.doc_id for r in docs.select("doc_id").collect()} - {r.doc_id for r in kept.select("doc_id").collect()})
        docs = kept
    languages, copies, repeats, leaks = seen
    assert languages == {105, 106, 107} and copies == {100, 101} and repeats == set() and leaks == {104}
    assert {r.doc_id for r in docs.collect()} == {r[0] for r in rows} - {100, 101, 104, 105, 106, 107}
    texts = {r.doc_id: r.text for r in docs.collect()}
    source = {r[0]: r[1] for r in rows}
    assert all(texts[i] == source[i] for i in range(60)) and all(len(texts[i]) < len(source[i]) for i in (102, 103))
    assert all(r.n_chars == len(r.text) for r in docs.collect())
    batches = STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in batches.select("doc_id").collect()} == set(texts)


def test_empty_tables(spark, corpus):
    folder, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_whole_pipeline(spark, corpus):
    assert run(spark, corpus[0]).count() > 0
