import numpy as np

from wordmill.llm.binary_codes import near_duplicate_embeddings, near_duplicate_vectors, similar_vectors


def test_recall_against_brute_force(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding").toPandas()
    x = np.array(rows.embedding.tolist(), float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = dict(zip(rows.vec_id, ((x @ x.T) >= 0.95).sum(1) - 1))
    got = {r.vec_id: r.n_links for r in near_duplicate_embeddings(spark, sf01).collect()}
    assert got.keys() == links.keys() and all(got[i] <= links[i] for i in got)
    assert sum(got.values()) >= 0.9 * sum(links.values())


def test_odd_vectors(spark):
    a, b = [1.0, 2.0, 3.0], [-3.0, 1.0, 0.5]
    rows = [(1, a), (2, a), (3, [2.0, 4.0, 6.1]), (4, b), (5, None), (6, []), (7, [0.0] * 3), (8, [1.0, None, 2.0]), (9, [float("nan"), 1.0, 2.0]), (10, [float("inf"), 1.0, 1.0]), (11, [1.0]), (None, a), (12, [1e300, 2e300, 3e300])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS rep", "2 AS code")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(docs).collect()}
    assert got == {1: (3, 1, True), 2: (3, 1, False), 3: (3, 1, False), 12: (3, 1, False), **{i: (0, i, True) for i in range(4, 12)}}
    assert near_duplicate_vectors(docs.limit(0)).count() == 0


def test_each_length_is_compared_within_itself(spark):
    rng = np.random.default_rng(5)
    rows = []
    for size, count in ((16, 60), (8, 20), (3, 1)):
        for x in rng.normal(size=(count, size)):
            rows += [(len(rows), x.tolist()), (len(rows) + 1, (x * 2 + 0.001).tolist())]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    x = [np.array(v) / np.linalg.norm(v) for _, v in rows]
    links = {i: sum(len(a) == len(b) and a @ b >= 0.95 for b in x) - 1 for i, a in enumerate(x)}
    assert {r.vec_id: r.n_links for r in got} == links


def test_probes_are_not_sent_to_every_task(spark, capsys):
    rows = [(i, [float(i % 7), 1.0, float(i % 5)]) for i in range(50)]
    similar_vectors(spark.createDataFrame(rows, "rep long, vector array<double>")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [size" in plan and "BroadcastHashJoin [size" not in plan
