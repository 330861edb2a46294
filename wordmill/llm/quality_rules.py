"""Text quality by a sparse ensemble of rules.

Statistics of each text (symbols, capitals, repeated words and the like) are
split by the trees of a small random forest.  Every path in a tree is a rule, the
conjunction of its conditions.  A logistic regression with an L1 penalty weighs
the rules, most of them with zero, and what is left is one Spark column
expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.textarrays import IS_SPACE, LOWER, hash_spans, text_slices, word_bounds
from wordmill.session import store

STATISTICS = ["words", "word_length", "capitals", "digits", "marks", "symbols", "accents", "lines", "repeats", "ends"]
#: Labelled texts that the rules are learned from at most; a random choice by id.
SAMPLE = 20_000

_BYTE = np.arange(256)
_KINDS = {
    "capitals": (_BYTE >= 65) & (_BYTE <= 90), "digits": (_BYTE >= 48) & (_BYTE <= 57), "accents": _BYTE >= 128, "lines": _BYTE == 10,
    "marks": np.isin(_BYTE, list(b".,;:?'\"()-")), "symbols": np.isin(_BYTE, list(b"!#$%&*+/<=>@[\\]^_`{|}~")),
}


def _measure(keep: list[str]):
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                size = np.maximum(np.diff(offsets), 1)
                total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
                starts, ends = word_bounds(data, offsets)
                first = np.searchsorted(starts, offsets)
                n = np.diff(first)
                hashes = hash_spans(LOWER[data], starts, ends)
                again = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1]), [0]])  # repeats up to each word
                repeats = np.where(n > 0, again[first[1:] - 1] - again[first[:-1]], 0)
                stops = np.concatenate([[0], np.cumsum(np.isin(data[ends - 1], list(b".!?")))])[first] if len(ends) else np.zeros(len(first), int)
                columns = {"words": np.log1p(n), "word_length": total(~IS_SPACE[data]) / np.maximum(n, 1), "repeats": repeats / np.maximum(n, 1), "ends": np.diff(stops) / np.maximum(n, 1)}
                columns |= {k: total(v[data]) / size for k, v in _KINDS.items()}
                yield pa.record_batch([*[rows.column(c) for c in keep], *[pa.array(columns[c].astype(float)) for c in STATISTICS]], [*keep, *STATISTICS])
    return measured


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of each whole text; those of null and empty texts are zero."""
    schema = "doc_id long, " + ", ".join(f"{c} double" for c in STATISTICS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure(["doc_id"]), schema)


def tree_rules(description: str, names: list[str]) -> list[str]:
    """Every path in the printed trees as an SQL condition over the named columns."""
    rules, path = {}, []
    for line in description.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee+]+)\)", line)
        if not m:
            continue
        depth = len(m[1])
        path = [x for x in path if x[0] < depth] + [(depth, f"{names[int(m[2])]} {m[3]} {float(m[4])!r}D")]
        rules[" AND ".join(x[1] for x in path)] = None
    return list(rules)


def fit(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> Column:
    """The probability of ``label`` 1 as an expression over the ``STATISTICS``.

    ``labelled`` has the statistics and ``label`` (0 or 1).  With one class only,
    or no rows, the score is that class's share, or a half.
    """
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return F.lit(float(next(iter(counts), 0.5)))
    features = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, maxBins=64).fit(features)
    rules = tree_rules(forest.toDebugString, STATISTICS)
    if not rules:
        return F.lit(counts[1.0] / sum(counts.values()))
    fired = labelled.select(F.col("label"), *[F.expr(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    fired = VectorAssembler(inputCols=fired.columns[1:], outputCol="features").transform(fired)
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(fired)
    margin = F.lit(float(model.intercept))
    for rule, weight in zip(rules, model.coefficients.toArray()):
        if weight:
            margin = margin + F.when(F.expr(rule), float(weight)).otherwise(0.0)
    return 1 / (1 + F.exp(-margin))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``(doc_id, score)`` for each whole text of ``docs (doc_id, text)``, 0 to 1.

    Rules are learned from at most ``sample`` rows of ``labels (doc_id, quality)``,
    null labels aside.  Null and empty texts get the score of their statistics, all
    of which are zero; repeated rows are scored each; other columns are ignored.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    measured = store(statistics(docs))
    score = fit(store(measured.join(chosen, "doc_id").drop("doc_id")))
    return measured.select("doc_id", score.alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    return score_quality(docs, labels).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
