"""From raw documents to training batches, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)`` that works on all documents
its predecessor kept and returns those it keeps, with the columns of ``documents``;
the last one returns the training batches.  Rows may repeat, and rows with different
texts may share an id: each is judged by its own text.  ``run`` stores each stage's result as
Parquet in the cluster's shared checkpoint folder, so a lost executor, or a later
stage that fails, doesn't repeat earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm import length_buckets, ngram_jaccard, repeated_spans, template_leaks, word_languages
from wordmill.session import store

#: A text is kept if at least so much of it is in one language.
ONE_LANGUAGE = 0.5


def _rows(docs: DataFrame) -> DataFrame:
    """``docs`` and ``_row``, which only rows with the same id and text share."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def _texts(docs: DataFrame) -> DataFrame:
    return _rows(docs).select(F.col("_row").alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and those that are in no language for the most part."""
    found = word_languages.identify_languages(_texts(docs), word_languages.fit(docs))
    rejected = found.where((F.col("lang_pred") == "und") | (F.col("score") < ONE_LANGUAGE)).select(F.col("doc_id").alias("_row"))
    return _rows(docs).join(rejected, "_row", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that are near-duplicates, keep the one with the smallest id; of repeated rows, keep one."""
    rows = _rows(docs)
    groups = ngram_jaccard.near_duplicates(_texts(docs)).groupBy(F.col("doc_id").alias("_row")).agg(F.min("component_id").alias("component"), F.count("*").alias("n"))
    members = store(groups.join(rows.select("_row", "doc_id").distinct(), "_row"))
    first = members.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("first")).select("first._row")
    copies = store(members.join(first, "_row", "left_anti").select("_row"))
    repeated = store(members.where("n > 1").join(copies, "_row", "left_anti").select("_row"))
    single = rows.join(copies.union(repeated), "_row", "left_anti")
    return single.union(rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])).select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings that occur more than once out of the texts; drop texts of which nothing is left."""
    cut = repeated_spans.remove_repeats(_texts(docs)).where("n_removed > 0")
    # A cut may fall within a character; what is left of it is dropped.
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    changed = store(cut.select(F.col("doc_id").alias("_row"), text.alias("_rest")))
    joined = _rows(docs).join(changed.withColumn("_changed", F.lit(True)), "_row", "left").where("_changed IS NULL OR trim(_rest) != ''")
    whole = F.col("_changed").isNull()
    columns = {"text": F.when(whole, F.col("text")).otherwise(F.col("_rest"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(whole, F.col("n_chars")).otherwise(F.length("_rest")).cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(columns).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that hold items of the benchmark."""
    leaks = template_leaks.find_leaks(_texts(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _rows(docs).join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every text, long ones in pieces, to a training batch."""
    return length_buckets.pack(store(length_buckets.word_lengths(docs)))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate groups", keep_one_of_each_group),
    ("repeated strings", cut_repeated_strings),
    ("benchmark decontamination", drop_leaks),
    ("length buckets", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training batches of the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
