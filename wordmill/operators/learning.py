"""Models trained and scored with Spark ML on the corpus and run tables.

Features are built with DataFrame expressions (hashed term indexes, TF-IDF
weights, one-hot run attributes) so training data never leaves the executors;
Spark ML's estimators then fit distributed models.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wordmill.functions import terms as T
from wordmill.functions.paths import collection_of
from wordmill.operators.corpus import visible_lines
from wordmill.operators.textmining import file_term_counts
from wordmill.session import materialize, scratch_path

HASH_FEATURES = 1 << 18


def holdout_by_crc32(col: str, buckets: int = 5):
    """True for rows held out for scoring: ``crc32(col) mod buckets = 0``."""
    return F.pmod(F.crc32(F.col(col).cast("binary")), F.lit(buckets)) == 0


def collection_classifier(lines: DataFrame, min_terms: int = 5, features: int = HASH_FEATURES) -> DataFrame:
    """Predict a line's collection from its terms; score the held-out files' lines.

    Lines with at least ``min_terms`` terms are examples, labelled with their
    file's collection.  Files whose ``crc32(path) mod 5 = 0`` are held out and
    the rest train a multinomial naive Bayes model on hashed term counts.
    """
    vis = visible_lines(lines).select("path", "line_no", T.terms("value").alias("terms"),
                                      collection_of("path").alias("label"))
    examples = vis.where(F.size("terms") >= min_terms)
    held = holdout_by_crc32("path")
    train, test = examples.where(~held), examples.where(held)
    indexer = StringIndexer(inputCol="label", outputCol="label_idx").fit(train)
    pipeline = Pipeline(stages=[
        indexer,
        HashingTF(inputCol="terms", outputCol="features", numFeatures=features),
        NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial", smoothing=0.1),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select("path", "line_no", "label", "predicted")


def file_tfidf_vectors(lines: DataFrame, features: int = HASH_FEATURES) -> DataFrame:
    """``(path, features)``: L2-normalised TF-IDF vector of each visible file's terms.

    Weights are computed with DataFrame aggregations per (file, term).  The
    vectors are stored as the columns that Spark ML keeps a sparse vector in and
    read back as vectors, so they never pass through Python.
    """
    tf = file_term_counts(lines)
    n_files = tf.select(F.count_distinct("path")).scalar()
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    weighted = (tf.join(df, "word")
                .select("path", F.pmod(F.xxhash64("word"), F.lit(features)).cast("int").alias("idx"),
                        (F.col("tf") * F.log((n_files + 1) / (F.col("df") + 1))).alias("w"))
                .groupBy("path", "idx").agg(F.sum("w").alias("w")))
    entries = weighted.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("idx", "w"))).alias("e"))
    parts = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(features).alias("size"), F.col("e.idx").alias("indices"), F.col("e.w").alias("values"))
    spark, path = lines.sparkSession, scratch_path(lines.sparkSession, "file-vectors")
    entries.select("path", parts.alias("raw")).write.parquet(path)
    raw = spark.read.schema(StructType([StructField("path", StringType()), StructField("raw", VectorUDT())])).parquet(path)
    return Normalizer(inputCol="raw", outputCol="features", p=2.0).transform(raw).select("path", "features")


def kmeans_file_clusters(lines: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """``(path, cluster)``: k-means over L2-normalised TF-IDF file vectors (cosine geometry)."""
    vectors = materialize(file_tfidf_vectors(lines))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30).fit(vectors)
    return model.transform(vectors).select("path", F.col("cluster").cast("int"))


def duration_model(runs: DataFrame) -> DataFrame:
    """Predict completed run durations; score the held-out runs.

    ``runs`` is ``(step_id, job, tier, input_bytes, core_type, core_count,
    duration_s)``.  Run time is modelled as a power law of input size and core
    count per job and instance type: a linear regression on logarithms, with
    a job-and-tier indicator for what the byte count misses (tiers can hold
    equal bytes yet differ in work).  Runs whose step_id ends in 0, 1 or 2 are
    held out.  A run on an unknown cluster counts as one core of type "unknown".
    """
    def prepare(df: DataFrame) -> DataFrame:
        return (df.withColumn("log_bytes", F.log1p(F.col("input_bytes").cast("double")))
                .withColumn("log_cores", F.log(F.coalesce("core_count", F.lit(1)).cast("double")))
                .withColumn("core_type", F.coalesce("core_type", F.lit("unknown")))
                .withColumn("job_tier", F.concat_ws("_", "job", F.col("tier").cast("string"))))
    held = F.substring("step_id", -1, 1).isin("0", "1", "2")
    train = prepare(runs.where(~held & (F.col("duration_s") > 0))) \
        .withColumn("log_duration", F.log(F.col("duration_s").cast("double")))
    stages = [
        StringIndexer(inputCols=["job_tier", "core_type"], outputCols=["jt_i", "type_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["jt_i", "type_i"], outputCols=["jt_v", "type_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["jt_v", "type_v", "log_bytes", "log_cores"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_duration", regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(prepare(runs.where(held)))
    return scored.select("step_id", F.col("duration_s").alias("label"), F.exp("prediction").alias("predicted"))
