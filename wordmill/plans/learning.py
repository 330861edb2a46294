"""Learning jobs: line classification, file clustering and run-time prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import learning as L
from wordmill.operators import steps as S
from wordmill.operators.tiers import tier_sizes
from wordmill.sources.tables import BUCKET_OBJECTS, CLUSTERS, CORPUS_LINES, STEP_STATUS, read_table


def collection_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted collection of every held-out line with five or more terms."""
    return L.collection_classifier(read_table(spark, tables_dir, CORPUS_LINES, "path", "line_no", "value"))


def kmeans_file_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text files clustered into four topical groups by TF-IDF vectors."""
    return L.kmeans_file_clusters(read_table(spark, tables_dir, CORPUS_LINES, "path", "value"))


def duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted duration of held-out completed word count and index runs."""
    steps = read_table(spark, tables_dir, STEP_STATUS)
    sizes = tier_sizes(read_table(spark, tables_dir, BUCKET_OBJECTS, "object_key", "size_bytes"))
    runs = S.step_throughput(steps, sizes).join(
        S.completed_runs(steps).select("step_id", "cluster_id"), "step_id")
    shaped = runs.join(read_table(spark, tables_dir, CLUSTERS, "cluster_id", "core_type", "core_count"),
                       "cluster_id", "left")
    return L.duration_model(shaped.select("step_id", "job", "tier", "input_bytes", "core_type", "core_count",
                                          "duration_s"))
