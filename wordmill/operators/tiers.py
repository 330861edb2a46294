"""Nested input tiers for the scaling study, planned from the storage listing.

Raw tiers are cut by collection (25 = novels, 75 adds comments and corpus, 100
adds wikipedia); CSV tiers take leading shares of the sorted shard names.  Tier
labels count collections or files, never bytes or rows, and nothing is random.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.paths import collection_of, file_name, is_hidden
from wordmill.functions.tiers import COLLECTION_TIERS, TIER_PERCENTS, shard_cut, tiers_holding
from wordmill.operators.dedup import positions_within
from wordmill.sources.files import write_files

RAW_PREFIX = "input/"
CSV_SHARD_PREFIX = "output/csv_clean/part-"
CSV_FOLDER = "output/csv_clean/"


def tiers_by_collection(df: DataFrame, tiers=COLLECTION_TIERS, col: str = "collection") -> DataFrame:
    """Add ``tier``: each row is repeated once per tier holding its collection."""
    return df.select(F.explode(tiers_holding(F.col(col), tiers)).alias("tier"), *df.columns)


def tiers_by_shard_prefix(df: DataFrame, shard_col: str = "shard", percents=TIER_PERCENTS,
                          shards: DataFrame | None = None) -> DataFrame:
    """Add ``tier`` and ``rank``: tier p keeps the first ``max(1, floor(N*p/100))`` shards.

    Shards sort as strings.  The rank is computed over the shard list only (one
    row per shard, never per record, numbered without a single-task sort) and
    joined back on the shard name.  Pass
    the full listing as ``shards`` when some shards hold no rows, since they
    still count towards N.
    """
    listing = (shards if shards is not None else df).select(F.col(shard_col).alias("_shard")).distinct()
    total = listing.select(F.count(F.lit(1))).scalar()
    # Ranks come from range partitions numbered per task, so a listing of
    # millions of shards is never sorted by one task.
    ranked = (positions_within(listing.withColumn("_all", F.lit(0)), "_all", "_shard")
              .select("_shard", F.col("pos").alias("rank")).withColumn("_n", total))
    cuts = F.array(*[F.when(F.col("rank") <= shard_cut(F.col("_n"), p), F.lit(p)) for p in percents])
    tiers = ranked.select("_shard", "rank", F.explode(F.filter(cuts, lambda t: t.isNotNull())).alias("tier"))
    return (df.join(tiers, df[shard_col] == tiers["_shard"])
            .select(F.col("tier").cast("int"), *[df[c] for c in df.columns], F.col("rank").cast("bigint")))


def csv_shards(objects: DataFrame, prefix: str = CSV_SHARD_PREFIX) -> DataFrame:
    """``shard_key, size_bytes`` of listed CSV shards, empty ones included."""
    return objects.where(F.col("object_key").startswith(prefix)).select(
        F.col("object_key").alias("shard_key"), "size_bytes")


def build_csv_tiers(objects: DataFrame, percents=TIER_PERCENTS, prefix: str = CSV_SHARD_PREFIX) -> DataFrame:
    """``(tier, shard_key, rank, tier_key)``: the copy plan of the CSV tiers."""
    shards = csv_shards(objects, prefix).select("shard_key")
    planned = tiers_by_shard_prefix(shards, "shard_key", percents)
    return planned.select("tier", "shard_key", "rank",
                          F.concat(F.lit("tiers/csv_"), F.col("tier").cast("string"), F.lit("/"),
                                   file_name("shard_key")).alias("tier_key"))


def raw_sources(objects: DataFrame, collections=None) -> DataFrame:
    """Listed raw files ``input/<collection>/<name>`` (hidden and empty ones included)."""
    names = collections or sorted({c for members in COLLECTION_TIERS.values() for c in members})
    return (objects.where(F.col("object_key").rlike(r"^input/[^/]+/[^/]+$"))
            .withColumn("collection", collection_of("object_key"))
            .where(F.col("collection").isin(list(names))))


def build_raw_tiers(objects: DataFrame, tiers=COLLECTION_TIERS) -> DataFrame:
    """``(tier, source_key, tier_key)``: the copy plan of the raw tiers."""
    src = raw_sources(objects)
    return (tiers_by_collection(src.select("object_key", "collection"), tiers)
            .select("tier", F.col("object_key").alias("source_key"),
                    F.concat(F.lit("tiers/raw_"), F.col("tier").cast("string"), F.lit("/"),
                             F.col("collection"), F.lit("/"), file_name("object_key")).alias("tier_key")))


def tier_sizes(objects: DataFrame) -> DataFrame:
    """Files and bytes of every raw and CSV tier; all six (kind, tier) rows present."""
    raw = (tiers_by_collection(raw_sources(objects).select("object_key", "collection", "size_bytes"))
           .groupBy("tier").agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"),
                                F.count_if(is_hidden("object_key")).alias("hidden_files"))
           .withColumn("kind", F.lit("raw")))
    shard_sizes = csv_shards(objects)
    csv = (tiers_by_shard_prefix(shard_sizes, "shard_key")
           .groupBy("tier").agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
           .withColumn("hidden_files", F.lit(0).cast("bigint")).withColumn("kind", F.lit("csv")))
    spark = objects.sparkSession
    grid = spark.createDataFrame([(k, t) for k in ("raw", "csv") for t in TIER_PERCENTS], "kind STRING, tier INT")
    sizes = raw.unionByName(csv)
    return (grid.join(sizes, ["kind", "tier"], "left")
            .select("kind", "tier", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                      for c in ("files", "bytes", "hidden_files")]))


def write_tiers(df: DataFrame, path: str, by=("tier",), fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Store each tier as its own readable dataset, partitioned by ``by``.

    A row appears in every tier that holds it; reading ``path`` with a filter on
    ``tier`` prunes the other tiers' folders.
    """
    df.write.mode(mode).partitionBy(*by).format(fmt).save(path)


def copy_tier_files(lines: DataFrame, plan: DataFrame, root: str, source: str, text: str) -> None:
    """Write every planned source as a text file at each of its tier keys below ``root``.

    ``lines`` holds the sources' lines, with their ``line_no``, under the name
    ``source``; ``plan`` is a tier plan with ``source_key`` and ``tier_key``.
    A tier is then a folder that a job can be pointed at.
    """
    keyed = plan.select(F.col("source_key").alias(source), "tier_key")
    write_files(lines.join(keyed, source), root, "tier_key", "line_no", text)


def shard_listing_check(objects: DataFrame, csv_lines: DataFrame, folder: str = CSV_FOLDER,
                        prefix: str = CSV_SHARD_PREFIX) -> DataFrame:
    """Objects of the CSV output folder: kind, size, emptiness and loaded line count."""
    listed = objects.where(F.col("object_key").startswith(folder) & (F.col("object_key") != folder))
    lines = csv_lines.groupBy(F.col("shard").alias("object_key")).agg(F.count(F.lit(1)).alias("lines"))
    return (listed.join(lines, "object_key", "left")
            .select("object_key",
                    F.when(F.col("object_key").startswith(prefix), "shard").otherwise("other").alias("kind"),
                    "size_bytes", (F.col("size_bytes") == 0).alias("empty"),
                    F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")))


def orphan_objects(objects: DataFrame, corpus_lines: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Listed files without lines ('no_lines') and loaded paths never listed ('not_listed')."""
    key = F.col("object_key")
    listed = (objects.where((key.startswith(RAW_PREFIX) | key.startswith(CSV_SHARD_PREFIX)) & ~key.endswith("/"))
              .select("object_key").withColumn("listed", F.lit(True)))
    loaded = (corpus_lines.select(F.col("path").alias("object_key"))
              .unionByName(csv_lines.select(F.col("shard").alias("object_key")))
              .distinct().withColumn("loaded", F.lit(True)))
    both = listed.join(loaded, "object_key", "full")
    return (both.where(F.col("listed").isNull() | F.col("loaded").isNull())
            .select("object_key", F.when(F.col("loaded").isNull(), "no_lines").otherwise("not_listed").alias("issue")))
