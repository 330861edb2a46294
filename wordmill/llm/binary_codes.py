"""Near-duplicate embeddings by iterative quantisation and multi-index hashing.

A rotation of the principal axes is learned for which the signs of the rotated
vectors, 64 bits, lose least and are balanced.  A code is cut into ``TABLES`` parts;
two vectors are candidates if one part differs in at most one bit, and their codes
in at most ``DISTANCE``.  Candidates are compared by the cosine of the original
vectors.  Each length of vectors has a rotation of its own, and only vectors of one
length are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators.dedup import connected_components
from wordmill.session import store

THRESHOLD = 0.95
BITS = 64
TABLES = 4
#: At the threshold, codes differ in 6.4 bits on average; unrelated ones in 32.
DISTANCE = 18
#: Vectors of each length that its rotation is learned from at most; a random choice by content.
SAMPLE = 5000


def learn_rotation(vectors: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The centre and the projection to ``BITS`` values whose signs are the code."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    mean = units.mean(0)
    if np.median(np.linalg.norm(units - mean, axis=1)) < 2 * np.sqrt(2 - 2 * THRESHOLD):
        mean = 0 * mean  # seen from amid near copies, they would lie on all sides
    axes = np.linalg.svd(units - mean, full_matrices=False)[2].T
    rng, blocks = np.random.default_rng(3), []
    while sum(b.shape[1] for b in blocks) < BITS:  # short vectors get several rotations
        turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        flat = (units - mean) @ axes
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.sign(flat @ turn).T @ flat)
            turn = (u @ v).T
        blocks.append(axes @ turn)
    return mean, np.concatenate(blocks, 1)[:, :BITS]


def _encode(rotations: dict[int, tuple[np.ndarray, np.ndarray]]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                mean, projection = rotations[int(size)]
                vectors = np.asarray(own.column("vector").flatten()).reshape(-1, size)
                units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                codes = np.packbits((units - mean) @ projection > 0, axis=1).view(np.int64).ravel()
                yield pa.record_batch([own.column("rep"), own.column("size"), pa.array(codes)], ["rep", "size", "code"])
    return encode


def _sample(vectors: DataFrame) -> dict[int, np.ndarray]:
    """At most ``SAMPLE`` of ``vectors (vector, size)`` of each length."""
    sizes = F.broadcast(vectors.groupBy("size").agg(F.count("*").alias("of_size")))  # one row a length, as there are rotations
    draw = F.pmod(F.xxhash64("vector"), F.lit(1 << 32)) / (1 << 32)
    drawn = vectors.select("vector", "size", draw.alias("draw")).join(sizes, "size").where(F.col("draw") * F.col("of_size") < SAMPLE)
    rows = drawn.orderBy("size", "draw", "vector").select("size", "vector").toArrow()
    sizes = rows["size"].to_numpy()
    return {int(k): np.array(rows["vector"].filter(pa.array(sizes == k)).to_pylist())[:SAMPLE] for k in np.unique(sizes)}


def _part(code: str, table: int) -> Column:
    width = BITS // TABLES
    return F.shiftrightunsigned(code, table * width).bitwiseAND(F.lit((1 << width) - 1))


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """``(a, b)``, a < b: pairs of ``vectors (rep, vector)`` with a cosine of at least ``THRESHOLD``."""
    sized = vectors.select("rep", "vector", F.size("vector").alias("size"))
    rotations = {size: learn_rotation(sample) for size, sample in _sample(sized).items()}
    if not rotations:
        return vectors.select(F.col("rep").alias("a"), F.col("rep").alias("b"))
    codes = store(sized.mapInArrow(_encode(rotations), "rep long, size int, code long"))
    parts = F.explode(F.array(*[F.struct(F.lit(t).alias("table"), _part("code", t).alias("part")) for t in range(TABLES)]))
    index = codes.select("rep", "size", "code", parts.alias("key")).select("rep", "size", "code", "key.*")
    near = F.explode(F.concat(F.array("part"), F.transform(F.sequence(F.lit(0), F.lit(BITS // TABLES - 1)), lambda i: F.col("part").bitwiseXOR(F.element_at(F.lit([1 << k for k in range(BITS // TABLES)]).cast("array<bigint>"), i + 1)))))
    probes = index.select(F.col("rep").alias("a"), "size", F.col("code").alias("other"), "table", near.alias("part"))
    # Spark takes the probes for as small as the codes they are made of, of which each has 68: it must not send them to all tasks.
    found = index.withColumnRenamed("rep", "b").join(probes.hint("merge"), ["size", "table", "part"]).withColumn("apart", F.col("code").bitwiseXOR(F.col("other")))
    # A pair that meets in several tables counts in the first one.
    first = F.lit(TABLES)
    for t in reversed(range(TABLES)):
        first = F.when(F.bit_count(_part("apart", t)) <= 1, t).otherwise(first)
    pairs = found.where((F.col("a") < F.col("b")) & (F.bit_count("apart") <= DISTANCE) & (first == F.col("table"))).select("a", "b")
    x, y = (vectors.select(F.col("rep").alias(i), F.col("vector").alias(f"v{i}")) for i in "ab")
    cosine = _dot("va", "vb") / F.sqrt(_dot("va", "va")) / F.sqrt(_dot("vb", "vb"))
    return pairs.join(x, "a").join(y, "b").where(cosine >= THRESHOLD).select("a", "b")


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for ``embeddings (vec_id, embedding)``.

    Vectors that are null, empty, zero or hold null or non-finite numbers link with
    nothing.  Vectors of different lengths are never linked.  Equal vectors are
    compared once and counted each.  Rows without an id are left out; of rows that
    repeat an id each is returned.  Other columns are ignored.
    """
    rows = embeddings.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = rows.where(finite)
    # The largest number becomes 1, so that squares stay finite.
    scaled = valid.withColumn("vector", F.transform("vector", lambda x: x / F.array_max(F.transform("vector", lambda y: F.abs(y)))))
    groups = store(scaled.groupBy("vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    links = store(similar_vectors(groups.groupBy("rep").agg(F.first("vector").alias("vector"))))
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(groups.select(F.col("rep").alias("b"), "copies"), "b").groupBy(F.col("a").alias("rep")).agg(F.sum("copies").alias("others"))
    components = connected_components(links.toDF("src", "dst")).toDF("rep", "component")
    about = (groups.join(others, "rep", "left").join(components, "rep", "left")
             .select("vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n"), F.coalesce("component", "rep").alias("component")))
    members = scaled.join(about, "vector").select("vec_id", "n", "component").dropDuplicates(["vec_id"])
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(members, "vec_id", "left").select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
