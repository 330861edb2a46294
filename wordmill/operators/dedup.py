"""Duplicate and near-duplicate detection for files and documents.

None of these reports gathers a file or a group of copies into one row or one
task: file fingerprints are XOR aggregates of per-line hashes, similarity
candidates come from MinHash bands, and duplicate groups are connected
components of star-shaped links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions import terms as T
from wordmill.operators.corpus import line_terms
from wordmill.operators.csvdocs import documents
from wordmill.session import materialize, store


def positions_within(df: DataFrame, key: str, order: str | list[str], partitions: int | None = None) -> DataFrame:
    """Add ``pos``: the 1-based rank of ``order`` within each ``key``, skew-safe.

    Rows are range-partitioned on (key, order), so a huge key spreads over many
    tasks.  Each task numbers its rows; a small table of per-(task, key) counts
    gives every task the number of rows of the same key in earlier tasks.  The
    numbered rows are checkpointed to the shared checkpoint folder so a
    recomputation after a lost executor sees the same numbering.  (key, order)
    must be unique.
    """
    order = [order] if isinstance(order, str) else list(order)
    # Without an explicit count, adaptive execution sizes the range partitions
    # by bytes; coalescing keeps them contiguous, so the numbering stays valid.
    ranged = (df.repartitionByRange(partitions, key, *order) if partitions
              else df.repartitionByRange(key, *order))
    numbered = (ranged.sortWithinPartitions(key, *order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = materialize(numbered)
    stats = numbered.groupBy("_pid", key).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    return (numbered.join(stats.select("_pid", key, "_first", "_before"), ["_pid", key])
            .withColumn("pos", F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1))
            .drop("_pid", "_mid", "_first", "_before"))


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files (hidden ones included) whose sequences of line values are equal.

    A file's fingerprint is its line count and two XOR aggregates of 64-bit
    hashes of (position, NULL flag, value): equal sequences give equal
    fingerprints, and unequal ones collide with probability about 2^-128.
    """
    # Only a 128-bit digest of each line travels through the numbering and its
    # checkpoint, not the line itself.
    digests = lines.select("path", "line_no",
                           F.xxhash64(F.lit(1), F.col("value").isNull(), "value").alias("d1"),
                           F.xxhash64(F.lit(2), F.col("value").isNull(), "value").alias("d2"))
    pos = positions_within(digests, "path", "line_no")
    h1 = F.xxhash64(F.lit(3), "pos", "d1")
    h2 = F.xxhash64(F.lit(4), "pos", "d2")
    prints = pos.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(h1).alias("a"),
                                     F.bit_xor(h2).alias("b"))
    groups = prints.groupBy("n", "a", "b").agg(F.min("path").alias("group_path"),
                                               F.count(F.lit(1)).alias("group_size"))
    return (prints.join(groups.where(F.col("group_size") >= 2), ["n", "a", "b"])
            .select("path", "group_path", "group_size"))


MINHASH_BANDS = 12
MINHASH_ROWS = 5


def minhash_signatures(sets: DataFrame, key: str, item: str, bands: int = MINHASH_BANDS,
                       rows: int = MINHASH_ROWS) -> DataFrame:
    """``(key, n_items, sig)``: MinHash signature of each set, as ``bands * rows`` minima.

    Every minimum is an ordinary ``min`` aggregate of a seeded hash, so
    signatures are built with partial aggregation and no row explosion.
    """
    mins = [F.min(F.xxhash64(F.lit(1000 + i), F.col(item))).alias(f"h{i}") for i in range(bands * rows)]
    sig = sets.groupBy(key).agg(F.count(F.lit(1)).alias("n_items"), *mins)
    return sig.select(key, "n_items", F.array(*[F.col(f"h{i}") for i in range(bands * rows)]).alias("sig"))


def near_duplicate_files(lines: DataFrame, threshold: float = 0.8, min_terms: int = 20,
                         bands: int = MINHASH_BANDS, rows: int = MINHASH_ROWS) -> DataFrame:
    """Pairs of visible files with term-set Jaccard at least ``threshold``, with exact Jaccard.

    Candidates are files sharing one MinHash band (``bands`` bands of ``rows``
    hashes: a pair at J = 0.8 becomes a candidate with probability above 0.99);
    every candidate is then checked against the exact term sets.
    """
    sets = materialize(line_terms(lines, "path").select("path", "word").distinct())
    sig = minhash_signatures(sets, "path", "word", bands, rows).where(F.col("n_items") >= min_terms)
    banded = sig.select("path", "n_items", F.posexplode(
        F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                    lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))).alias("band", "bucket"))
    a = banded.select(F.col("path").alias("path_a"), "band", "bucket")
    b = banded.select(F.col("path").alias("path_b"), "band", "bucket")
    candidates = (a.join(b, ["band", "bucket"]).where(F.col("path_a") < F.col("path_b"))
                  .select("path_a", "path_b").distinct())
    sizes = sig.select("path", "n_items")
    words_a = sets.select(F.col("path").alias("path_a"), "word")
    words_b = sets.select(F.col("path").alias("path_b"), "word")
    shared = (candidates.join(words_a, "path_a").join(words_b, ["path_b", "word"])
              .groupBy("path_a", "path_b").agg(F.count(F.lit(1)).alias("shared")))
    j = (candidates.join(shared, ["path_a", "path_b"], "left").fillna(0, subset=["shared"])
         .join(sizes.select(F.col("path").alias("path_a"), F.col("n_items").alias("na")), "path_a")
         .join(sizes.select(F.col("path").alias("path_b"), F.col("n_items").alias("nb")), "path_b"))
    jac = F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))
    return j.select("path_a", "path_b", jac.alias("jaccard")).where(F.col("jaccard") >= threshold)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of an undirected edge list ``(src, dst)``.

    The component id is the smallest node id.  Every round each node joins the
    smallest of itself and its neighbours, and the graph shrinks to the nodes
    that were joined; this goes on until no edge is left.  Even rounds compare
    the ids themselves, which finishes stars at once; odd rounds compare hashes
    of them, so that a chain loses a constant share of its nodes whatever the
    order of its ids.  Each round is stored in the shared checkpoint folder: a
    lost executor repeats that round only.
    """
    links = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where(F.col("u") != F.col("v"))
    links = store(links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    joined = []
    while not joined or not links.isEmpty():
        ranked = links.groupBy("u").agg(F.min(_ranked("v", len(joined))).alias("near"))
        own = _ranked("u", len(joined))
        parent = store(ranked.select(F.col("u").alias("node"), F.least(own, "near")["id"].alias("parent")))
        joined.append(parent)
        links = store(links.join(parent.select(F.col("node").alias("u"), F.col("parent").alias("pu")), "u")
                      .join(parent.select(F.col("node").alias("v"), F.col("parent").alias("pv")), "v")
                      .where(F.col("pu") != F.col("pv")).select(F.col("pu").alias("u"), F.col("pv").alias("v")).distinct())
    roots = joined.pop()
    while joined:
        later = roots.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        roots = (joined.pop().join(later, "parent", "left")
                 .select("node", F.coalesce("root", "parent").alias("parent")))
    roots = store(roots)
    smallest = roots.groupBy("parent").agg(F.min("node").alias("component"))
    return roots.join(smallest, "parent").select("node", "component")


def _ranked(column: str, turn: int) -> Column:
    """A node with what it is compared by in this round."""
    rank = F.xxhash64(column, F.lit(turn)) if turn % 2 else F.lit(0).cast("long")
    return F.struct(rank.alias("rank"), F.col(column).alias("id"))


SHINGLE_TERMS = 8


def shingles(col: str, width: int = SHINGLE_TERMS):
    """The windows of ``width`` consecutive elements of array column ``col``, space-joined.

    ``width`` shifted slices are zipped and joined, so the array is read once
    per row rather than once per window.
    """
    n = F.size(col)
    shifted = [F.slice(col, k + 1, F.greatest(n - width + 1, F.lit(0))) for k in range(width)]
    return F.when(n >= width, F.transform(F.arrays_zip(*shifted),
                                          lambda s: F.concat_ws(" ", *[s[str(k)] for k in range(width)])))


def duplicate_doc_groups(records: DataFrame, width: int = SHINGLE_TERMS) -> DataFrame:
    """Documents linked, directly or transitively, by a shared run of ``width`` terms.

    A shingle shared by many documents links each of them to the smallest of
    them (a star), never to each other, so edges grow linearly with the group.
    """
    sh = (documents(records).select("doc_id", T.terms("text").alias("t"))
          .select("doc_id", F.explode(shingles("t", width)).alias("shingle")).distinct())
    first = sh.groupBy("shingle").agg(F.min("doc_id").alias("root"))
    edges = (sh.join(first, "shingle").where(F.col("doc_id") != F.col("root"))
             .select(F.col("doc_id").alias("src"), F.col("root").alias("dst")).distinct())
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("doc_id"), F.col("component").alias("group_id"), "group_size"))

