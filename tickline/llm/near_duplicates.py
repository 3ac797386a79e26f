"""Groups of near-equal documents by the similarity of their word shingles.

1. Every document becomes a set of shingles with a SuperMinHash signature; equal
   sets are one node from here on, however many copies there are.
2. Nodes that agree in a band of the signature share a bucket.  Within a bucket
   every node is compared with one pivot, the node that shares most buckets, so a
   bucket of n copies costs n comparisons.
3. Links are confirmed on the full sets and joined to groups.
4. Nodes that stayed outside their pivot's group may still be linked with another
   node compared with that pivot.  What each lacks of the pivot and has beyond it
   gives their common shingles exactly, and sums of these rule most pairs out.

There are so many bands that a link of the given similarity is overlooked with a
probability below one in a million."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tickline.llm.components import connected_groups
from tickline.llm.rows import with_text_columns
from tickline.llm.shingles import band_hashes, shingle_sets, signatures
from tickline.llm.storage import stored
from tickline.llm.words import mix

LEAST_BANDS, BAND_ROWS = 25, 5
OVERLOOKED = 1e-6


def band_count(similarity: float) -> int:
    """Bands of which at least one agrees for sets of this similarity, but for a share of OVERLOOKED."""
    agrees = min(similarity, 0.99) ** BAND_ROWS
    return max(LEAST_BANDS, math.ceil(math.log(OVERLOOKED) / math.log1p(-agrees)))


def _signed(docs: DataFrame, text: str, length: int, bands_of_set: int) -> DataFrame:
    """With ``n_shingles``, two sums that name the set, and a hash for each band."""
    fields = StructType([StructField("n_shingles", LongType()), StructField("_set_a", LongType()),
                         StructField("_set_b", LongType()), StructField("_bands", ArrayType(LongType()))])

    def compute(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        hashes, first = shingle_sets(texts, length)
        names = []
        for salt in (1, 2):
            sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(hashes + np.uint64(salt)), dtype=np.uint64)))
            names.append(pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)))
        bands = band_hashes(signatures(hashes, first, bands_of_set * BAND_ROWS), BAND_ROWS)
        edges = np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32)
        return [pa.array(np.diff(first)), *names, pa.ListArray.from_arrays(pa.array(edges), pa.array(bands.ravel().view(np.int64)))]

    return with_text_columns(docs, text, fields, compute)


def _with_sets(docs: DataFrame, text: str, length: int) -> DataFrame:
    """With ``shingles``, the full set as hashes."""
    def compute(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        hashes, first = shingle_sets(texts, length)
        return [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))]

    return with_text_columns(docs, text, StructType([StructField("shingles", ArrayType(LongType()))]), compute)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (pivot, node) whose full sets are similar enough, as links (a, b)."""
    both = _with_both_sets(pairs, sets).withColumn("_common", F.size(F.array_intersect("_pivot", "_node")))
    enough = 100 * F.col("_common") >= percent * (F.size("_pivot") + F.size("_node") - F.col("_common"))
    return both.where(enough).select(F.col("pivot").alias("a"), F.col("node").alias("b"))


def _with_both_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    pivots = sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("_pivot"))
    return pairs.join(pivots, "pivot").join(sets.select("node", F.col("shingles").alias("_node")), "node")


def _pivot_pairs(buckets: DataFrame) -> DataFrame:
    """(pivot, node) for every node of a bucket and the bucket's pivot."""
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size"))
    weight = buckets.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("weight"))
    pivots = buckets.join(weight, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("pivot"))
    return buckets.join(pivots, "bucket").where("node <> pivot").select("pivot", "node").distinct()


def _outside_links(pairs: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between nodes of different groups that share a pivot."""
    of_pivot = groups.select(F.col("node").alias("pivot"), F.col("root").alias("_home"))
    rows = pairs.join(groups, "node", "left").join(of_pivot, "pivot", "left").select(
        "pivot", "node", F.coalesce("root", "node").alias("root"), F.coalesce("_home", "pivot").alias("home"))
    open_pivots = rows.groupBy("pivot").agg(F.count("*").alias("n"), F.max((F.col("root") != F.col("home")).cast("int")).alias("outside"))
    rows = rows.join(open_pivots.where("n > 1 and outside = 1").select("pivot"), "pivot")
    compared = stored(_with_both_sets(rows, sets).select(
        "pivot", "node", "root", "home", F.size("_pivot").alias("whole"), F.size("_node").alias("size"),
        F.array_except("_pivot", "_node").alias("lacks"), F.array_except("_node", "_pivot").alias("extra")), "compared")
    other = compared.select("pivot", *[F.col(c).alias(f"_{c}") for c in ("node", "root", "size", "lacks", "extra")])
    # similarity t needs t / (1 + t) of both sizes in common
    needed = percent * (F.col("size") + F.col("_size"))
    most = F.col("whole") - F.greatest(F.size("lacks"), F.size("_lacks")) + F.least(F.size("extra"), F.size("_extra"))
    common = (F.col("whole") - F.size("lacks") - F.size("_lacks") + F.size(F.array_intersect("lacks", "_lacks"))
              + F.size(F.array_intersect("extra", "_extra")))
    linked = ((F.col("root") != F.col("_root")) & ((100 + percent) * most >= needed) & ((100 + percent) * common >= needed))
    return (compared.where("root <> home").join(other, "pivot").where(linked)
            .select(F.col("node").alias("a"), F.col("_node").alias("b")))


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5,
                          similarity: float = 0.8) -> DataFrame:
    """(key, n_shingles, component_id, kept, text_hash) for each row.  ``component_id`` is the
    smallest key that links of at least ``similarity`` (in whole hundredths) lead
    to, ``kept`` marks the row with that key.  Texts without words are linked with
    nothing; a row without key is kept with a null ``component_id``."""
    percent = round(100 * similarity)
    texts = docs.select(F.col(key).alias("node"), F.col(text).alias("_text"))
    hashed = texts.withColumn("text_hash", F.xxhash64("_text"))
    signed = stored(_signed(hashed, "_text", shingle_words, band_count(percent / 100)).drop("_text"), "signatures")
    name = ["n_shingles", "_set_a", "_set_b"]
    nodes = stored(signed.where("n_shingles > 0 and node is not null").groupBy(*name)
                   .agg(F.min("node").alias("node"), F.first("_bands").alias("_bands")), "distinct-sets")
    banded = nodes.select("node", F.explode("_bands").alias("bucket"))
    several = banded.groupBy("bucket").agg(F.min("node").alias("_low"), F.max("node").alias("_high")).where("_low < _high")
    buckets = stored(banded.join(several.select("bucket"), "bucket"), "buckets")
    sets = texts.join(buckets.select("node").distinct(), "node", "left_semi")
    sets = stored(_with_sets(sets, "_text", shingle_words).drop("_text").dropDuplicates(["node"]), "sets")
    pairs = stored(_pivot_pairs(buckets), "pivot-pairs")
    links = stored(_confirmed(pairs, sets, percent), "pivot-links")
    groups = stored(connected_groups(links), "groups")
    more = _outside_links(pairs, groups, sets, percent)
    groups = connected_groups(more.unionByName(groups.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    roots = nodes.drop("_bands").join(groups, "node", "left").select(*name, F.coalesce("root", "node").alias("_root"))
    component = F.when(F.col("n_shingles") > 0, F.col("_root")).otherwise(F.col("node"))
    return (signed.drop("_bands").join(roots, name, "left").withColumn("component_id", F.when(F.col("node").isNotNull(), component))
            .select(F.col("node").alias(key), "n_shingles", "component_id",
                    F.coalesce(F.col("node") == F.col("component_id"), F.lit(True)).alias("kept"), "text_hash"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5,
                         similarity: float = 0.8) -> DataFrame:
    """One document of each group of near-equal ones, the one with the smallest key.
    A row that repeats another's key and text is left out, too."""
    groups = group_near_duplicates(docs.select(key, text), key, text, shingle_words, similarity)
    left_out = groups.where("not kept").select(F.col(key).alias("_key"), F.col("text_hash").alias("_hash")).distinct()
    hashed = docs.withColumn("_text_hash", F.xxhash64(text))
    known = hashed.where(F.col(key).isNotNull()).join(
        left_out, (F.col(key) == F.col("_key")) & (F.col("_text_hash") == F.col("_hash")), "left_anti")
    return known.dropDuplicates([key, "_text_hash"]).unionByName(hashed.where(F.col(key).isNull())).drop("_text_hash")
