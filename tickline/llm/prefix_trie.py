"""The trie of conversation prefixes: which openings conversations share.

Every distinct sequence of first turns is a node.  Spark's ROLLUP over one column
for each turn position aggregates all prefixes of a conversation together.  A
conversation with more turns than columns continues in further rows, keyed by
the node where the row before it ends, so its length has no limit.

A node is known by a 128-bit fingerprint of its turns: the exclusive or of one
hash for each (position, turn), which can be taken turn by turn."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.storage import stored

COLUMNS = 8
ID_RANGE = 4_096  # conversation ids hashed as one piece of text
_TURNS = [f"t{n}" for n in range(COLUMNS)]


def order_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): positions count from 0 in the order of
    ``turn``, null first; equal turns are ordered by role and text.  Null roles and
    texts are empty; rows without a ``conv_id`` belong to no conversation."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return rows.select("conv_id", (F.row_number().over(order) - 1).cast("long").alias("position"), "role", "text")


def _root() -> Column:
    """The node without turns."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _steps(position: Column, turn: Column) -> list[Column]:
    """What a turn adds to both halves of a fingerprint."""
    return [F.xxhash64(position, turn), F.xxhash64(turn, position, F.lit("second half"))]


def _blocks(turns: DataFrame) -> DataFrame:
    """One row for each conversation and COLUMNS turns: the node before them, the
    turns as columns, and the node after them."""
    said = order_turns(turns).select(
        "conv_id", "position", F.struct(F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))).alias("id"),
                                        F.octet_length("text").cast("long").alias("size")).alias("said"))
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    steps = _steps(F.col("position"), F.col("said.id"))
    after = [F.bit_xor(step).over(so_far) for step in steps]
    said = said.select("*", F.struct(*(x.alias(n) for x, n in zip(after, "ab"))).alias("after"),
                       F.struct(*(x.bitwiseXOR(s).alias(n) for x, s, n in zip(after, steps, "ab"))).alias("before"))
    column = F.col("position") % COLUMNS
    return said.groupBy("conv_id", F.floor(F.col("position") / COLUMNS).alias("block")).agg(
        F.min_by("before", "position").alias("prior"), F.max_by("after", "position").alias("last"),
        *(F.max(F.when(column == n, F.col("said"))).alias(name) for n, name in enumerate(_TURNS)))


def _prefixes(rows: DataFrame, totals: str) -> DataFrame:
    """``totals`` for every prefix of the turn columns: its node, the node one turn
    before, its depth, and the bytes of its last text."""
    turns = ", ".join(_TURNS)
    rolled = rows.sparkSession.sql(
        f"SELECT block, prior, {turns}, {COLUMNS} - bit_count(grouping_id()) AS n, {totals} "
        f"FROM {{rows}} GROUP BY block, prior, ROLLUP({turns})", rows=rows)
    # a row that ends before column n has no prefix of n turns
    rolled = rolled.withColumn("path", F.array_compact(F.array(*_TURNS))).where("n > 0 and size(path) = n")
    depth = (F.col("block") * COLUMNS + F.col("n")).cast("long")
    node = [F.col("prior.a"), F.col("prior.b")]
    for n, name in enumerate(_TURNS):
        steps = _steps(F.col("block") * COLUMNS + n, F.col(f"{name}.id"))
        node = [half.bitwiseXOR(F.when(F.col("n") > n, step).otherwise(F.lit(0))) for half, step in zip(node, steps)]
    last = _steps(depth - 1, F.element_at("path", -1)["id"])
    return rolled.withColumns({
        "depth": depth, "size": F.element_at("path", -1)["size"], "node": F.struct(*(x.alias(n) for x, n in zip(node, "ab")))}).withColumn(
        "parent", F.struct(*(F.col(f"node.{n}").bitwiseXOR(step).alias(n) for step, n in zip(last, "ab")))).drop("n", "path")


def _with_blocks_below(groups: DataFrame) -> DataFrame:
    """Sums over all blocks under a node.  ``groups`` (node, above, leaves, saved) hold
    what the next block adds under ``node``; ``above`` is the node where the block
    around it begins, null in the first.  Every round doubles the distance."""
    sums = stored(groups, "subtrees")
    while sums.where("above is not null").limit(1).count():
        up = sums.where("above is not null").groupBy(F.col("above").alias("node")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = sums.select(F.col("node").alias("above"), F.col("above").alias("next"))
        sums = stored(sums.join(up, "node", "left").join(further, "above", "left").select(
            "node", F.col("next").alias("above"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "subtrees")
    return sums.drop("above")


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of ``ends`` (node, conv_id).  The ids of a node are hashed in
    order, piece by piece, so a node where very many conversations end needs no memory."""
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield _digests(done)
        yield _digests([] if node is None else [(*node, state.hexdigest())])

    return pieces.select("node.a", "node.b", "piece", "ids").repartition("a", "b").sortWithinPartitions(
        "a", "b", "piece").mapInArrow(digest, "a long, b long, ends_sha256 string").select(
        F.struct("a", "b").alias("node"), "ends_sha256")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kind) for n, kind in enumerate(kinds.values())],
                                      names=list(kinds))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id,
    turn, role, text), from the empty one on.

    ``conversations`` (conv_id) may name further ones, also without turns.  A node has
    ``conv_id``, its smallest member; ``depth``, its number of turns; the parent's
    ``conv_id``; members, children and childless nodes below it; ``saved_tokens``,
    the bytes of text that all members but the first repeat, summed over the
    subtree; and the hash of the ids of the members that end here.  Without any
    conversation the result is empty."""
    blocks = stored(_blocks(turns), "conversation-blocks")
    lasts = blocks.groupBy("conv_id").agg(F.max_by("last", "block").alias("node"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(lasts, "conv_id", "left_anti")
        lasts = lasts.unionByName(silent.select("conv_id", _root().alias("node")))
    lasts = stored(lasts, "conversation-ends")

    nodes = _prefixes(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id").withColumn("saved", (F.col("n_convs") - 1) * F.col("size"))
    nodes = stored(nodes, "prefixes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    values = nodes.select("block", "prior", *_TURNS, "node", "saved").join(children, "node", "left").withColumn(
        "leaf", F.col("n_children").isNull().cast("long"))

    # later blocks are summed up first; their sums then count at the node where they begin
    groups = values.where("block > 0").groupBy(F.col("prior").alias("node")).agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"))
    places = nodes.select("node", F.when(F.col("block") > 0, F.col("prior")).alias("above"))
    below = _with_blocks_below(groups.join(places, "node")).withColumnRenamed("saved", "later")
    values = values.join(below, "node", "left").withColumns({
        "leaf": F.col("leaf") + F.coalesce("leaves", F.lit(0)), "saved": F.col("saved") + F.coalesce("later", F.lit(0))})
    values = stored(values.select("block", "prior", *_TURNS, "leaf", "saved"), "prefix-values")
    sums = _prefixes(values, "sum(leaf) AS n_leaves, sum(saved) AS saved_tokens").select("node", "n_leaves", "saved_tokens")

    root = lasts.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        _root().alias("node"), F.lit(None).cast("struct<a: bigint, b: bigint>").alias("parent"), F.lit(0).cast("long").alias("depth"),
        "n_convs", "conv_id")
    root_sums = values.where("block = 0").agg(F.coalesce(F.sum("leaf"), F.lit(1)).alias("n_leaves"),
                                              F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"))
    every = nodes.select("node", "parent", "depth", "n_convs", "conv_id").unionByName(root)
    parents = every.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return every.join(parents, "parent", "left").join(children, "node", "left").join(
        sums.unionByName(root_sums.select(_root().alias("node"), "*")), "node", "left").join(_hashed_ids(lasts), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
