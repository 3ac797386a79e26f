"""Words that differ by one letter, and the common form that a rare one stands for.

The words form a trie, kept as a table of edges.  A frontier of states (word, node,
letters left, edits) starts in the middle of every word and moves down level by
level: each step joins the states of one depth with the edges there.  A state may
leave its word once, by another letter or by one letter more; a state that has
used its edit and reaches the end of another word has found a neighbour.

Two words one edit apart agree on their first or on their last half.  Words
therefore stand in the trie twice, forwards and backwards, and every search begins
behind the half that agrees, where the trie has few branches.

An edge also tells the letter after it, so most states end before they are made.
Runs of more than TRIE_LETTERS letters (encoded data, mostly) would need as many
levels; they are matched exactly by hashes of what is left without one letter."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.storage import stored
from tickline.llm.words import RollingHash, mix

LETTER = "[A-Za-z\\u00C0-\\u00FF]"
TRIE_LETTERS = 32
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CODES = np.random.default_rng(31).integers(1, 2**63, 256, dtype=np.uint64)


def split_words(docs: DataFrame, text: str = "text", min_letters: int = 1) -> DataFrame:
    """``docs`` with a row for each run of at least ``min_letters`` letters in its text, as
    ``word``, in place of the text; A-Z are in lower case.  A null text has none."""
    runs = F.regexp_extract_all(F.translate(text, _CAPITALS, _CAPITALS.lower()), F.lit(f"{LETTER}{{{min_letters},}}"), F.lit(0))
    return docs.select(*[c for c in docs.columns if c not in (text, "word")], F.explode(runs).alias("word"))


def count_words(words: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) for rows of single words; shorter, rarer and null ones are left out."""
    return words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first states, one for each word and direction, and the edges (depth, node,
    letter, after): ``letter`` is empty where a word ends."""
    paths = words.select("word", F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("path"))
    starts = paths.withColumn("depth", F.expr("int(char_length(word) div 2 + 1)")).selectExpr(
        "word", "depth", "left(path, depth) AS node", "substr(path, depth + 1) AS rest", "0 AS edits")
    # a word is met by others that are a letter shorter, so its edges begin where theirs do
    depths = F.sequence(F.floor((F.char_length("word") - 1) / 2).cast("int") + 1, F.char_length("path"))
    edges = paths.select("path", F.explode(depths).alias("depth")).selectExpr(
        "depth", "left(path, depth) AS node", "substr(path, depth + 1, 1) AS letter", "substr(path, depth + 2, 1) AS after")
    return starts, edges.distinct()


_NEXT_STATES = """
    filter(array(
        if(letter = first, struct(substr(rest, 2) AS rest, edits AS edits), null),
        if(edits = 0 AND letter > first AND first <> '' AND after = second, struct(substr(rest, 2) AS rest, 1 AS edits), null),
        if(edits = 0 AND letter <> first AND letter <> '' AND after = first, struct(rest AS rest, 1 AS edits), null)
    ), s -> s IS NOT NULL)"""


def _neighbours_in_trie(words: DataFrame) -> DataFrame:
    """(a, b): every two words one edit apart, once or more.  Of two words of equal
    length only the one with the smaller letter looks for the other, of different
    lengths only the shorter one."""
    starts, edges = _trie(words)
    starts, edges = stored(starts, "trie-starts", by="depth"), stored(edges, "trie-edges", by="depth")
    first, last = edges.agg(F.coalesce(F.min("depth"), F.lit(1)), F.coalesce(F.max("depth"), F.lit(1))).first()
    frontier, found = starts.limit(0).drop("depth"), []
    for depth in range(first, last + 1):
        here = frontier.unionByName(starts.where(F.col("depth") == depth).drop("depth"))
        states = here.selectExpr("*", "left(rest, 1) AS first", "substr(rest, 2, 1) AS second")
        steps = states.join(edges.where(F.col("depth") == depth).drop("depth"), "node").where(
            "(letter = first AND after = second) OR (edits = 0 AND letter <> '' AND letter <> first AND (after = first OR after = second))")
        moved = steps.select("word", "node", "letter", F.explode(F.expr(_NEXT_STATES)).alias("s"))
        moved = stored(moved.select("word", F.concat("node", "letter").alias("node"), "s.rest", "s.edits",
                                    (F.col("letter") == "").alias("ended")), "trie-states")
        found.append(moved.where("ended and edits = 1").select("word", "node"))
        frontier = moved.where("not ended").drop("ended")
    ends = reduce(DataFrame.unionByName, found)
    other = F.expr("if(left(node, 1) = '>', substr(node, 2), reverse(substr(node, 2)))")
    return ends.select(F.col("word").alias("a"), other.alias("b"))


def _neighbours_by_hash(words: DataFrame) -> DataFrame:
    """(a, b): the same for long words.  A word is known by hashes of the letters before
    and behind each place, with the letter there and without it; words one edit apart
    share such a pair of hashes, and those that do are compared letter by letter."""

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, key in zip(batch.column("word").to_pylist(), batch.column("key").to_pylist()):
                letters = np.frombuffer(word.encode("latin-1"), dtype=np.uint8)  # LETTER has no others
                hashes, at = RollingHash(letters, _CODES), np.arange(len(letters) + 1)
                before, behind = mix(hashes.of(np.zeros_like(at), at)), hashes.of(at, len(letters) - at)
                both = np.concatenate((before + behind, before[:-1] + behind[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(both), key)), pa.array(np.concatenate((at, at[:-1]))), pa.array(both.view(np.int64)),
                     pa.array(np.arange(len(both)) < len(at))], names=["key", "at", "hash", "whole"])

    keyed = words.select("word", F.xxhash64("word").alias("key"))
    rows = stored(keyed.mapInArrow(halves, "key long, at long, hash long, whole boolean"), "long-words")
    shorter = rows.where("not whole").select(F.col("key").alias("other"), "at", "hash")
    pairs = rows.join(shorter, ["at", "hash"]).where("key <> other AND (whole OR key < other)").select("key", "other").distinct()
    a, b = keyed.select("key", F.col("word").alias("a")), keyed.select(F.col("key").alias("other"), F.col("word").alias("b"))
    return pairs.join(a, "key").join(b, "other").where(F.levenshtein("a", "b", 1) == 1).select("a", "b")


def find_neighbours(words: DataFrame) -> DataFrame:
    """(word, near): both directions of every two of ``words`` (word) that differ by
    exactly one inserted, deleted or replaced letter."""
    length = F.char_length("word")
    pairs = _neighbours_in_trie(words.where(length <= TRIE_LETTERS)).unionByName(_neighbours_by_hash(words.where(length >= TRIE_LETTERS)))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p"))
    return both.select("p.word", "p.near").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps of ``forms`` (word, form) lead.  A form is several
    times as frequent as its word, so steps are few; every round doubles them."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while roots.join(roots.select(F.col("word").alias("root")), "root", "left_semi").limit(1).count():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")
    return roots


def group_spelling_variants(words: DataFrame, min_letters: int = 7, min_count: int = 2, dominance: int = 10) -> DataFrame:
    """The words of a corpus, given as one row for each occurrence (see
    :func:`split_words`, which may leave out runs shorter than ``min_letters``), with
    the words they are variants of.

    One row for each word of :func:`count_words`: ``form``, its most frequent
    neighbour (the smallest of equals), if that is at least ``dominance`` times as
    frequent, else null; ``root``, the last word on the way from form to form; its
    occurrences ``n``, its neighbours ``n_near`` and the occurrences ``form_n`` of
    the form.  Without any word the result is empty."""
    words = stored(count_words(words, min_letters, min_count), "words")
    near = find_neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    variants = F.col("best.n") <= -dominance * F.col("n")
    rows = stored(words.join(best, "word", "left").select(
        "word", F.when(variants, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(variants, -F.col("best.n")).alias("form_n")), "variants")
    roots = _last_forms(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
