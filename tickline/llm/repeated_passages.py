"""Removal of passages that a document with a smaller id holds too.

Repeated strings are found as a suffix array finds them by prefix doubling: text
positions get the rank of the string that begins there, Spark sorts them by rank,
and only positions that share their rank with another document go on to longer
strings, until all are unique or have the full length.  Two things keep that far
below one row for each byte:

* The first round looks at sampled positions.  Every window of the full length
  picks the least hash among its short strings, so equal windows pick the same one
  and about one position in eighteen stands for all of them.
* Most windows that picked a position lie in equal surroundings.  The surroundings
  have a rank of their own, which settles all their windows together; only at the
  edges of repeats do single windows get ranks (of both halves) in a last round.

Ranks are hashes: equality is all that is needed, and no round has to number them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tickline.llm.rows import text_slices, with_text_columns
from tickline.llm.storage import stored
from tickline.llm.words import EXACT_CODES, RollingHash, mix, text_buffer

# A range of windows is one number: 20 bits that tell rows with the same key apart,
# 31 bits for the first window and 12 bits for how many there are.
RANGE = 1 << 12
VERSION = 1 << 43
VERSION_MASK = (1 << 20) - 1
_PLACE_BITS = 24


def sampled_ranges(data: np.ndarray, offsets: np.ndarray, length: int, short: int) -> dict[str, np.ndarray]:
    """For each sampled position: its text, the first window that picked it and how
    many did, the rank of its short string and that of its surroundings."""
    starts = np.maximum(np.diff(offsets) - length + 1, 0)
    text = np.repeat(np.arange(len(starts)), starts)
    if not len(text):
        return {k: np.zeros(0, dtype=np.int64) for k in ("text", "first", "count", "rank", "around")}
    window = np.arange(len(text)) + np.repeat(offsets[:-1] - np.cumsum(starts) + starts, starts)
    rolling = RollingHash(data, EXACT_CODES)
    ranks = rolling.of(np.arange(len(data) - short + 1), short)
    bits = np.uint64(max(_PLACE_BITS, len(ranks).bit_length()))
    least = ranks >> bits << bits | np.arange(len(ranks), dtype=np.uint64)
    span, width = length - short + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    picked = (least[window] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    begin = np.flatnonzero(np.concatenate(([True], (np.diff(picked) != 0) | (np.diff(text) != 0))))
    count = np.diff(np.append(begin, len(picked)))
    first, place = window[begin], picked[begin]
    around = mix(rolling.of(first, count - 1 + length) + ((place - first) * RANGE + count).astype(np.uint64))
    return {"text": text[begin], "first": first - offsets[text[begin]], "count": count,
            "rank": ranks[place].view(np.int64), "around": around.view(np.int64)}


def _positions(docs: DataFrame, length: int) -> DataFrame:
    """(doc, rank, around, windows) for the sampled positions of (doc, version, text).
    Equal surroundings within a text share a row, so a text that repeats itself
    does not pile up under one rank."""
    short = max(1, 2 * length // 5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, version = pc.fill_null(batch.column("text"), ""), batch.column("version").to_numpy()
            for low, high in text_slices(texts):
                found = sampled_ranges(*text_buffer(texts.slice(low, high - low)), length, short)
                text, rank, around = found["text"], found["rank"], found["around"]
                order = np.argsort(mix(around.view(np.uint64) + text.astype(np.uint64)), kind="stable")
                text, rank, around = text[order], rank[order], around[order]
                new = np.flatnonzero(np.concatenate(([True], (np.diff(text) != 0) | (np.diff(rank) != 0) | (np.diff(around) != 0)))[:len(text)])
                windows = (version[low:high][text] * VERSION + found["first"][order] * RANGE + found["count"][order])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(text[new] + low)), pa.array(rank[new]), pa.array(around[new]),
                     pa.ListArray.from_arrays(pa.array(np.append(new, len(text)).astype(np.int32)), pa.array(windows))],
                    names=["doc", "rank", "around", "windows"])

    return docs.mapInArrow(run, StructType([docs.schema["doc"], StructField("rank", LongType()), StructField("around", LongType()),
                                            StructField("windows", ArrayType(LongType()))]))


def _single_windows(docs: DataFrame, length: int) -> DataFrame:
    """(doc, rank, windows) for every window in the ranges ``edges`` of a document;
    the rank joins those of the window's two halves."""
    half = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, _ = text_buffer(batch.column("text").slice(row, 1))
                ranges = batch.column("edges")[row].values.to_numpy()
                first, count = ranges % VERSION // RANGE, ranges % RANGE
                at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
                rolling = RollingHash(data, EXACT_CODES)
                rank = mix(rolling.of(at, half) * np.uint64(3) + rolling.of(at + half, length - half))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(np.full(len(at), row))), pa.array(rank.view(np.int64)),
                     pa.array(ranges[0] // VERSION * VERSION + at * RANGE + 1)], names=["doc", "rank", "windows"])

    return docs.mapInArrow(run, StructType([docs.schema["doc"], StructField("rank", LongType()), StructField("windows", LongType())]))


def covered_bytes(ranges: np.ndarray, length: int) -> np.ndarray:
    """The maximal byte spans (begin, end) that the windows of the ranges cover."""
    if not len(ranges):
        return np.zeros((0, 2), dtype=np.int64)
    ranges = np.sort(ranges % VERSION)
    begin = ranges // RANGE
    end = np.maximum.accumulate(begin + ranges % RANGE - 1 + length)
    new = np.concatenate(([True], begin[1:] > end[:-1]))
    return np.stack((begin[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]), axis=1)


def remove_repeated_passages(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text",
                             keep_text: bool = False) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256) for each row: what is left
    without the bytes covered by strings of ``length`` bytes (2 to 2,000) that also
    begin in a row with a smaller key.  With ``keep_text`` also the remaining
    ``text``; a character of which only a part was removed is dropped.  A row
    without key loses nothing, and nothing is removed for its sake."""
    rows = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "version", F.xxhash64("text").bitwiseAND(VERSION_MASK))
    version = F.shiftright("windows", 43)
    known = rows.where(F.col("doc").isNotNull())
    same, around = Window.partitionBy("rank"), Window.partitionBy("rank", "around")
    ranked = (_positions(known, length)
              .withColumns({"_first": F.min("doc").over(same), "_last": F.max("doc").over(same),
                            "_low": F.min("around").over(same), "_high": F.max("around").over(same)})
              .where("_first < _last").withColumn("_before", F.min("doc").over(around)))
    shared = stored(ranked.where("_before < doc or _low < _high").select(
        "doc", F.explode("windows").alias("windows"), (F.col("_before") < F.col("doc")).alias("settled")), "shared-positions")
    edges = shared.where("not settled").groupBy("doc", version.alias("version")).agg(F.collect_list("windows").alias("edges"))
    single = _single_windows(known.join(edges, ["doc", "version"]), length)
    single = stored(single.withColumn("_before", F.min("doc").over(same)).where("_before < doc").select("doc", "windows"),
                    "repeated-windows")
    repeated = (shared.where("settled").drop("settled").unionByName(single).groupBy("doc", version.alias("version"))
                .agg(F.collect_list("windows").alias("ranges")))
    fields = [StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()),
              StructField("kept_sha256", StringType()), StructField("_left", StringType())]

    def compute(texts: pa.Array, batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = text_buffer(texts)
        out = []
        for row, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
            ranges = batch.column("ranges")[row].values
            spans = covered_bytes(np.zeros(0, dtype=np.int64) if ranges is None else ranges.to_numpy(), length)
            own, at = memoryview(data[low:high]), np.concatenate(([0], spans.ravel(), [high - low])).tolist()
            left = b"".join([own[a:b] for a, b in zip(at[::2], at[1::2])])
            out.append((high - low, (spans[:, 1] - spans[:, 0]).sum(), len(spans), hashlib.sha256(left).hexdigest(),
                        left.decode("utf-8", errors="ignore") if keep_text else None))
        return [pa.array(list(column), pa.string() if n > 2 else pa.int64()) for n, column in enumerate(zip(*out))]

    done = with_text_columns(rows.join(repeated, ["doc", "version"], "left"), "text", StructType(fields), compute)
    result = [F.col("doc").alias(key), *[f.name for f in fields[:-1]]]
    return done.select(*result, *([F.col("_left").alias(text)] if keep_text else []))
