"""Documents that hold items of a test set, found by greedy string tiling.

Windows of words shared by a document and an item are the seeds.  For each such
pair the longest common run is marked first, then the longest one among the
unmarked words, and so on down to the seed length, so passages whose sentences
were reordered or edited still cover the item.  Runs come from Karp-Rabin hashes:
neighbouring seeds at the same distance form one run.

The test set is read in blocks of bounded size, each sent to the executors;
the documents are read once and never shuffled."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from tickline.llm.rows import with_text_columns
from tickline.llm.words import FOLDED_CODES, Spans, split_spans, text_buffer, window_hashes

SEED_WORDS = 5
LEAK_COVERAGE = 0.5
# Test-set text in one block; its seeds take about ten times as much memory.
BLOCK_BYTES = 4_000_000


@dataclass
class SeedBlock:
    """The seeds of some items: sorted hashes, each with its item and position."""

    ids: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    position: np.ndarray


def _folded_words(texts: pa.Array) -> Spans:
    return split_spans(*text_buffer(texts), codes=FOLDED_CODES)


def seed_block(ids: list[int], texts: list[str]) -> SeedBlock:
    words = _folded_words(pa.array(texts, pa.string()))
    hashes, first = window_hashes(words, SEED_WORDS)
    item = np.repeat(np.arange(len(ids)), np.diff(first))
    order = np.argsort(hashes, kind="stable")
    return SeedBlock(np.array(ids, dtype=np.int64), words.counts, hashes[order], item[order],
                     (np.arange(len(hashes)) - first[item])[order])


def _blocks(items: Iterable[tuple[int, str]]) -> Iterator[SeedBlock]:
    ids, texts, size = [], [], 0
    for key, text in items:
        ids.append(key)
        texts.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield seed_block(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield seed_block(ids, texts)


def tiled_words(item: np.ndarray, doc: np.ndarray) -> int:
    """Words of an item covered by greedy tiles, from the positions of the seeds
    that it shares with a document (``item[k]`` equals ``doc[k]``)."""
    order = np.lexsort((item, doc - item))
    item, doc = item[order], doc[order]
    fresh = np.concatenate(([True], (np.diff(doc - item) != 0) | (np.diff(item) != 1)))
    begin = np.flatnonzero(fresh)
    length = np.diff(np.append(begin, len(item))) + SEED_WORDS - 1
    runs = [(-int(n), int(i), int(j)) for n, i, j in zip(length, item[begin], doc[begin])]
    heapq.heapify(runs)
    in_item, in_doc = (np.zeros(int(x.max()) + SEED_WORDS, dtype=bool) for x in (item, doc))
    covered = 0
    while runs:
        size, i, j = heapq.heappop(runs)
        taken = in_item[i:i - size] | in_doc[j:j - size]
        if not taken.any():
            in_item[i:i - size] = in_doc[j:j - size] = True
            covered -= size
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([True], taken, [True]))))
        for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()):  # the free parts of the run
            if high - low >= SEED_WORDS:
                heapq.heappush(runs, (low - high, i + low, j + low))
    return covered


def item_coverage(words: Spans, block: SeedBlock) -> list[tuple[int, int, float]]:
    """(text, item, covered share of the item) for all that share a seed."""
    hashes, first = window_hashes(words, SEED_WORDS)
    low = np.searchsorted(block.hashes, hashes)
    seen = np.flatnonzero(block.hashes[np.minimum(low, len(block.hashes) - 1)] == hashes) if len(block.hashes) else []
    if not len(seen):
        return []
    low = low[seen]
    many = np.searchsorted(block.hashes, hashes[seen], side="right") - low
    seed = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
    at = np.repeat(seen, many)
    text = np.searchsorted(first, at, side="right") - 1
    item, position, place = block.item[seed], block.position[seed], at - first[text]
    order = np.lexsort((item, text))
    text, item, position, place = text[order], item[order], position[order], place[order]
    cuts = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0)) + 1
    return [(int(text[a]), int(item[a]), tiled_words(position[a:b], place[a:b]) / int(block.lengths[item[a]]))
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(text)])]


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                         item_text: str = "text", threshold: float = LEAK_COVERAGE) -> DataFrame:
    """``docs`` with ``leaked_items`` (ids of the items of which the document
    covers at least ``threshold``, sorted), ``coverage`` (the largest share of any
    item, 0 without a shared seed) and ``leaked``.  Upper and lower case A-Z count
    as equal.  Items without id, or with fewer than SEED_WORDS words, match nothing."""
    fields = StructType([StructField("leaked_items", ArrayType(LongType())), StructField("coverage", DoubleType()),
                         StructField("leaked", BooleanType())])
    marked = docs.drop(*(f.name for f in fields)).withColumns(
        {"leaked_items": F.array().cast("array<bigint>"), "coverage": F.lit(0.0), "leaked": F.lit(False)})

    def add(block: SeedBlock, marked: DataFrame) -> DataFrame:
        def compute(texts: pa.Array, rows: pa.RecordBatch) -> list[pa.Array]:
            items = [set(x) for x in rows.column("leaked_items").to_pylist()]
            best = rows.column("coverage").to_pylist()
            for doc, number, share in item_coverage(_folded_words(texts), block):
                best[doc] = max(best[doc], share)
                if share >= threshold:
                    items[doc].add(int(block.ids[number]))
            return [pa.array([sorted(x) for x in items], pa.list_(pa.int64())), pa.array(best, pa.float64()),
                    pa.array([bool(x) for x in items])]

        return with_text_columns(marked, text, fields, compute)

    usable = benchmark.where(F.col(item).isNotNull() & F.col(item_text).isNotNull())
    for block in _blocks(usable.select(F.col(item).cast("long"), item_text).toLocalIterator()):
        marked = add(block, marked)
    return marked
