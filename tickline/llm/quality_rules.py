"""Rules that reject low-quality texts, run as a short-circuit cascade.

A text is dropped by the first rule that rejects it, so the order decides only
the cost.  It comes from a small sample: the time each rule takes per text, and
the share of texts it rejects; rules run by rejections per second.  Counts that
the base or an earlier rule has taken serve the later rules too, so a rule costs
what it still has to count, on the texts that are left."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tickline.llm.rows import text_slices, with_text_columns
from tickline.llm.words import (NEWLINE, WHITE_SPACE, Spans, byte_table, split_spans, sums_between, text_buffer,
                                window_hashes)

# Slices of texts on which the order of the rules is estimated.
ORDER_SLICES = 4

_SYMBOLS = byte_table(b"#*$%&|<>")
_UPPER = byte_table(bytes(range(ord("A"), ord("Z") + 1)))
_LOWER = byte_table(bytes(range(ord("a"), ord("z") + 1)))
_DIGITS = byte_table(b"0123456789")
WINDOW = 8


class TextSlice:
    """Texts with the counts that rules share; each is taken when first asked for."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        self.data, self.offsets = text_buffer(texts)
        self._bytes_in: dict[bytes, np.ndarray] = {}

    def of(self, rows: np.ndarray) -> TextSlice:
        """Some of the texts, in order, with all that is known of them."""
        if len(rows) == len(self.texts):
            return self
        part = TextSlice(self.texts.take(pa.array(rows)))
        part._bytes_in = {table: counts[rows] for table, counts in self._bytes_in.items()}
        taken = {name: counts for name, counts in vars(self).items() if name in _COUNTS}
        vars(part).update({name: counts[rows] for name, counts in taken.items()})
        if "word_hashes" in vars(self):
            hashes, first = self.word_hashes
            sizes = np.diff(first)
            chosen = np.zeros(len(sizes), dtype=bool)
            chosen[rows] = True
            part.word_hashes = hashes[np.repeat(chosen, sizes)], np.concatenate(([0], np.cumsum(sizes[rows])))
        return part

    def bytes_in(self, table: np.ndarray) -> np.ndarray:
        key = table.tobytes()
        if key not in self._bytes_in:
            self._bytes_in[key] = sums_between(table[self.data], self.offsets)
        return self._bytes_in[key]

    @cached_property
    def words(self) -> Spans:
        return split_spans(self.data, self.offsets)

    @cached_property
    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words, and the first word of each text."""
        return self.words.hash, self.words.first

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_hashes[1])

    @cached_property
    def n_echoes(self) -> np.ndarray:
        """Words that equal the word before them."""
        hashes, first = self.word_hashes
        same = np.zeros(len(hashes), dtype=bool)
        same[1:] = hashes[1:] == hashes[:-1]
        same[first[:-1][self.n_words > 0]] = False
        return sums_between(same, first)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points inside words: bytes that don't continue a UTF-8 character."""
        return sums_between(((self.data & 0xC0) != 0x80) & ~WHITE_SPACE[self.data], self.offsets)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        lines = split_spans(self.data, self.offsets, NEWLINE)
        solid = np.diff(np.concatenate(([0], np.cumsum(~WHITE_SPACE[self.data])))[np.stack((lines.start, lines.end))],
                        axis=0)[0] > 0
        owner, hashes = lines.owner[solid], lines.hash[solid]
        order = np.lexsort((hashes, owner))
        same = (np.diff(owner[order]) == 0) & (hashes[order][1:] == hashes[order][:-1])
        return np.bincount(owner[order][1:][same], minlength=len(self.texts))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words covered by windows of eight words that occur twice or more in their text."""
        hashes, first = window_hashes(self.words, WINDOW)
        covered = np.zeros(len(self.words.hash) + 1, dtype=np.int64)
        for text, (low, high) in enumerate(zip(first[:-1], first[1:])):
            if high - low < 2:
                continue
            own = hashes[low:high]
            order = np.argsort(own)
            same = own[order][1:] == own[order][:-1]
            if same.any():
                again = np.zeros(high - low, dtype=bool)
                again[order[1:][same]] = again[order[:-1][same]] = True
                at = np.flatnonzero(again) + self.words.first[text]
                covered[at] += 1
                covered[at + WINDOW] -= 1
        return sums_between(np.cumsum(covered)[:-1] > 0, self.words.first)


_COUNTS = {"n_words", "n_echoes", "word_chars", "n_dup_lines", "n_repeat_words"}


@dataclass(frozen=True)
class Rule:
    """``rejects`` marks the texts of a slice that the rule drops."""

    name: str
    rejects: Callable[[TextSlice], np.ndarray]


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def fails_base(t: TextSlice) -> np.ndarray:
    """Fewer than 20 words, or over 30 % of the words in repeated windows."""
    return (t.n_words < 20) | (100 * t.n_repeat_words > 30 * t.n_words)


RULES = (
    Rule("many_symbols", lambda t: _share(t.bytes_in(_SYMBOLS), t.n_words) > 0.3),
    Rule("mostly_capitals", lambda t: _share(t.bytes_in(_UPPER), t.bytes_in(_UPPER) + t.bytes_in(_LOWER)) > 0.5),
    Rule("mostly_digits", lambda t: _share(t.bytes_in(_DIGITS), t.word_chars) > 0.3),
    Rule("odd_word_length", lambda t: (_share(t.word_chars, t.n_words) < 2) | (_share(t.word_chars, t.n_words) > 15)),
    Rule("stuttering", lambda t: _share(t.n_echoes, t.n_words) > 0.2),
    Rule("repeated_lines", lambda t: _share(t.n_dup_lines, t.bytes_in(NEWLINE) + 1) > 0.6),
)


@dataclass(frozen=True)
class BaseFigures:
    """What every text gets: the counts of the result, and whether it fails the base."""

    counts: tuple[np.ndarray, ...]
    failed: np.ndarray

    @classmethod
    def of(cls, t: TextSlice) -> BaseFigures:
        return cls((t.n_words, t.word_chars, t.bytes_in(_SYMBOLS), t.n_dup_lines, t.n_repeat_words), fails_base(t))


def try_rules(texts: pa.Array, rules: tuple[Rule, ...]) -> list[tuple[float, int]]:
    """Seconds and rejections of each rule on the texts that pass the base, after the counts of the result."""
    whole, tried = TextSlice(texts), []
    left = np.flatnonzero(~BaseFigures.of(whole).failed)
    for rule in rules:
        part = whole.of(left)
        began = time.perf_counter()
        rejected = int(rule.rejects(part).sum())
        tried.append((time.perf_counter() - began, rejected))
    return tried


def order_rules(rules: tuple[Rule, ...], tried: list[list[tuple[float, int]]]) -> tuple[Rule, ...]:
    """The rules by rejections per second over all trials, best first; of rules that reject nothing, the fastest first."""
    seconds, rejected = np.sum(np.array(tried).reshape(-1, len(rules), 2), axis=0).T
    return tuple(rules[n] for n in np.lexsort((seconds, -rejected / np.maximum(seconds, 1e-9))))


def passes(texts: TextSlice, rules: tuple[Rule, ...], alive: np.ndarray) -> np.ndarray:
    """Which of the texts marked ``alive`` no rule rejects; later rules see only what is left."""
    left = np.flatnonzero(alive)
    texts = texts.of(left)
    for rule in rules:
        if not len(left):
            break
        stay = np.flatnonzero(~rule.rejects(texts))
        left, texts = left[stay], texts.of(stay)
    kept = np.zeros(len(alive), dtype=bool)
    kept[left] = True
    return kept


def _trials(docs: DataFrame, text: str, rules: tuple[Rule, ...]) -> list[list[tuple[float, int]]]:
    """:func:`try_rules` on the first slices of texts that Spark reads.  The texts stay on the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(0), "")
            for low, high in text_slices(texts):
                seconds, rejected = zip(*try_rules(texts.slice(low, high - low), rules))
                yield pa.RecordBatch.from_arrays([pa.array([seconds]), pa.array([rejected])], names=["seconds", "rejected"])

    trials = docs.select(text).mapInArrow(run, "seconds array<double>, rejected array<long>").limit(ORDER_SLICES).collect()
    return [list(zip(t["seconds"], t["rejected"])) for t in trials]


def apply_quality_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with word, symbol and repetition counts, ``base_failed`` and
    ``kept`` (false if the base or any rule rejects the text).  Texts without
    words fail the base."""
    ordered = order_rules(rules, _trials(docs, text, rules))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = StructType([StructField(c, LongType()) for c in counts]
                        + [StructField(c, BooleanType()) for c in ("base_failed", "kept")])

    def compute(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        t = TextSlice(texts)
        base = BaseFigures.of(t)
        return [pa.array(x, pa.int64()) for x in base.counts] + [pa.array(base.failed), pa.array(passes(t, ordered, ~base.failed))]

    return with_text_columns(docs, text, fields, compute)
