"""Counting the tokens of texts without merging the words that are tokens.

Most words of a text are whole entries of the vocabulary.  Which entries encode
alone as one token is proven once by encoding each of them; words among these
count as one token by a lookup, and only the remaining distinct words go through
the merges of the tokenizer."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType
from tokenizers import Tokenizer

from tickline.llm.rows import with_text_columns

# Characters that the normalizer only lower-cases, one for one, and that split
# alike here and in the tokenizer: ASCII without control characters, Latin
# letters and signs up to U+017F, and common dashes and quotes.
_PLAIN = "\t\n\r\x20-\x7e¡-¬®-įı-ſ‐-‧€"
_REMEMBERED_WORDS = 1_000_000


def _characters(kind: str) -> str:
    """The letters (L) or numbers (N) among the plain characters, for use in [...]."""
    return "".join(c for c in map(chr, range(0x21, 0x180)) if unicodedata.category(c)[0] == kind)


_LETTERS, _NUMBERS = _characters("L"), _characters("N")
_ONLY_PLAIN = re.compile(f"[{_PLAIN}]*")
_PRE_TOKEN = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\\s{_LETTERS}{_NUMBERS}]+")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts tokens as the tokenizer of a definition (JSON text) gives them,
    without added begin or end tokens.  The strings of special tokens inside a
    text count as one token each, as is the library's default."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.characters = byte_characters()
        told = json.loads(definition)
        specials = [re.escape(t["content"]) for t in told.get("added_tokens", [])]
        self.special = re.compile("|".join(specials)) if specials else None
        self.suffix = told["model"].get("end_of_word_suffix") or ""
        self.costs: dict[str, int] = dict.fromkeys(self.whole_tokens(), 1)
        self.proven = len(self.costs)

    def whole_tokens(self) -> list[str]:
        """The vocabulary strings, in byte characters, that encode alone as one token."""
        entries = [e[:len(e) - len(self.suffix)] for e in self.tokenizer.get_vocab(with_added_tokens=False)
                   if e.endswith(self.suffix)]
        return [e for e in entries if e and len(self.tokenizer.model.tokenize(e)) == 1]

    def cost(self, piece: str) -> int:
        """Tokens of one pre-token, given in byte characters."""
        known = self.costs.get(piece)
        if known is None:
            if len(self.costs) > self.proven + _REMEMBERED_WORDS:  # forget the merged ones, keep the proven
                self.costs = dict(list(self.costs.items())[:self.proven])
            known = self.costs[piece] = len(self.tokenizer.model.tokenize(piece))
        return known

    def count(self, text: str) -> int:
        if self.special is None:
            return self._count_plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _count_plain(self, text: str) -> int:
        if _ONLY_PLAIN.fullmatch(text):
            pieces = Counter(_PRE_TOKEN.findall(text.lower()))
            byte = self.characters
            return sum(n * self.cost(p if p.isascii() else "".join([byte[b] for b in p.encode()]))
                       for p, n in pieces.items())
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return sum(self.cost(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    tokens than ``limit``).  ``definition`` is the JSON text of a tokenizer with
    word ends (a few megabytes, sent to the executors with the task)."""
    fields = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType()),
                         StructField("over_limit", BooleanType())])

    def compute(texts: pa.Array, _: pa.RecordBatch) -> list[pa.Array]:
        counter = _counter(definition)
        counts = pa.array([counter.count(t) for t in texts.to_pylist()], pa.int64())
        return [pc.cast(pc.binary_length(texts), pa.int64()), counts, pc.greater(counts, limit)]

    return with_text_columns(docs, text, fields, compute)
