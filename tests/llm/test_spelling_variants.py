"""Spelling variants against brute force.  All words are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tickline.llm.spelling_variants import TRIE_LETTERS, group_spelling_variants, split_words


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    base = ["".join(draw.choice(list("abÿ"), n)) for n in (3, 4, 5, 6, 7, 8, TRIE_LETTERS - 1, TRIE_LETTERS, TRIE_LETTERS + 1, 90)]
    base.append("a" * 70)
    words = []
    for word in base:
        for weight in (40, 3, 3, 1, 1, 1, 1, 1):
            at = int(draw.integers(0, len(word)))
            changed = (word, word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "À" + word[at + 1:])
            words += [changed[0 if weight == 40 else int(draw.integers(0, 4))]] * weight
    draw.shuffle(words)
    counts = Counter(w for w in words if len(w) >= 3)
    n = {w: k for w, k in counts.items() if k >= 2}
    expected = {}
    for word in n:
        near = [w for w in n if one_edit_apart(word, w)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        expected[word] = (best if best and n[best] >= 4 * n[word] else None, n[word], len(near))
    texts = [(i, " 1".join(w.replace("a", "A") if k % 3 else w for k, w in enumerate(words[i::7])), 0, "x") for i in range(7)]
    docs = spark.createDataFrame(texts + [(8, None, 0, "x"), (9, "", 0, "x"), (10, "..", 0, "x")], "doc_id long, text string, n int, word string")
    found = group_spelling_variants(split_words(docs), min_letters=3, min_count=2, dominance=4).collect()
    assert len(found) == len(n)
    assert {r["word"]: (r["form"], r["n"], r["n_near"]) for r in found} == expected
    for r in found:
        root = r["word"]
        while expected[root][0]:
            root = expected[root][0]
        assert r["root"] == root and r["form_n"] == n.get(r["form"])


def test_forms_lead_on_to_the_last_word(spark):
    text = " ".join(["lettera"] * 2 + ["letterb"] * 8 + ["lettebb"] * 40 + ["lettbbb"] * 200 + ["letbbbb"] * 900)
    rows = group_spelling_variants(split_words(spark.createDataFrame([(text,)], "text string")), dominance=4).collect()
    assert {r["root"] for r in rows} == {"letbbbb"} and len(rows) == 5


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("once upon",)], "text string")
    for rows in (docs, docs.limit(0)):
        assert group_spelling_variants(split_words(rows)).count() == 0


def test_short_runs_are_left_out_whole(spark):
    text = "Seven77letters lettersÿ-o'clock übergangs×weise " + "x" * 5000 + " abcdefg"
    docs = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    runs = [r["word"] for r in split_words(docs).collect()]
    assert "clock" in runs and [w for w in runs if len(w) >= 7] == [r["word"] for r in split_words(docs, min_letters=7).collect()]
