"""Operators that compare texts with each other, against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from datetime import datetime

import numpy as np

from tickline.llm.components import connected_groups
from tickline.llm.near_duplicates import BAND_ROWS, band_count, drop_near_duplicates, group_near_duplicates
from tickline.llm.repeated_passages import remove_repeated_passages
from tickline.llm.shingles import signatures
from tickline.llm.url_filters import filter_urls, url_host, url_page
from tickline.llm.words import mix


def mutated(draw, words, changes):
    words = list(words)
    for at in draw.choice(len(words), changes, replace=False):
        words[at] = f"n{draw.integers(12)}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    base = [[f"w{draw.integers(500)}" for _ in range(80)] for _ in range(3)]
    texts = [mutated(draw, base[n % 3], int(draw.integers(0, 9))) for n in range(150)] + [None, "", "one", "One", "one two", " "]
    texts += texts[:5]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
             for r in group_near_duplicates(docs, shingle_words=3, similarity=0.85).collect()}
    assert found == {n: (len(sets[n]), root[n], root[n] == n) for n in range(len(texts))}
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_bands_overlook_less_than_one_link_in_a_million():
    for percent in range(50, 101):
        assert (1 - (percent / 100) ** BAND_ROWS) ** band_count(percent / 100) < 1e-6, percent
    slots = band_count(0.6) * BAND_ROWS
    hashes = mix(np.arange(400, dtype=np.uint64))
    one, other = signatures(np.concatenate((hashes[:300], hashes[100:])), np.array([0, 300, 600]), slots)
    assert slots > 256 and abs(np.mean(one == other) - 0.5) < 0.1


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e f g"), (1, "a b c d e f g"), (1, "a b c d e f g"), (4, None), (None, "a b c d e f g"), (5, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 1, 4, 5]


def test_groups_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id AS a", "id + 1 AS b").unionByName(spark.range(1).selectExpr("100L AS a", "101L AS b"))
    assert {r["node"]: r["root"] for r in connected_groups(links).collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_repeated_passages_equal_brute_force(spark):
    draw, length = np.random.default_rng(2), 50
    passages = ["".join(draw.choice(list("abcdé \n"), 90)) for _ in range(4)]
    texts = ["".join(draw.choice(list("abcdé "), int(draw.integers(0, 60)))) + passages[n % 4][int(draw.integers(30)):]
             + "tail" * int(draw.integers(0, 30)) for n in range(40)] + [None, "", "a" * 49, "a" * 200, "a" * 60]
    seen, wanted = {}, {}
    for n, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if seen.setdefault(data[at:at + length], n) < n:
                gone[at:at + length] = b"\1" * length
        left = bytes(c for c, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        wanted[n] = (len(data), sum(gone), spans, hashlib.sha256(left).hexdigest())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r[0]: tuple(r)[1:] for r in remove_repeated_passages(docs, length).collect()}
    assert found == wanted
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_captures_meet_the_list_of_their_time(spark):
    def day(n):
        return datetime(2026, 1, n)

    changes = [("ads", "Bad.example", "add", day(3)), ("ads", "bad.example", "add", day(4)), ("ads", "bad.example", "remove", day(10)),
               ("spam", "ok.example/a", "add", day(5)), ("spam", None, "add", day(1))]
    captures = [(1, "http://www.bad.example/x", day(2)), (2, "http://www.bad.example/x", day(3)), (3, "http://bad.example", day(10)),
                (4, "https://ok.example/a/?q=1", day(6)), (5, "https://ok.example/ab", day(6)), (6, None, day(6)),
                (7, "http://bad.example", None), (8, "http://notbad.example", day(6))]
    found = filter_urls(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                        spark.createDataFrame(changes, "list_name string, entry string, action string, changed_at timestamp"))
    assert {r["page_id"]: r["lists"] for r in found.collect()} == {
        1: [], 2: ["ads"], 3: [], 4: ["spam"], 5: [], 6: [], 7: [], 8: []}


def test_hosts_and_pages_of_addresses(spark):
    expected = {
        "https://Bad.Example./a/?q#f": ("bad.example", "bad.example/a"), "bad.example:8080/x": ("bad.example", "bad.example/x"),
        "http://joe:12@bad.example:81/x//": ("bad.example", "bad.example/x"), "//bad.example": ("bad.example", "bad.example"),
        "joe:12@bad.example/y": ("bad.example", "bad.example/y"), " localhost:80 ": ("localhost", "localhost"),
        "http://bad.example": ("bad.example", "bad.example"), "": (None, None), "http:///x": (None, None),
    }
    rows = spark.createDataFrame([(url,) for url in [*expected, None]], "url string")
    found = {r[0]: (r[1], r[2]) for r in rows.select("url", url_host(rows.url), url_page(rows.url)).collect()}
    assert found == expected | {None: (None, None)}
