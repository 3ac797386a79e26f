"""Operators on single texts, against plain versions.  All texts are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickline.llm.benchmark_leaks import find_benchmark_leaks
from tickline.llm.pieces import decode_pieces, sample_pieces
from tickline.llm.pseudonyms import PERSONAL, SOCIAL, luhn_sum, pseudonymize
from tickline.llm.quality_classifier import score_quality, train_quality_scorer
from tickline.llm.quality_rules import RULES, TextSlice, apply_quality_rules, fails_base, order_rules, passes, try_rules
from tickline.llm.token_counts import count_tokens
from tickline.llm.wrappers import align, page_wrapper
from tickline.llm.page_text import extract_page_text, main_text, site_marks

ODD = [None, "", " ", "\n\n", "a", "Ünï çødé", "İstanbul ΣΑΣ ﬁ", "漢字 かな 😀👍🏽", "x" * 5000, "tab\tand\x0bvt  nbsp\u0085nel",
       "don't I'LL we've 12½ ²", "<|endoftext|> in <|startoftext|>text", "a b " * 400, "\x00\x7f", "▁ low  line "]


def tokenizer_bytes(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def table(spark, texts):
    """With a repeated row, and columns named like results."""
    rows = [(n, t, "kept?", 1) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], "doc_id long, text string, kept string, n_tokens int")


@pytest.mark.parametrize("apply", [
    lambda d: count_tokens(d, tokenizer_bytes("word_bpe_49k.json").decode()),
    lambda d: sample_pieces(d, tokenizer_bytes("piece_bpe_32k.model")),
    lambda d: pseudonymize(d, "key"), apply_quality_rules,
    lambda d: find_benchmark_leaks(d, d.selectExpr("doc_id AS item_id", "text")),
    lambda d: score_quality(d, train_quality_scorer(d, d.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality"))),
])
def test_every_row_comes_back_once(spark, apply):
    docs = table(spark, ODD)
    assert apply(docs).count() == len(ODD) + 1
    assert apply(docs.limit(0)).count() == 0


def test_token_counts_equal_the_library(spark):
    definition = tokenizer_bytes("word_bpe_49k.json").decode()
    own = Tokenizer.from_str(definition)
    for row in count_tokens(table(spark, ODD), definition).collect():
        text = row["text"] or ""
        assert row["n_tokens"] == len(own.encode(text, add_special_tokens=False).ids), text[:40]
        assert row["n_bytes"] == len(text.encode()) and row["over_limit"] == (row["n_tokens"] > 2048)


def test_pieces_decode_to_the_text_and_repeat(spark):
    model = tokenizer_bytes("piece_bpe_32k.model")
    docs = table(spark, ODD)
    rows = decode_pieces(sample_pieces(docs, model), model).collect()
    assert all(r["decoded"] == (r["text"] or "") and r["lossless"] for r in rows)
    again = {r["doc_id"]: r["pieces"] for r in sample_pieces(docs.repartition(5), model).collect()}
    assert all(again[r["doc_id"]] == r["pieces"] for r in rows)
    other = {r["doc_id"]: r["pieces"] for r in sample_pieces(docs, model, seed=1).collect()}
    assert other != again


def test_pseudonyms_keep_format_and_links(spark):
    values = ["+1 (859) 555-5433", "4111 1111 1111 1111", "123-45-6789", "1985-02-28", "31/12/1999", "10.0.255.7", "a.b@c.example"]
    left = ["4111111111111112", "2024-13-01", "999.1.1.1", "3.4.5", "1234"]
    rows = pseudonymize(table(spark, [f"x {v}, y" for v in values * 2 + left]), "key").orderBy("doc_id").collect()
    new = [r["text"][2:-3] for r in rows if r["doc_id"] < len(values) * 2][1:]  # the first row is there twice
    first, second = new[:len(values)], new[len(values):]
    assert first == second and not set(first) & set(values)
    for old, changed in zip(values[:-1], first):
        if old != "10.0.255.7":
            assert re.sub("[0-9]", "9", changed) == re.sub("[0-9]", "9", old)
        assert re.fullmatch(PERSONAL, changed)
    card = spark.createDataFrame([(first[1].replace(" ", ""),)], "d string")
    assert card.select(luhn_sum(card["d"]) % 10).first()[0] == 0
    assert [r["text"][2:-3] for r in rows][-len(left):] == left


def test_a_number_ends_before_the_next_one(spark):
    """All numbers are made up for the test."""
    values = ["+1 (826) 555-4081", "+1 826 555 4081", "+44 20 7946 0958", "+33 1 23 45 67 89", "+49 30 1234 5678", "(826) 555-4081",
              "826-555-4081", "4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "3782 822463 10005", "123-45-6789"]
    after = ["190.137.223.204", "123-45-6789", "4111 1111 1111 1111", "4111111111111111", "31/12/1999"]
    plain = ["", " 12/27"]
    short = [" 123", " 7"]
    texts = ["12 4111111111111111", *values, *after, *[f"{v} {a}" for v in values for a in after],
             *[v + p for v in values for p in plain + short * (not v.startswith("+49"))]]
    new = {r["before"]: r["text"] for r in pseudonymize(
        spark.createDataFrame([(t, t) for t in texts], "before string, text string"), "key").collect()}
    assert all(new[v] != v for v in values + after)
    for v in values:
        assert [new[f"{v} {a}"] for a in after] == [f"{new[v]} {new[a]}" for a in after]
        for p in plain + short * (not v.startswith("+49")):
            assert new[v + p] == new[v] + p
    assert new["12 4111111111111111"] == "12 " + new["4111111111111111"]


def test_cards_are_found_whatever_stands_around_them(spark):
    """All numbers are made up for the test."""
    card = "4111 1111 1111 1111"
    texts = [f"2024 {card}", f"7 {card} 12", f"12 345 {card}", f"{card} {card}", f"1 2 3 {card.replace(' ', '-')}", f"no {card.replace(' ', '')}."]
    for row in pseudonymize(table(spark, texts), "key").collect():
        assert "1111 1111" not in row["text"] and "1111-1111" not in row["text"] and "11111111" not in row["text"], row
    plain = "1 22 333 4444 " * 20_000 + "5"
    assert pseudonymize(table(spark, ["3 4 " * 30_000, "7" * 50_000]), "key").where("n_pseudonyms > 100000").count() == 0
    assert len(pseudonymize(table(spark, [plain]), "key").first()["text"]) == len(plain)


def test_social_security_numbers_stay_valid(spark):
    rows = spark.range(1, 3000).selectExpr("id", """concat_ws('-', lpad(1 + id * 7 % 665, 3, '0'), lpad(1 + id % 99, 2, '0'),
        lpad(id, 4, '0')) AS text""")
    changed = pseudonymize(rows, "key")
    assert changed.where(changed["text"].rlike(f"^{SOCIAL}$")).select("text").distinct().count() == 2999


def test_a_card_of_19_digits_is_found_in_groups(spark):
    """The number is made up for the test."""
    texts = ["6212 3456 7890 1234 56" + str(n) for n in range(10)]
    changed = pseudonymize(table(spark, texts), "key").where("not startswith(text, '6212')")
    assert changed.select("text").distinct().count() == 1  # one last digit fits the whole number


def test_dates_are_permuted_without_collisions(spark):
    days = spark.range(3000).selectExpr("id", "date_format(date_add(date'1990-01-01', CAST(id AS int)), 'yyyy-MM-dd') AS text")
    assert pseudonymize(days, "key").select("text").distinct().count() == 3000


def test_rule_counts_equal_a_plain_version():
    words, draw = re.compile(r"[^\x20\x09-\x0D]+"), np.random.default_rng(3)
    texts = [t or "" for t in ODD] + ["".join(draw.choice(list("ab \n"), 300)) for _ in range(30)] + ["a b c d e f g h\n" * 3]
    slice_ = TextSlice(pa.array(texts))
    for n, text in enumerate(texts):
        own = words.findall(text)
        lines = [x for x in text.split("\n") if words.search(x)]
        windows = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
        many = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(8)}
        assert (slice_.n_words[n], slice_.word_chars[n]) == (len(own), sum(map(len, own)))
        assert (slice_.n_dup_lines[n], slice_.n_repeat_words[n]) == (len(lines) - len(set(lines)), len(repeated))


def test_the_order_of_rules_does_not_change_the_verdict():
    texts = pa.array(["GO NOW " * 30, "## || ** " * 30, "plain words of a text that says a little " * 2, "9 8 7 6 5 " * 20])
    alive = ~fails_base(TextSlice(texts))
    by_gain = order_rules(RULES, [try_rules(texts, RULES)] * 2)
    assert sorted(r.name for r in by_gain) == sorted(r.name for r in RULES)
    verdicts = {tuple(passes(TextSlice(texts), rules, alive)) for rules in (RULES, RULES[::-1], by_gain)}
    assert len(verdicts) == 1


def test_rules_that_reject_more_in_less_time_come_first():
    order = order_rules(RULES[:4], [[(2.0, 4), (1.0, 3), (3.0, 0), (1.0, 0)], [(2.0, 4), (1.0, 3), (3.0, 0), (1.0, 0)]])
    assert order == (RULES[1], RULES[0], RULES[3], RULES[2])
    assert order_rules(RULES, []) == RULES


def test_counts_of_some_texts_are_those_of_the_texts_alone():
    texts = pa.array([t or "" for t in ODD] + ["same same again again " * 9, "a\na\nb\n" * 5])
    rows = np.array([1, 4, 7, 12, len(texts) - 2, len(texts) - 1])
    whole, alone = TextSlice(texts), TextSlice(texts.take(pa.array(rows)))
    names = ["n_words", "word_chars", "n_dup_lines", "n_repeat_words", "n_echoes"]
    for taken in ([], names[:1], names[:4], names):
        for name in taken:
            getattr(whole, name)
        part = whole.of(rows).of(np.array([0, 2, 3, 4, 5]))
        for name in names:
            assert getattr(part, name).tolist() == getattr(alone, name)[[0, 2, 3, 4, 5]].tolist(), (taken, name)


def test_quality_verdicts_equal_a_plain_version(spark):
    """Every rule as a sentence about words and characters, on texts near and beyond each limit."""
    draw = np.random.default_rng(8)
    def made(alphabet, n):
        return " ".join("".join(draw.choice(list(alphabet), draw.integers(1, 9))) for _ in range(n))
    texts = [t or "" for t in ODD] + [made(a, n) for a in ("abcdefghij", "abcDEFGH", "abcd1234", "ab#*$%&|<>cdefgh", "é漢abcd", "a")
                                      for n in (19, 20, 60, 200) for _ in range(3)]
    texts += ["\n".join(made("abc", 1) for _ in range(90)), "x" * 400 + " y" * 30, "one two " * 40]

    def verdict(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        symbols, chars = len(re.findall(r"[#*$%&|<>]", text)), sum(map(len, words))
        capitals, letters = len(re.findall("[A-Z]", text)), len(re.findall("[A-Za-z]", text))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        rejected = failed or (
            symbols / len(words) > 0.3 or capitals / max(letters, 1) > 0.5 or len(re.findall("[0-9]", text)) / chars > 0.3
            or not 2 <= chars / len(words) <= 15 or sum(a == b for a, b in zip(words, words[1:])) / len(words) > 0.2
            or (len(lines) - len(set(lines))) / (text.count("\n") + 1) > 0.6)
        return symbols, failed, not rejected

    found = {r["doc_id"]: (r["n_symbols"], r["base_failed"], r["kept"]) for r in apply_quality_rules(table(spark, texts)).collect()}
    expected = {n: verdict(text) for n, text in enumerate(texts)}
    assert found == expected and len(set(expected.values())) > 4


def test_classifier_tells_held_out_junk(spark):
    draw = np.random.default_rng(5)
    def text(good):
        words = ["".join(draw.choice(list("abcdefgh"), 5)) for _ in range(80)]
        return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)
    rows = [(n, text(n % 3 > 0), int(n % 3 > 0)) for n in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scorer = train_quality_scorer(docs.select("doc_id", "text"), docs.where("doc_id < 160").select("doc_id", "quality"))
    held = score_quality(docs.where("doc_id >= 160"), scorer).collect()
    assert np.mean([r["predicted"] == r["quality"] for r in held]) > 0.95


def test_reordered_items_are_found_and_other_texts_left_alone(spark):
    item = [f"w{n}" for n in range(40)]
    moved = "start " + " ".join(item[20:] + ["between"] + item[:20]) + " end"
    docs = table(spark, [moved, " ".join(item[:7]) + " something else", None, moved.upper()])
    tests = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (None, moved)], "item_id long, text string")
    found = {r["doc_id"]: (r["leaked_items"], r["leaked"]) for r in find_benchmark_leaks(docs, tests).collect()}
    assert found == {0: ([7], True), 1: ([], False), 2: ([], False), 3: ([7], True)}


def test_page_text_without_side_matter(spark):
    page = """<html><head><title>T</title></head><body><header>Site</header><ul>{menu}</ul><div class="cookie-notice">We use</div>
      <article><header><h1>A &amp; b</h1></header><p>One <b>two</b>
      three<p>Four<aside>no</aside><form>no</form><section id="comments"><p>no</p></section></article><footer>f</footer>"""
    menu = "<li><a href='/'>Home</a></li>"
    rows = [(1, "http://a.example/1", page.format(menu=menu * 3)), (2, "http://a.example/2", page.format(menu=menu)),
            (3, None, None), (4, "http://b.example", "just text"), (5, "http://b.example", "")]
    found = {r["page_id"]: r["text"] for r in extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & b\nOne two three\nFour", 2: "A & b\nOne two three\nFour", 3: "", 4: "just text", 5: ""}


@pytest.mark.parametrize("around", [
    '<body class="has-sidebar">{}', '<div class="content-sidebar-wrap">{}</div>', "<form id=whole>{}</form>", '<div class="sidebar">{}</div>'])
@pytest.mark.parametrize("article", ['<article class="post no-comments">{}</article>', '<div class="entry-content">{}</div>'])
def test_names_of_outer_elements_do_not_drop_the_article(around, article):
    page = around.format('<div class="site-footer">f</div><div class="cookie-notice">c</div>' + article.format("<p>One<p>Two<form>no</form>"))
    assert main_text(page, site_marks(page_wrapper(page))) == "One\nTwo"


def test_teasers_in_side_matter_are_no_article():
    page = "<div class=text><p>One</div><div class=related><article>a</article><article>b</article></div><aside><article>c</article></aside>"
    assert main_text(page, site_marks(page_wrapper(page))) == "One"
    page = "<div class=text><p>One</div><article class=comment>a</article>"
    assert main_text(page, site_marks(page_wrapper(page))) == "One"


def test_repeated_text_is_left_out_only_around_the_article(spark):
    """Elements have neutral names; headings and bylines that all pages share stay."""
    page = ("<div class=box>Our offer</div><div class=box><h2>Introduction</h2><p>{}</p><p>Written by us</p><p>{}</p><h2>References</h2>"
            "</div><div class=box>All rights</div>")
    rows = [(n, f"http://a.example/{n}", page.format(f"First {n}", f"Second {n}")) for n in range(3)]
    rows += [(n, f"http://two.example/{n}", page.format(f"First {n}", f"Second {n}")) for n in (3, 4)]
    rows += [(5, "http://one.example/", page.format("Only", "one")), (6, None, None)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in extract_page_text(pages).collect()}
    article = "Introduction\nFirst {0}\nWritten by us\nSecond {0}\nReferences"
    assert {n: found[n] for n in range(5)} == {n: article.format(n) for n in range(5)}
    assert found[5] == "Our offer\nIntroduction\nOnly\nWritten by us\none\nReferences\nAll rights" and found[6] == ""
    assert extract_page_text(pages.limit(0)).count() == 0


def test_articles_keep_what_all_pages_of_their_host_share(spark):
    rows = [(n, f"http://a.example/{n}", f"<nav>Home</nav><article><h2>Introduction</h2><p>Text {n}</p><h2>References</h2></article>")
            for n in range(3)]
    found = extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found} == {f"Introduction\nText {n}\nReferences" for n in range(3)}


def test_alignment_makes_optional_and_repeated_groups():
    wrapper = align(page_wrapper("<h1>a</h1><p>b</p>"), page_wrapper("<h1>a</h1><h2>x</h2><p>b</p><p>c</p>"))
    kinds = {kind: (repeated, item[0]) for repeated, items in wrapper for kind, item in items.items()}
    assert kinds == {"h1": (False, False), "h2": (True, True), "p": (True, False)} or kinds["h2"][1] and kinds["p"][0]
