"""Operators that look at one text at a time, against plain restatements of their rules."""

import itertools
import random
import re
import time

import numpy as np
import pytest

from riskframe.llm import html_text, language_spans, personal_data, quality_model, url_filter
from riskframe.llm.hashed_logistic import HashedLogistic

PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN_PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and total % 10 == 0 or kind == "phone" and 9 <= len(digits) <= 15):
                yield kind, *m.span()


def test_base_spans_equal_plain_patterns():
    rng = random.Random(3)
    pieces = ["a", "b.c", "@", "@@", ".", "-", "_", "+", "1", "22", "255", "256", " ", "4111 1111 1111 1111", "+1 (555) 010-0199", "é", "\n", "x@y.zz", "10.0.0.1"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        found = [s[:3] for s in personal_data.find_spans(text) if s[0] in PLAIN_PATTERNS]
        assert found == list(plain_spans(text)), text


def test_checksums_and_context_decide_on_other_kinds():
    # All numbers and keys here are made up for the test.
    kinds = lambda text: [s[0] for s in personal_data.find_spans(text)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 now") == ["iban"] and kinds("pay to GB83 WEST 1234 5698 7654 32 now") == []
    assert personal_data.redact("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX") == "IBAN [IBAN] BIC COBADEFFXXX"
    assert personal_data.redact("NR12 GB82WEST12345698765432 NO93 8601 1117 947 EUR 500") == "NR12 [IBAN] [IBAN] EUR 500"
    assert kinds("DE88 3704 0044 0532 0130 00 BIC COBADEFFXXX") == []
    assert kinds("call 030 1234 5678") == ["local_phone"] and kinds("order 030 1234 5678") == []
    assert kinds("token = \"3f9a77b1c2d3e4f5\"") == ["secret"] and kinds("colour = \"3f9a77b1c2d3e4f5\"") == []
    assert personal_data.redact("mail a@b.cc or call +1 555 010 0199.") == "mail [EMAIL] or call [PHONE]."
    assert personal_data.redact(None) is None and personal_data.redact("nothing") == "nothing"
    assert len(personal_data.find_spans("a" * 200_000 + "@" + "1" * 200_000)) == 0


def test_best_path_equals_brute_force():
    rng = np.random.default_rng(2)
    lengths = np.array([0, 4, 1, 6, 0, 3])
    scores = rng.normal(size=(lengths.sum(), 3)).astype(np.float32) * 2
    path, at = language_spans.best_path(scores, lengths, 1.5), 0
    for n in lengths:
        own = scores[at:at + n]
        value = lambda states: sum(own[i, s] for i, s in enumerate(states)) - 1.5 * sum(a != b for a, b in zip(states, states[1:]))
        best = max((value(s) for s in itertools.product(range(3), repeat=int(n))), default=0)
        assert value(path[at:at + n]) == pytest.approx(best, abs=1e-4)
        at += n


def test_language_of_unseen_and_mixed_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "lo", "mi", "nu"], "bb": ["stra", "chen", "ung", "ver"], "gr": ["και", "λόγ", "ος", "το"]}
    write = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, write(lang, rng.randint(3, 60)), lang) for i in range(300) for lang in [rng.choice(list(syllables))]]
    model = language_spans.fit_language_model(spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, lang string"))
    texts = [write(lang, 5) for lang in syllables] + [None, "", "12 !!", write("aa", 30) + " " + write("bb", 10)]
    names, shares, spans = model.predict(texts)
    assert names == ["aa", "bb", "gr", "und", "und", "und", "aa"] and shares[3:6] == [0, 0, 0] and all(0 <= s <= 1 for s in shares)
    assert [(s["lang"], s["words"]) for s in spans[6]] == [("aa", 30), ("bb", 10)]
    docs = spark.createDataFrame([(1, "x", rows[0][1], "aa"), (2, "x", "12", None), (3, None, None, None)], "doc_id long, lang_pred string, text string, lang string")
    assert language_spans.keep_identified(docs).columns == docs.columns
    assert [r.doc_id for r in language_spans.keep_identified(docs).collect()] == [1]


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_equal_brute_force():
    rng = random.Random(5)
    for _ in range(500):
        text = "".join(rng.choices(["a", "b", "é#", "\u00a0", "\u2003"], k=1)[0] + rng.choice([" ", "\n", "\t", " \r", "\v"]) for _ in range(rng.randint(0, 40)))
        assert quality_model.text_statistics(text)[:5] == plain_statistics(text), text
    assert quality_model.text_statistics(None)[:5] == (0, 0, 0, 0, 0)


def test_quality_of_unseen_texts(spark):
    rng = random.Random(6)
    good = lambda: " ".join(rng.choices(["river", "stone", "walks", "under", "green", "light", "early", "house"], k=60))
    bad = lambda: " ".join(rng.choices(["WIN!!", "CASH!!", "$$$", "click", "now!!", "FREE!!"], k=60))
    docs = [(i, good() if i % 2 else bad(), None) for i in range(200)]
    frame = spark.createDataFrame([*docs, (None, None, None), (7, "", None)], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (3, None)], "doc_id long, quality int")
    judged = quality_model.judge_quality(frame.select("doc_id", "text"), quality_model.fit_quality_model(frame, labels)).collect()
    unseen = [r for r in judged if r.doc_id is not None and r.doc_id >= 100 and not r.base_failed]
    assert len(unseen) > 50 and all(r.kept == bool(r.doc_id % 2) for r in unseen)
    assert [r.kept for r in judged if not r.n_words] == [False, False]
    assert HashedLogistic([], []).probability(np.array([1])) == pytest.approx(0.5)


def test_rules_and_classifier_for_urls(spark):
    cases = {
        "http://a.COM/x?y": ("a.com", "/x", "com/", "allow"), "https://example.com/en/1#t": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.Example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"), "ftp://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.net/es/1": ("b.net", "/es/1", "net/es/", "block"), "http://a.b?x://c.com/": ("a.b", "", None, "allow"), "a.com/x": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())
    unseen = spark.createDataFrame([(1, "http://www.casino-bonus-slots.org/en/3"), (2, "http://cheap-diet-pills.net/de/8"), (3, "http://blog.library.org/en/3"), (4, "http://garden.net/de/8")], "page_id long, url string")
    assert [r.verdict for r in url_filter.judge_urls(unseen).orderBy("page_id").collect()] == ["block", "block", "allow", "allow"]


def test_minimum_cut_equals_brute_force():
    rng = random.Random(7)
    for _ in range(200):
        n = rng.randint(1, 8)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        links = {(i, j): rng.uniform(0, 2) for i in range(n) for j in range(i) if rng.random() < 0.5}
        ties = [{} for _ in range(n)]
        for (i, j), strength in links.items():
            ties[i][j] = ties[j][i] = strength
        cost = lambda sides: sum(abs(s) for s, k in zip(scores, sides) if (s > 0) != k) + sum(t for (i, j), t in links.items() if sides[i] != sides[j])
        best = min(cost(sides) for sides in itertools.product((False, True), repeat=n))
        assert cost(html_text.minimum_cut(scores, ties)) == pytest.approx(best)


def test_main_text_of_a_page():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home"><header><h1>My site</h1></header>
    <nav><ul><li><a href="/">Home of all</a></li></ul></nav><div class="cookie-notice">We use cookies on this site to serve you better every day.</div>
    <div id="main"><article><header><h1>A &amp; B</h1></header><!-- <p>no</p> --><p>First   <b>bold</b> line<br>goes&nbsp;on.<p>Short.
    <script>var a = "</p><p>x";</script><ul><li>One point</li><li>Another &lt;point&gt;</li></ul><div class="ad">Buy this great thing now, it is cheap and good.</div>
    <p>Last, with <a href="x">a link</a>.</p><section class="comments"><p>I am a reader and I liked this long article a lot, thanks to all of you.</p></section></article></div>
    <aside>Other things to read, with many more words than needed.</aside><form>Your name</form><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page).split("\n") == ["A & B", "First bold line goes on.", "Short.", "One point", "Another <point>", "Last, with a link."]
    plain = "<div><p>" + "This page has no article element but plain paragraphs of text. " * 3 + "</p></div><div class=menu>Home</div>"
    assert html_text.main_text(plain) == ("This page has no article element but plain paragraphs of text. " * 3).strip()
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<script>x") == ""
    assert len(html_text.main_text("<article>" + "<p>a paragraph" * 30_000)) == 30_000 * 12 - 1


@pytest.mark.parametrize("wrapper", ["has-sidebar", "no-sidebar", "site with-sidebar", "sidebar-right", "nav-open"])
def test_names_of_wrappers_and_headers_keep_the_article(wrapper):
    story = "A paragraph of the story that goes on for a while. " * 4
    page = f"""<html><body><div class="{wrapper}"><nav class="menu">Home and more</nav><article class="post"><header class="entry-header"><h1>The title of it</h1></header>
    <p>{story}</p><div class="share">Share this story with all of your friends today.</div></article>
    <div class="related-posts"><article class="post"><p>{story}</p></article></div><div class="sidebar"><article><p>{story}</p></article></div></div></body></html>"""
    assert html_text.main_text(page).split("\n") == ["The title of it", story.strip()]
    assert html_text.main_text(f"<div class='{wrapper} widget'><main><p>{story}</p></main></div>") == story.strip()


MENU = "<div><ul><li><a href='/'>Home</a><li><a href='/about'>About us</a></ul></div>"


@pytest.mark.parametrize("article, lines", [
    ("<h2>Pancakes</h2><ul><li>2 eggs<li>milk<li>flour<li>salt<li>oil<li>jam</ul><p>Mix it all and fry it.</p>",
     ["Pancakes", "2 eggs", "milk", "flour", "salt", "oil", "jam", "Mix it all and fry it."]),
    ("<table><tr><th>Year<th>Sum</tr><tr class='odd'><td>1990</td><td>7</td></tr><tr><td>1991</td><td>12</td></tr></table>",
     ["Year", "Sum", "1990", "7", "1991", "12"]),
    ("<p>O rose<p>so red<p>in snow<p>you bow<p>to none<p>but sun", ["O rose", "so red", "in snow", "you bow", "to none", "but sun"]),
    ("<p>So <math><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></math> holds everywhere.</p>", ["So E=mc2 holds everywhere."]),
])
def test_short_blocks_count_with_their_section(article, lines):
    assert html_text.main_text(f"{MENU}<div>{article}</div>").split("\n") == lines


@pytest.mark.parametrize("piece, end", [("<a ", ""), ("<a \"\" ", "' >"), ("<div>x", ""), ("</x><div>", ""), ("<!", ">"), ("<a \">", "")])
def test_broken_pages_take_linear_time(piece, end):
    started = time.process_time()
    html_text.main_text(piece * (100_000 // len(piece)) + end)
    assert time.process_time() - started < 2


def test_text_after_broken_tags_stays():
    assert html_text.main_text("<article><p title=\"it's>Fine weather today, and 1 <2 as ever") == "Fine weather today, and 1 <2 as ever"
