"""Personal data, quality figures, licences, URLs and page texts against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from cartwheel.llm import html_text, licenses, personal_data, quality, url_filter


def plain_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and plain_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
            found += [(kind, *m.span())] if good else []
    return found


# Made-up personal data and near misses.
PERSONAL = [
    None, "", "a@b.c%d@e.f x@y..z q@w.e.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4", "é 4111 1111 1111 1111 and 41111111111111111111",
    "+1 (386) 555-3733 +12345678 +1 2 +491234567890123456", "1 " * 5000, "a.b" * 9000, "+1 " * 3000]


def test_certain_spans_equal_plain_search(spark):
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(PERSONAL)), "id long, text string")).collect()
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in personal_data.BASE_KINDS] == plain_spans(row.text or "")


def test_checksums_and_context_decide_weaker_spans(spark):
    # made-up texts with well-known test numbers
    texts = [("GB82 WEST 1234 5698 7654 32", ["iban"]), ("GB83 WEST 1234 5698 7654 32", []), ("my card 378282246310005", ["short_card"]),
             ("order 378282246310005", []), ("call 212 555 1234", ["local_phone"]), ("part 212 555 1234", []),
             ("Tel: 212-555-1234, 212-555-9876", ["local_phone"] * 2), ("cards 1, card 378282246310005, 371449635398431", ["short_card"] * 2),
             ("Tel: 212-555-1234" + " and so on" * 4 + " 212-555-9876", ["local_phone"])]
    rows = personal_data.find_personal_data(spark.createDataFrame(texts, "text string, kinds array<string>")).collect()
    assert all([s.kind for s in r.spans] == r.kinds for r in rows)


def test_quality_figures_equal_plain_counts(spark, odd_documents, no_documents):
    more = spark.createDataFrame([(9, "a b c a b c d\n# x\n# x\n \n<|>", "en", "a")], odd_documents.schema)
    for row in quality.measure(odd_documents.unionByName(more)).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        lines = [line for line in text.split("\n") if line.strip(quality.SPACES)]
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.n_symbols == sum(text.count(c) for c in quality.SYMBOLS)
    assert quality.judge(quality.measure(no_documents), quality.language_references(quality.measure(no_documents))).count() == 0


def test_huge_texts_do_not_shift_their_language(spark):
    """Made-up documents: clean ones beside one huge list of numbers and one huge repetition."""
    clean = [" ".join(f"the word{chr(97 + i)}{chr(97 + k)} of name{chr(97 + i)}{chr(97 + k)}" for k in range(25)) for i in range(20)]
    junk = [" ".join(map(str, range(20_000))), "# 1 " * 20_000]
    docs = spark.createDataFrame([(i, "xx", t) for i, t in enumerate(clean + junk)], "doc_id long, lang string, text string")
    measured = quality.measure(docs)
    kept = quality.judge(measured, quality.language_references(measured)).where("kept").collect()
    assert {r.doc_id for r in kept} == set(range(len(clean)))


def test_quality_agrees_with_labels(spark, sf001):
    """Nine tenths of the documents labelled good stay, and most of the bad ones go."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet").dropDuplicates(["doc_id"])
    judged = quality.quality_report(spark, sf001).join(labels, "doc_id").select("quality", "kept").toPandas()
    kept = judged.groupby("quality").kept.mean()
    assert kept[1] >= 0.9 and kept[0] <= 0.2


def test_licences_are_found_exactly_and_edited(spark, odd_documents, no_documents):
    filler = "some words before the notice " * 40
    texts = [(1, f"{filler}\nLicensed under the Apache License, Version 2.0. {filler}", "Apache-2.0"),
             (2, f"Permission is hereby granted, free of cost, to any person obtaining a copy of this software and associated "
                 f"documentation files, to deal in the Software without restriction {filler}", "MIT"),
             (3, f"{filler} the license of this work is under discussion", None)]
    got = licenses.scan_licenses(spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(i, name) for i, _, name in texts if name}
    exact = next(r for r in got if r.doc_id == 1)
    assert texts[0][1][exact.start:exact.end] == "Licensed under the Apache License, Version 2.0"
    assert licenses.scan_licenses(odd_documents).count() == licenses.scan_licenses(no_documents).count() == 0


def test_related_licences_keep_their_names(spark):
    gnu = "it under the terms of the GNU {} General Public License as published by the Free Software Foundation, either version {} of the License"
    texts = [(gnu.format("", "2"), {"GPL-2.0"}), (gnu.format("", "3"), {"GPL-3.0"}), (gnu.format("Lesser", "2.1"), {"LGPL-2.1"}),
             (gnu.format("Lesser", "3"), {"LGPL-3.0"}), (gnu.format("Affero", "3"), {"AGPL-3.0"}),
             ("Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", {"CC-BY-NC-4.0"}),
             ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", {"CC-BY-SA-4.0"}),
             ("Licensed under CC BY-NC-SA 3.0", {"CC-BY-NC-SA-3.0"}), ("Released under the ISC License", {"ISC"}),
             ("made available under the terms of the Eclipse Public License v2.0", {"EPL-2.0"}), ("Licensed under CC0 1.0", {"CC0-1.0"}),
             ("Released under the MIT License. Licensed under the Apache License, Version 2.0.", {"MIT", "Apache-2.0"})]
    frame = spark.createDataFrame([(i, f"some text before it. {t} And after it.") for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(frame).collect()}
    assert got == {(i, name) for i, (_, names) in enumerate(texts) for name in names}


def test_every_notice_names_its_own_licence(spark):
    rows = [(i, text, name) for i, (name, text) in enumerate((n, t) for n, texts in licenses.NOTICES.items() for t in texts)]
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, name string")).collect()}
    assert got == {(i, name) for i, _, name in rows}


URLS = [("http://A.com", "a.com", "", None), ("https://www.example.com/en/1?x", "www.example.com", "/en/1", "www.example.com/en/"),
        ("https://b.example.com/en/", "b.example.com", "/en/", "example.com/en/"), ("x://net/es/#a", "net", "/es/", "net/es/"),
        ("x://notnet/es/", "notnet", "/es/", None), (None, "", "", None), ("no scheme/en/", "", "", None), ("a://b.com/?://c", "b.com", "/", "com/")]


def test_url_rules(spark):
    pages = url_filter.with_url_parts(spark.createDataFrame([(u,) for u, *_ in URLS], "url string"))
    got = pages.select("url", "host", "path", url_filter.matching_rule(url_filter.RULES, "rule").alias("rule")).collect()
    assert [tuple(r) for r in got] == URLS


def test_url_trees_on_pages_they_have_not_seen(spark, data_root):
    """Fitted on two thirds of the URLs, the trees tell the others apart by form."""
    pages = url_filter.with_url_parts(spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").select("url"))
    labelled = url_filter.label_by_words(pages)
    unseen = labelled.where("crc32(url) % 3 = 0")
    scored = url_filter.score_urls(unseen, labelled.where("crc32(url) % 3 <> 0"))
    right = scored.where("(unwanted > 0.5) = (label = 1)").count() / scored.count()
    assert right > 0.95


def test_urls_of_one_class_or_none(spark):
    pages = url_filter.with_url_parts(spark.createDataFrame([("http://a.org/",)], "url string"))
    assert url_filter.score_urls(pages, url_filter.label_by_words(pages)).first().unwanted == 0.0
    assert url_filter.score_urls(pages.where("false"), url_filter.label_by_words(pages.where("false"))).count() == 0


def test_rare_unwanted_urls_train_the_trees(spark):
    """Made-up URLs: few unwanted ones among many others, one of which is repeated."""
    urls = [f"https://www.shop{i}.org/item/{i}" for i in range(2000)] + ["https://www.shop1.org/"] * 2000
    urls += [f"https://best-casino-{i}-{i}.biz/play?a={i}&b=1" for i in range(4)]
    pages = url_filter.with_url_parts(spark.createDataFrame([(u,) for u in urls], "url string"))
    scored = url_filter.score_urls(pages, url_filter.label_by_words(pages), training_rows=100)
    assert scored.where("unwanted > 0.5").select("url").distinct().count() == scored.where("unwanted > 0.5 and url like '%casino%'").count() == 4


# A made-up page with every kind of boilerplate and some broken markup.
PAGE = """<html><body class="has-sidebar"><header>Site</header><div id="cookie-notice">We use cookies</div><div class=content>
<h1>T &lt;b&gt;</h1><p>One <i>tw</i>o&nbsp;three, this is a somewhat long paragraph of text that goes on.<p>More text here
<a href=x>link</a>.<div class="ad-box">Buy now</div><p>Last words of this article, with plenty of words in it.</div>
<aside>side</aside><section id="comments"><p>nice post, this is a long reader comment with many many words in it</section>
<form>Name <input></form><footer>c</footer><script>if(a<b)"</p>"</script></body>"""


def test_page_text():
    assert html_text.main_text(PAGE) == (
        "T <b> One two three, this is a somewhat long paragraph of text that goes on. More text here link. "
        "Last words of this article, with plenty of words in it.")
    assert html_text.main_text("<nav>menu</nav><article><p>Short.<p>Too &amp; fro</article>") == "Short. Too & fro"


# Made-up pages whose wrappers have boilerplate words, and with comments and teasers that are articles too.
ARTICLE = ('<article><p>The text of the page.<section id="comments"><article><p>A comment</article></section>'
           '<form>Name</form></article><div class="related"><article>A teaser</article></div>')


@pytest.mark.parametrize("start", ['<div class="site has-sidebar">', '<form id="page">', '<main><h1></h1><div class="with-sidebar">',
                                   '<form><div class="header-fixed">', ""])
def test_wrappers_do_not_hide_an_article(start):
    assert html_text.main_text(start + ARTICLE) == "The text of the page."
    assert html_text.main_text(f"<nav>{start}{ARTICLE}</nav>") == ""


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><script>'<p>'</script><body><article>Some text", "<head><title>T<body><article>Some text",
    "<head><style>p {}</style><article>Some text", "<head><title>T</head><article>Some text", '<article>Some <svg class="icon"/>text',
    "<article>Some <svg><text>drawn</text></svg>text"])
def test_heads_and_drawings_end(page):
    assert html_text.main_text(page) == "Some text"


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<!--", "<script>x", "</div></div>", '<a href="'])
def test_broken_pages_have_no_text(page):
    assert html_text.main_text(page) in ("", "<")


def test_minimum_cut_equals_best_labelling():
    """The labels cost as little as the best of all labellings."""
    blocks = [html_text.TextBlock("w " * n, 0, parent, region) for n, parent, region in
              [(1, 1, 0), (30, 1, 0), (2, 2, 0), (1, 3, 0), (25, 3, 0), (3, 1, 0), (1, 1, -1)]]

    def cost(labels):
        total = sum(max(0, b.leaning(False)) if not kept else max(0, -b.leaning(False)) for b, kept in zip(blocks, labels))
        last = {}
        for i, block in enumerate(blocks):
            total += html_text.NEIGHBOUR_TIE * (i > 0 and labels[i] != labels[i - 1])
            total += html_text.SIBLING_TIE * (block.parent in last and labels[i] != labels[last[block.parent]])
            last[block.parent] = i
        return total

    every = [[bool(n >> i & 1) for i in range(len(blocks))] for n in range(1 << len(blocks))]
    assert cost(html_text.content_labels(blocks)) == pytest.approx(min(map(cost, every)))


def test_short_pages_and_adverts():
    """Made-up pages."""
    assert html_text.main_text("<body><p>Closed today.</p></body>") == "Closed today."
    assert html_text.main_text("<body><ul><li><a href=x>Home</a><li><a href=y>News</a></ul><p>Closed.</p></body>") == "Closed."
    page = "<article><h2 class='post-header'>Title</h2><p>One two.</p><p class='advert'>Buy <b>now</b>!<p>Three four.</p></article>"
    assert html_text.main_text(page) == "Title One two. Three four."


def test_pages_table(spark):
    """Nulls, an empty table, and input columns named like the result's."""
    pages = spark.createDataFrame([(2**53 + 1, None), (None, "<p>Some text here.</p>"), (3, "")], "page_id long, html string")
    clashing = pages.selectExpr("*", "'old' AS text", "'kept' AS url", "7 AS n_chars")
    got = {(r.page_id, r.url, r.text, r.n_chars) for r in html_text.extract_text(clashing).collect()}
    assert got == {(2**53 + 1, "kept", "", 0), (None, "kept", "Some text here.", 15), (3, "kept", "", 0)}
    assert html_text.extract_text(clashing.where("false")).count() == 0
