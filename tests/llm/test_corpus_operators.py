"""Languages, near copies, neighbours, pages and notices on small built tables."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import language_mixture, license_scan, near_duplicates, neighbour_graph, site_trees


def test_held_out_languages_and_mixtures(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_mixture.train_languages(docs.where(~held_out))
    found = language_mixture.with_languages(docs.where(held_out), model).select("lang", "language.lang").toDF("lang", "found")
    assert found.where("lang = found").count() >= 0.97 * found.count()
    by = {r.lang: r.text for r in docs.groupBy("lang").agg(F.max_by("text", "n_chars").alias("text")).collect()}
    mixed = model.mixtures([by["en"][:3000] + " " + by["de"][:3000], None, "", "12 -- 34"])
    assert set(mixed[0][2]) == {"de", "en"} and all(m[0] == "und" and m[1] == 0 for m in mixed[1:])
    nothing = language_mixture.train_languages(docs.limit(0))
    assert nothing.mixtures(["some text"])[0][0] == "und"


def test_near_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(2000, 90).astype(str)) for _ in range(12)]
    texts = [None, "", "one two", "ONE  two", "one two three"]
    for text in base:  # made-up copies with some words changed
        for edits in (0, 1, 1, 2, 3):
            words = text.split()
            for at in rng.choice(90, edits, replace=False):
                words[at] = "edit" + str(rng.integers(1000))
            texts.append(" ".join(words))
    passage = " ".join(rng.choice(2000, 80).astype(str))  # made-up texts that mostly share one passage
    texts += [passage + " " + " ".join(rng.choice(9000, own).astype(str)) for own in range(4, 44)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component int")
    sets = [set(itertools.pairwise(w)) if len(w := (t or "").lower().split()) > 1 else set(w) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    rows = near_duplicates.near_groups(docs, words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_repeated_rows_hide_no_near_copies(spark):
    rng = np.random.default_rng(8)
    passage = " ".join(rng.choice(2000, 300).astype(str))  # made-up texts that mostly share one passage
    texts = [passage + " " + " ".join(rng.choice(90_000, own).astype(str)) for own in rng.integers(25, 80, 60)]
    rows = [(i, t) for i, t in enumerate(texts)]
    once, repeated = (near_duplicates.near_groups(spark.createDataFrame(x, "doc_id long, text string"), words=2)
                      for x in (rows, rows * 12))
    assert set(repeated.collect()) == set(once.collect()) and repeated.count() == 12 * len(rows)


def test_nearest_vectors_with_odd_rows(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=8).tolist() for i in range(120)}
    vectors |= {i: vectors[0] for i in range(200, 240)}  # copies of one vector
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [1.0]), (304, [None] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    rows = neighbour_graph.nearest(table, lambda i: i % 20 == 0, k=5).collect()
    found = {}
    for row in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(row.query_id, []).append(row.vec_id)
    for query in [i for i in vectors if i % 20 == 0]:
        score = {i: round(float(np.dot(v, vectors[query])), 9) for i, v in vectors.items() if i != query}
        assert found.pop(query) == sorted(score, key=lambda i: (-score[i], i))[:5]
    assert not found


def test_main_texts_drop_repeated_branches(spark):
    # made-up pages of one host: a slogan that repeats and a text that doesn't, without an article
    page = "<body><nav>Menu</nav><div class=top>Our slogan</div><div class=text>Text &amp; number {}<p>More</div></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)]
    rows += [(20, "http://b.example/", "<article><h1>Ti<b>tle</b></h1><p>One<br>two<div class=comments>No</div></article>"),
             (21, None, None), (22, "x", "")]
    found = {r.page_id: r.text for r in site_trees.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Text & number 3"
    assert found[20] == "Title One two" and found[21] == found[22] == ""


def test_names_hide_no_article():
    def text(html):
        return " ".join(b["text"] for b in site_trees.page_blocks(html))

    assert text("<div class='site has-sidebar'><p>Text</div><div class='x sidebar'>No</div>") == "Text"
    assert text("<article><header class='entry-header header'><h1>Title</h1></header><p>Text</article>") == "Title Text"
    assert text("<div class=sidebar><article>A long text</article></div><nav>Menu of pages</nav>") == "A long text"
    assert text("<main>The text of a page</main><aside><article>Teaser</article></aside>") == "The text of a page"
    assert text("<form><script>x = 1</script><div>The whole page</div><nav>Menu</nav></form>") == "The whole page"


def test_repeated_branches_inside_main_go(spark):
    # made-up pages of one host that wrap its whole layout in <main>; the pages of the other are all alike
    page = "<main><div class=top>Our slogan<p>Join us</div><div class=text><h2>Summary</h2><p>Number {}" + " and more" * 20 + "</div></main>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)]
    rows += [(i, f"http://b.example/{i}", "<article><p>Same text</article>") for i in range(10, 18)]
    found = {r.page_id: r.text for r in site_trees.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Summary Number {i}" + " and more" * 20 for i in range(8)} | {i: "Same text" for i in range(10, 18)}


def test_sections_that_articles_share_stay(spark):
    # made-up pages: one host repeats an article under other titles, the other a section of each study
    method = "<section class=methods><h2>Methods</h2><p>We asked forty people twice.</section>"
    rows = [(i, f"http://a.example/{i}", f"<article><h1>Title {i}</h1><div class=text>The same long story again.</div></article>")
            for i in range(8)]
    rows += [(i, f"http://b.example/{i}", f"<article><section class=intro>Study {i} of sleep</section>{method}</article>")
             for i in range(10, 18)]
    found = {r.page_id: r.text for r in site_trees.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i} The same long story again." for i in range(8)} | {
        i: f"Study {i} of sleep Methods We asked forty people twice." for i in range(10, 18)}


@pytest.mark.parametrize("name", ["comment-list", "comments-area", "cookie-banner", "site-header", "site-footer", "ad-slot", "related-posts"])
def test_parts_of_names_hide_elements(name):
    def text(html):
        return " ".join(b["text"] for b in site_trees.page_blocks(html))

    assert text(f"<article><p>The text</p></article><div class='x {name}'><p>No</p></div>") == "The text"
    assert text(f"<div class='no-{name}'><h1>The text</h1></div>") == "The text"
    assert text(f"<div class='{name}-open'><h1>The</h1><p>text</div><div class='{name}'>No</div>") == "The text"


def test_inline_adverts_go():
    def text(html):
        return " ".join(b["text"] for b in site_trees.page_blocks(html))

    assert text("<p>One <span class=ad>Buy <span>now</span> or never</span> two</p>") == "One two"
    assert text("<p>One <span class=ad>Buy</p><p>two</p>") == "One two"  # never closed
    assert text("<div><span class=ad-slot><p>Buy</p><p>now</p></span> One</div><div>two</div>") == "One two"
    assert text("<div><span class=ad>Buy</div><div>One <code class=comment>two</code></div>") == "One two"


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert site_trees.main_texts(pages).isEmpty() and license_scan.license_notices(docs).isEmpty()
    assert near_duplicates.near_groups(docs).isEmpty()
    assert neighbour_graph.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), lambda i: i > 0).isEmpty()


def test_notices_need_the_right_words(spark):
    text = "Intro\nReleased under the MIT License.\nThe license was not found.\nLicensed under CC BY-NC 4.0"
    rows = license_scan.license_notices(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string"))
    assert [(r.doc_id, r.line, r.license) for r in rows.orderBy("line").collect()] == [(1, 1, "MIT"), (1, 3, "CC-BY-NC-4.0")]


def test_notices_among_other_words_and_whole_texts():
    def found(text):
        return [(x[0], x[1]) for x in license_scan.find_notices(text)]

    assert found("Copyright 2020 X. Released under the MIT License. All the best.") == [(0, "MIT")]
    assert found("x\nThis tool by Ann is free software, licensed under the Apache\nLicense, Version 2.0, since May.") == [(1, "Apache-2.0")]
    assert found("# SPDX-License-Identifier: MIT OR Apache-2.0\nimport os") == [(0, "MIT OR Apache-2.0")]
    assert found("Work under the MIT study. It is not under the MIT License. The license was not found.") == []
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0"):
        text = license_scan.files("staylens.llm").joinpath(f"licenses/{name}.txt").read_text()
        assert found("Intro\n\n" + text.replace("SOFTWARE IS", "PROGRAM IS"))[0][1] == name
