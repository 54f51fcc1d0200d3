"""Nearest neighbours, url verdicts and main text on small built rows."""

from __future__ import annotations

import numpy as np

from vitrine.llm import html_text, neighbours, url_filter


def test_neighbours_are_mostly_the_true_ones(spark):
    draw = np.random.default_rng(6)
    vectors = draw.standard_normal((600, 12))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (920, [0.0] * 12), (940, [float("nan")] * 12), (960, [1.0]), (None, [1.0] * 12), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    hits = 0
    for query in range(0, 600, 20):
        found = got[got["query_id"] == query].sort_values("rank")
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort([np.arange(600), -scores.round(9)]) if i != query][:10]
        assert found["rank"].tolist() == list(range(1, 11)) and query not in set(found["vec_id"])
        assert np.allclose(found["score"], scores[found["vec_id"]])
        hits += len(set(order) & set(found["vec_id"]))
    assert hits >= 0.9 * 300 and got["query_id"].nunique() == 30
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_search_of_clusters_takes_a_falling_share_of_a_growing_table():
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(100, 32))[draw.integers(0, 100, 8000)] + 0.3 * draw.normal(size=(8000, 32))
    small, large = [neighbours.Forest.fit(vectors, 10, 0.95, rows) for rows in (8000, 80_000_000)]
    assert small.scored(8000) < 0.2 * 8000 and large.scored(80_000_000) < 0.1 * 80_000_000
    assert large.scored(80_000_000) / 80_000_000 < small.scored(8000) / 8000
    tried, leaves = draw.permutation(8000)[:200], large.leaves(vectors)
    taken = np.argsort(large.distances(vectors[tried]), 1, kind="stable")[:, :large.reach]
    found = 0
    for query, own in zip(tried, taken):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        found += np.isin(leaves[np.argsort(-scores)[:10]], own).any(1).sum()
    assert found >= 0.9 * 10 * len(tried)


def test_rules_come_first_and_the_model_judges_the_rest(spark):
    urls = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "HTTP://WWW.Example.com/en/1?q#f": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://x.net/fr/": ("x.net", "/fr/", "net/fr/", "block"),
        "http://a.com?x=http://b": ("a.com", "", None, None),
        "no scheme": ("", "", None, None), None: ("", "", None, None),
        "http://freebets.org/": ("freebets.org", "/", None, "block"),
        "http://dailynews.org/": ("dailynews.org", "/", None, "allow"),
    }
    known = [(f"http://{name}{i}.{end}/", ) for i in range(9) for name, end in (("freebets", "block.me"), ("dailynews", "com"))]
    pages = spark.createDataFrame([(u,) for u in urls] + known, "url string")
    splitter = url_filter.WordSplitter({"free": 9, "bets": 5, "daily": 7, "news": 9})
    assert splitter.split("freebetsdaily") == ("free", "bets", "daily") and splitter.split("") == ()
    rules = [*url_filter.RULES, ("block", "block.me", "/")]
    got = {r["url"]: r for r in url_filter.judge_urls(pages, rules, splitter).collect()}
    for url, (host, path, rule, verdict) in urls.items():
        assert (got[url]["host"], got[url]["path"], got[url]["rule"]) == (host, path, rule)
        assert got[url]["verdict"] == verdict or verdict is None and got[url]["verdict"] in ("allow", "block")


def test_the_words_of_rules_teach_nothing(spark):
    # Made-up urls: only the rule's own path word sets the blocked ones apart.
    rules = [("block", "example.com", "/en/"), ("allow", "com", "/")]
    urls = [(f"http://{host}/{lang}/news/{i}", 1) for i in range(20) for host, lang in (("example.com", "en"), ("site.com", "de"))]
    pages = spark.createDataFrame([*urls, ("http://other.org/en/news/1", 1), ("http://other.org/en/news/1", 1)], "url string, words int")
    splitter = url_filter.WordSplitter({"news": 3})
    got = url_filter.judge_urls(pages, rules, splitter)
    assert got.count() == len(urls) + 2 and {r.verdict for r in got.where("rule is null").collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules, splitter).count() == 0


def test_main_text_leaves_the_rest_of_the_page_out(spark):
    # A made-up page with unclosed tags, a menu, a notice, a form, comments and a script that writes tags.
    page = """<html><body class="no-sidebar"><header><a href=/>Home</a></header><div class="cookie-notice">Accept?</div>
    <div id="content" class="with-sidebar"><h1>Title &amp; more</h1><div><p>First   para,<br>with text, and commas.
    <p>Second &lt;b&gt; with <a href="x">a link</a>.<ul><li>one<li>two</ul><form><p>Subscribe</form><p>Short.</div>
    <div class="comments"><p>Great, really, very, nice, wow, so many commas, yes, indeed, and long.</p></div></div>
    <aside>Side, side</aside><script>if (a<b) document.write("<p>no</p>")</script><footer>(c)</footer>"""
    expected = "\n\n".join(["Title & more", "First para, with text, and commas.", "Second <b> with a link.", "one", "two", "Short."])
    rows = [(1, page), (2, None), (3, ""), (4, "<p>a < b & c"), (5, "<nav>menu</nav>")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string"))
    assert dict(got.collect()) == {1: expected, 2: "", 3: "", 4: "a < b & c", 5: ""}


def test_stray_quotes_and_settings_in_names_lose_no_text(spark):
    # Made-up pages whose markup misleads: an unpaired quote, and names that speak of comments and sharing.
    body = "<h1>Title</h1><div class='{}'><p>One, and more text.</p><p>Two.</p></div><div class=comments><p>Nice, nice.</p></div>"
    whole = "Title\n\nOne, and more text.\n\nTwo."
    pages = {'<article><p title=5">One, "quoted" text.</p><p>Two "x.</p><p class="b">Three.</p></article>':
             'One, "quoted" text.\n\nTwo "x.\n\nThree.',
             '<p title="a > b">One</p>': "One", body.format("entry no-comments"): whole,
             body.format("post share-enabled"): whole, body.format("widget"): whole}
    rows = spark.createDataFrame([(p, 1) for p in pages], "html string, text int")
    got = html_text.extract_text(rows.unionAll(rows), keep=["html", "text"])
    assert got.columns == ["text"] and sorted(r.text for r in got.collect()) == sorted([*pages.values()] * 2)
    assert html_text.extract_text(rows.limit(0)).count() == 0
