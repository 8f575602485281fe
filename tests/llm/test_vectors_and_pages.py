"""Embedding search and page text against plain computations."""

from __future__ import annotations

import numpy as np

from fareflow.llm import html_text, topk, vector_dedup

ODD = [None, [], [0.0] * 8, [1.0] * 7 + [None], [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]


def vectors(spark):
    """Random vectors, close ones, copies and scaled copies, and unusable ones at the end."""
    rng = np.random.default_rng(4)
    made = rng.normal(size=(120, 8))
    near = made[:30] + rng.normal(scale=0.08, size=(30, 8))
    rows = [list(map(float, row)) for row in np.concatenate((made, near, made[:5], made[:5] * 2))]
    rows = [np.float32(row).astype(float).tolist() for row in rows] + ODD
    return rows, spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<float>").selectExpr(
        "*", "0 as label", "'x' as list", "1 as score")


def test_similar_vectors_equal_all_pairs(spark):
    rows, table = vectors(spark)
    found = vector_dedup.similar_vectors(table).orderBy("vec_id").collect()
    usable = np.array(rows[:-len(ODD)])
    unit = usable / np.linalg.norm(usable, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    reach = linked
    for _ in range(6):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    assert [row.n_links for row in found] == [*(linked.sum(axis=1) - 1), *[0] * len(ODD)]
    assert [row.component_id for row in found] == [*np.argmax(reach, axis=1), *range(len(usable), len(rows))]
    assert all(row.kept == (row.vec_id == row.component_id) for row in found)
    assert vector_dedup.similar_vectors(table.limit(0)).collect() == []


def test_links_are_found_in_few_and_many_dimensions(spark):
    rng = np.random.default_rng(5)
    flat = rng.normal(size=(1500, 4)) @ rng.normal(size=(4, 64))
    cone = rng.normal(size=(1500, 64)) * 0.03 + np.eye(64)[0]
    for made in (rng.normal(size=(3000, 5)), rng.normal(size=(3000, 8)), flat, cone):
        made = made / np.linalg.norm(made, axis=1)[:, None]
        table = spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(made)],
                                      "vec_id bigint, embedding array<double>")
        links = (made @ made.T >= 0.95).sum(axis=1) - 1
        found = np.array([row.n_links for row in vector_dedup.similar_vectors(table).orderBy("vec_id").collect()])
        assert (found <= links).all() and found.sum() >= 0.999 * links.sum() > 0


def test_top_scores_equal_a_full_search(spark):
    rows, table = vectors(spark)
    whole = topk.integer_vectors(table.where("size(embedding) = 8"))
    integers = {row.vec_id: np.array(row.vector) for row in whole.collect()}
    for candidates in (whole, whole.where("vec_id < 9")):
        offered = [row.vec_id for row in candidates.collect()]
        expected = [(query, rank, vec_id, score) for query in integers if query % 20 == 0
                    for rank, (score, vec_id) in enumerate(sorted(
                        ((int(integers[query] @ integers[other]), other) for other in offered if other != query),
                        key=lambda pair: (-pair[0], pair[1]))[:20], 1)]
        found = topk.top_scores(whole.where("vec_id % 20 = 0"), candidates).collect()
        assert sorted(map(tuple, found)) == sorted(expected)


def test_page_text_is_the_article_alone(spark):
    page = ("<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav>"
            "<div id=strip>Buy now</div><article><h1>Title {0}</h1><p>One &amp;  two<br>three <b>{0}</b>"
            "<p>Last</article><div class='comments'>me too</div><footer>&copy; site</footer>"
            "<script>var t = '<p>';</script></body></html>")
    rows = [(n, f"http://host.example/{n}", page.format(n), "x") for n in range(8)]
    rows += [(8, None, None, "x"), (9, "u", "", "x"), (10, "http://b.example/", "<p>a &lt; b<!-- c --><p>d", "x")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = {row.page_id: row for row in html_text.main_text(table).collect()}
    for n in range(8):
        assert found[n].text == f"Title {n}\nOne & two three {n}\nLast"
    assert [found[n].text for n in (8, 9, 10)] == ["", "", "a < b\nd"]
    assert found[10].n_chars == 7 and html_text.main_text(table.limit(0)).collect() == []


def test_frame_names_never_take_the_text_with_them():
    def text(page):
        return [block for _, block in html_text.page_blocks(page)]

    assert text("<div class='content no-sidebar'><p>One</div>") == ["One"]
    assert text("<form><div class=sidebar>Links</div><div class='search'><article>One</article></div></form>") == ["One"]
    assert text("<article><h2 id='related-work'>Work</h2><h2 id=related>More</h2><p>One</article>") == [
        "Work", "More", "One"]
    assert text("<div><p class='notice'>Mind<p>One</div><p>Two") == ["One", "Two"]
    assert text("<div><p class='notice'>Mind<div>One</div></div>Two") == ["One", "Two"]
    assert text("<ul><li class=share>Share<ul><li>it</ul><li>One</ul>Two") == ["One", "Two"]
    assert text("<p class=notice>Mind<input><script>1</script> this<select><option>a<option>b</select>too</p>Two") == ["Two"]
    assert text("<ul><li class=share>Share</ul>Two") == ["Two"]
    assert text("<div class='cookie-notice'>Accept</div><head><title>T</title><body>One") == ["One"]


def test_parts_of_an_article_go_by_what_they_are():
    def text(page):
        return [block for _, block in html_text.page_blocks(page)]

    for kept in ("section id=search", "section id=login", "blockquote class=share", "div class=header", "div id=post-7"):
        tag = kept.split()[0]
        assert text(f"<article><p>One<{kept}>Two</{tag}></article>") == ["One", "Two"]
    for cut in ("comment-list", "related-posts", "ad-slot", "comments"):
        assert text(f"<article><p>One<div class='{cut}'>Two</div></article>") == ["One"]
        assert text(f"<article><p>One<section id='{cut}'>Two</section></article>") == ["One"]
    for cut in ("promo-box", "cookie-bar", "site-nav", "page_header"):
        assert text(f"<div class='{cut}'>Two</div><div><p>One</div>") == ["One"]


def test_the_style_tree_cuts_parts_of_articles_that_no_name_marks(spark):
    page = ("<article><h1>Title {0}</h1><div class=x1>About this site</div><div class=x2>By author {1}</div>"
            "<div class=x3><p>Text {0}</div></article>")
    rows = [(n, f"http://host.example/{n}", page.format(n, n % 5)) for n in range(40)]
    rows += [(n, f"http://few.example/{n}", page.format(n, n % 5)) for n in range(40, 43)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {row.page_id: row.text for row in html_text.main_text(table).collect()}
    assert all(found[n] == f"Title {n}\nBy author {n % 5}\nText {n}" for n in range(40))
    assert found[41] == "Title 41\nAbout this site\nBy author 1\nText 41"


def test_copies_of_a_page_do_not_make_its_text_frame(spark):
    page = "<div class=top>Menu</div><div class=body><p>Text {0}</div>"
    rows = [(n, f"http://large.example/{n}", page.format(max(n, 100))) for n in range(300)]
    rows += [(300 + n, f"http://small.example/{n}", page.format(n // 2)) for n in range(5)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {row.page_id: row.text for row in html_text.main_text(table).collect()}
    assert all(found[n] == f"Text {max(n, 100)}" for n in range(300))
    assert all(found[300 + n] == f"Menu\nText {n // 2}" for n in range(5))
