"""Wrappers of web pages: their expressions, and the article text found with them."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tabclass.llm import markup, wrappers

trees = st.recursive(st.just([]), lambda inner: st.lists(st.tuples(st.sampled_from("abc"), inner), max_size=5), max_leaves=12)


def page_of(tree):
    return "".join(f"<x-{name}>{page_of(inner)}</x-{name}>" for name, inner in tree)


def language(element):
    """The expression below ``element`` as a pattern over pages without texts."""
    parts = []
    for group in element.level:
        own = [f"<{e.name}>{language(e)}</{e.name}>" for e in group.elements]
        missing = len(own) > 1 or group.elements[0].present < element.seen
        parts.append(f"(?:{'|'.join(own)}){'*' if missing and group.repeated else '+' if group.repeated else '?' if missing else ''}")
    return "".join(parts)


@given(st.lists(trees, min_size=1, max_size=4))
@settings(max_examples=300, deadline=None)
def test_a_wrapper_matches_all_its_pages(found):
    pages = [page_of(tree) for tree in found]
    wrapper = wrappers.page_expression(pages[0])
    for page in pages[1:]:
        wrapper = wrappers.combine(wrapper, wrappers.page_expression(page))
    assert all(re.fullmatch(language(wrapper), page) for page in pages)
    names = [e.name for group in wrapper.level for e in group.elements]
    assert len(names) == len(set(names))


def test_mismatches_become_optional_or_repeated():
    one, other = "<div><h1>a</h1><p>b</div>", "<div><h1>c</h1><ul><li>d<li>e</ul><p>f<p>g</div>"
    both = wrappers.combine(wrappers.page_expression(one), wrappers.page_expression(other))
    assert wrappers.expression(both) == "div(h1(#) ul(li(#)+)? p(#)+)"
    mixed = wrappers.page_expression("<p>a<h2>b</h2><p>c<pre>d</pre>")
    assert wrappers.expression(mixed) == "(p(#)? h2(#)?)+ pre(#)"


def texts_of(page):
    found = []
    markup.Stream(lambda name: None, lambda: None, lambda words, linked: found.append((words, linked))).read(page)
    return found


def test_texts_of_odd_markup():
    # Made-up pages with broken or unusual markup.
    assert texts_of("a<b>b</b>c<br>d &amp;lt; &eacute;&nbsp; e") == [("abc d &lt; é e", 0)]
    assert texts_of("<p>x <a href='>'>link</a> y<p>z</p>w") == [("x link y", 4), ("z", 0), ("w", 0)]
    assert texts_of("<title>no</title><script>'<p>no'</script >yes<!-- no -->!<style>no") == [("yes!", 0)]
    assert texts_of("1 < 2 <3 </ no>ok<a href=\"no>") == [("1 < 2 <3 ok", 0)]
    assert texts_of("<head><meta x><p>body starts") == [("body starts", 0)]
    assert texts_of("<div>" * 500 + "deep" + "</div>" * 500 + "after") == [("deep", 0), ("after", 0)]


SITE = """<body class="with-sidebar"><header><h1>Site</h1></header><div id="wrap"><ul class="topMenu"><li><a>Home</a></ul>
<div class="text"><h1>Title {0}</h1>{1}<div>Print this page</div><ul><li><a>Next</a><li><a>Back</a></ul></div>
<div class="cookie-notice">We use cookies {0}</div><section id="comments"><h3>Comments</h3><p>Reader {0} says {2}</section>
<form>Search {0}</form></div><footer>Footer {0}</footer></body>"""


def test_main_text(spark):
    # Made-up pages: one site without article elements, one with, and odd rows.
    bodies = [f"<p>First of {i}, <i>quite</i> a long text.<p>Second &lt;{i}&gt;." + "<blockquote>Quote</blockquote>" * (i % 2)
              for i in range(8)]
    rows = [(i, f"http://One.example/{i}", SITE.format(i, body, "much " * 400)) for i, body in enumerate(bodies)]
    want = [f"Title {i} First of {i}, quite a long text. Second <{i}>." + " Quote" * (i % 2) for i in range(8)]
    article = "<nav><a>x</a></nav><article><header><h1>T{0}</h1></header><p>Same text.</article><article class='comment'>c{0}</article>"
    rows += [(10 + i, "https://me@two.example:80/", article.format(i)) for i in range(3)]
    rows += [(20, None, None), (21, "", ""), (22, "no url", "plain text"), (22, "no url", "plain text"), (None, None, "<p>" + "long " * 200_000)]
    want += ["T0 Same text.", "T1 Same text.", "T2 Same text.", "", "", "plain text", "plain text", ("long " * 200_000).strip()]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id bigint, url string, html string, text string, host int")
    found = wrappers.extract_main_text(pages.repartition(3)).collect()
    assert sorted((str(r.page_id), r.url or "", r.text) for r in found) == sorted(
        (str(r[0]), r[1] or "", text) for r, text in zip(rows, want))
    assert wrappers.extract_main_text(pages.limit(0)).count() == 0


def test_a_host_of_many_tasks_has_one_wrapper(spark, monkeypatch):
    monkeypatch.setattr(wrappers, "SLOTS_HELD", 5)
    rows = [("http://one.example", f"<p>a{i}</p>" + "<pre>b</pre>" * (i % 3)) for i in range(300)]
    found = wrappers.infer_wrappers(spark.createDataFrame(rows, "url string, html string").repartition(70))
    assert [tuple(r)[:2] for r in wrappers.read_wrappers(found).collect()] == [("one.example", "p(#) pre(#)*")]
