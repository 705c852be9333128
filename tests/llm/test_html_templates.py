"""The template of a host's pages decides which text is theirs. All pages are made up for the tests."""

from __future__ import annotations

import time

from panier.llm import html_templates

NOTICE = "Please share this story"


def _texts(spark, pages):
    rows = [(n, f"http://{host}/{n}", html, 0) for n, (host, html) in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, main_text int").repartition(4)
    return [r.main_text.split("\n\n") for r in html_templates.extract_main_text(df).orderBy("page_id").collect()]


def _story(n, *more):
    return "".join(f"<p>Paragraph {k} of story {n}" for k in range(n % 4 + 1)) + "".join(f"<p>{m}</p>" for m in more)


def test_notice_in_every_article_of_a_host_is_left_out(spark):
    page = "<body><nav>Menu</nav><article><h1>Story {}</h1>{}</article></body>"
    often = lambda n: ["A line that most share"] if n % 5 else []
    pages = [("a.example", page.format(n, _story(n, *often(n), NOTICE))) for n in range(20)]
    pages += [("b.example", page.format(n, _story(n, NOTICE))) for n in range(3)]  # too few pages to tell
    pages += [("c.example", page.format(7, _story(7, NOTICE)))] * 6  # one story on all pages: nothing is left between the template
    want = [[f"Story {n}", *(f"Paragraph {k} of story {n}" for k in range(n % 4 + 1))] for n in (*range(20), *range(3), *[7] * 6)]
    got = _texts(spark, pages)
    assert got[:20] == [w + often(n) for n, w in enumerate(want[:20])]
    assert got[20:] == [w + [NOTICE] for w in want[20:]]


def test_text_beside_a_teaser_is_kept(spark):
    page = "<body><div><p>{0} is a long text that lies outside of any article element</p></div><article>Next: {0}</article></body>"
    got = _texts(spark, [("a.example", page.format(n)) for n in range(8)])
    assert got == [[f"{n} is a long text that lies outside of any article element", f"Next: {n}"] for n in range(8)]


def test_classes_nest():
    token = lambda name, parent, vector, text=False: {"token": name, "parent": parent, "vector": vector, "is_text": text}
    page = [token(1, 0, "once"), token(2, 1, "once"), token(3, 2, "varies"), token(4, 1, "once", True)]
    assert html_templates.template_texts(page) == [4]
    # A text in elements that pages repeat at will is in no class with others, and one of its own is no template.
    assert html_templates.template_texts([*page, token(5, 3, "once", True)]) == [4]
    assert html_templates.template_texts([token(1, 0, "once", True)]) == [] == html_templates.template_texts([])


def test_broken_pages_are_read_in_one_pass():
    start = time.monotonic()
    for part in ("<a ", '<a "', "<!", "<div>", "</p><b", "<!--"):
        html_templates.read_page("<p>x" + part * 200_000)
    assert time.monotonic() - start < 60  # rereading the rest at each tag takes hours
    assert [b.text for b in html_templates.read_page("<p>one <b two<p class=\"a>b\">three <i>four</i")[1]] == ["one", "three four"]
