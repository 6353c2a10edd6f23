import pytest
from pyspark.sql import functions as F

from clinark.llm.main_text import extract_main_text, main_text

LONG = "This is a sentence of the story that goes on for a while, as stories do."
PAGES = {
    "template": (f'<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">Menu</a>'
                 f'</ul></nav><!-- ad --><div class="ad">Buy</div><article><h1>Head &amp; tail</h1><p><b>{LONG}<br><p>{LONG}\n again</article>'
                 '<footer>&copy; us</footer></body></html>', f"Head & tail\n\n{LONG}\n\n{LONG} again"),
    "no article element": (f'<body class="has-sidebar"><div><a href="/1">One</a> <a href="/2">Two</a></div><div id="c"><h2>Title</h2><p>{LONG}</p><p>{LONG} <a href=x>link</a>ed</p>'
                           f'</div><div id="comments"><p>{LONG * 9}</p></div></body>', f"Title\n\n{LONG}\n\n{LONG} linked"),
    "noise within": (f"<article><p>{LONG}</p><aside>{LONG}</aside><form><p>Name<input></form><div class='cookie-notice'><div>x</div>y</div>"
                     f"<p>a<b>b</b>\tc&nbsp;d &lt;e&gt; 1 < 2</p><section class=commentList><article>{LONG}</article></section></article>",
                     f"{LONG}\n\nab c d <e> 1 < 2"),
    "lists and tables": ("<main><ul><li>one<li>two<ul><li>inner</li></ul></li></ul><table><tr><td>a</td> <td>b</td></tr></table></main>",
                         "one\n\ntwo\n\ninner\n\na b"),
    "story beside a teaser": (f"<body><article><p>Read on</p></article><div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p></div></body>",
                              f"Title\n\n{LONG}\n\n{LONG}"),
    "teaser in the same main": (f"<main><div><p>{LONG}</p><p>{LONG}</p></div><article><p>Read on</p></article></main>", f"{LONG}\n\n{LONG}"),
    "story in two articles": (f"<body><article><p>{LONG}</p><p>{LONG}</p></article><article><p>{LONG}</p></article></body>",
                              f"{LONG}\n\n{LONG}\n\n{LONG}"),
    "noise without end tags": (f"<head><title>T</title><body><div><p class=ad>Buy<p>{LONG}<ul><li class=promo>Buy<li>{LONG}</ul>"
                               f"<table><tr><td class=ad>Buy<td>{LONG}</table><div><nav>Menu</div><p>{LONG}</div>",
                               f"{LONG}\n\n{LONG}\n\n{LONG}\n\n{LONG}"),
    "paragraphs within noise": (f"<article><p>{LONG}<button><p>x</p>y</button> on<aside><p>x<p>y</aside><p>{LONG}</article>", f"{LONG}\n\non\n\n{LONG}"),
    "story in a site builder's widget": (f'<body><article><p>Read on.</p></article><div class="elementor-widget elementor-widget-theme-post-content">'
                                         f"<p>{LONG}</p><p>{LONG}</p></div></body>", f"{LONG}\n\n{LONG}"),
    "story in a plain widget": (f"<body><div class=widget><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><p>Hi</p></body>", f"{LONG}\n\n{LONG}\n\n{LONG}"),
    "part with a doubtful name": (f'<article><p>{LONG}</p><section class="share-price-report"><p>{LONG}</p></section><p>{LONG}</p></article>',
                                  f"{LONG}\n\n{LONG}\n\n{LONG}"),
    "notices and sharing": (f'<article><p>{LONG}</p><div class="share-buttons"><a href=x>Share</a></div><div class="alert alert-info">{LONG}</div>'
                            f'<ul class="related-posts"><li><a href=x>{LONG}</a></ul><span class=share>Share</span><p>{LONG}</p></article>', f"{LONG}\n\n{LONG}"),
    "references over tags": (f"<p>AT&<b>amp;</b>T &amp;amp; {LONG}", f"AT&amp;T &amp; {LONG}"),
    "unclosed": (f"<article><p title='>'>{LONG}<!-- no end <p>x", LONG),
    "plain": ("just words", "just words"),
    "nothing": ("<html><body></body></html>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    page, text = PAGES[name]
    assert main_text(page) == text


def test_deep_and_broken_pages_end():
    assert main_text("<div>" * 50_000 + "deep") == "deep"
    assert main_text("<a \"" * 50_000) is not None
    assert main_text("<" * 50_000) is not None


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None), (1, ""), (None, "<p>é &eacute;</p>")], "page_id long, html string").withColumn("TEXT", F.lit(1))
    out = extract_main_text(pages, pages.columns)
    assert out.columns == ["page_id", "html", "text", "n_chars"]
    assert sorted(tuple(r) for r in out.select("text", "n_chars").collect()) == [("", 0), ("", 0), ("é é", 3)]
    assert extract_main_text(pages.limit(0), ["page_id"]).count() == 0
