"""Main text of invented pages of several layouts, and of the pages table against its own markup."""

import html as entities
import re

import pytest

from tagwise.llm.html_text import extract_main_text, learn_weights, main_text, page_texts, weights_from_rates

PROSE = "The ferry leaves at nine and crosses the sound in forty minutes if the wind allows it."
MORE = "On the other side a path leads through the dunes to the lighthouse, which is open on Sundays."
CHATTER = "What a lovely trip, we took it last summer with both children and would go again at any time. " * 8

FRAMES = {
    "named parts": '<div id="header"><h1>Sound News</h1></div><div class="main-menu"><a href="/">Home</a></div>'
                   '<div class="cookie-notice">We use cookies to make this site better for all of you who read it.</div>'
                   '<div class="content">{}</div><div class="sidebar"><p>' + CHATTER + '</p></div>'
                   '<div id="comments"><p>' + CHATTER + '</p></div><div class="site-footer">Copyright</div>',
    "elements": '<header><a href="/">Sound News</a></header><nav><ul><li>Home<li>Sea</ul></nav><main>{}</main>'
                '<aside>' + CHATTER + '</aside><footer>&copy; Sound News</footer>',
    "article with answers": '<article>{}<article><p>' + CHATTER + '</p></article></article>',
    "page in a form": '<form class="no-sidebar" action="/"><input name=q><div>{}</div></form>',
    "bare": '{}',
}
BODY = ('<h1>Ferry &amp; dunes</h1>\n<p>' + PROSE.replace(" ", "\n  ", 3) + '<div class="ad">Buy <b>boats</b></div>'
        '<form><label>Your mail</label><button>Send</button></form><p>Short.<br>Line.<script>var t = "</p>";</script>'
        '<!-- no text --><style>p {}</style><p><b>' + MORE + '</b></p>')
EXPECTED = "\n\n".join(["Ferry & dunes", PROSE, "Short. Line.", MORE])


@pytest.mark.parametrize("name", FRAMES)
def test_article_is_found_in_every_frame(name):
    page = f"<html><head><title>Ferry</title></head><body>{FRAMES[name].replace('{}', BODY)}</body></html>"
    assert main_text(page, weights_from_rates()) == EXPECTED


@pytest.mark.parametrize("page,expected", [
    (None, ""), ("", ""), ("<p></p>", ""), ("<script>only code", ""), ("plain words", "plain words"),
    ("<article><p>a &lt;b&gt;&nbsp;&#8364; &am", "a <b> € &am"), ("</div></p>" * 3 + "<p>closed twice", "closed twice"),
    ("<article><p>" + "船は九時に出ます。" * 9, "船は九時に出ます。" * 9), ("<b>" * 5000 + "deep" + "</i>" * 5000, "deep")])
def test_odd_pages(page, expected):
    assert main_text(page, weights_from_rates()) == expected


def test_nothing_of_a_long_article_is_dropped():
    words = [f"w{i}" for i in range(200_000)]
    page = "<nav>menu</nav><article>" + "".join(f"<p>{' '.join(words[i:i + 7])}" for i in range(0, len(words), 7)) + "</article>"
    assert main_text(page, weights_from_rates()).split() == words


def test_table_equals_a_split_of_its_articles(spark, sf_mid):
    found = page_texts(spark, sf_mid).toPandas().set_index("page_id")
    pages = spark.read.parquet(f"{sf_mid}/pages.parquet").toPandas()
    assert len(found) == len(pages)
    for page in pages.itertuples():
        article = page.html.split("<article>")[1].split("</article>")[0]
        blocks = (" ".join(entities.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert found.text[page.page_id] == "\n\n".join(filter(None, blocks))
        assert found.n_chars[page.page_id] == len(found.text[page.page_id])


def test_clashing_columns_repeats_and_empty_tables(spark):
    rows = [(1, None, "old", 7), (2, "<p>one two", "old", 7), (2, "<p>one two", "old", 7)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, n_chars int")
    got = extract_main_text(pages)
    assert sorted(map(tuple, got.select("page_id", "text", "n_chars").collect())) == [(1, "", 0), (2, "one two", 7), (2, "one two", 7)]
    assert extract_main_text(pages.limit(0)).count() == 0
    assert learn_weights(pages.limit(0)) == weights_from_rates()
