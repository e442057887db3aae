import time

import pytest

from barflow.llm.html_text import extract_text, read_page

# A made-up page of a site with everything around the article that sites have.
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body class="home">
<header class="top">Site name</header><div id="main-nav"><ul><li><a href="/">Home</a></li></ul></div>
<div class="cookie-notice">We use cookies</div><!-- <p>old</p> -->
<div class="content"><div class="post-{number} story"><h1>Caf&eacute;   news</h1><p>First <b>bold</b>,{number}
 line<br>next<p title="a>b">Second &lt;b&gt; &#8211; part<script>var a = "</p>";</script> here.
<aside>Buy now</aside><form>Mail <input value="x"></form></div>
<section class="comments"><p>I am a reader with quite a lot to say about all of this, again and again</p></section></div>
<div class="sidebar"><p>Read also these other very interesting pages of ours</p></div><footer>&copy; us</footer>"""


def expected(number):
    return f"Café news First bold,{number} line next Second <b> – part here."


def test_article_without_its_surroundings():
    page = read_page(PAGE.format(number=7))
    assert page.text(None) == expected(7)
    assert page.proposal() == ">div.content>div.post-#.story"


def test_headline_and_sections_beside_the_body_are_kept():
    body = f"<div class='entry-content'><p>{'Long body text. ' * 20}</p></div>"
    links = "<div class='more'><a href='/1'>Another story of this site</a> <a href='/2'>And one more</a></div>"
    for start, end in (("<article>", "</article>"), ("<main>", "</main>"), ("<div class='post'>", "</div>")):
        page = read_page(f"{start}<h1>Headline</h1><section><p>Lead</p></section>{body}<div class='end'>Closing</div>{end}{links}")
        text = page.text(None)
        assert text.startswith("Headline Lead Long body") and text.endswith("text. Closing")
        assert page.text(page.proposal()) == text


@pytest.mark.parametrize(
    "wrapper",
    [
        "div class='content has-sidebar'",
        "div class='site-main no-comments'",
        "div class='elementor-widget elementor-widget-text-editor'",
        "article class='post category-social-media tag-navy'",
        "article class='social'",
        "div class='sidebar'",
    ],
)
def test_names_of_wrappers_do_not_discard_the_article(wrapper):
    header = "<div class='entry-header'><h1>Headline</h1></div>"
    around = "<div class='left-sidebar'>Other</div><div id='comments-area'>Readers</div><div class='widget_text'>Box</div>"
    page = read_page(f"<{wrapper}>{header}<p>{'Body text. ' * 9}</p></{wrapper.split()[0]}>{around}")
    assert page.text(None) == "Headline " + " ".join(["Body text."] * 9)


def test_comments_longer_than_the_article_are_left_out():
    page = read_page(f"<div class='post'><p>Short article</p></div><ol class='comment-list'><li>{'I think so. ' * 50}</ol>")
    assert page.text(None) == "Short article"


def test_formulas_are_text_and_closed_drawings_are_empty():
    formula = "<mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>TeX</annotation>"
    formula = f"<math display='block'><semantics>{formula}</semantics></math>"
    page = read_page(f"<article><p>One <svg class='icon' /> two<p>so {formula} holds<math/><p>three<svg><title>No</title></svg> four</article>")
    assert page.text(None) == "One two so x=2 holds three four"
    assert read_page("<article>One<svg/> two <svg> three</article>").text(None) == "One two three"


def test_broken_and_plain_pages():
    assert read_page("").text(None) == ""
    assert read_page("just  text & more").text(None) == "just text & more"
    assert read_page("<div><p>a</div></div></p><p>b<unclosed attribute='").text(None) == "a b"
    assert read_page("1 < 2 <3 and a<").text(None) == "1 < 2 <3 and a<"
    assert read_page("<p>" * 3 + "deep" + "</i>" * 3).text(None) == "deep"
    assert read_page("<script>never closed").text(None) == ""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p title=it's>Hello world</p><p>Second</p><p>Don't panic</p>", "Hello world Second Don't panic"),
        ('<a href="x"">Link</a> on', "Link on"),
        ('<p class = "a>b" x=\'"\'>One</p><p =y>Two</p><p a=b/>Three', "One Two Three"),
        ('<p title="never closed>One <b>two</b></p><p>three', "One two three"),
        ("One <!--> two <!-- > --> three <? x > four </ y> five", "One two three four five"),
        ("<p>One <a href='x>y' <b>two</b>", "One two"),
        ("un<strike>real</strike>, <label>y</label>es <x-word>wo</x-word>rd, <ruby>a<rt>b</rt></ruby>c", "unreal, yes word, abc"),
    ],
)
def test_broken_tags_are_read_like_in_a_browser(html, text):
    assert read_page(html).text(None) == text


def test_sections_of_an_article_are_no_boilerplate_for_their_topic():
    parts = "".join(f"<section id='{name}'><p>About {name}</p></section>" for name in ("related-work", "search", "modal-logic"))
    page = read_page(f"<article><p>{'Body text. ' * 30}</p>{parts}<div class='shared-content'>Shared</div></article>")
    assert page.text(None).endswith("About related-work About search About modal-logic Shared")


@pytest.mark.parametrize("part", ["<a ", "<a b='", "<a b=\"x' ", "<!", "</", "<svg>", "<div>", "<div></p>", "<i title='</i>", "<a b='>\""])
def test_time_grows_in_proportion_on_broken_pages(part):
    """A hundred times the page must not take ten thousand times as long."""
    started = time.perf_counter()
    read_page(part * 100_000).text(None)
    assert time.perf_counter() - started < 20


def test_pages_follow_the_path_of_their_host(spark):
    """The last page has more text in a box that no other page of its host has."""
    other = f"<body><div class='box'><p>{'noise ' * 80}</p></div><div class='content'><div class='post-9 story'>short</div></div>"
    rows = [(i, "https://User@Site.example:80/x", PAGE.format(number=i), "keep") for i in range(5)]
    rows += [(5, "https://site.example/y", other, None), (6, None, None, None), (7, "odd", "", None), (8, None, other, None)]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string, text string")).collect()}
    assert [found[i].text for i in range(5)] == [expected(i) for i in range(5)]
    assert (found[5].text, found[6].text, found[7].text) == ("short", "", "") and found[8].text.startswith("noise noise")


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
