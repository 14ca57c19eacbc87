import pytest

from playmetrics.llm.page_text import main_text, read_page
from playmetrics.llm.site_templates import extract_main_text

# A made-up page with unclosed elements and all kinds of page furniture.
PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav>menu</nav>
<div class="cookie-notice"><p>We use<p>cookies</div><article><h1>Title &amp; x</h1><p>One <b>bold</b>word<br>next
<p>Two<div class="ad">buy<div>more</div></div><ul><li>a<li>b</ul><p class="share">Share<p>Three &lt;3
<section class="comments"><p>nice!</p></section></article><aside>side</aside><form><p>x</form>
<script>var t = "</p><p>no";</script><footer>f</footer>"""


def test_only_the_article_is_left():
    assert main_text(read_page(PAGE)[0]) == "Title & x\n\nOne boldword next\n\nTwo\n\na\n\nb\n\nThree <3"
    assert main_text(read_page("plain <i>text</i> &eacute;<div>more")[0]) == "plain text é\n\nmore"
    assert main_text(read_page("")[0]) == main_text(read_page("<p></p></div>")[0]) == ""


@pytest.mark.parametrize(("inside", "want"), [
    ('<h2 id="related-work">Related work</h2><section id="search"><p id="notice-of-hearing">Kept</section>',
     "Related work\n\nKept"),
    ('<p data-id="menu" data-class="ad">Kept</p>', "Kept"),
    ('<p>a <span class="alert">vital</span> word, super<wbr>cali</p>', "a vital word, supercali"),
    ('<p>Text</p><article class="comment"><p>First!</article><div role="navigation">Up</div>', "Text"),
    ('<p>Text</p><span hidden>no</span><p style="display: none">no</p>', "Text"),
])
def test_articles_keep_their_parts(inside, want):
    comment = '<article class="comment reply"><p>A much longer remark of some reader</article>'
    assert main_text(read_page(f"<body><article>{inside}</article>{comment}")[0]) == want


def test_teasers_are_no_articles():
    page = "<main><h1>Title</h1><p>The text itself</p><article><p>See also</p></article></main>"
    assert main_text(read_page(page)[0]) == "Title\n\nThe text itself"


def test_recurring_elements_of_a_site_are_deleted(spark):
    box = "<div><span>Read our magazine</span> every week</div>"
    rows = [(k, "http://a.example.com/1", f"<body>{box}<p>Text {k}</p>", "t") for k in range(20)]
    rows += [(20, "http://b.example.com/", f"<body>{box}<p>Other</p>", "t"), (21, None, None, "t"), (None, "x", "y", "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, template string")
    texts = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert texts[3] == "Text 3"
    assert texts[20] == "Read our magazine every week\n\nOther"
    assert texts[21] == "" and texts[None] == "y" and len(texts) == 23
    assert extract_main_text(pages.limit(0)).count() == 0
