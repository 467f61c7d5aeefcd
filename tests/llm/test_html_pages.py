"""Main text of web pages that were made up for the test."""

import time

import pytest

from tastebud.llm.html_text import extract_main_text, main_text

LONG = "This sentence is part of a long paragraph that tells the story of the page in full. " * 3


def page(inside):
    return f"<html><body><nav>Home About</nav><article><p>{LONG}</p>{inside}<p>The end.</p></article><footer>© 2020</footer></body></html>"


@pytest.mark.parametrize("inside", [
    '<h2 id="related-work">Related work</h2>', '<h2 id="search">Kept</h2>', '<p class="follow-up">Kept</p>',
    '<section id="comments-on-method">Kept</section>', '<p title="the hidden valley">Kept</p>', '<p title="5" wide">Kept</p>',
    "<p data-x=it's>Kept</p>", '<p title="a > b">Kept</p>', "<div class='no-sidebar'>Kept</div>", '<p style="color: red">Kept</p>',
])
def test_article_parts_stay(inside):
    kept = "Related work" if "Related" in inside else "Kept"
    assert main_text(page(inside)) == f"{LONG.strip()}\n{kept}\nThe end."


@pytest.mark.parametrize("inside", [
    '<div class="ad">Buy</div>', '<div id="commentList">First!</div>', '<ul class="share-buttons"><li>Share</ul>', "<p hidden>No</p>",
    '<div style="display : none">No</div>', '<p aria-hidden=true>No</p>', '<section class="related-posts">More</section>',
    "<script>if (a < b) document.write('<p>No</p>')</script>", "<!-- <p>No</p> -->", "<form><label>Name</label></form>",
])
def test_furniture_goes(inside):
    assert main_text(page(inside)) == f"{LONG.strip()}\nThe end."


@pytest.mark.parametrize("unit", ["<a x='", "<a x=\"'", "<div>", "<!", "<script ", "<p class=\"", "</p><b>", "<!--"])
@pytest.mark.parametrize("tail", ["", "'>", ">end"])
def test_time_grows_with_the_page(unit, tail):
    def seconds(n):
        start = time.process_time()
        main_text(page(unit * n + tail))
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 12 * seconds(10_000) + 0.2


def test_odd_tables(spark):
    schema = "page_id bigint, url string, html string, text string, n_chars string"
    rows = [(1, None, None, "x", "y"), (1, "u", "", None, None), (None, "u", "<p>Hello &amp; <b>bye</b></p>", None, None)]
    got = extract_main_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.text, r.n_chars) for r in got) == [("", 0), ("", 0), ("Hello & bye", 11)]
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
