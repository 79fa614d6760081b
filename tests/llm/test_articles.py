"""The best region of a page decides what its article is. All pages are made up."""

import os
import re

import pyarrow.parquet as pq
import pytest

from turnstile.llm import articles


@pytest.fixture(scope="module")
def pages():
    rows = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet")).to_pylist()
    return [r["html"] for r in rows if r["html"]]


@pytest.fixture(scope="module")
def weights(pages):
    return articles.fit_weights(pages)


def plain_article(html):
    """The blocks of the page's only article element, cut out with patterns."""
    inside = re.search(r"<article>(.*?)</article>", html, re.S)
    blocks = re.split(r"</?(?:p|h\d|div|li|ul|blockquote|pre|table|tr|td)\b[^>]*>", inside[1]) if inside else []
    texts = [" ".join(articles.unescape(re.sub(r"<[^>]*>", lambda t: " " if t[0].startswith("<br") else "", b)).split()) for b in blocks]
    return "\n\n".join(t for t in texts if t)


def without_names(html):
    """The page with plain elements where tags or classes told what a part is for."""
    return re.sub(r"(</?)(article|nav|footer|header|aside|form)\b", r"\1div", html).replace('class="ad"', 'class="x1"')


def test_given_pages_with_and_without_telling_names(pages, weights):
    expected = [plain_article(p) for p in pages]
    assert [articles.main_text(p, weights) for p in pages] == expected
    # A long last line of the site in a plain element looks like text; nothing else is added and nothing is lost.
    found = [articles.main_text(without_names(p), weights) for p in pages]
    assert all(f == e or f.startswith(e + "\n\n") and f.count("\n\n") == e.count("\n\n") + 1 for f, e in zip(found, expected, strict=True))
    assert sum(f == e for f, e in zip(found, expected, strict=True)) > 0.75 * len(pages)


@pytest.mark.parametrize("region", [lambda s: (0, len(s)), lambda s: (0, 1), lambda s: (len(s) - 1, len(s))])
def test_another_region_gives_another_text(pages, weights, monkeypatch, region):
    page = without_names(pages[0])
    found = articles.main_text(page, weights)
    monkeypatch.setattr(articles, "best_region", region)
    assert articles.main_text(page, weights) != found


def test_neutral_menu_and_advert_stay_outside(weights):
    story = "".join(f"<p>{'Words of the made-up story go on. ' * 6}</p>" for _ in range(4))
    menu = "<div class=a1><ul>" + "<li><a href=/x>Topic</a></li>" * 8 + "</ul></div>"
    page = f"<html><body>{menu}<div class=a2>Buy this thing today.</div><div class=a3><h1>Title</h1>{story}</div>{menu}</body></html>"
    assert articles.main_text(page, weights) == "\n\n".join(["Title", *["Words of the made-up story go on. " * 5 + "Words of the made-up story go on."] * 4])
