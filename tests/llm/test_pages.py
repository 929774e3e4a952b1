"""Main text of made-up web pages: what structure, names and repetition each decide."""

import random

import pytest

from fieldform.llm import html_text


def _own(i, n=12):
    """Words that stand on page ``i`` only."""
    return " ".join(f"w{i}x{k}" for k in range(n))


def _texts(spark, pages):
    rows = [(i, f"https://a.example/{i}", html) for i, html in pages]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    return {r.page_id: r.text for r in found}


def test_a_phrase_inside_a_paragraph_stays(spark):
    phrase = "as the old people of the valley like to say on long evenings"
    pages = [(i, f"<article><p>{_own(i)} {phrase} {_own(-i)}</p><p>{_own(i + 100)}</p></article>") for i in range(1, 9)]
    assert _texts(spark, pages) == {i: f"{_own(i)} {phrase} {_own(-i)}\n{_own(i + 100)}" for i in range(1, 9)}


@pytest.mark.parametrize("html, text", [
    (f"<div><p>{_own(1, 90)}</p></div><article><p>{_own(2)}</p></article>", f"{_own(1, 90)}\n{_own(2)}"),
    ('<article><h2 class="share-title">Share this</h2><p>the <a class="share" href="/">tell a friend</a> story</p></article>', "the story"),
    ('<p>the story<p><b>goes on<br><p>and on', "the story\ngoes on\nand on"),
    ('<p>the <span class="ad">buy!<p>story', "the\nstory"),
    ('<div class="page has-sidebar"><p>the story</p></div><div class="sidebar-left"><p>' + _own(3, 60) + "</p></div>", "the story"),
    ("<p>a &lt;b&gt; &amp;amp; &#233;&nbsp;c</p>", "a <b> &amp; é c"),
    ("<nav>menu", ""), ("", ""), (None, ""), ("no markup", "no markup"), ("<" * 5000, "<" * 5000),
])
def test_structure(html, text):
    assert "\n".join(html_text.page_blocks(html)[1]) == text


def test_menus_without_a_name_go_by_repetition(spark):
    """Items of a menu are short, but the run of them is long; a lone item goes if it is a link."""
    menu = "".join(f"<div>item {k}</div>" for k in range(6))
    pages = [(i, f'{menu}<p>{_own(i)}</p><h2>Summary</h2><p>{_own(i + 100)}</p><div><a href="/">Read more</a></div>') for i in range(5)]
    assert _texts(spark, pages) == {i: f"{_own(i)}\nSummary\n{_own(i + 100)}" for i in range(5)}


def test_an_article_on_many_pages_stays(spark):
    pages = [(i, f"<p>{_own(99, 80)}</p><p>seen {i}</p>") for i in range(8)]
    assert _texts(spark, pages) == {i: f"{_own(99, 80)}\nseen {i}" for i in range(8)}


def test_runs_cover_what_all_runs_cover():
    """The compared runs cover each shared run of whole blocks, whatever its length."""
    rng = random.Random(5)
    for _ in range(300):
        blocks = [" ".join("x" * rng.choice((1, 1, 2, 3, 12))) for _ in range(rng.randint(1, 12))]
        runs = html_text.whole_runs(blocks, [False] * len(blocks))
        sizes = [len(b.split()) for b in blocks]
        for i in range(len(blocks)):
            for j in range(i, len(blocks)):
                within = {k for a, b in runs if i <= a and b <= j for k in range(a, b + 1)}
                assert within == (set(range(i, j + 1)) if sum(sizes[i:j + 1]) >= html_text.SHARED_TOKENS else set())
    assert html_text.whole_runs([], []) == []
