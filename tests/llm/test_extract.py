"""Blocks of pages and their labels.  The pages are made up for the tests."""

from __future__ import annotations

import numpy as np

from pricelab.llm.blocks import page_blocks
from pricelab.llm.extract import block_vectors, main_text, trained_labeller, training_pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>Rivers &amp; lakes</h1><p>The <b>first</b>
   paragraph, long enough to read.<p>The second one<br>goes on for a while, too.</article>
<div class="comments"><p>A reader writes that this was a good article, and says so at length.</p></div><footer>&copy; someone"""


def test_blocks_follow_the_markup():
    blocks = page_blocks(PAGE)
    assert [b.text for b in blocks][3:6] == ["Rivers & lakes", "The first paragraph, long enough to read.", "The second one goes on for a while, too."]
    assert "script" not in "".join(b.text for b in blocks) and blocks[0].linked == 4
    assert blocks[5].path == ("html", "body", "article", "p")
    assert page_blocks(None) == page_blocks("") == page_blocks("<p> </p><!-- x") == []
    assert [b.text for b in page_blocks("1 < 2 <b")] == ["1 < 2"]
    assert len(page_blocks("<p>x" * 50_000)) == 50_000
    assert len(page_blocks('<a title="' * 20_000)) <= 1


def test_unseen_layouts_are_labelled_right():
    pages = list(training_pages(200, seed=99))
    found = trained_labeller().label([block_vectors(b) for b, _ in pages])
    assert np.mean(np.concatenate([(f >= 0.5) == y for f, (_, y) in zip(found, pages, strict=True)])) > 0.97


def test_deeply_nested_pages_are_labelled_right():
    pages = list(training_pages(200, seed=98, nested=1.0))
    found = trained_labeller().label([block_vectors(b) for b, _ in pages])
    assert np.mean(np.concatenate([(f >= 0.5) == y for f, (_, y) in zip(found, pages, strict=True)])) > 0.95


def test_all_of_a_block_counts():
    words = "word " * 60
    one, other = page_blocks(f"<p>{words}end</p><p>{words}start</p>")
    assert (block_vectors([one]) != block_vectors([other])).any()
    inner = '<div class="a b c d e f">' * 10
    pair = [page_blocks(f"<{tag}>{inner}text")[0] for tag in ("article", "footer")]
    assert (block_vectors(pair[:1]) != block_vectors(pair[1:])).any()


def _main(html: str) -> list[str]:
    blocks = page_blocks(html)
    return [b.text for b, c in zip(blocks, trained_labeller().label([block_vectors(blocks)])[0], strict=True) if c >= 0.5]


def test_structure_decides_under_unknown_class_names():
    article = "<h1>Die Flüsse</h1><p>Der erste Absatz ist lang genug, um gelesen zu werden.</p><ul><li>Rot</li><li>Blau</li></ul>"
    talk = "<p>Ein Leser schreibt, dass ihm der Beitrag sehr gut gefallen hat, und fragt nach mehr.</p>" * 2
    want = ["Die Flüsse", "Der erste Absatz ist lang genug, um gelesen zu werden.", "Rot", "Blau"]
    advert = '<nav><a href="/">Start</a></nav><div class="werbung"><p>Jetzt kaufen, nur heute!</p></div>'
    assert _main(f'{advert}<article>{article}</article><div class="meinungen">{talk}</div><footer>Impressum</footer>') == want
    assert _main(f'{advert}<article>{article}<section id="user-feedback">{talk}</section></article><footer>Impressum</footer>') == want


def test_very_deep_pages_take_linear_time():
    blocks = page_blocks('<div class="a b">x' * 50_000)
    assert len(blocks) == len(block_vectors(blocks)) == 50_000
    assert len(page_blocks("<div>" * 50_000 + "x</section>" * 50_000)) == 50_000
    ends = page_blocks("<main><p>one</p><div><b>two</b></div></main>three")
    assert [b.path for b in ends] == [("main", "p"), ("main", "div"), ()]


def test_formulas_and_drawings_keep_their_text():
    assert [b.text for b in page_blocks("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p><svg><title>t</title><text>Label</text></svg>")] == ["So x=2 holds.", "Label"]


def test_main_text_of_rows(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None), (None, "v", "", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    want = "Rivers & lakes\n\nThe first paragraph, long enough to read.\n\nThe second one goes on for a while, too."
    assert sorted((str(r.page_id), r.text) for r in main_text(df).collect()) == [("1", want), ("1", want), ("2", ""), ("None", "")]
    assert main_text(df.limit(0)).collect() == []
