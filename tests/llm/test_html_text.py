"""Visible text of broken, nested and very long pages; all pages are made up for the test."""

from __future__ import annotations

import random
import time

import pytest

from topuplens.llm.html_text import visible_text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div>" * 300 + "<span hidden>" + "<b>" * 300 + "secret" + "</b>" * 300 + "</span>shown", "shown"),
        ("<div><table><tr><td>a</div></td><td>b</td></tr><tr><td>cc</td><td>d</td></tr></table></div>", "a   b\ncc  d"),
        ("<table><tbody><tr><td>1</tbody><tr><td>2</td></tr><tbody><tr><td>3</tbody></table>", "1\n2\n3"),
        ("<table><tfoot><tr><td>end</tfoot><tr><td>row<thead><tr><td>top</table>", "top\nrow\nend"),
        ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
        ("<table><tr><td colspan=2>wide heading<td>x<tr><td>a<td>b<td>c</table>", "wide heading\n      x\na  b  c"),
        ("<p>a<div>b</p>c</div>", "a\n\nb\n\nc"),
        ("a</br>b", "a\nb"),
        ("<p><b>x<p>y</b>z", "x\n\nyz"),
        ("a <!-- b > c --> d <!-- e", "a d"),
        ("1 < 2 <3 &lt;b&gt; a<b", "1 < 2 <3 <b> a"),
        ("<a title='a > b' href=x>link</a><script>if (a</b) '<p>'</script >!", "link!"),
        ("<title>no</title><textarea><b>raw</b></textarea>", "<b>raw</b>"),
        ("<ul><li>a<ul><li>b<li><ol><li>c<li></ol></ul><li><p>d<p>e</ul>f", "- a\n  - b\n  - 1. c\n- d\n  e\n\nf"),
        ("<pre>\n a\n\n  b<br>c</pre>d", " a\n\n  b\nc\n\nd"),
        ("<table><tr><td>out<table><tr><td>in<td>ner</table><td>next</table>", "out      next\nin  ner"),
    ],
)
def test_pages_show_what_a_browser_shows(page, text):
    assert visible_text(page) == text


def test_long_cells_keep_the_next_column_in_line():
    words = " ".join(["word"] * 40)
    lines = visible_text(f"<table><tr><td>{words}<td>A<tr><td>x<td>B<tr><td>{'u' * 90}<td>C</table>").split("\n")
    assert len({line.index(letter) for letter in "ABC" for line in lines if letter in line}) == 1
    assert " ".join(lines).split().count("word") == 40 and "u" * 90 in lines


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "</", "<div>", "<p>", "<b>", "<ul><li>x", "<table><tr><td>x", "<table>", "<td>", "</p>", "<a b='", "<a b=\"x' ", "<script>", "<!", "<a =", "&", "<pre>", "<select><option>x"]
)
def test_a_megabyte_of_broken_markup_is_read_in_seconds(piece):
    began = time.process_time()
    visible_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - began < 20


def test_all_text_outside_tags_is_shown_once():
    """Without anything hidden, every word comes out exactly once, whatever the nesting."""
    rng = random.Random(6)
    tags = "div p b i span ul ol li table tr td th tbody thead pre a h1 dl dt dd blockquote select option".split()
    for _ in range(400):
        words, page = [], []
        for n in range(rng.randrange(1, 60)):
            if rng.random() < 0.4:
                words.append(f"w{n}")
                page.append(f" w{n} ")
            else:
                page.append(f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>")
        found = [w for w in visible_text("".join(page)).replace(".", " ").split() if w.startswith("w")]
        assert sorted(found) == sorted(words), "".join(page)
