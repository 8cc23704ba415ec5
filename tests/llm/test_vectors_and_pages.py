"""Vector links against all pairs, and the text of small pages."""

import time

import numpy as np
import pytest

from turnout.llm import pages, vectors


def test_links_match_all_pairs(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(60, 32))
    rows = [centres[k % 60] + random.normal(size=32) * (0.05 if k % 3 else 0.3) for k in range(900)]
    rows = [r.astype(np.float32) for r in rows] + [rows[0].astype(np.float32)] * 2
    table = [(k, [float(x) for x in r]) for k, r in enumerate(rows)]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] * 32), (5004, []), (5005, [1.0])]
    got = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(table + odd, "vec_id long, embedding array<float>")).collect()}
    unit = np.array(rows, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[k].n_links for k in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k, _ in odd)
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_pages_read_as_shown(spark):
    # A made-up page with left-out end tags, hidden parts, a list and a table.
    page = ("<html><head><title>t</title><style>.x{display:none}</style></head><body><ul><li>A<li>B<ol><li>one<li>two</ol></ul>"
            "<p>Hello <b>big</b>\n world<br>next<p class=x>no<div hidden>no<p>no</div><table><tr><th>Name<th>N<tr><td>Ada L.<td>1<tr><td>B<td>200</table>"
            "After &amp; all<script>'</p>'</script>")
    text = "- A\n- B\n  1. one\n  2. two\n\nHello big world\nnext\n\nName    N\nAda L.  1\nB       200\n\nAfter & all"
    rows = [(1, page), (2, None), (3, ""), (4, "plain < text"), (5, "<div>" * 20_000 + "deep"), (6, "</p></td><li>x")]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert got == {1: text, 2: None, 3: "", 4: "plain < text", 5: "deep", 6: "- x"}


def test_heads_end_where_their_content_does():
    # Made-up pages that leave out tags of the head.
    assert pages.render_page("<html><head><title>t</title><body><p>Hello") == "Hello"
    assert pages.render_page("<head>\n<meta charset=utf-8><title>t</title>\n<p>Hello") == "Hello"
    assert pages.render_page("<head><style>p{}</style><!-- c -->\nHello <b>you</b>") == "Hello you"
    assert pages.render_page("<title>t</title><p>Hello") == "Hello"
    assert pages.render_page("<head><noscript><p>no</noscript><template><p>no</template></head>Hello") == "Hello"


def test_only_what_a_screen_hides_is_left_out():
    # Made-up style rules and pages.
    def shown(sheet, tag="<style>"):
        return pages.render_page(f"{tag}{sheet}</style><p class=nav>Menu</p>") == "Menu"

    hide = ".nav{display:none}"
    assert not shown(hide) and not shown(f"/* {{ */ p{{color:red}} {hide}") and not shown(f"@media print{{p{{margin:0}}}}{hide}")
    for media in ("print", "print, speech", "not screen", "(max-width: 600px)", "screen and (max-width:40em)", "(400px <= width < 700px)", "only print and (color)", "(orientation: portrait)", "not (hover)"):
        assert shown(f"@media {media}{{p{{margin:0}} {hide}}}"), media
        assert shown(hide, f'<style media="{media}">'), media
    for media in ("screen", "all", "print, screen", "not print", "(min-width: 600px)", "only screen and (min-width:40em)", "(width >= 700px)", "((hover) or (width < 9px)) and (not (width < 9px))"):
        assert not shown(f"@media {media}{{p{{margin:0}} {hide}}}"), media
        assert not shown(hide, f'<style media="{media}">'), media
    assert pages.render_page("<div>A <svg/>B <svg width='1' />C <svg><path/><text>no</text></svg>D</div>") == "A B C D"
    assert pages.render_page("<p>So <math><mi>x</mi><mspace/><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds") == "So x=2 holds"


def test_few_different_vectors_link_with_their_copies(spark):
    for different in (1, 3):
        table = [(k, [float(c == k % different) for c in range(64)]) for k in range(30)]
        got = vectors.link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>")).collect()
        assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(k, 30 // different - 1, k % different) for k in range(30)}


@pytest.mark.parametrize("page,text", [
    ("<p title=don't>one</p><p class='a>b'>two", "one\n\ntwo"),
    ("<li>item</li><p>after</p>", "- item\n\nafter"),
    ("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>", "ab     c\n1   2  3"),
    ("<p>kept</p><a href='never closed><p>gone", "kept"),
    ("a < b and 5 <6 <", "a < b and 5 <6 <"),
])
def test_broken_pages_are_read_as_shown(page, text):
    assert pages.render_page(page) == text


def test_unclosed_tags_take_no_long_time():
    for part in ("<a x='", "<a x=\"y", "<a ", "<div>", "</a x='", "<!--", "<a x='>"):
        began = time.monotonic()
        pages.render_page("start" + part * (1_000_000 // len(part)))
        assert time.monotonic() - began < 10, part
