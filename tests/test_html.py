"""The lenient HTML tree and the XPath subset, on small made-up pages."""

from __future__ import annotations

import time

import pytest

from presswork.functions.html import compile_path, outer_html, parse_html, select, text_of


def texts(nodes):
    return [text_of(n) for n in nodes]


def test_an_unclosed_paragraph_ends_where_the_next_opens():
    src = "<div class='c'><p>one<b>bold<p>two</div><p>three</p>"
    root = parse_html(src)
    assert texts(select(root, "//p")) == ["onebold", "two", "three"]
    assert outer_html(src, select(root, "//p")[0]) == "<p>one<b>bold"
    assert outer_html(src, select(root, "//div[@class='c']")[0]) == "<div class='c'><p>one<b>bold<p>two</div>"


def test_a_paragraph_in_a_box_leaves_the_outer_one_open():
    src = "<p>a<table><tr><td><p>b<p>c</td></tr></table>d</p><p>e</p>"
    assert texts(select(parse_html(src), "//p")) == ["abcd", "b", "c", "e"]


def test_an_unclosed_item_ends_where_the_next_of_its_list_opens():
    src = "<ul><li><i>no link<li><a href='2'>two</a><ul><li>inner<li>last</ul>rest</li><li>three</ul>"
    root = parse_html(src)
    rows = select(root, "//ul//li")
    assert texts(rows) == ["no link", "twoinnerlastrest", "inner", "last", "three"]
    assert [select(r, ".//a/@href") for r in rows] == [[], ["2"], [], [], []]


@pytest.mark.parametrize(
    "src",
    [
        "<ul>" + "<li><b>x" * 20000,
        "<p>" + "a < b <" * 80000,
        "<p>" + "a < b " * 80000 + "</p>",
        "<div>" * 3000 + "</span>" * 40000,
        "<ul>" + "<div>" * 3000 + "<li>x</li><p>y</p>" * 20000,
    ],
    ids=["unclosed items", "tags without an end", "stray brackets", "stray end tags", "deep boxes"],
)
def test_broken_pages_cost_no_more_than_their_length(src):
    begin = time.process_time()
    assert text_of(parse_html(src)) is not None
    assert time.process_time() - begin < 3


def test_script_text_is_not_markup():
    src = "<div class='c'><script>var s = '</p><p>x';</script><p>real</p></div>"
    root = parse_html(src)
    assert texts(select(root, "//div[@class='c']/p")) == ["real"]


def test_class_predicate_is_whole_attribute_equality():
    src = "<div class='a b'>1</div><div class='a'>2</div><div class='rich '>3</div>"
    root = parse_html(src)
    assert texts(select(root, "//div[@class='a']")) == ["2"]
    assert texts(select(root, "//div[@class='a b']")) == ["1"]
    assert texts(select(root, "//div[@class='rich ']")) == ["3"]
    assert select(root, "//div[@class='rich']") == []


def test_text_nodes_keep_white_space_and_decode_entities():
    src = "<p class='m'><span>A &amp; B</span> <span>&#26085;&lt;</span></p>"
    root = parse_html(src)
    assert texts(select(root, "//p[@class='m']//text()")) == ["A & B", " ", "日<"]
    assert select(root, "//p[@class='m']/span/text()")[1].value == "日<"


def test_attributes_are_decoded_and_in_document_order():
    src = "<a href='/x?a=1&amp;b=2'>x</a><div><a href='/y'>y</a></div>"
    root = parse_html(src)
    assert select(root, "//a/@href") == ["/x?a=1&b=2", "/y"]


def test_positions_count_among_siblings_and_parent_steps():
    src = "<table><tr><td>a</td><td>b</td></tr><tr><td>c</td><td>d</td></tr></table><h1 class='t'>h</h1>"
    root = parse_html(src)
    assert texts(select(root, "//tr/td[2]")) == ["b", "d"]
    assert texts(select(root, "//tr[2]/td")) == ["c", "d"]
    assert [n.tag for n in select(root, "//h1[@class='t']/..")] == ["#document"]


def test_nested_matches_are_not_repeated():
    src = "<div class='x'><div class='x'><span>s</span></div></div>"
    root = parse_html(src)
    assert texts(select(root, "//div[@class='x']//span")) == ["s"]


def test_relative_path_from_a_row():
    src = "<ul><li><span class='t'><a href='1' title='one'>1</a></span></li><li><span class='t'><a title='two'>2</a></span></li></ul>"
    root = parse_html(src)
    rows = select(root, "//ul//li")
    assert [select(r, ".//span[@class='t']//a/@href") for r in rows] == [["1"], []]
    assert [select(r, ".//span[@class='t']//a/@title") for r in rows] == [["one"], ["two"]]


def test_void_elements_take_no_children():
    src = "<div class='c'><img src='a.png'><p>t</p><br><img src='b.png'/></div>"
    root = parse_html(src)
    assert select(root, "//div[@class='c']//img/@src") == ["a.png", "b.png"]
    assert texts(select(root, "//div[@class='c']/p")) == ["t"]


def test_stray_end_tag_is_ignored():
    src = "<div class='c'></span><p>t</p></div>"
    root = parse_html(src)
    assert texts(select(root, "//div[@class='c']/p")) == ["t"]


def test_contains_looks_inside_the_attribute():
    root = parse_html("<div class='rich text'>1</div><div class='Rich'>2</div><div>3</div>")
    assert texts(select(root, "//div[contains(@class, 'rich')]")) == ["1"]
    assert texts(select(root, '//div[contains(@class,"ich")]/text()')) == ["1", "2"]


def test_unsupported_path_is_an_error():
    with pytest.raises(ValueError):
        compile_path("//div[starts-with(@class, 'x')]")
