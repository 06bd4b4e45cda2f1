"""Test markup parsing for a single page. The malformed markup in these tests is synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.functions.markup import parse_lenient, parse_strict
from tests import brute_force as brute
from tests.odd_rows import DTD, build_html_with_links


def scan(markup: str):
    return parse_strict(markup.encode(), "bodycontent", True, True)


@pytest.mark.parametrize(
    ("markup", "well_formed"),
    [
        ("<p><br/></p>", True),
        ("<p><br></p>", False),
        ("<p>a & b</p>", False),
        ("<p>&nbsp;</p>", False),
        ("<!DOCTYPE html><p>&nbsp;</p>", False),
        (f"{DTD}<p>&nbsp;</p>", True),
        ("<x:p/>", True),
        ("<p/><p/>", False),
        ("<DIV></div>", False),
        ('<p a="1" a="2"/>', False),
        ('<?xml version="1.0" encoding="Shift_JIS"?><p>é</p>', True),
        ("", False),
    ],
)
def test_well_formedness(markup, well_formed):
    assert scan(markup)[0] is well_formed


def test_parse_error_discards_earlier_links():
    assert scan(f"<p>{build_html_with_links('A')}<br></p>") == (
        False,
        False,
        [],
        [],
        "",
    )


def test_declared_entities_are_expanded_in_hrefs():
    markup = '<!DOCTYPE p [<!ENTITY up "../..">]><div id="bodyContent"><a href="&up;/A&amp;&#66;.html"/></div>'
    assert scan(markup)[2] == ["../../A&B.html"]


def test_external_entities_are_not_resolved(tmp_path):
    external_file = tmp_path / "outside.xml"
    external_file.write_text('<a href="./Leaked.html"/>')
    markup = f'<!DOCTYPE p [<!ENTITY outside SYSTEM "{external_file.as_uri()}">]><div id="bodyContent">&outside;</div>'
    assert scan(markup) == (True, True, [], [], " ")


def _render_element(tag: str, attribute: str, children: list[str]) -> str:
    return (
        f"<{tag}{attribute}>{''.join(children)}</{tag}>"
        if children
        else f"<{tag}{attribute}/>"
    )


TAGS = st.sampled_from(["div", "DIV", "a", "A", "p", "x:a", "abbr"])
ATTRIBUTES = st.sampled_from(
    [
        "",
        ' id="bodyContent"',
        " id='BODYCONTENT'",
        ' ID="bodyContent"',
        ' href="a>&amp;b"',
        ' href=""',
        ' HREF="c"',
    ]
)
LEAVES = st.sampled_from(
    ["text", "&lt;", '<!-- <a href="no"/> -->', '<![CDATA[</div><a href="no"/>]]>']
)
DOCUMENTS = st.recursive(
    LEAVES,
    lambda inner: st.builds(
        _render_element, TAGS, ATTRIBUTES, st.lists(inner, max_size=4)
    ),
)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(DOCUMENTS, max_size=3), ATTRIBUTES)
def test_strict_and_lenient_parsers_match_tree_traversal(children, attribute):
    markup = _render_element("div", attribute, children)
    _, _, hrefs, texts, _ = scan(markup)
    assert list(zip(hrefs, texts, strict=True)) == brute.extract_anchors(markup)
    assert parse_lenient(markup, "bodycontent") == hrefs


@pytest.mark.parametrize(
    "damage",
    [
        "<br>",
        "this & that",
        "&nbsp;",
        "1 < 2",
        '<p a="1" a="2"/>',
        "</p>",
        '<img alt="open>',
        "<script>a<b</script>",
    ],
)
def test_lenient_parser_recovers_links_from_malformed_markup(damage):
    markup = f'<html><a href="./Menu.html"/>{build_html_with_links("A", "B")}<a href="./Footer.html"/></html>'
    malformed_markup = markup.replace("</a>", f"</a>{damage}", 1)
    assert not scan(malformed_markup)[0]
    assert parse_lenient(malformed_markup, "bodycontent") == ["./A.html", "./B.html"]


def test_lenient_parser_reads_unquoted_attributes_and_ignores_truncated_tag():
    markup = '<div id=bodyContent><a href=./A.html>A<a href="./R&D&copy.html">R</a><a href="./B.ht'
    assert parse_lenient(markup, "bodycontent") == ["./A.html", "./R&D&copy.html"]
