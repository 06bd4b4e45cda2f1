"""Extract anchors and text from the main content of a page.

This is the only step that cannot use Spark's built-in functions: `xpath` fails the job on malformed
markup and fetches DTDs. Parsing runs on the executors, over Arrow batches.
"""

from __future__ import annotations

import html
import re
import sys
from collections.abc import Iterator
from itertools import product
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCAN_FIELDS = pa.schema(
    {
        "well_formed": pa.bool_(),
        "has_content": pa.bool_(),
        "hrefs": pa.list_(pa.string()),
        "anchor_texts": pa.list_(pa.string()),
        "content": pa.string(),
    }
)

_ANCHOR = frozenset("aA")
_DIV = frozenset(map("".join, product("dD", "iI", "vV")))
_TAG_OR_OPAQUE_TEXT = re.compile(
    r"""<!--.*?(?:-->|\Z) | <!\[CDATA\[.*?(?:\]\]>|\Z)
      | <(script|style)\b[^<>]*(?<!/)>.*?(?:</\1|\Z)
      | <(?P<closing>/?)(?P<tag>div|a)(?P<attributes>(?=[\s/>])(?:"[^"<]*"|'[^'<]*'|[^<>])*+)>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_ENTITY = re.compile(r"&#?\w+;")


def parse_strict(
    markup: bytes, container_id: str, with_texts: bool, with_content: bool = False
) -> tuple[bool, bool, list[str], list[str], str]:
    """Parse an XML document into a tuple matching `SCAN_FIELDS`. Any parse error discards partial results.

    No external entity handler is installed, so resources referenced by the markup are never opened.
    """
    hrefs: list[str] = []
    anchor_texts: list[list[str]] = []
    anchor_stack: list[list[str]] = []
    content: list[str] = []
    div_depth = 0
    has_content = False

    def handle_start_tag(tag: str, attributes: dict[str, str]) -> None:
        nonlocal div_depth, has_content
        if with_content:
            append_separator()
        if tag in _ANCHOR:
            is_content_link = div_depth and "href" in attributes
            if is_content_link:
                hrefs.append(attributes["href"])
            if with_texts:
                anchor_stack.append([])
                if is_content_link:
                    anchor_texts.append(anchor_stack[-1])
        elif tag in _DIV and (
            div_depth or attributes.get("id", "").lower() == container_id
        ):
            div_depth += 1
            has_content = True

    def handle_end_tag(tag: str) -> None:
        nonlocal div_depth
        if with_content:
            append_separator()
        if tag in _DIV:
            div_depth -= div_depth > 0
        elif with_texts and tag in _ANCHOR:
            anchor_stack.pop()

    def handle_text(data: str) -> None:
        for chunks in anchor_stack:
            chunks.append(data)
        if with_content and div_depth:
            content.append(data)

    def append_separator(*_: object) -> None:
        if div_depth:
            content.append(" ")

    parser = expat.ParserCreate("utf-8", intern=None)
    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_tag,
        handle_end_tag,
    )
    if with_texts or with_content:
        parser.CharacterDataHandler = handle_text
    if with_content:
        parser.CommentHandler = parser.ProcessingInstructionHandler = (
            parser.SkippedEntityHandler
        ) = append_separator
    try:
        parser.Parse(markup, True)
    except expat.ExpatError:
        return False, False, [], [], ""
    return (
        True,
        has_content,
        hrefs,
        ["".join(chunks) for chunks in anchor_texts],
        "".join(content),
    )


def parse_lenient(markup: str, container_id: str) -> list[str]:
    """Extract main-content hrefs from malformed markup. Only `div` and `a` tags need to be intact."""
    hrefs, div_depth = [], 0
    for match in _TAG_OR_OPAQUE_TEXT.finditer(markup):
        tag = (match["tag"] or "").lower()
        if match["closing"]:
            div_depth -= tag == "div" and div_depth > 0
        elif tag:
            attributes = {
                name: "".join(value)
                for name, *value in reversed(_ATTRIBUTE.findall(match["attributes"]))
            }
            if tag == "a" and div_depth and "href" in attributes:
                hrefs.append(
                    _ENTITY.sub(
                        lambda entity: html.unescape(entity[0]), attributes["href"]
                    )
                )
            elif tag == "div" and not match["attributes"].endswith("/"):
                div_depth += (
                    div_depth > 0 or attributes.get("id", "").lower() == container_id
                )
    return hrefs


def scan_batches(
    batches: Iterator[pa.RecordBatch],
    container_id: str,
    with_texts: bool,
    with_content: bool,
    recover: bool,
) -> Iterator[pa.RecordBatch]:
    """Parse the binary `html` column of each batch and replace it with the `SCAN_FIELDS` columns."""
    container_id = container_id.lower()
    for batch in batches:
        parsed_rows = []
        for cell in batch.column("html"):
            markup = cell.as_py() or b""
            well_formed, has_content, hrefs, *text_fields = parse_strict(
                markup, container_id, with_texts, with_content
            )
            if recover and not well_formed:
                hrefs = parse_lenient(markup.decode(errors="replace"), container_id)
            parsed_rows.append((well_formed, has_content, hrefs, *text_fields))
        for index, field in enumerate(SCAN_FIELDS):
            batch = batch.append_column(
                field, pa.array([row[index] for row in parsed_rows], field.type)
            )
        yield batch.drop_columns("html")
