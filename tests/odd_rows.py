"""Edge-case rows for every input table. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import bz2
import gzip
from datetime import UTC, datetime, timedelta
from itertools import combinations, pairwise

DTD = '<!DOCTYPE html SYSTEM "missing.dtd">'


def timestamp_at(hours: float) -> datetime:
    return datetime(2024, 3, 10, tzinfo=UTC) + timedelta(hours=hours)


def build_html_with_links(*targets: str) -> str:
    anchors = "".join(f'<a href="./{target}.html">{target}</a>' for target in targets)
    return f'<div id="bodyContent">{anchors}</div>'


SIX_PAGE_DUMP = [
    f'A:<html><a href="./E.html"/>{build_html_with_links("B", "B", "A", "Missing")}<a href="./F.html"/></html>',
    'A:<div id="bodyContent"><a href="../x/%43.html"/></div>',
    'B:<DIV id="BODYCONTENT"><div><p>a:b</p></div><A href="./C.html"/><a HREF="./D.html"/></DIV>',
    'C:<html><div id="bodyContent"><a href="./A.html"/><a href="./E.html#s"/></div>'
    f'{build_html_with_links("D", "Talk%7EA")}</html>',
    'D:<div id="bodyContent"><a href="./A.html"/><br></div>',
    'E:<div id="bodyContent"><a name="n"/><a href="http://example.org/A.html"/><a href="./C.html"/></div>',
    f"F:{build_html_with_links('F', 'Missing')}",
    f"Talk~A:{build_html_with_links('E')}",
    "",
    "no delimiter",
    ":<html/>",
]

_DUMP_LINES = [
    *SIX_PAGE_DUMP,
    "   ",
    "Blank:",
    f"G:H:{build_html_with_links('A')}",
    f"B :{build_html_with_links('B', 'B+', '%F0%9F%90%99', 'Later')}",
    f"\U0001f419:{build_html_with_links('B%20', '%EF%BC%A1', 'NaN')}",
    f"Ａ:{build_html_with_links('%F0%9F%90%99', 'Gone')}",
    f"NaN:{build_html_with_links('%EF%BC%A1', '%F0%9F%90%99', 'two%0Alines')}",
    f"Gone:{build_html_with_links('A')}",
    f"Gone:{build_html_with_links('A')}",
    "Gone:<broken>",
    f'Words:{DTD}<div id="bodyContent"><a href="./A.html"> one&nbsp;\t<b>two</b>&#10;<![CDATA[<3]]>'
    '<a href="./B.html">inner</a></a><a href="./C.html"> </a><!-- <a href="./D.html">no</a> --><a href=""/></div>',
]

_UPDATES = [
    (
        "A",
        "put",
        timestamp_at(5),
        timestamp_at(5.1),
        build_html_with_links("C", "Later", "A"),
    ),
    ("A", "put", timestamp_at(1), timestamp_at(400), build_html_with_links("B")),
    ("Later", "put", timestamp_at(2), timestamp_at(2), build_html_with_links("A", "B")),
    ("Later", "delete", timestamp_at(3), timestamp_at(3), build_html_with_links("C")),
    ("Later", "put", timestamp_at(3), timestamp_at(3), build_html_with_links("B", "D")),
    (
        "Later",
        "put",
        timestamp_at(300),
        timestamp_at(300),
        build_html_with_links("D", "A"),
    ),
    ("Gone", "delete", timestamp_at(-100), timestamp_at(-100), None),
    ("Gone", "put", timestamp_at(-101), timestamp_at(350), build_html_with_links("B")),
    ("Never", "delete", timestamp_at(4), timestamp_at(28), None),
    ("Early", "put", timestamp_at(30), timestamp_at(6), "<p>"),
    (
        "Too early",
        "put",
        timestamp_at(30.001),
        timestamp_at(6),
        build_html_with_links("A"),
    ),
    ("E", "put", timestamp_at(6), timestamp_at(6), None),
    ("B", "touch", timestamp_at(7), timestamp_at(7), build_html_with_links("A")),
    ("B", "PUT", timestamp_at(7), timestamp_at(7), build_html_with_links("A")),
    ("B", None, timestamp_at(7), timestamp_at(7), None),
    ("B", "put", None, timestamp_at(7), build_html_with_links("A")),
    (None, "put", timestamp_at(7), timestamp_at(7), build_html_with_links("A")),
    ("", "put", timestamp_at(7), timestamp_at(7), build_html_with_links("A")),
    ("Talk~B", "delete", timestamp_at(7), timestamp_at(7), None),
]

# Maps each href to its target article, or None if it has none.
HREF_TARGETS = {
    "../../a/B.html": "B",
    "./B.html": "B",
    ".x/B.html": "B",
    "B.html": None,
    "/a/B.html": None,
    "http://x/B.html": None,
    "../B.html#s": None,
    "../B.html?x=1": None,
    "../B.HTML": None,
    "../Talk~B.html": None,
    "../Talk%7EB.html": None,
    "../u~x/B.html": "B",
    "../Caf%C3%A9.html": "Café",
    "../C++.html": "C  ",
    "../C%2B%2B.html": "C++",
    "../100%_a+b.html": "100%_a+b",
    "../a%+1b.html": "a%+1b",
    "../A%2FB.html": "B",
    "../A%2520B.html": "A%20B",
    "../%FF.html": "\ufffd",
    "../a/.html": "a/",
    "../B.html%0A": "B",
    "..%0A/B.html": None,
    "": None,
}
_WEB_HREFS = [
    "HTTP://u:p@x@Host.Example:80/a",
    "https://host.example:?q",
    "http://",
    "https://:1",
    "http://É.example#x",
]

_PATH_PAGES = [f"path {step:02}" for step in range(14, 0, -1)]
_CLIQUE_PAGES = [f"clique {member}" for member in range(9)]
_EDGES = [
    *pairwise(["A", "B", "C", "A", "a", "A ", "Ａ", "\U0001f419", "Ａ"]),
    *pairwise(["Entry", *_PATH_PAGES, "C"]),
    *combinations(_CLIQUE_PAGES, 2),
    *pairwise(["ring 1", "ring 2", "ring 3", "ring 1", "pair 1", "pair 2", "pair 1"]),
    ("Entry", "Tendril"),
    *[("B", target) for target in ("hop 1", "loop 1", "Dead", "Back to B")],
]
_REDIRECTS = [
    *pairwise(["hop 1", "hop 2", "hop 3", "hop 4", "hop 5", "A"]),
    *pairwise(["into loop", "loop 1", "loop 2", "loop 3", "loop 1"]),
    ("hop 1", "zzz"),
    ("Itself", "Itself"),
    ("Dead", "Nowhere"),
    ("To dead", "Dead"),
    ("To nothing", ""),
    ("Back to B", "B"),
]
_INVALID_PAGE_NAMES = [None, "", "Talk~A"]
_FIRST_ID = 10**12


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(_FIRST_ID + index, *row) for index, row in enumerate(rows)]


TABLES = {
    "dump_lines": _add_row_ids(
        [(f"odd-{index % 2}.html", line) for index, line in enumerate(_DUMP_LINES)]
    ),
    "dump_archives": [
        (
            "odd a+b %20é.html",
            b"\xef\xbb\xbfA:1\r\nB:2\rC:\xff\xe2\x82\n\n  \nA:1\n\xef\xbb\xbfD:\xc0\xaf \xf0\x9f",
        ),
        ("odd.html.gz", gzip.compress(b"\xef\xbb\xbfE:1\r") + gzip.compress(b"F:2")),
        ("odd[1].html.bz2", bz2.compress(b"G:1\r\n\r\nG:1\r\n")),
        ("odd-empty.html", b""),
        ("odd-empty.html.gz", gzip.compress(b"")),
        ("odd-empty.html.bz2", bz2.compress(b"")),
        ("_odd=1.html", b"Hidden:1"),
        (".odd.html", b"Hidden:2"),
    ],
    "page_updates": _add_row_ids(_UPDATES) + _add_row_ids(_UPDATES)[::3],
    "graph_lines": _add_row_ids(
        [
            (line,)
            for line in [
                "",
                "~~A",
                "~~",
                "A~~B~~~~B~~A~~Who~~Who",
                "A~~C",
                "B~~",
                "C",
                "C",
                "NaN~~0042x~~~C",
                " ~~A~",
            ]
        ]
    ),
    "rank_lines": _add_row_ids(
        [
            (line,)
            for line in [
                *[
                    "",
                    "~~0.5",
                    "A",
                    "A~~",
                    "A~~B~~3189",
                    "A~~NaN",
                    "A~~-1.0",
                    "A~~0,5",
                    "A~~0.5 ",
                    "A~~1.0E5",
                ],
                *[
                    "A~~B~~~~B~~A~~Who~~0.25",
                    "A~~C~~0.125",
                    "B~~~~0.25",
                    "C~~Zero~~0.0",
                    "Ａ~~0.25",
                    "\U0001f419~~0.25",
                ],
                "ends in spaces   ~~A~~5.0E-1",
            ]
        ]
    ),
    "raw_links": [
        *[(src, dst, timestamp_at(index)) for index, (src, dst) in enumerate(_EDGES)],
        *[
            ("A", "B", seen_at)
            for seen_at in (timestamp_at(0), timestamp_at(-1e-6), None)
        ],
        *[
            ("A", dst, timestamp_at(1))
            for dst in ("A", "_b ", "ENTRY", "Nowhere", "Nowhere", *_INVALID_PAGE_NAMES)
        ],
        *[(src, "A", timestamp_at(1)) for src in ("Nowhere", *_INVALID_PAGE_NAMES)],
        ("C", "B", None),
    ],
    "raw_hrefs": [
        (src, href)
        for src in ("A", None)
        for href in [*HREF_TARGETS, *_WEB_HREFS, "%", None]
    ],
    "crawl_pages": [
        *[(page, None) for edge in _EDGES for page in edge],
        *[(page, None) for page in ["Alone", "_", *_INVALID_PAGE_NAMES]],
        *_REDIRECTS,
        (None, "A"),
    ],
    "page_labels": [
        ("A", "music", True),
        ("A", "film", False),
        ("B", "music", None),
        ("B", "music", False),
        ("C", None, True),
        ("Alone", "", False),
        *[(page, "sport", True) for page in ["Nowhere", *_INVALID_PAGE_NAMES]],
    ],
    "trusted_pages": [
        *[("odd", page) for page in ("Entry", "Entry", "Alone", None)],
        (None, "ring 1"),
        ("void", "Nowhere"),
    ],
}
