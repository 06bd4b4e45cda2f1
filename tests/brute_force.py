"""Brute-force reference implementations of the library's computations, for inputs that fit in memory."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict, namedtuple
from collections.abc import Container, Iterable
from functools import cache
from urllib.parse import unquote_plus
from xml.dom import Node, expatbuilder
from xml.parsers.expat import ExpatError

from tests.support import InputTables

Edge = tuple[str, str]
Update = namedtuple("Update", "update_id page kind changed_at received_at html")
LINE_BREAKS = "\n\r\x85\u2028\u2029"


def is_valid_page_name(name: str | None) -> bool:
    return bool(name) and "~" not in name


def has_bad_escape(href: str) -> bool:
    return any(
        not re.match("[0-9a-fA-F]{2}", segment) for segment in href.split("%")[1:]
    )


def decode(href: str) -> str:
    return href if has_bad_escape(href) else unquote_plus(href)


def resolve_target(href: str) -> str | None:
    match = re.fullmatch(
        rf"\.[^{LINE_BREAKS}]*/([^~]+)\.html(\r\n|[{LINE_BREAKS}])?", decode(href)
    )
    return match and match[1]


@cache
def elements(markup: str | None) -> list | None:
    """Return all elements in document order, or None if the markup is malformed."""
    try:
        return expatbuilder.parseString(
            markup or "", namespaces=False
        ).getElementsByTagName("*")
    except ExpatError:
        return None


def is_content(node: Node) -> bool:
    return (
        node.nodeName.lower() == "div"
        and node.getAttribute("id").lower() == "bodycontent"
    )


def extract_anchors(markup: str | None) -> list[tuple[str, str]]:
    """Return the href and text of each anchor in the main content."""

    def is_in_content(node: Node | None) -> bool:
        return node is not None and (is_content(node) or is_in_content(node.parentNode))

    def extract_text(node: Node) -> str:
        is_text = node.nodeType in (Node.TEXT_NODE, Node.CDATA_SECTION_NODE)
        return node.data if is_text else "".join(map(extract_text, node.childNodes))

    anchors = (
        node
        for node in elements(markup) or []
        if node.nodeName.lower() == "a" and node.hasAttribute("href")
    )
    return [
        (node.getAttribute("href"), extract_text(node))
        for node in anchors
        if is_in_content(node)
    ]


def targets(markup: str | None) -> set[str]:
    return {resolve_target(href) for href, _ in extract_anchors(markup)} - {None}


def dump_records(tables: InputTables) -> list[tuple[int, str, str]]:
    records = (
        (line_id, *line.split(":", 1))
        for line_id, _, line in tables.rows("dump_lines")
        if ":" in line
    )
    return [record for record in records if is_valid_page_name(record[1])]


def graph_from_records(
    records: list[tuple[int, str, str]], keep_missing: bool = False
) -> tuple[set[str], set[Edge]]:
    links = {
        (page, target)
        for _, page, markup in records
        for target in targets(markup) - {page}
    }
    pages = {page for _, page, _ in records} | {dst for _, dst in links if keep_missing}
    return pages, {(src, dst) for src, dst in links if dst in pages}


def crawl_graph(tables: InputTables) -> tuple[set[str], set[Edge]]:
    pages = {page for page, _ in tables.rows("crawl_pages") if is_valid_page_name(page)}
    return pages, {
        (src, dst)
        for src, dst, _ in tables.rows("raw_links")
        if src != dst and {src, dst} <= pages
    }


def stored_graph(tables: InputTables) -> tuple[set[str], set[Edge]]:
    lines = [
        fields
        for _, line in tables.rows("graph_lines")
        if (fields := line.split("~~"))[0]
    ]
    return {page for page, *_ in lines}, {
        (page, link) for page, *links in lines for link in links if link
    }


def stored_ranks(tables: InputTables) -> dict[str, float]:
    ranks: dict[str, float] = {}
    for _, line in tables.rows("rank_lines"):
        page, *fields = line.split("~~")
        if page and fields and re.fullmatch(r"[0-9]\.[0-9]+(E-[0-9]+)?", fields[-1]):
            ranks[page] = max(ranks.get(page, 0.0), float(fields[-1]))
    return ranks


def valid_updates(tables: InputTables) -> list[Update]:
    """Return the valid, deduplicated updates, oldest first. Deletes have `html` set to None."""
    updates = {Update(*row) for row in tables.rows("page_updates")}
    valid_rows = (
        row
        for row in updates
        if row.kind in ("put", "delete")
        and row.changed_at
        and is_valid_page_name(row.page)
    )
    normalized_rows = (
        row if row.kind == "put" else row._replace(html=None) for row in valid_rows
    )
    return sorted(normalized_rows, key=lambda row: (row.changed_at, row.update_id))


def group_by_key(pairs: Iterable[tuple]) -> defaultdict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def reverse_edges(edges: Iterable[Edge]) -> set[Edge]:
    return {(dst, src) for src, dst in edges}


def adjacency_rows(pages: set[str], edges: set[Edge]) -> list[tuple[str, str, int]]:
    adjacency = group_by_key(edges)
    return [
        (page, "~~".join(sorted(adjacency[page])), len(adjacency[page]))
        for page in pages
    ]


def pagerank(
    pages: set[str],
    edges: set[Edge],
    steps: int = 10,
    start: dict | None = None,
    home: str | None = None,
) -> dict[str, float]:
    adjacency = group_by_key(edges)
    teleport = {
        page: 1 / len(pages) if home is None else float(page == home) for page in pages
    }
    ranks = start or teleport
    for _ in range(steps):
        contributions = Counter()
        for src, dst in edges:
            contributions[dst] += ranks[src] / len(adjacency[src])
        dangling_mass = sum(ranks[page] for page in pages if not adjacency[page])
        ranks = {
            page: 0.15 * teleport[page]
            + 0.85 * (contributions[page] + dangling_mass * teleport[page])
            for page in pages
        }
    return ranks


def bfs_distances(
    adjacency: dict[str, list[str]], *sources: str, avoiding: Container[str] = ()
) -> dict[str, int]:
    """Return the distance to every node reachable from `sources`, nearest first."""
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for page in queue:
        for target in adjacency[page]:
            if target not in distances and target not in avoiding:
                distances[target] = distances[page] + 1
                queue.append(target)
    return distances


def click_depth(
    pages: set[str], edges: set[Edge], entry_pages: set[str]
) -> list[tuple]:
    depth = bfs_distances(group_by_key(edges), *pages & entry_pages)
    parents = group_by_key(
        (dst, src)
        for src, dst in edges
        if src in depth and depth[dst] == depth[src] + 1
    )
    return [(page, depth.get(page), min(parents[page], default=None)) for page in pages]


def strong_component_sets(pages: set[str], edges: set[Edge]) -> list[set[str]]:
    forward = group_by_key(edges)
    backward = group_by_key(reverse_edges(edges))
    components, assigned = [], set()
    for page in pages:
        if page not in assigned:
            descendants, ancestors = (
                bfs_distances(adjacency, page, avoiding=assigned)
                for adjacency in (forward, backward)
            )
            components.append(descendants.keys() & ancestors.keys())
            assigned |= components[-1]
    return components


def weak_components(pages: set[str], edges: set[Edge]) -> list[tuple]:
    return [row[:3] for row in strong_components(pages, edges | reverse_edges(edges))]


def strong_components(pages: set[str], edges: set[Edge]) -> list[tuple]:
    adjacency, rows = group_by_key(edges), []
    for members in strong_component_sets(pages, edges):
        component_id, is_trap = min(members), len(members) > 1 and all(
            dst in members for src in members for dst in adjacency[src]
        )
        rows += [(page, component_id, len(members), is_trap) for page in members]
    return rows


def bow_tie_regions(pages: set[str], edges: set[Edge]) -> list[tuple]:
    core = min(
        strong_component_sets(pages, edges),
        key=lambda members: (-len(members), min(members)),
        default=set(),
    )
    regions = {
        "core": core,
        "in": bfs_distances(group_by_key(reverse_edges(edges)), *core),
        "out": bfs_distances(group_by_key(edges), *core),
        "fringe": bfs_distances(group_by_key(edges | reverse_edges(edges)), *core),
        "apart": pages,
    }
    ranks = pagerank(pages, edges)
    ranks_by_region = group_by_key(
        (
            next(name for name, members in regions.items() if page in members),
            ranks[page],
        )
        for page in pages
    )
    return [
        (name, len(region_ranks), sum(region_ranks))
        for name, region_ranks in ranks_by_region.items()
    ]


def co_cited_pages(edges: set[Edge], k: int) -> list[tuple]:
    adjacency, rows = group_by_key(edges), []
    for page, sources in group_by_key(reverse_edges(edges)).items():
        co_citations = Counter(
            other for source in sources for other in adjacency[source] if other != page
        )
        top_k = sorted(co_citations, key=lambda other: (-co_citations[other], other))[
            :k
        ]
        rows += [
            (page, position, other, co_citations[other])
            for position, other in enumerate(top_k, 1)
        ]
    return rows


def betweenness(pages: set[str], edges: set[Edge]) -> dict[str, float]:
    adjacency = group_by_key(edges)
    centrality = dict.fromkeys(pages, 0.0)
    for source in pages if len(pages) > 2 else ():
        depth = bfs_distances(adjacency, source)
        successors = {
            page: [dst for dst in adjacency[page] if depth[dst] == depth[page] + 1]
            for page in depth
        }
        path_counts, dependency = Counter({source: 1}), Counter()
        for page in depth:
            for dst in successors[page]:
                path_counts[dst] += path_counts[page]
        for page in list(depth)[:0:-1]:
            dependency[page] = sum(
                path_counts[page] / path_counts[dst] * (1 + dependency[dst])
                for dst in successors[page]
            )
            centrality[page] += dependency[page] / ((len(pages) - 1) * (len(pages) - 2))
    return centrality


def modularity(edges: set[Edge], community: dict[str, object]) -> float:
    symmetric_edges = edges | reverse_edges(edges)
    volumes = Counter(community[src] for src, _ in symmetric_edges)
    num_internal_edges = sum(
        community[src] == community[dst] for src, dst in symmetric_edges
    )
    return num_internal_edges / len(symmetric_edges) - sum(
        (volume / len(symmetric_edges)) ** 2 for volume in volumes.values()
    )


def sampling_bucket(page: str, step: int) -> int:
    """Return the page's hash bucket at `step`. It is sampled if this is below the sampling rate in thousandths."""
    return int(hashlib.md5(f"{page}{step}".encode()).hexdigest()[:8], 16) % 1000
