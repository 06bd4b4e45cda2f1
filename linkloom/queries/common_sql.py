"""Common table expressions (CTEs) shared by the reference SQL of several queries."""

from __future__ import annotations

CRAWL_PAGES = "nodes AS (SELECT DISTINCT page FROM crawl_pages WHERE page <> '' AND NOT contains(page, '~'))"

CRAWL_GRAPH = f"""{CRAWL_PAGES},
sightings AS (FROM raw_links WHERE src <> dst AND src IN (FROM nodes) AND dst IN (FROM nodes)),
edges AS (SELECT DISTINCT src, dst FROM sightings)"""

NEIGHBOURS = "ties AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges)"

DEGREES = """degrees AS (
    SELECT page,
           (SELECT count(*) FROM edges WHERE dst = page) AS in_degree,
           (SELECT count(*) FROM edges WHERE src = page) AS out_degree
    FROM nodes)"""

STORED_GRAPH = """graph_rows AS (
    SELECT line_id, f[1] AS page, f[2:] AS links
    FROM (SELECT line_id, string_split(line, '~~') AS f FROM graph_lines WHERE line <> '')),
nodes AS (SELECT DISTINCT page FROM graph_rows WHERE page <> ''),
edges AS (SELECT DISTINCT page AS src, dst FROM graph_rows, unnest(links) AS l(dst) WHERE page <> '' AND dst <> '')"""

_SNAPSHOT = r"""snapshot_rows AS (
    SELECT line_id, f[1] AS page, [link FOR link IN f[2:-2] IF link <> ''] AS links, f[-1] AS last_field,
           CASE WHEN f[1] = '' THEN 'empty_page' WHEN len(f) = 1 THEN 'no_rank'
                WHEN regexp_full_match(f[-1], '[0-9]\.[0-9]+(E{sign}[0-9]+)?') AND isfinite(try_cast(f[-1] AS DOUBLE))
                THEN 'ok' ELSE 'bad_rank' END AS status
    FROM (SELECT line_id, string_split(line, '~~') AS f FROM rank_lines WHERE line <> '')),
nodes AS (
    SELECT page, max(try_cast(last_field AS DOUBLE)) AS rank FROM snapshot_rows WHERE status = 'ok' GROUP BY page),
edges AS (SELECT DISTINCT page AS src, dst FROM snapshot_rows, unnest(links) AS l(dst) WHERE status = 'ok')"""
SNAPSHOT = _SNAPSHOT.format(sign="-")
SNAPSHOT_OF_ANY_RANKS = _SNAPSHOT.format(sign="-?")

CONTRIBUTIONS = """contributions AS (
    SELECT src, dst, rank / count(*) OVER (PARTITION BY src) AS contribution FROM edges JOIN nodes ON page = src)"""

ADJACENCY = """adjacency AS (
    SELECT page, coalesce(string_agg(dst, '~~' ORDER BY dst), '') AS links, count(dst) AS out_degree
    FROM nodes LEFT JOIN edges ON src = page GROUP BY page)"""

REDIRECTS = """redirects AS (
    SELECT page, min(redirect_to) AS target FROM crawl_pages SEMI JOIN nodes USING (page)
    WHERE redirect_to IS NOT NULL GROUP BY page),
chains AS (
    SELECT page, target, 1::BIGINT AS hops FROM redirects
    UNION ALL
    SELECT c.page, r.target, hops + 1 FROM chains c JOIN redirects r ON r.page = c.target
    WHERE hops < (SELECT count(*) FROM redirects)),
chain_ends AS (FROM chains WHERE target NOT IN (SELECT page FROM redirects))"""


def pagerank_cte(
    cte_name: str = "walk",
    nodes: str = "nodes",
    edges: str = "edges",
    surfers: str | None = None,
    goes_on: str = "step < 10",
) -> str:
    """Build a recursive PageRank CTE with `rank` and its `change` per `step`, `surfer` and `page`.

    `surfers` is a query returning (surfer, page, teleport, jump, start). Iteration continues while
    the `goes_on` predicate holds. Duplicate edges are counted once per occurrence.
    """
    surfers = (
        surfers
        or f"SELECT 0, page, 0.15, 1 / count(*) OVER (), 1 / count(*) OVER () FROM {nodes}"
    )
    return f"""{cte_name} AS (
    SELECT 0 AS step, surfer, page, teleport::DOUBLE AS teleport, jump,
           (SELECT count(*) FROM {edges} WHERE src = page) AS out_degree, start::DOUBLE AS rank, 1::DOUBLE AS change
    FROM ({surfers}) AS surfers(surfer, page, teleport, jump, start)
    UNION ALL
    SELECT step + 1, surfer, page, teleport, jump, out_degree, new_rank, new_rank - rank
    FROM (
        SELECT *, sum(if(out_degree = 0, rank, 0)) OVER (PARTITION BY surfer) AS dangling,
               teleport * jump + (1 - teleport) * (coalesce(inflow, 0) + dangling * jump) AS new_rank,
               {goes_on} AS goes_on
        FROM {cte_name} LEFT JOIN (
            SELECT surfer, dst AS page, sum(rank / out_degree) AS inflow
            FROM {cte_name} JOIN {edges} ON src = page GROUP BY surfer, dst) USING (surfer, page))
    WHERE goes_on)"""
