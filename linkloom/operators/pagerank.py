"""PageRank by power iteration.

    rank'(v) = t * j(v) + (1 - t) * (inflow(v) + D * j(v))

`t` is the teleport probability, `j` the teleport distribution (1/N unless personalised), `inflow`
the sum of rank / out-degree over the pages linking to `v`, and `D` the total rank of dangling pages.
Rank sent to a target that is not a known page is lost.

Each iteration is one job with one shuffle, of contributions pre-aggregated by destination. `D` is
observed while the previous iteration is checkpointed, so it needs no extra scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.graph import IndexedGraph
from linkloom.plans.iteration import MessageRouter, routed
from linkloom.plans.scratch import checkpoint

TELEPORT_PROBABILITY = 0.15
DEFAULT_STEPS = 10
MAX_RANK_SPECS = 64

# Metrics that an iteration can observe for each rank column without an extra scan.
CONVERGENCE_METRICS = {
    "total_change": "sum(abs({rank} - previous_{rank}))",
    "max_change": "max(abs({rank} - previous_{rank}))",
    "dangling_mass": "sum(if({out_weight} = 0, {rank}, 0))",
    "total_rank": "sum({rank})",
}


@dataclass(frozen=True)
class RankSpec:
    """Configuration for one rank column. Multiple specs share each pass over the edges.

    `jumps_to` is a SQL predicate on the pages that defines the teleport set, over which teleports are
    uniform. Ranks are initialised to that distribution, unless `start` names a page column of initial
    ranks. A page's rank is split across its out-edges in proportion to `weight`, a SQL expression on
    the edges.
    """

    column: str = "rank"
    teleport: float = TELEPORT_PROBABILITY
    jumps_to: str = "true"
    start: str | None = None
    weight: str = "1"

    def __post_init__(self) -> None:
        if not 0 <= self.teleport <= 1:
            raise ValueError(f"teleport is a probability, not {self.teleport}")


class PageRankIteration:
    """State of a running PageRank computation. Create one with `rank_walk`."""

    def __init__(
        self, router: MessageRouter, pages: DataFrame, surfers: Sequence[RankSpec]
    ):
        if not 1 <= len(surfers) <= MAX_RANK_SPECS:
            raise ValueError(
                f"A walk takes 1 to {MAX_RANK_SPECS} surfers, not {len(surfers)}"
            )
        self._routes, self._surfers = router, surfers
        self._columns = [spec.column for spec in surfers]
        self._inflows = [
            expr(f"sum({spec.column} * ({spec.weight})) AS inflow_{spec.column}")
            for spec in surfers
        ]
        # Specs with the same weight expression share one out-weight column.
        weights = dict.fromkeys(spec.weight for spec in surfers)
        self._out_weights = {
            weight: f"out_weight_{index}" for index, weight in enumerate(weights)
        }
        self._fixed = ["id", "homes", *self._out_weights.values()]
        self.steps_run = 0
        self._begin(pages)

    @property
    def ranks(self) -> DataFrame:
        """Return `id`, the first spec's `out_weight` (the out-degree by default) and each rank column."""
        return self._state.selectExpr(
            "id", "out_weight_0 AS out_weight", *self._columns
        )

    def total(self, metric: str, column: str = "rank") -> float:
        """Return one of the `CONVERGENCE_METRICS` observed in the latest iteration."""
        return self._totals[f"{metric}_{column}"] or 0.0

    def step(self, *metrics: str) -> None:
        """Run one iteration for all specs, observing the dangling mass and any additional `metrics`."""
        contributions = self._state.selectExpr(
            "id", *self._each("try_divide({rank}, {out_weight}) AS {rank}")
        )
        inflow = (
            self._routes.send(contributions)
            .groupBy(expr("dst AS id"))
            .agg(*self._inflows)
        )
        updated = self._state.join(
            inflow.hint("shuffle_hash"), "id", "left"
        ).selectExpr(
            *self._fixed,
            *self._each("{rank} AS previous_{rank}"),
            *(self._update(index, spec) for index, spec in enumerate(self._surfers)),
        )
        saved = checkpoint(
            updated,
            [*self._fixed, *self._columns],
            **self._observing("dangling_mass", *metrics),
        )
        self._state, self._totals = saved.frame, saved.totals
        self.steps_run += 1

    def run(self, steps: int) -> None:
        """Run a fixed number of iterations."""
        for _ in range(steps):
            self.step()

    def converge(self, tolerance: float) -> None:
        """Iterate until the L1 change of every rank column is below `tolerance`."""
        if tolerance <= 0 or any(spec.teleport == 0 for spec in self._surfers):
            raise ValueError(
                "Ranks are only sure to settle if tolerance and teleport are above 0"
            )
        self.step("total_change")
        while any(
            self.total("total_change", name) >= tolerance for name in self._columns
        ):
            self.step("total_change")

    def _begin(self, pages: DataFrame) -> None:
        """Initialise the ranks. Bit `i` of `homes` marks the pages in the teleport set of spec `i`."""
        teleport_flags = [f"if({spec.jumps_to}, 1L, 0L)" for spec in self._surfers]
        weight_sums = (
            expr(f"sum({weight}) AS {name}")
            for weight, name in self._out_weights.items()
        )
        out_weights = self._routes.edges.groupBy("id").agg(*weight_sums)
        state = pages.join(out_weights.hint("shuffle_hash"), "id", "left").selectExpr(
            "id",
            " | ".join(
                f"shiftleft({flag}, {index})"
                for index, flag in enumerate(teleport_flags)
            )
            + " AS homes",
            *(f"nvl({name}, 0) AS {name}" for name in self._out_weights.values()),
            *(
                f"double({spec.start or flag}) AS {spec.column}"
                for spec, flag in zip(self._surfers, teleport_flags)
            ),
        )
        count_exprs = {
            f"homes_{name}": f"sum(getbit(homes, {index}))"
            for index, name in enumerate(self._columns)
        }
        saved = checkpoint(state, **count_exprs, **self._observing("dangling_mass"))

        # Teleport set sizes are only known after the checkpoint, so uniform initial ranks are normalised here.
        self._home_counts = {
            name: saved.totals[f"homes_{name}"] or 1 for name in self._columns
        }
        scales = {
            spec.column: 1 if spec.start else self._home_counts[spec.column]
            for spec in self._surfers
        }
        self._state = saved.frame.selectExpr(
            *self._fixed, *(f"{name} / {scales[name]} AS {name}" for name in scales)
        )
        self._totals = {
            f"dangling_mass_{name}": (saved.totals[f"dangling_mass_{name}"] or 0.0)
            / scales[name]
            for name in scales
        }

    def _each(self, template: str) -> list[str]:
        """Render a SQL template for each spec, substituting `{rank}` and `{out_weight}`."""
        return [
            template.format(rank=spec.column, out_weight=self._out_weights[spec.weight])
            for spec in self._surfers
        ]

    def _observing(self, *metrics: str) -> dict[str, str]:
        return {
            f"{metric}_{name}": aggregate
            for metric in metrics
            for name, aggregate in zip(
                self._columns, self._each(CONVERGENCE_METRICS[metric])
            )
        }

    def _update(self, index: int, spec: RankSpec) -> str:
        name, damping = spec.column, 1.0 - spec.teleport
        base_rank = (
            spec.teleport + damping * self.total("dangling_mass", name)
        ) / self._home_counts[name]
        # Codegen passes array literals by reference, so the code is compiled once for all iterations.
        return f"array(0D, {base_rank!r}D)[getbit(homes, {index})] + {damping!r}D * nvl(inflow_{name}, 0D) AS {name}"


@contextmanager
def rank_walk(
    graph: IndexedGraph,
    surfers: Sequence[RankSpec] = (RankSpec(),),
    pages: DataFrame | None = None,
) -> Iterator[PageRankIteration]:
    """Yield a `PageRankIteration` to advance inside the `with` block. Its ranks remain readable after exit.

    Pass `pages`, with one row per `id`, to override the graph's pages if the specs need extra columns.
    """
    with routed(graph.edges.frame, graph.size, len(surfers)) as router:
        yield PageRankIteration(
            router, graph.pages.frame if pages is None else pages, surfers
        )


def pagerank_by_id(
    graph: IndexedGraph,
    steps: int = DEFAULT_STEPS,
    surfers: Sequence[RankSpec] = (RankSpec(),),
    pages: DataFrame | None = None,
) -> DataFrame:
    """Return `PageRankIteration.ranks` after a fixed number of iterations."""
    with rank_walk(graph, surfers, pages) as iteration:
        iteration.run(steps)
    return iteration.ranks


def pagerank(
    graph: IndexedGraph,
    steps: int = DEFAULT_STEPS,
    teleport: float = TELEPORT_PROBABILITY,
    weight: str = "1",
) -> DataFrame:
    """Return `id`, `page`, `out_weight` and `rank` after `steps` iterations from uniform initial ranks."""
    return graph.per_page(
        pagerank_by_id(graph, steps, [RankSpec(teleport=teleport, weight=weight)]),
        "inner",
    )


def pagerank_until_converged(
    graph: IndexedGraph, tolerance: float = 1e-4, teleport: float = TELEPORT_PROBABILITY
) -> DataFrame:
    """Iterate until the L1 change is below `tolerance`, then return `page`, `rank` and `steps_run`."""
    with rank_walk(graph, [RankSpec(teleport=teleport)]) as iteration:
        iteration.converge(tolerance)
    return graph.per_page(iteration.ranks, "inner").selectExpr(
        "page", "rank", f"{iteration.steps_run} AS steps_run"
    )
