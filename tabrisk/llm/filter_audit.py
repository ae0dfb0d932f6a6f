"""Measure what each filter removes under every ordering of a filter chain, in one corpus scan.

A *state* in the subset lattice is the set of filters applied so far, an *edge* applies one more,
and an ordering is a path from the empty set to the full set. The rows an edge removes are
independent of the path leading to it, so five filters require measuring 80 edges instead of 600
steps, and ten require 5,120 instead of 36 million.

A forward pass counts the paths into each state, and a backward pass counts the paths out of it.
Their product is the number of orderings through an edge, which is its weight in the Shapley sum.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.columns import named
from tabrisk.llm.groups import with_group_aggregates
from tabrisk.llm.scratch import Scratch, lasting_table
from tabrisk.operators.joins import broadcast_if_small
from tabrisk.sources.tables import create_local_df

MAX_FILTERS = 10

# Above this many filters, callers must specify which orderings to report step by step.
MAX_FILTERS_FOR_ALL_ORDERS = 7

_EDGES_SCHEMA = "array<struct<state: int, after: int, filter: string, orders: long>>"


@dataclass(frozen=True)
class DuplicateFilter:
    """A filter that rejects a row if any row with a smaller ``doc_id`` has the same ``value``."""

    value: Column


class Edge(NamedTuple):
    """A ``filter`` step from bitmask ``state`` to ``after``, shared by ``orders`` orderings."""

    state: int
    after: int
    filter: str
    orders: int


class Lattice:
    """Filter subsets, with path counts into (``reaching``) and out of (``leaving``) each state."""

    def __init__(self, names: Sequence[str]):
        if not 0 < len(names) <= MAX_FILTERS:
            raise ValueError(
                f"an audit takes 1 to {MAX_FILTERS} filters, not {len(names)}"
            )
        self.bits = {name: 1 << i for i, name in enumerate(names)}
        self.full, bits = sum(self.bits.values()), self.bits.values()
        self.reaching, self.leaving = {0: 1}, {self.full: 1}
        for state in range(1, self.full + 1):
            self.reaching[state] = sum(
                self.reaching[state ^ bit] for bit in bits if state & bit
            )
        for state in reversed(range(self.full)):
            self.leaving[state] = sum(
                self.leaving[state | bit] for bit in bits if not state & bit
            )

    def edges(self) -> list[Edge]:
        return [
            Edge(
                state,
                state | bit,
                name,
                self.reaching[state] * self.leaving[state | bit],
            )
            for state in range(self.full)
            for name, bit in self.bits.items()
            if not state & bit
        ]

    def path(self, order: Sequence[str]) -> list[tuple[int, str]]:
        """Return the preceding state and the filter name for each step of an ordering."""
        if len(set(order)) < len(order) or not set(order) <= set(self.bits):
            raise ValueError(
                f"{list(order)} is no order of the filters {list(self.bits)}"
            )
        return list(
            zip(itertools.accumulate(map(self.bits.get, order), initial=0), order)
        )


@dataclass(frozen=True)
class FilterAudit:
    """Audit results. ``outcomes`` counts ``documents`` by ``part`` and set of failed filters."""

    lattice: Lattice
    outcomes: DataFrame
    losses: list[str]

    def edges(self) -> DataFrame:
        """Return document counts for each ``part`` and edge, including zero counts.

        - ``kept`` and ``removed``: documents remaining after the edge and removed by it. Each
          entry in ``losses`` adds a column counting the removed documents with that label.
        - ``redundant``: documents that fail the edge's ``filter`` but were already removed.
        - ``unique_fails``: documents that fail only that filter.

        ``shapley`` is the filter's removal count summed over all orderings.
        """
        count_cols = ["documents", *self.losses]
        states = F.sequence(F.lit(0), F.lit(self.lattice.full))
        passing_states = F.filter(
            states, lambda state: state.bitwiseAND(F.col("fails")) == 0
        )
        kept_counts = (
            self.outcomes.withColumn("state", F.explode(passing_states))
            .groupBy("part", "state")
            .agg(
                F.struct(
                    *(F.sum(named(name)).alias(name) for name in count_cols)
                ).alias("counts")
            )
            .groupBy("part")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("state", "counts"))).alias(
                    "survivors"
                )
            )
        )

        def count_kept(state: Column, name: str = "documents") -> Column:
            return F.coalesce(F.try_element_at("survivors", state)[name], F.lit(0))

        state, next_state = F.col("state"), F.col("after")
        bit = next_state - state
        full_mask = F.lit(self.lattice.full)
        removed = count_kept(state) - count_kept(next_state)
        edges_json = F.lit(
            json.dumps([edge._asdict() for edge in self.lattice.edges()])
        )
        edge_metrics = kept_counts.select(
            "*", F.inline(F.from_json(edges_json, _EDGES_SCHEMA))
        ).select(
            "part",
            *Edge._fields,
            count_kept(next_state).alias("kept"),
            removed.alias("removed"),
            (count_kept(F.lit(0)) - count_kept(bit) - removed).alias("redundant"),
            (count_kept(full_mask - bit) - count_kept(full_mask)).alias("unique_fails"),
            *(
                (count_kept(state, name) - count_kept(next_state, name)).alias(name)
                for name in self.losses
            ),
        )
        weighted_sum = F.sum(F.col("removed") * F.col("orders"))
        return edge_metrics.withColumn(
            "shapley", weighted_sum.over(Window.partitionBy("part", "filter"))
        )

    def steps(
        self, orders: Iterable[Sequence[str]] | None = None, separator: str = ""
    ) -> DataFrame:
        """Return the :meth:`edges` counts per ``part``, ``filter_order`` and 1-based ``step``.

        Defaults to all orderings. Each is named by joining its filter names with ``separator``.
        """
        if orders is None:
            if len(self.lattice.bits) > MAX_FILTERS_FOR_ALL_ORDERS:
                raise ValueError(
                    "these filters have too many orders to show all; name some"
                )
            orders = itertools.permutations(self.lattice.bits)
        steps = [
            (separator.join(order), step, *edge)
            for order in orders
            for step, edge in enumerate(self.lattice.path(order), 1)
        ]
        schema = "filter_order string, step int, state int, filter string"
        paths = create_local_df(self.outcomes.sparkSession, steps, schema)
        count_cols = (
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *map(named, self.losses),
            "shapley",
        )
        step_metrics = self.edges().join(
            broadcast_if_small(paths, len(steps)), ["state", "filter"]
        )
        return step_metrics.select(
            "part", "filter_order", "step", *count_cols, "filter"
        )

    def credits(self) -> DataFrame:
        """Return ``fails``, ``unique_fails`` and ``shapley_value`` per ``part`` and ``filter``.
        Within a part, Shapley values sum to the number of documents removed by the full chain.
        """
        shapley_value = F.col("shapley") / self.lattice.leaving[0]
        return (
            self.edges()
            .where("state = 0")
            .withColumns({"fails": F.col("removed"), "shapley_value": shapley_value})
            .select("part", "filter", "fails", "unique_fails", "shapley_value")
        )


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column | DuplicateFilter],
    group_col: str = "source",
    labels: DataFrame | None = None,
    losses: Mapping[str, Column] | None = None,
) -> FilterAudit:
    """Evaluate every filter on every row of ``docs``. A true condition means the row fails.

    ``losses`` are predicates on ``labels``; a row matches if any label for its ``doc_id`` does.

    Null conditions pass, and a null ``group_col`` is treated as an empty string. All rows are
    counted, including duplicates and rows with a null ID. For :class:`DuplicateFilter`, duplicates
    with the same ID pass or fail together, rows with a null ID pass, and null values equal empty
    strings. Texts are evaluated without truncation, and only their digests are shuffled. Empty
    input produces no groups or rows. Columns not referenced by any condition are ignored.
    """
    lattice, losses = Lattice(list(filters)), dict(losses or {})
    if losses and labels is None:
        raise ValueError("losses can only be counted with labels")

    def encode_failure(name: str, condition: Column) -> Column:
        return F.coalesce(condition.cast("int"), F.lit(0)) * lattice.bits[name]

    failure_mask, digests = F.lit(0), {}
    for name, rule in filters.items():
        if isinstance(rule, DuplicateFilter):
            digest = F.unhex(
                F.sha2(F.coalesce(rule.value.cast("string"), F.lit("")), 256)
            )
            digests[name] = digest.alias(f"digest_{lattice.bits[name]}")
        else:
            failure_mask += encode_failure(name, rule)
    group_key = F.coalesce(named(group_col).cast("string"), F.lit("")).alias("part")

    with Scratch(docs.sparkSession, "filters") as scratch:
        evaluated = docs.select(
            "doc_id", group_key, failure_mask.alias("fails"), *digests.values()
        )
        results = scratch.table(
            evaluated.groupBy(*evaluated.columns).count(), "verdicts"
        )
        for name in digests:
            key = f"digest_{lattice.bits[name]}"
            duplicate_bit = encode_failure(name, F.col("doc_id") > F.col("first"))
            results = with_group_aggregates(
                results, key, "doc_id", first=F.min("doc_id")
            )
            results = results.withColumn("fails", F.col("fails") + duplicate_bit).drop(
                key, "first"
            )
        if losses:
            loss_flags = F.array(*(F.bool_or(rule) for rule in losses.values())).alias(
                "marks"
            )
            results = results.join(
                labels.groupBy("doc_id").agg(loss_flags), "doc_id", "left"
            )
        loss_counts = [
            F.sum(F.when(F.col("marks")[i], F.col("count")).otherwise(0)).alias(name)
            for i, name in enumerate(losses)
        ]
        outcomes = results.groupBy("part", "fails").agg(
            F.sum("count").alias("documents"), *loss_counts
        )
        return FilterAudit(lattice, lasting_table(outcomes, "outcomes"), list(losses))
