"""Class rebalancing with synthetic oversampling and nearest-neighbour cleaning.

Oversampling uses SMOTE (Chawla et al., 2002) and cleaning uses edited nearest neighbours (Wilson,
1972). Both accept and return examples, and their output is independent of row order and
partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.draws import SEED, draw, hash_uniform
from tabrisk.operators.copies import repeat_rows
from tabrisk.operators.examples import EXAMPLE_COLUMNS, ClassCounts, count_classes
from tabrisk.operators.joins import never_broadcast
from tabrisk.operators.neighbours import APPROXIMATE, NeighbourSearch
from tabrisk.operators.splits import ShuffledRows
from tabrisk.runtime.concurrency import once
from tabrisk.runtime.scratch import Scratch, releasing_shuffles, settled

SMOTE_NEIGHBOURS = 5
CLEANING_NEIGHBOURS = 3

SAMPLERS = ("none", "smote", "smote_enn")


class ResamplingError(ValueError):
    """Raised when the classes are too small, or overlap too much, to be resampled."""


class Resampled(NamedTuple):
    rows: DataFrame
    counts: ClassCounts


# Maps a class label to the same-class nearest neighbours of every example in that class.
NeighbourLookup = Callable[[int], DataFrame]


def make_class_neighbour_lookup(
    examples: DataFrame, counts: ClassCounts, search: NeighbourSearch = APPROXIMATE
) -> NeighbourLookup:
    """Return a lazy, cached neighbour lookup to share among samplers of these examples."""

    @once
    def get_class_neighbours(label: int) -> DataFrame:
        class_df = examples.where(F.col("label") == label)
        return search.nearest(class_df, SMOTE_NEIGHBOURS, counts[label])

    return get_class_neighbours


def make_fold_neighbour_lookup(
    examples_with_folds: DataFrame,
    counts: ClassCounts,
    search: NeighbourSearch = APPROXIMATE,
) -> Callable[[int], NeighbourLookup]:
    """Return a factory for neighbour lookups that exclude neighbours in a held-out ``fold``.

    All folds share one search. It keeps each row's nearest neighbours per fold, so holding out a
    fold loses none from the others.
    """

    @once
    def get_neighbours_per_fold(label: int) -> DataFrame:
        class_df = examples_with_folds.where(F.col("label") == label).withColumn(
            "label", F.col("fold")
        )
        return settled(
            search.nearest(class_df, SMOTE_NEIGHBOURS, counts[label], per_label=True)
        )

    def exclude_fold(fold: int) -> NeighbourLookup:
        training_neighbours = F.filter(
            "neighbours", lambda neighbour: neighbour["label"] != fold
        )
        nearest = F.slice(training_neighbours, 1, SMOTE_NEIGHBOURS)
        return lambda label: get_neighbours_per_fold(label).withColumn(
            "neighbours", nearest
        )

    return exclude_fold


def generate_synthetic_rows(
    examples: DataFrame,
    counts: ClassCounts,
    seed: int = SEED,
    search: NeighbourSearch = APPROXIMATE,
    known: NeighbourLookup | None = None,
) -> DataFrame:
    """Generate enough synthetic minority rows to balance the classes.

    Each row is interpolated at fraction ``step`` from ``parent_id`` to ``neighbour_id``, one of the
    parent's nearest same-class neighbours. The number of rows per parent differs by at most one,
    and each parent uses its neighbours round-robin from a random offset. Pass a ``known`` lookup
    to skip the neighbour search.
    """
    minority_count = counts[counts.minority]
    if minority_count <= SMOTE_NEIGHBOURS:
        raise ResamplingError(
            f"oversampling needs more than {SMOTE_NEIGHBOURS} minority rows,"
            f" but there are {minority_count}"
        )
    minority_df = examples.where(F.col("label") == counts.minority).select(
        *EXAMPLE_COLUMNS
    )
    rows_per_parent, remainder = divmod(max(counts) - minority_count, minority_count)
    shuffled_parents = ShuffledRows(minority_df, "row_id", None, "parent", seed)
    if known:
        neighbours = known(counts.minority)
    else:
        neighbours = search.nearest(minority_df, SMOTE_NEIGHBOURS, minority_count)
    parents_df = minority_df.join(never_broadcast(neighbours), "row_id").withColumn(
        "children", rows_per_parent + 1 - shuffled_parents.cuts_passed({0: [remainder]})
    )

    start_offset = F.pmod(draw("neighbour", seed, "row_id"), F.lit(SMOTE_NEIGHBOURS))
    neighbour_idx = (start_offset + F.col("child")) % F.size("neighbours")
    neighbour = F.get("neighbours", neighbour_idx.cast("int"))
    synthetic_df = repeat_rows(parents_df, "children", "child").select(
        draw("synthetic", seed, "row_id", "child").alias("row_id"),
        "features",
        "label",
        F.col("row_id").alias("parent_id"),
        neighbour["row_id"].alias("neighbour_id"),
        hash_uniform("step", seed, "row_id", "child").alias("step"),
        # Duplicate rows all share the same few neighbours. At distance 0, joining on the parent's
        # own id gives the same features without turning those neighbour ids into hot keys.
        F.when(neighbour["distance"] > 0, neighbour["row_id"])
        .otherwise(F.col("row_id"))
        .alias("end_id"),
    )
    endpoints_df = minority_df.select(
        F.col("row_id").alias("end_id"), F.col("features").alias("end")
    )
    interpolated = F.zip_with(
        "features", "end", lambda x, y: x + F.col("step") * (y - x)
    )
    joined_df = synthetic_df.join(never_broadcast(endpoints_df), "end_id")
    return joined_df.withColumn("features", interpolated).drop("end_id", "end")


def oversample(
    examples: DataFrame,
    counts: ClassCounts,
    seed: int = SEED,
    search: NeighbourSearch = APPROXIMATE,
    known: NeighbourLookup | None = None,
) -> Resampled:
    """Append SMOTE rows. Original rows get null ``parent_id``, ``neighbour_id`` and ``step``."""
    oversampled_df = examples.select(*EXAMPLE_COLUMNS).unionByName(
        generate_synthetic_rows(examples, counts, seed, search, known),
        allowMissingColumns=True,
    )
    return Resampled(oversampled_df, ClassCounts(max(counts), max(counts)))


def with_neighbour_agreement(
    examples: DataFrame, search: NeighbourSearch = APPROXIMATE, rows: int | None = None
) -> DataFrame:
    """Add ``agreeing`` (label matches among the three nearest rows) and ``kept`` (all match)."""
    neighbours = search.nearest(examples, CLEANING_NEIGHBOURS, rows)
    neighbour_labels = settled(
        neighbours.select("row_id", F.col("neighbours.label").alias("labels_nearby"))
    )
    match_count = F.size(
        F.filter("labels_nearby", lambda label: label == F.col("label"))
    )
    return (
        examples.join(never_broadcast(neighbour_labels), "row_id")
        .withColumns(
            {"agreeing": match_count, "kept": match_count == CLEANING_NEIGHBOURS}
        )
        .drop("labels_nearby")
    )


def oversample_and_mark(
    examples: DataFrame,
    counts: ClassCounts,
    seed: int = SEED,
    search: NeighbourSearch = APPROXIMATE,
    known: NeighbourLookup | None = None,
    scratch: Scratch | None = None,
) -> Resampled:
    """Apply :func:`oversample`, then :func:`with_neighbour_agreement`.

    The returned counts cover only rows flagged ``kept``. If ``scratch`` is given, the rows are
    stored there and can be read only until it is closed.
    """
    oversampled_df, balanced_counts = oversample(examples, counts, seed, search, known)
    materialized_df = (
        scratch.table(oversampled_df, "evened") if scratch else settled(oversampled_df)
    )
    flagged_df = with_neighbour_agreement(
        materialized_df, search, balanced_counts.total
    )
    with releasing_shuffles(examples.sparkSession):
        retained_counts = count_classes(flagged_df.where("kept"))
    if not min(retained_counts):
        raise ResamplingError(
            f"cleaning would remove every row of class {retained_counts.minority}"
        )
    return Resampled(flagged_df, retained_counts)


def rebalance(
    examples: DataFrame,
    counts: ClassCounts,
    sampler: str,
    seed: int = SEED,
    search: NeighbourSearch = APPROXIMATE,
    known: NeighbourLookup | None = None,
    scratch: Scratch | None = None,
) -> Resampled:
    """Resample examples with one of :data:`SAMPLERS`. Read the result before ``scratch`` closes."""
    if sampler == "smote":
        examples, counts = oversample(examples, counts, seed, search, known)
    elif sampler == "smote_enn":
        flagged_df, counts = oversample_and_mark(
            examples, counts, seed, search, known, scratch
        )
        examples = flagged_df.where("kept")
    elif sampler != "none":
        raise ValueError(
            f"unknown sampler {sampler!r}; choose from {', '.join(SAMPLERS)}"
        )
    return Resampled(examples.select(*EXAMPLE_COLUMNS), counts)
