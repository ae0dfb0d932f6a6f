"""Check the filter audit against applying every filter permutation. All documents are synthetic."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tabrisk.llm import queries, queries_sql
from tabrisk.llm.filter_audit import DuplicateFilter, Lattice, audit_filters
from tabrisk.sources.tables import create_local_df
from tests.llm.corpus import (
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows, run_sql

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_lattice_path_counts_match_enumerated_permutations():
    lattice = Lattice("abcde")
    visited_edges = [
        edge
        for order in itertools.permutations("abcde")
        for edge in lattice.path(order)
    ]
    assert lattice.reaching[lattice.full] == lattice.leaving[0] == 120
    assert len(lattice.edges()) == 80
    assert all(
        edge.orders == visited_edges.count((edge.state, edge.filter))
        for edge in lattice.edges()
    )


def test_filter_interactions_match_reference_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(40)
    clean_text = generate_text(rng, 210).lower()
    long_text = " ".join(f"w{n}" for n in range(60_000))
    boundary_texts = [" ".join(["a", *map(str, range(n))] * 2) for n in (98, 99)]
    texts = [
        clean_text,
        clean_text,
        clean_text.upper(),
        f"{clean_text} #",
        "x " * 300,
        long_text,
        long_text,
        *boundary_texts,
    ]
    texts += [
        "A" + "\N{GRINNING FACE}" * 49,
        "A" + "é" * 48,
        "a\x0bb\xa0c",
        None,
        "",
        None,
        " ",
    ]
    rows = [
        (n, text, "en", rng.choice(["a", "", None])) for n, text in enumerate(texts)
    ]
    rows += [rows[0], rows[1], (None, clean_text, None, "b"), (None, None, None, None)]
    labels = [
        (0, 1, 0),
        (1, 1, 1),
        (1, 1, 0),
        (2, None, 1),
        (3, 1, None),
        (None, 1, 1),
        (99, 1, 1),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_df(spark, labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    actual_df = queries.filter_interactions(spark, str(tmp_path))
    expected = run_sql(queries_sql.FILTER_INTERACTIONS_SQL, str(tmp_path))
    assert len(expected) == 3 * 120 * 5 and not uses_python_udf(actual_df)
    assert_same_rows(actual_df, expected)


def test_ten_filter_audit_splits_removal_credit_equally_among_failed_filters(spark):
    docs = documents(spark, [(n, "") for n in range(1, 301)])
    divisors = range(2, 12)
    audit = audit_filters(docs, {f"by {d}": F.col("doc_id") % d == 0 for d in divisors})
    failures_by_doc = [[d for d in divisors if n % d == 0] for n in range(1, 301)]
    filter_credits = {
        d: math.fsum(1 / len(failures) for failures in failures_by_doc if d in failures)
        for d in divisors
    }
    expected = [
        ("", f"by {d}", 300 // d, failures_by_doc.count([d]), filter_credits[d])
        for d in divisors
    ]
    assert_same_rows(audit.credits(), expected)
    steps = audit.steps([["by 4", "by 2"]], " > ").select(
        "filter_order", "removed", "redundant"
    )
    assert to_sorted_rows(steps) == [("by 4 > by 2", 75, 0), ("by 4 > by 2", 75, 75)]
    with pytest.raises(ValueError, match="too many orders"):
        audit.steps()
    with pytest.raises(ValueError, match="is no order"):
        audit.steps([["by 2", "by 2"]])


def test_empty_input_produces_no_audit_steps(spark):
    audit = audit_filters(
        documents(spark, []), {"copy": DuplicateFilter(F.col("text"))}
    )
    assert audit.steps().isEmpty()
