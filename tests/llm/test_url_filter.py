"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

import itertools

import pytest

from tabrisk.llm.url_filter import RULES_SCHEMA, classify_urls
from tabrisk.sources.tables import create_local_df
from tests.llm.corpus import uses_python_udf, with_conflicting_columns
from tests.support import to_sorted_rows

PAGE_SCHEMA = "page_id long, url string"


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_selects_longest_matching_rule_despite_prefix_collisions(
    spark, broadcast_bytes
):
    hosts = [
        "com",
        *(f"s{n}.com" for n in range(60)),
        *(f"www.s{n}.com" for n in range(20)),
    ]
    paths = ["/", "/a", "/a/", "/ab/c", "/é/"]
    verdicts = itertools.cycle(["block", "allow", "block"])
    rules = [(host, path, next(verdicts)) for host in hosts for path in paths][3::2]
    urls = list(
        itertools.product(
            [f"m.{host}" for host in hosts] + hosts, ["", "/ab/cd", "/é/x"]
        )
    )
    pages = [
        (page_id, f"https://{host}{path}?q=/a/")
        for page_id, (host, path) in enumerate(urls)
    ]

    def expected_row(page_id: int, host: str, path: str) -> tuple:
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return (
            page_id,
            host,
            path,
            *max(matching_rules, default=(0, 0, None, "allow"))[2:],
        )

    result_df = classify_urls(
        create_local_df(spark, pages, PAGE_SCHEMA),
        create_local_df(spark, rules, RULES_SCHEMA),
        prefix_bytes=1,
        broadcast_bytes=broadcast_bytes,
    )
    assert to_sorted_rows(result_df) == [
        expected_row(i, *url) for i, url in enumerate(urls)
    ]
    assert not uses_python_udf(result_df)


def test_edge_case_urls_and_rules(spark):
    conflicting_rules = [("NET", "/", "block"), ("net", "/", "allow")]
    rules = [*conflicting_rules, ("org", None, "allow"), (None, "/", "allow")]
    long_path = "/x" * 50_000
    cases = [
        (1, None, "", "", None, "block"),
        (2, "", "", "", None, "block"),
        (3, "a.org/no-scheme", "", "", None, "block"),
        (4, "HTTP://É.A.Net/Up#/x", "É.a.net", "/Up", "net/", "block"),
        (5, "http://a.org?u=http://b.net/", "a.org", "", "org", "allow"),
        (6, "http://cyborg/", "cyborg", "/", None, "block"),
        (None, f"http://org{long_path}", "org", long_path, "org", "allow"),
    ] * 2
    pages_df = with_conflicting_columns(
        create_local_df(spark, [case[:2] for case in cases], PAGE_SCHEMA)
    )
    result_df = classify_urls(
        pages_df, create_local_df(spark, rules, RULES_SCHEMA), default="block"
    )
    assert to_sorted_rows(result_df) == to_sorted_rows(
        [(case[0], *case[2:]) for case in cases]
    )


def test_empty_tables_and_invalid_verdicts(spark):
    pages_df = create_local_df(spark, [(1, "a://b/c")], PAGE_SCHEMA)
    empty_rules_df = create_local_df(spark, [], RULES_SCHEMA)
    assert to_sorted_rows(classify_urls(pages_df, empty_rules_df)) == [
        (1, "b", "/c", None, "allow")
    ]
    assert classify_urls(pages_df.limit(0), empty_rules_df).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(
            pages_df, create_local_df(spark, [("b", "/", None)], RULES_SCHEMA)
        )
