"""Allow or block URLs by host and path rules, using only DataFrame operations.

Each URL is expanded into every combination of host suffix and path prefix that could match a rule.
These expressions are equi-joined to the rules on the first four bytes of their SHA-256 digests.
Candidate matches are verified against the full digest, and the longest matching rule applies.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES_SCHEMA = "host string, path string, verdict string"
ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_BYTES_PER_RULE = 160
_SALT_BUCKETS = 32


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased;
    the path runs from there to ``?`` or ``#``. A rule (see ``RULES_SCHEMA``) matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence;
    ties prefer the longer host, then ``block``. Unmatched URLs get a null ``rule`` and the
    ``default`` verdict.

    Rules are broadcast if their estimated size is at most ``broadcast_bytes``. Otherwise the join
    is salted to handle skew, since most pages may share an expression such as ``com/``.

    A URL that is null, empty or missing ``://`` has an empty host and path and matches no rule.
    URLs are never truncated. Each input row produces one output row, including duplicates and rows
    with null ids, so empty input produces empty output. Rules without a host are ignored, and a
    null rule path matches every path. A verdict other than ``allow`` or ``block`` raises
    ``ValueError``. Other columns are ignored.
    """
    rules = rules.select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).where("host != ''")
    rule_stats = rules.agg(
        F.sort_array(F.collect_set(F.size(F.split("host", r"\.")))).alias(
            "label_counts"
        ),
        F.sort_array(F.collect_set(F.length("path"))).alias("path_lengths"),
        F.sum(F.octet_length(F.concat("host", "path")) + _BYTES_PER_RULE).alias(
            "bytes"
        ),
        F.count_if(
            ~F.coalesce(F.col("verdict").isin(ALLOW, BLOCK), F.lit(False))
        ).alias("unclear"),
    ).first()
    if rule_stats.unclear or default not in (ALLOW, BLOCK):
        raise ValueError(f"every verdict must be {ALLOW!r} or {BLOCK!r}")

    page_cols = ["page_id", "host", "path", "repeats"]
    expressions = _expand_url_expressions(
        _distinct_pages(pages), rule_stats.label_counts, rule_stats.path_lengths
    )
    probes = expressions.withColumn("prefix", _prefix(F.col("digest"), prefix_bytes))
    rule_index = _build_rule_index(rules, prefix_bytes)
    if (rule_stats.bytes or 0) <= broadcast_bytes:
        hits = probes.join(F.broadcast(rule_index), "prefix", "left")
    else:
        hits = probes.withColumn(
            "salt", F.pmod(F.hash(*page_cols), F.lit(_SALT_BUCKETS))
        ).join(
            rule_index.withColumn("salt", F.explode(F.lit(list(range(_SALT_BUCKETS))))),
            ["prefix", "salt"],
            "left",
        )
    matched_rules = F.filter(
        "candidates", lambda rule: rule["digest"] == F.col("digest")
    )
    return (
        hits.groupBy(*page_cols)
        .agg(F.max(F.array_max(matched_rules)).alias("best"))
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        .select(
            "page_id",
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _distinct_pages(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    return parsed.groupBy("page_id", "host", "path").agg(F.count("*").alias("repeats"))


def _expand_url_expressions(
    pages: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Emit a ``digest`` row per host suffix and path prefix, limited to lengths used by rules."""
    suffixes = F.array(
        *(F.substring_index("host", ".", -count) for count in label_counts or [1])
    )
    prefixes = F.array(
        *(F.substring("path", 1, length) for length in path_lengths or [0])
    )
    return (
        pages.withColumn("host_suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn("path_prefix", F.explode(F.array_distinct(prefixes)))
        .select(*pages.columns, _digest("host_suffix", "path_prefix").alias("digest"))
    )


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group rules by digest ``prefix``, collecting them as structs that sort by precedence."""
    rule_name = F.concat("host", "path")
    digest = _digest("host", "path")
    candidate = F.struct(
        F.length(rule_name).alias("length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        rule_name.alias("rule"),
        digest.alias("digest"),
    )
    by_prefix = rules.groupBy(_prefix(digest, prefix_bytes).alias("prefix"))
    return by_prefix.agg(F.collect_set(candidate).alias("candidates"))


def _digest(host_col: str, path_col: str) -> Column:
    # "?" cannot appear in a URL's host or path, so it is an unambiguous delimiter.
    return F.sha2(F.concat_ws("?", host_col, path_col), 256)


def _prefix(digest: Column, prefix_bytes: int) -> Column:
    return F.conv(F.substring(digest, 1, 2 * prefix_bytes), 16, -10).cast("long")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
