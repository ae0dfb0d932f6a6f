"""End-to-end tests of the corpus queries against SQL, brute force or held-out labels."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tabrisk.llm import queries, queries_sql
from tabrisk.llm.tokenization import get_tokenizer_path
from tabrisk.sources.tables import read_table
from tests.llm.brute_force import (
    cluster_near_duplicates,
    find_pii_by_pattern,
    remove_duplicate_spans,
    sha256_hex,
    tampering_report,
    tokens_of,
    words_of,
)
from tests.support import assert_same_rows, data_folder, run_sql


def table(name: str, scale: str = "sf0.01") -> pd.DataFrame:
    return (
        pd.read_parquet(f"{data_folder(scale)}/{name}.parquet")
        .set_index("doc_id")
        .sort_index()
    )


def run_query(query, spark, scale: str = "sf0.01") -> pd.DataFrame:
    return (
        query(spark, data_folder(scale))
        .toArrow()
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )


def hash_buckets(ids: pd.Index, num_buckets: int) -> np.ndarray:
    return np.array([zlib.crc32(str(doc_id).encode()) % num_buckets for doc_id in ids])


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
        (queries.near_duplicate_vectors, queries_sql.NEAR_DUPLICATE_VECTORS_SQL),
        (queries.greatest_inner_products, queries_sql.TOP_INNER_PRODUCTS_SQL),
        (queries.filter_interactions, queries_sql.FILTER_INTERACTIONS_SQL),
    ],
    ids=["urls", "near duplicates", "inner products", "filters"],
)
def test_query_matches_reference_sql(spark, query, sql):
    data_dir = data_folder("sf0.1")
    assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))


def test_source_mix_meets_budget_within_two_epochs(spark):
    result = run_query(queries.source_mix, spark)
    docs = table("documents")
    assert result["size"].tolist() == [len(words_of(text)) for text in docs.text]
    assert (result.taken <= 2 * result["size"]).all()
    sources = result.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    assert (sources.taken - sources.target).abs().max() <= 0.5
    assert sources.target.sum() == pytest.approx(1.5 * sources["size"].sum())
    weights = np.resize([3, 1, 2], len(sources))
    scale_factor = (sources.target / weights).max()
    assert np.allclose(
        sources.target, np.minimum(scale_factor * weights, 2 * sources["size"])
    )


def test_packed_chunks_cover_all_documents_and_fill_sequences(spark):
    result = run_query(queries.packed_pieces, spark)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    for doc_id, text in table("documents").text.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = result.loc[[doc_id]].sort_values("start")
        expected_chunks = np.split(token_ids, chunks.start.to_numpy())[1:]
        assert chunks.ids_crc32.tolist() == [
            zlib.crc32(chunk) for chunk in expected_chunks
        ]
        assert chunks.length.tolist() == [len(chunk) for chunk in expected_chunks]
        assert {chunks.length.sum(), *chunks.doc_tokens} == {len(token_ids)}
    packed = result.reset_index().sort_values(["sequence_id", "offset"])
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (
        packed.offset + packed.length == end_offsets
    ).all() and end_offsets.max() == 1024
    assert packed.sequence_id.nunique() * 1024 < 1.01 * packed.length.sum()


def test_near_duplicate_clusters_match_brute_force(spark):
    result = run_query(queries.near_duplicate_classes, spark, "sf0.001")
    assert result.class_id.to_dict() == cluster_near_duplicates(
        table("documents", "sf0.001").text.items()
    )


def test_predicts_language_of_held_out_documents(spark):
    result = run_query(queries.predicted_languages, spark)
    assert (result.held_out == (hash_buckets(result.index, 5) == 0)).all()
    assert (result.lang_pred == table("documents").lang)[result.held_out].mean() > 0.99


def test_trigram_model_beats_unigram_baseline_on_held_out_documents(spark):
    result = run_query(queries.language_model_scores, spark)
    tokens = table("documents").text.map(tokens_of)
    assert (result.held_out == (hash_buckets(result.index, 7) == 2)).all()
    counts = Counter(tokens[~result.held_out].explode())
    train_freqs = [
        np.array([counts[token] for token in doc_tokens]) for doc_tokens in tokens
    ]
    assert (result.train_tokens == counts.total()).all()
    assert result.n_tokens.tolist() == [len(freqs) for freqs in train_freqs]
    assert result.n_known.tolist() == [np.count_nonzero(freqs) for freqs in train_freqs]
    smoothed_probs = [
        (freqs + 1) / (counts.total() + len(counts) + 1) for freqs in train_freqs
    ]
    assert np.allclose(
        result.base_score, [np.log10(p).sum() for p in smoothed_probs], rtol=1e-12
    )
    assert (result.score - result.base_score)[result.held_out].median() > 0


def test_repeated_bytes_match_brute_force(spark):
    result = run_query(queries.repeated_bytes, spark, "sf0.001")
    expected = remove_duplicate_spans(table("documents", "sf0.001").text.items(), 400)
    assert list(result.loc[:, :"kept_sha256"].itertuples(name=None)) == [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (size, spans, deduped) in expected.items()
    ]
    texts = table("documents", "sf0.001").text
    passage_counts = [
        sum(len(texts[doc_id].encode()[start:end].split()) > 50 for start, end in spans)
        for doc_id, (_, spans, _) in remove_duplicate_spans(texts.items(), 200).items()
    ]
    assert result.n_repeated_passages.tolist() == passage_counts
    assert result.has_repeated_passage.tolist() == [
        count > 0 for count in passage_counts
    ]


def test_quality_filter_agrees_with_held_out_labels(spark):
    result = run_query(queries.quality_scores, spark)
    labelled = result.join(table("labels"), how="inner")
    assert result.index.equals(table("documents").index)
    assert (labelled.kept == labelled.quality).groupby(
        labelled.quality
    ).mean().min() > 0.95


def test_tampering_checks_match_reference_implementation(spark):
    data_dir = data_folder("sf0.01")
    expected = tampering_report(read_table(spark, data_dir, "documents").collect())
    assert_same_rows(queries.tampering_checks(spark, data_dir), expected)


def test_pii_spans_include_all_pattern_matches(spark):
    result = run_query(queries.personal_data_spans, spark)
    for row, text in zip(result.itertuples(), table("documents").text, strict=True):
        spans = find_pii_by_pattern(text)
        kinds, entries = [kind for kind, *_ in spans], [
            ":".join(map(str, span)) for span in spans
        ]
        assert list(row[1:5]) == [
            kinds.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert row.base_sha256 == sha256_hex(",".join(entries))
        assert [entry for entry in row.spans.split(",") if entry in entries] == entries
        assert row.spans.count(":") == 2 * (len(spans) + row.n_learned)
    assert 0 < result.has_personal_data.mean() < 0.1
