"""Queries that run the corpus operators on full tables, each called as ``f(spark, data_dir)``."""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.filter_audit import DuplicateFilter, audit_filters
from tabrisk.llm.katz import fit_katz
from tabrisk.llm.language_id import fit_language_identifier
from tabrisk.llm.mentions import ENTITY_KINDS
from tabrisk.llm.merkle import (
    FIELDS,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    proof_digest,
)
from tabrisk.llm.mixing import MixPlan, Source, mix_sources
from tabrisk.llm.near_duplicates import NearDuplicateDetector
from tabrisk.llm.packing import Packing, pack_documents
from tabrisk.llm.personal_data import PiiDetector
from tabrisk.llm.quality import fit_quality_classifier
from tabrisk.llm.repeated_passages import find_long_passages, remove_repeats
from tabrisk.llm.similar_vectors import CosineSimilarityJoin
from tabrisk.llm.tokenization import get_tokenizer_path
from tabrisk.llm.top_k import top_inner_products
from tabrisk.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, classify_urls
from tabrisk.llm.vectors import filter_finite_vectors
from tabrisk.sources.tables import read_table, create_local_df, repartition_to_cores

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER = "byte_bpe_50k.json"
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _cycle_source_weights(sources: Sequence[Source]) -> dict[Source, int]:
    return dict(zip(sources, itertools.cycle(SOURCE_WEIGHTS)))


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Build a mix with a 150% word budget, source weights cycling 3, 1, 2, and at most 2 epochs."""
    return mix_sources(docs, _cycle_source_weights, budget=1.5, max_epochs=2)


def build_standard_packing(docs: DataFrame) -> Packing:
    """Pack documents into sequences of 1,024 byte-level tokens, with end-of-document id 0."""
    return pack_documents(docs, get_tokenizer_path(TOKENIZER), window=1024, end_id=0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the standard mix, along with its source's target."""
    return build_standard_mix(_read_documents(spark, data_dir)).usage()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's packed position and a checksum of its token ids as uint32."""
    packing = build_standard_packing(_read_documents(spark, data_dir))
    token_type = packing.token_type

    @F.arrow_udf("long")
    def checksum(pieces: pa.Array) -> pa.Array:
        token_ids = (
            np.frombuffer(piece, token_type).astype("<u4")
            for piece in pieces.to_pylist()
        )
        return pa.array([zlib.crc32(ids) for ids in token_ids], pa.int64())

    return (
        packing.pieces.withColumn("ids_crc32", checksum("tokens"))
        .join(packing.layout, "piece_id")
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        )
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return NearDuplicateDetector().classes(_read_documents(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count at cosine >= 0.9, connected component and kept flag."""
    return CosineSimilarityJoin(threshold=0.9).classes(
        read_table(spark, data_dir, "embeddings")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding one fifth of the documents out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    predictions = fit_language_identifier(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's log10 probability under a trigram model with one seventh held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = fit_katz(docs.where(~held_out), order=3, min_count=1)
    scores = model.score_training_texts(passes=1).union(
        model.score(docs.where(held_out), passes=2)
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.estimates.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL. Unmatched pages are allowed."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        create_local_df(spark, URL_RULES, RULES_SCHEMA),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes; return each document's removal counts and remaining text hash.

    Fifty words can be under 400 bytes, so repeated passages of over fifty words are also counted.
    """
    docs = _read_documents(spark, data_dir)
    passages = find_long_passages(docs, words=50).select(
        "doc_id", F.size("passages").alias("passages")
    )
    deduplicated = remove_repeats(docs, min_bytes=400)
    removed_bytes = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.join(passages, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.coalesce("passages", F.lit(0)).cast("long").alias("n_repeated_passages"),
        F.col("passages").isNotNull().alias("has_repeated_passage"),
    )


def greatest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to 1/64 steps and find every 20th one's top 20 inner-product neighbours."""
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = filter_finite_vectors(read_table(spark, data_dir, "embeddings"))
    vectors = vectors.withColumn("embedding", quantized)
    return top_inner_products(
        vectors.where("vec_id % 20 = 0"), vectors, k=20, exclude_own=True
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, learned from heuristic corpus labels."""
    docs = _read_documents(spark, data_dir)
    return fit_quality_classifier(docs).score(docs)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed per source and step for all 120 orderings of five filters.

    The filters reject texts that are short (A), repetitive (B), heavily uppercase (C), contain
    markup characters (D) or duplicate an earlier text (E). The labels are used to count the good
    and toxic documents removed.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    words_expr = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    filters = {
        "A": F.size(words) < 200,
        "B": 2 * F.size(F.array_distinct(words)) < F.size(words),
        "C": 50 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > F.length(text),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter(text),
    }
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "source", "text", words_expr.alias("words")
    )
    losses = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    labels = read_table(spark, data_dir, "labels")
    return audit_filters(docs, filters, "source", labels, losses).steps()


def tampering_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's manifest position and verify its Merkle proof. To simulate tampering,
    a third of the documents have A-Z lowercased, and fail verification if that changed the text.
    """
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    text = F.when(_in_fold(0, 3), lowercased).otherwise(F.col("text"))
    candidate_leaf = leaf_digest([text if name == "text" else name for name in FIELDS])
    manifest = build_manifest(
        _read_documents(spark, data_dir), attached={"presented": candidate_leaf}
    )
    digests = {
        "proof_sha256": proof_digest(),
        "folded_root": compute_root_from_proof("attached.presented"),
    }
    recomputed_roots = manifest.proofs().withColumns(digests).drop("proof", "attached")
    return recomputed_roots.withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's PII: counts and a digest of the format-matched spans, the full
    span list, and the number of spans learned from context."""

    def serialize_spans(spans_col: str) -> Column:
        entries = F.transform(
            spans_col, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(entries, ",")

    def count_kind(kind: str) -> Column:
        return F.size(F.filter("base.kind", lambda span_kind: span_kind == kind)).cast(
            "long"
        )

    doc_spans = PiiDetector().find(_read_documents(spark, data_dir)).spans
    return doc_spans.withColumn(
        "base", F.filter("spans", lambda s: s["round"] == 0)
    ).select(
        "doc_id",
        *(count_kind(kind).alias(f"n_{kind}") for kind in ENTITY_KINDS),
        F.sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        (F.size("spans") - F.size("base")).cast("long").alias("n_learned"),
        (F.size("spans") > 0).alias("has_personal_data"),
    )
