"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_FOLDER

Each stage reads the previous stage's Parquet output, so a failure loses at most one stage of work
and intermediate results can be inspected afterwards. All stages process long texts without
truncation and return an empty table for empty input. Extra columns, regardless of name, pass
through unchanged in every stage except the last.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tabrisk.llm.language_id import fit_language_identifier
from tabrisk.llm.near_duplicates import NearDuplicateDetector
from tabrisk.llm.queries import build_standard_mix, build_standard_packing
from tabrisk.llm.repeated_passages import PASSAGE_BYTES, deduplicate_passages
from tabrisk.llm.scratch import write_table
from tabrisk.runtime import storage
from tabrisk.runtime.session import get_session
from tabrisk.sources.tables import read_table, repartition_to_cores


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents in unknown languages.

    Texts that are null, empty or contain no letters are dropped. All other rows, including
    duplicates, are classified on their full text, and the detected language is written to ``lang``.
    Ties go to the language with more training words. If there are no labelled documents to train
    on, all texts containing a letter are kept.
    """
    return fit_language_identifier(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Rows with a null id are dropped and the rest are deduplicated by id. Null and empty texts are
    not treated as duplicates.
    """
    return NearDuplicateDetector().drop_from(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of any repeated passage of roughly fifty words or more.

    Rows with a null id are dropped and the rest are deduplicated by id. Null and empty texts pass
    through unchanged, but documents left empty by passage removal are dropped.
    """
    return deduplicate_passages(docs, PASSAGE_BYTES)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document ids.

    Null is treated as a regular source. Rows with a null id or no words are dropped, and duplicate
    ids count once. Ties between documents are broken by a seeded hash of their ids.
    """
    return build_standard_mix(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    Every row is packed, including duplicates. A null or empty text produces only the end token.
    Chunks of equal length are ordered deterministically based on their ids.
    """
    return build_standard_packing(docs).placed()


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage writes to a new subdirectory of ``output_dir`` named after the stage. Without
    ``output_dir``, results are kept in shared scratch storage until the application ends.
    """
    output_dir = output_dir or storage.new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, repartition_to_cores(docs), sf_dir),
            storage.child(output_dir, name),
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the stages' results")
    options = parser.parse_args()
    run(get_session("corpus pipeline"), options.data_dir, options.output)
