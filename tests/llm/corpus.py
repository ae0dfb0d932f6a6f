"""Helpers for building small test corpora. All texts, words and vectors are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.sources.tables import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion ly st".split(),
    "de": "sch ein ung keit ch ge ber pf tz ü ach lich ß ie".split(),
    "fi": "kka ssa ää lle tt yy nen uu ko ja ksi öi va mi".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row salt slice size bucket digest count draw score kept verdict spans bytes copies host path "
    "rule length rank part destination class_id n_links tokens start epoch original cell floor"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [" ".join(words[start : start + 9]) for start in range(0, num_words, 9)]
    return " ".join(f"{sentence[0].upper()}{sentence[1:]}." for sentence in sentences)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of id, text and optional language and source."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_local_df(
        spark, [(*row, row[1] and len(row[1]) or 0) for row in padded], DOCUMENT_SCHEMA
    )


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[Sequence], element_type: str = "double"
) -> DataFrame:
    records = [
        (vec_id, vec.tolist() if isinstance(vec, np.ndarray) else vec)
        for vec_id, vec in rows
    ]
    return create_local_df(
        spark, records, f"vec_id long, embedding array<{element_type}>"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
