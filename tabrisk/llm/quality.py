"""A weakly supervised quality classifier that needs no manual labels.

1. Noisy, overlapping heuristic labellers vote on every document.
2. Expectation-maximisation estimates each labeller's accuracy on good and on bad documents from
   their agreement alone (Dawid and Skene, 1979). It needs only the count of each vote pattern,
   regardless of corpus size.
3. The posterior probabilities are the soft labels of a logistic regression on hashed features,
   which generalises beyond the labellers' thresholds and is the only model needed for scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tabrisk.functions.draws import SEED
from tabrisk.functions.matrices import from_matrix, to_lists, to_matrix
from tabrisk.llm.arrays import segment_sums
from tabrisk.llm.quality_signals import TokenizedBatch
from tabrisk.llm.scratch import Scratch
from tabrisk.llm.texts import split_batches, sanitize_text

GOOD, ABSTAIN, BAD = 1, 0, -1

# Bounds the vote patterns collected to the driver at 3 ** MAX_LABELLERS.
MAX_LABELLERS = 14

_EXAMPLES_PER_TASK = 4000
_EM_ITERATIONS = 500


class Labeller(NamedTuple):
    """Votes on one of ``TokenizedBatch.signals``; abstains between thresholds or on short texts."""

    signal: str
    good_below: float
    bad_above: float
    min_words: int = 10


LABELLERS = (
    Labeller("symbols", 0.02, 0.05),
    Labeller("digits", 0.1, 0.3),
    Labeller("non_letters", 0.08, 0.15),
    Labeller("capitals", 0.1, 0.25),
    Labeller("odd_words", 0.15, 0.3),
    Labeller("letterless_words", 0.1, 0.2),
    Labeller("repeated_marks", 0.03, 0.1),
    Labeller("words_per_sentence", 40, 80, min_words=50),
    Labeller("compressibility", 0.65, 0.75, min_words=50),
    Labeller("stutter", 0.08, 0.2),
    Labeller("repeated_triples", 0.1, 0.3),
    Labeller("repeated_phrases", 0.1, 0.25, min_words=20),
    Labeller("repeated_lines", 0.1, 0.3),
)


class LabelModel(NamedTuple):
    """The prior probability of a good text, and each labeller's accuracy on good and bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to vote patterns and their counts, using EM with add-one smoothing.

        A text's initial probability of being good decreases with each BAD vote. This breaks the
        symmetry between the two classes, which the likelihood alone cannot distinguish.
        """
        good_votes = votes == GOOD
        bad_votes = votes == BAD
        p_good = 0.5 ** bad_votes.sum(axis=1)
        for _ in range(_EM_ITERATIONS):
            good_weights = counts * p_good
            bad_weights = counts * (1 - p_good)
            model = cls(
                (good_weights.sum() + 1) / (counts.sum() + 2),
                (good_weights @ good_votes + 1)
                / (good_weights @ (good_votes | bad_votes) + 2),
                (bad_weights @ bad_votes + 1)
                / (bad_weights @ (good_votes | bad_votes) + 2),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, given each row of votes."""
        log_odds = (
            math.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD)
            @ np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
            + (votes == BAD)
            @ np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        )
        return _sigmoid(log_odds)


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model on hashed features, with the label model that produced its training labels."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, the quality ``score`` of the full ``text``, and a ``kept`` flag.

        ``threshold`` is inclusive. Null, empty and whitespace-only texts score 0. Rows are scored
        independently, including duplicates and rows with a null id. Empty input returns no rows.
        Other columns are ignored.
        """
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)
        intercept = self.intercept

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                tokenized = TokenizedBatch(batch["text"])
                counts, indices, values = tokenized.hashed_features(
                    len(weights_bc.value)
                )
                margin = intercept + segment_sums(
                    weights_bc.value[indices] * values, counts
                )
                score = np.where(tokenized.words.per_text > 0, _sigmoid(margin), 0.0)
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": score})

        texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
        scored = texts.mapInArrow(score_batches, "doc_id long, score double")
        return scored.withColumn("kept", F.col("score") >= threshold)


def fit_quality_classifier(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_training_texts: int = 20_000,
    dimensions: int = 1 << 16,
    penalty: float = 1e-4,
    seed: int = SEED,
) -> QualityClassifier:
    """Train a quality classifier using only the ``text`` column of ``docs``.

    The label model is fitted on all texts, deduplicated so that no group of duplicates dominates.
    The classifier is fitted, with an L2 ``penalty``, on a deterministic random sample of at most
    ``max_training_texts`` of them. Texts on which every labeller abstains, such as null and empty
    ones, are excluded from training. If none remain, every text with at least one word scores 0.5.
    """
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"there may be at most {MAX_LABELLERS} labellers")

    def compute_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            votes = apply_labellers(TokenizedBatch(batch["text"]), labellers)
            vote_batch = pa.record_batch(
                {"draw": batch["draw"], "votes": from_matrix(votes)}
            )
            yield vote_batch.filter((votes != ABSTAIN).any(axis=1))

    texts = docs.select(sanitize_text()).withColumn(
        "draw", F.xxhash64(F.lit(seed), "text")
    )
    with Scratch(docs.sparkSession, "quality") as scratch:
        text_votes = texts.mapInArrow(
            compute_votes, "draw long, votes array<tinyint>"
        ).distinct()
        text_votes = scratch.table(text_votes, "ballots")
        patterns = text_votes.groupBy("votes").count().toArrow()
        if not len(patterns):
            prior_model = LabelModel.fit(np.zeros((0, len(labellers))), np.zeros(0))
            return QualityClassifier(np.zeros(dimensions), 0.0, prior_model)
        votes = to_matrix(patterns["votes"])
        counts = patterns["count"].to_numpy()
        order = np.lexsort(votes.T)
        label_model = LabelModel.fit(votes[order], counts[order])

        # Downsample first so that each task does not send a full-size sample to the final merge.
        stride = int(counts.sum()) // (4 * max_training_texts) + 1
        downsampled = text_votes.where(F.col("draw") % stride == 0)
        sample_keys = (
            downsampled.select("draw").orderBy("draw").limit(max_training_texts)
        )
        sample = texts.join(F.broadcast(sample_keys), "draw", "left_semi").distinct()
        num_partitions = math.ceil(
            min(max_training_texts, counts.sum()) / _EXAMPLES_PER_TASK
        )
        examples = _build_training_examples(sample, labellers, label_model, dimensions)
        lr_model = LogisticRegression(
            regParam=penalty, standardization=False, weightCol="weight", maxIter=40
        ).fit(scratch.table(examples, "examples").coalesce(num_partitions))
    return QualityClassifier(
        lr_model.coefficients.toArray(), lr_model.intercept, label_model
    )


def apply_labellers(
    tokenized: TokenizedBatch, labellers: Sequence[Labeller]
) -> np.ndarray:
    """Return a matrix of GOOD, BAD or ABSTAIN votes: one row per text, one column per labeller."""
    signals, votes = tokenized.signals(), []
    for signal, good_below, bad_above, min_words in labellers:
        conditions = [
            tokenized.words.per_text < min_words,
            signals[signal] > bad_above,
            signals[signal] < good_below,
        ]
        votes.append(np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN))
    return np.column_stack(votes).astype(np.int8)


def _build_training_examples(
    texts: DataFrame,
    labellers: Sequence[Labeller],
    label_model: LabelModel,
    dimensions: int,
) -> DataFrame:
    """Emit each text's ``features`` twice, with ``label`` 1 and 0, weighted by their posteriors."""
    vector_type = to_arrow_type(VectorUDT())

    def featurize_and_label(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokenized = TokenizedBatch(batch["text"])
            counts, indices, values = tokenized.hashed_features(dimensions)
            fields = [
                np.zeros(len(batch), np.int8),
                np.full(len(batch), dimensions, np.int32),
                to_lists(pa.array(indices, pa.int32()), counts),
                to_lists(pa.array(values), counts),
            ]
            sparse_vectors = pa.StructArray.from_arrays(fields, vector_type.names).cast(
                vector_type
            )
            p_good = label_model.posterior(apply_labellers(tokenized, labellers))
            yield pa.record_batch({"features": sparse_vectors, "good": p_good})

    schema = StructType().add("features", VectorUDT()).add("good", "double")
    weighted_labels = F.stack(
        F.lit(2), F.lit(1.0), "good", F.lit(0.0), 1 - F.col("good")
    )
    return texts.mapInArrow(featurize_and_label, schema).select(
        "features", weighted_labels.alias("label", "weight")
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
