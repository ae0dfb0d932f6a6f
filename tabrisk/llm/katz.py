"""A Katz backoff language model whose tables stay partitioned across the cluster.

Based on Katz, "Estimation of Probabilities from Sparse Data for the Language Model Component of a
Speech Recognizer" (1987). Let c* be a Good-Turing discounted count, and h' the context h without
its first word::

    P(w | h)  = c*(h w) / c(h)           if the tables contain h w
              = weight(h) * P(w | h')    otherwise
    weight(h) = (1 - kept(h) / c(h)) / (1 - covered(h) / c(h'))

Here kept(h) sums c*(h w), and covered(h) sums c*(h' w), over the words w that follow h in the
tables, so the probabilities for any context sum to one. Both sums are stored with h as fixed-point
integers, which makes them exact and independent of summation order.

Each n-gram length has its own shards. The counts are written once, and the sums are stored
alongside them in the same order, without keys. Steps that read the shards run in multiple passes,
so only part of a table is in shuffle files at any time.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.matrices import to_lists
from tabrisk.llm.arrays import downcast_ints, is_run_start
from tabrisk.llm.ngram_tables import (
    ABSENT,
    START,
    ShardedTable,
    extract_block_ngrams,
    distinct_rows,
    sum_by_document,
    find_rows,
    ngram_shard_of,
    read_blocks,
    gather_lookup_results,
    iter_rows,
    sum_by_key,
    sum_column,
    build_vocabulary_rows,
    with_word_ids,
)
from tabrisk.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    Route,
    cogroup_by_destination,
    cogroup_in_passes,
    pack,
    receive,
    unpack,
)
from tabrisk.llm.scratch import Scratch, lasting_table, write_table
from tabrisk.runtime import storage

KEYS_PER_SHARD = 2_000_000

# Discounted counts are stored as integer multiples of 1 / FIXED_POINT_SCALE.
FIXED_POINT_SCALE = 1 << 16

# Added to every context count to reserve some probability mass for unseen continuations, even
# when all observed continuations are too frequent to be discounted.
RESERVED_MASS = 0.01

# Subtracted from a count when Good-Turing gives no discount between 0 and 1, as in tiny corpora.
FALLBACK_DISCOUNT = 0.5

_SHARDS_SCHEMA = "destination long, entries binary"
_MASSES_SCHEMA = "destination long, masses binary"
_COUNTS_SCHEMA = f"{_SHARDS_SCHEMA}, size long, tokens long, frequencies array<long>, replies array<struct<{MESSAGE_SCHEMA}>>"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class KatzEstimates:
    """Global model statistics, stored outside the sharded tables.

    ``discounted`` holds the fixed-point c* of the counts 0, 1, 2, ... for each n-gram length,
    starting at 1; larger counts are not discounted. ``kept`` is kept(h) for the empty context.
    """

    tokens: int
    distinct_tokens: int
    kept: int
    discounted: list[list[int]]

    @classmethod
    def from_frequencies(cls, tokens: int, frequencies: np.ndarray) -> KatzEstimates:
        """Build estimates from counts of counts per n-gram length; the last bin is for overflow."""
        discounted = [good_turing_counts(row[:-1].tolist()) for row in frequencies]
        total_discount = sum(
            int(frequencies[0, count]) * (count * FIXED_POINT_SCALE - discounted_count)
            for count, discounted_count in enumerate(discounted[0])
        )
        return cls(
            tokens,
            int(frequencies[0].sum()),
            tokens * FIXED_POINT_SCALE - total_discount,
            discounted,
        )

    @property
    def order(self) -> int:
        return len(self.discounted)

    @property
    def unseen_words(self) -> int:
        """Assumed number of unseen words, chosen so that none is more likely than a known word."""
        unseen_mass = (
            self.tokens * FIXED_POINT_SCALE
            - self.kept
            + RESERVED_MASS * FIXED_POINT_SCALE
        )
        return math.ceil(unseen_mass / min(self.discounted[0][1:]))

    def units(self, length: int, counts: np.ndarray) -> np.ndarray:
        """Convert raw counts of n-grams of the given length to fixed-point discounted counts."""
        discounted = self.discounted[length - 1]
        discounts = np.append(
            np.arange(len(discounted)) * FIXED_POINT_SCALE - discounted, 0
        )
        return counts * FIXED_POINT_SCALE - discounts.take(counts, mode="clip")


def good_turing_counts(frequencies: list[int]) -> list[int]:
    """Return Katz's fixed-point c* for counts 0 .. k, given the counts of counts for 0 .. k + 1."""
    max_count = len(frequencies) - 1
    singletons = frequencies[1]
    cutoff_ratio = max_count * frequencies[max_count] / singletons if singletons else 1
    discounted = [0]
    for count in range(1, max_count):
        estimate = 0
        if frequencies[count] and cutoff_ratio < 1:
            turing_count = (count + 1) * frequencies[count + 1] / frequencies[count]
            estimate = round(
                FIXED_POINT_SCALE
                * (turing_count - count * cutoff_ratio)
                / (1 - cutoff_ratio)
            )
        is_valid = 0 < estimate <= count * FIXED_POINT_SCALE
        discounted.append(
            estimate
            if is_valid
            else round(FIXED_POINT_SCALE * (count - FALLBACK_DISCOUNT))
        )
    return discounted


@dataclass(frozen=True)
class KatzModel:
    """A vocabulary plus n-gram counts, with the ``kept`` and ``covered`` masses of each context.

    A freshly fitted model also retains its training texts as blocks of word ids and, unless it is
    pruned, the messages containing each block's n-gram counts.
    """

    vocabulary: ShardedTable
    ngrams: ShardedTable
    estimates: KatzEstimates
    training_blocks: DataFrame | None = None
    training_counts: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load the model that :func:`fit_katz` wrote to ``folder``."""
        metadata = json.loads(
            storage.read_text(spark, storage.child(folder, "model.json"))
        )

        def read_table(name: str, schema: str) -> DataFrame:
            reader = spark.read.schema(schema).option("recursiveFileLookup", True)
            return reader.parquet(storage.child(folder, name))

        ngrams = read_table("ngrams", _SHARDS_SCHEMA).unionByName(
            read_table("masses", _MASSES_SCHEMA), True
        )
        return cls(
            ShardedTable(
                read_table("vocabulary", _SHARDS_SCHEMA),
                metadata["shards"]["vocabulary"],
                1,
            ),
            ShardedTable(ngrams, metadata["shards"]["ngrams"], 3, ngram_shard_of),
            KatzEstimates(**metadata["estimates"]),
        )

    def score(
        self, docs: DataFrame, passes: int = 3, keys_per_task: int = KEYS_PER_SHARD
    ) -> DataFrame:
        """Return each ``doc_id`` with ``score``, the log10 probability of its full ``text``.

        ``n_tokens`` counts the words plus one end token, ``n_known`` counts the tokens seen in
        training, and ``unigram_score`` is a unigram baseline with add-one smoothing. Shard lookups
        run in ``passes`` sequential passes to reduce peak shuffle storage.

        Null or empty text is scored as just the end token. Every row is scored, including null ids
        and duplicates. Scores are always finite: an out-of-vocabulary word is treated as one of
        ``estimates.unseen_words`` equally likely words. A model fitted on no documents scores
        everything 0, and empty input returns no rows. Other columns are ignored.
        """
        with Scratch(docs.sparkSession, "ids") as scratch:
            with Scratch(docs.sparkSession, "words") as lookup_scratch:
                blocks = lookup_scratch.table(read_blocks(docs), "blocks")
                blocks = with_word_ids(
                    blocks, self.vocabulary, keys_per_task, lookup_scratch
                )
                blocks = scratch.table(blocks, "blocks")
            return self._score_blocks(blocks, passes, keys_per_task)

    def score_training_texts(self, passes: int = 2) -> DataFrame:
        """Score the training rows as :meth:`score` would, without rereading their texts.

        Training texts never back off in an unpruned model, so the counts from fitting suffice.
        """
        if self.training_blocks is None:
            raise ValueError("a loaded model does not have its training texts")
        if self.training_counts is None:
            return self._score_blocks(self.training_blocks, passes, KEYS_PER_SHARD)
        return self._evaluate(self.training_blocks, self.training_counts, 1, passes)

    def _score_blocks(
        self, blocks: DataFrame, passes: int, keys_per_task: int
    ) -> DataFrame:
        order = self.estimates.order
        with Scratch(blocks.sparkSession, "values") as scratch:
            replies = self.ngrams.look_up(
                blocks.select("destination", "codes", "words"),
                lambda block: extract_block_ngrams(block, order)[0],
                order * sum_column(blocks, "tokens"),
                keys_per_task,
                scratch,
                passes,
            )
            return self._evaluate(blocks, replies, self.ngrams.values, passes)

    def _evaluate(
        self, blocks: DataFrame, replies: DataFrame, values: int, passes: int
    ) -> DataFrame:
        score_fn = partial(_score_block, self.estimates, self.ngrams.shards, values)
        pass_dfs = cogroup_in_passes(
            [blocks, replies], score_fn, _SCORES_SCHEMA, passes
        )
        return reduce(
            DataFrame.union, [lasting_table(pass_df, "scores") for pass_df in pass_dfs]
        )


def fit_katz(
    docs: DataFrame,
    order: int = 3,
    discount_up_to: int = 5,
    min_count: int = 1,
    folder: str | None = None,
    keys_per_shard: int = KEYS_PER_SHARD,
    passes: int = 3,
) -> KatzModel:
    """Fit a model on the n-grams of up to ``order`` tokens in ``docs`` (``doc_id``, ``text``).

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended; words are
    identified by a 64-bit hash. Counts up to ``discount_up_to`` are discounted. All n-grams are
    kept by default. Raising ``min_count`` prunes rarer n-grams of three or more tokens and
    reassigns their probability mass to backoff. ``keys_per_shard`` bounds memory per task, and
    backoff weights are computed in ``passes`` passes to reduce peak shuffle storage.

    Tables are written to ``folder``, which must be new; by default they stay in shared storage
    until the application ends. Null text is treated as empty, duplicate rows are all counted, and
    empty input produces an empty model.
    """
    spark = docs.sparkSession
    folder = folder or storage.new_scratch_path(spark, "katz")
    with Scratch(spark, "words") as scratch:
        blocks = scratch.table(read_blocks(docs), "blocks")
        vocab_shards = sum_column(blocks, "distinct_words") // keys_per_shard + 1
        vocab = build_vocabulary_rows(blocks, vocab_shards)
        vocab = write_table(vocab, storage.child(folder, "vocabulary"))
        blocks = with_word_ids(
            blocks, ShardedTable(vocab, vocab_shards, 1), keys_per_shard, scratch
        )
        blocks = lasting_table(blocks, "training")

    shards = order * (sum_column(blocks, "tokens") // keys_per_shard + 1)
    reply_route = Route(blocks.count())
    counts = _count(
        blocks, Route(shards), reply_route, order, discount_up_to, min_count
    )
    counts = write_table(counts, storage.child(folder, "ngrams"))
    estimates = _compute_estimates(counts, order, discount_up_to)
    with Scratch(spark, "masses") as scratch:
        pass_dfs = _compute_context_masses(
            counts, shards, estimates, keys_per_shard, scratch, passes
        )
        for pass_idx, pass_df in enumerate(pass_dfs):
            write_table(pass_df, storage.child(folder, "masses", str(pass_idx)))

    shard_counts = {"vocabulary": vocab_shards, "ngrams": shards}
    metadata = {"shards": shard_counts, "estimates": asdict(estimates)}
    storage.write_text(spark, storage.child(folder, "model.json"), json.dumps(metadata))
    replies = (
        reply_route.deliver(counts.select(F.inline("replies")))
        if min_count <= 1
        else None
    )
    return replace(
        KatzModel.load(spark, folder), training_blocks=blocks, training_counts=replies
    )


def _count(
    blocks: DataFrame,
    shard_route: Route,
    reply_route: Route,
    order: int,
    discount_up_to: int,
    min_count: int,
) -> DataFrame:
    """Aggregate n-gram counts by shard, with each shard's counts of counts in ``frequencies``.

    A shard's ``replies`` are messages that return the totals to the blocks containing the n-grams.
    """
    num_bins = discount_up_to + 3

    def emit_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            ngrams, ngram_indices = extract_block_ngrams(block, order)
            counts = downcast_ints(np.bincount(np.concatenate(ngram_indices)))
            block_id = block["destination"][0].as_py()
            yield shard_route.send(
                block_id,
                ngram_shard_of(ngrams, shard_route.destinations),
                [*ngrams, counts],
            )

    def merge_counts(shard: int, arrived: pa.Table) -> pa.RecordBatch:
        block_ids, (*ngrams, partial_counts) = receive(arrived["parcel"])
        ngrams, inverse_idx = distinct_rows(ngrams)
        counts = np.bincount(inverse_idx, partial_counts).astype(np.int64)
        replies = reply_route.send(shard, block_ids, [counts[inverse_idx]])
        length = shard % order + 1
        predictive_counts = counts[ngrams[0] != START]
        bin_idx = (length - 1) * num_bins + predictive_counts.clip(max=num_bins - 1)
        entries = [*ngrams, counts]
        if length >= 3 and min_count > 1:
            entries = [column[counts >= min_count] for column in entries]
        row = {
            "destination": [shard],
            "entries": [pack(entries)],
            "size": [len(entries[0])],
            "tokens": [int(predictive_counts.sum()) if length == 1 else 0],
            "frequencies": [np.bincount(bin_idx, minlength=order * num_bins)],
            "replies": to_lists(replies.to_struct_array(), [len(replies)]),
        }
        return pa.record_batch(row)

    messages = blocks.select("destination", "codes", "words").mapInArrow(
        emit_partial_counts, MESSAGE_SCHEMA
    )
    return cogroup_by_destination(
        [shard_route.deliver(messages)], merge_counts, _COUNTS_SCHEMA
    )


def _compute_estimates(
    counts: DataFrame, order: int, discount_up_to: int
) -> KatzEstimates:
    bins = [F.col("frequencies")[i] for i in range(order * (discount_up_to + 3))]
    sums = counts.agg(
        *(F.coalesce(F.sum(value), F.lit(0)) for value in ["tokens", *bins])
    )
    tokens, *frequencies = sums.first()
    return KatzEstimates.from_frequencies(tokens, np.reshape(frequencies, (order, -1)))


def _get_predictive_ngrams(
    shard: pa.RecordBatch | pa.Table,
) -> tuple[Columns, int, np.ndarray]:
    """Return a shard's n-grams that predict a token, still sorted, with their length and counts."""
    *ngrams, counts = unpack(shard["entries"])
    length = shard["destination"][0].as_py() % len(ngrams) + 1
    offset = np.count_nonzero(ngrams[0] <= START)
    return [column[offset:] for column in ngrams], length, counts[offset:]


def _get_backoff_ngrams(ngrams: Columns, length: int) -> tuple[Columns, np.ndarray]:
    """Return the distinct (n-1)-gram suffixes of sorted n-grams, and each row's index into them."""
    is_group_start = is_run_start(*ngrams[: length - 1])
    suffixes = [column[is_group_start] for column in ngrams[: length - 1]]
    padding = [np.full_like(suffixes[0], ABSENT)] * (len(ngrams) - len(suffixes))
    return suffixes + padding, is_group_start.cumsum() - 1


def _compute_context_masses(
    counts: DataFrame,
    shards: int,
    estimates: KatzEstimates,
    keys_per_task: int,
    scratch: Scratch,
    passes: int,
) -> list[DataFrame]:
    """Compute ``kept`` and ``covered`` for each context shard, returning one DataFrame per pass."""
    route = Route(shards)

    def emit_partial_masses(shard: int, arrived: pa.Table) -> pa.RecordBatch:
        ngrams, length, ngram_counts = _get_predictive_ngrams(arrived)
        backoff_ngrams, backoff_idx = _get_backoff_ngrams(ngrams, length)
        (backoff_counts,) = gather_lookup_results(
            ngram_shard_of(backoff_ngrams, shards), arrived, 1
        )
        kept = estimates.units(length, ngram_counts)
        covered = estimates.units(length - 1, backoff_counts)[backoff_idx]
        contexts = [*ngrams[1:], np.full_like(ngrams[0], ABSENT)]
        contexts, masses = sum_by_key(contexts, [kept, covered])
        return route.send(0, ngram_shard_of(contexts, shards), [*contexts, *masses])

    def merge_masses(shard: int, arrived: pa.Table) -> pa.RecordBatch:
        entries = unpack(arrived["entries"])
        masses = np.zeros((2, len(entries[0])), np.int64)
        if arrived["parcel"].null_count < len(arrived):
            _, (*contexts, kept, covered) = receive(arrived["parcel"])
            context_idx = find_rows(entries[:-1], contexts)
            np.add.at(masses[0], context_idx, kept)
            np.add.at(masses[1], context_idx, covered)
        return pa.record_batch({"destination": [shard], "masses": [pack(masses)]})

    shard_rows = counts.select("destination", "entries")
    context_length = F.col("destination") % estimates.order
    higher_order_shards = shard_rows.where(context_length > 0)
    context_shards = shard_rows.where(context_length < estimates.order - 1)
    with Scratch(counts.sparkSession, "shorter") as lookup_scratch:
        replies = ShardedTable(context_shards, shards, 1, ngram_shard_of).look_up(
            higher_order_shards,
            lambda shard: _get_backoff_ngrams(*_get_predictive_ngrams(shard)[:2])[0],
            sum_column(counts, "size"),
            keys_per_task,
            lookup_scratch,
            passes,
        )
        message_dfs = cogroup_in_passes(
            [higher_order_shards, replies], emit_partial_masses, MESSAGE_SCHEMA, passes
        )
        partial_masses = scratch.in_waves(map(route.deliver, message_dfs), "parts")
    return cogroup_in_passes(
        [context_shards, partial_masses], merge_masses, _MASSES_SCHEMA, passes
    )


class _BackoffScorer:
    """Computes the model's probability for each token in a block.

    For each n-gram length, starting at 1, ``places`` holds the index into ``values`` of the n-gram
    ending at each token. ``values`` has a count column, plus kept and covered columns if any token
    backs off.
    """

    def __init__(
        self, estimates: KatzEstimates, places: list[np.ndarray], values: Columns
    ):
        self.estimates, self.places = estimates, places
        ngram_counts, *self.masses = values
        self.counts = [ngram_counts[indices] for indices in places]
        # A token's context is the n-gram ending just before it; the empty context counts all tokens.
        context_counts = [
            estimates.tokens,
            *(np.roll(counts, 1) for counts in self.counts[:-1]),
        ]
        self.totals = [
            (counts + RESERVED_MASS) * FIXED_POINT_SCALE for counts in context_counts
        ]

    def probability(self, context_length: int) -> np.ndarray:
        """Return each token's probability given the preceding ``context_length`` tokens."""
        counts = self.counts[context_length]
        total = self.totals[context_length]
        discounted = self.estimates.units(context_length + 1, counts)
        if counts.all():
            return discounted / total
        if context_length:
            backoff_prob = self.weight(context_length) * self.probability(
                context_length - 1
            )
        else:
            backoff_prob = (
                (total - self.estimates.kept) / total / self.estimates.unseen_words
            )
        return np.where(counts > 0, discounted / total, backoff_prob)

    def weight(self, context_length: int) -> np.ndarray:
        context_idx = np.roll(self.places[context_length - 1], 1)
        backoff_total, total = self.totals[context_length - 1 : context_length + 1]
        kept, covered = (column[context_idx] for column in self.masses)
        return (total - kept) / total * backoff_total / (backoff_total - covered)


def _score_block(
    estimates: KatzEstimates, shards: int, values: int, block: int, arrived: pa.Table
) -> pa.RecordBatch:
    ngrams, ngram_indices = extract_block_ngrams(arrived, estimates.order)
    replies = gather_lookup_results(ngram_shard_of(ngrams, shards), arrived, values)
    scorer = _BackoffScorer(estimates, ngram_indices, replies)
    is_start = ngrams[0][ngram_indices[0]] == START
    unigram_counts = scorer.counts[0]
    unigram_prob = (unigram_counts + 1) / (
        estimates.tokens + estimates.distinct_tokens + 1
    )
    columns = {
        "doc_id": arrived["doc_ids"].drop_null().combine_chunks().flatten(),
        "n_tokens": sum_by_document(~is_start, is_start),
        "n_known": sum_by_document(unigram_counts > 0, is_start),
        "unigram_score": sum_by_document(np.log10(unigram_prob), is_start),
        "score": sum_by_document(
            np.log10(scorer.probability(estimates.order - 1)), is_start
        ),
    }
    return pa.record_batch(columns)
