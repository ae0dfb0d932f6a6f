"""Heuristic signals and hashed features for text quality, computed per batch within a task."""

from __future__ import annotations

import re
import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tabrisk.llm.arrays import (
    hash_rows,
    segment_offsets,
    is_run_start,
    segment_ids,
    find_runs,
    segment_sums,
)
from tabrisk.llm.texts import byte_lengths, hash_strings, map_characters, split_words

# Regexes over word shapes, where A is an uppercase letter, a is any other letter and 0 is a digit.
_PLAIN_WORD_PATTERN = (
    r"""[(\["'“‘«¿¡]?[Aa]a*(?:['’-][Aa]a*)*[)\]"'”’»]?[.,;:!?。，、]?["'”’»]?"""
)
_SYMBOL_PATTERN = r"""[^Aa0.,;:?()"'“”‘’«»¿¡。，、-]"""
_REPEATED_PUNCTUATION_PATTERN = r"([^Aa0.])\1"
_SENTENCE_END_PATTERN = r"""(?:^|[^!?])[.!?]["'”’»)]?$|。"""


def _character_class(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "A" if category == "Lu" else "a"
    return "0" if category[0] == "N" else character


class TokenizedBatch:
    """A batch of non-null texts, tokenized into words and word shapes."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words = split_words(texts)
        self.owner = segment_ids(self.words.per_text)
        shapes = map_characters(
            self.words.distinct, _character_class
        ).dictionary_encode()
        self.shapes = shapes.dictionary.to_pylist()
        self.shape_codes = shapes.indices.to_numpy()[self.words.codes]

    def signals(self) -> dict[str, np.ndarray]:
        """Compute per-text quality signals. Most are ratios in [0, 1]; all are low for normal prose."""
        char_counts = self._by_shape(len).clip(min=1)
        letter_counts = self._by_shape(
            lambda shape: shape.count("A") + shape.count("a")
        )
        return {
            "symbols": self._by_shape(
                lambda shape: len(re.findall(_SYMBOL_PATTERN, shape))
            )
            / char_counts,
            "digits": self._by_shape(lambda shape: shape.count("0")) / char_counts,
            "non_letters": 1 - letter_counts / char_counts,
            "capitals": self._by_shape(lambda shape: shape.count("A"))
            / letter_counts.clip(min=1),
            "odd_words": self._word_share(
                lambda shape: not re.fullmatch(_PLAIN_WORD_PATTERN, shape)
            ),
            "letterless_words": self._word_share(
                lambda shape: not re.search("[Aa]", shape)
            ),
            "repeated_marks": self._word_share(
                lambda shape: bool(re.search(_REPEATED_PUNCTUATION_PATTERN, shape))
            ),
            "words_per_sentence": self.words.per_text
            / (
                1
                + self._by_shape(
                    lambda shape: bool(re.search(_SENTENCE_END_PATTERN, shape))
                )
            ),
            "compressibility": self._compressibility(),
            **self.repetition,
        }

    def hashed_features(
        self, dimensions: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors as per-text feature counts, indices and values.

        Features are words, word shapes and repetition signals. Values are the square roots of their
        relative frequencies.
        """
        short_shapes = [re.sub(r"([Aa0])\1+", r"\1\1", shape) for shape in self.shapes]
        shape_hashes = hash_strings(
            pa.array([f"shape {shape}" for shape in short_shapes], "string")
        )
        word_hashes = hash_strings(pc.utf8_lower(self.words.distinct))
        hashes = np.concatenate(
            [word_hashes[self.words.codes], shape_hashes[self.shape_codes]]
        )
        keys = np.sort(
            np.tile(self.owner, 2) * dimensions + (hashes % dimensions).view(np.int64)
        )
        run_starts, counts = find_runs(keys)
        keys = keys[run_starts]
        freqs = counts / self.words.per_text[keys // dimensions]

        for signal, ratios in self.repetition.items():
            feature_index = int(
                hash_strings(pa.array([f"share of {signal}"]))[0] % dimensions
            )
            signal_keys = np.arange(len(ratios)) * dimensions + feature_index
            positions = np.searchsorted(keys, signal_keys)
            keys = np.insert(keys, positions, signal_keys)
            freqs = np.insert(freqs, positions, ratios)
        run_starts, counts = find_runs(keys)
        text_index, feature_index = np.divmod(keys[run_starts], dimensions)
        return (
            np.bincount(text_index),
            feature_index,
            np.sqrt(segment_sums(freqs, counts)),
        )

    @cached_property
    def repetition(self) -> dict[str, np.ndarray]:
        """Per-text repetition ratios, relative to word count (byte length for repeated lines)."""
        codes = self.words.codes
        word_counts = self.words.per_text.clip(min=1)
        consecutive_repeats = segment_sums(
            ~is_run_start(self.owner, codes), self.words.per_text
        )
        return {
            "stutter": consecutive_repeats / word_counts,
            "repeated_triples": self._repeated_phrases(3) / word_counts,
            "repeated_phrases": self._repeated_phrases(8) / word_counts,
            "repeated_lines": self._repeated_lines(),
        }

    def _by_shape(self, metric_fn) -> np.ndarray:
        values = np.array([metric_fn(shape) for shape in self.shapes], np.int32)
        return segment_sums(values[self.shape_codes], self.words.per_text)

    def _word_share(self, predicate) -> np.ndarray:
        return self._by_shape(predicate) / self.words.per_text.clip(min=1)

    def _repeated_phrases(self, n: int) -> np.ndarray:
        """Count the word n-grams in each text that duplicate an earlier n-gram in the same text."""
        ends = segment_offsets(self.words.per_text)[1:]
        starts = np.flatnonzero(np.arange(len(self.owner)) + n <= ends[self.owner])
        hashes = hash_rows([self.words.codes[starts + offset] for offset in range(n)])
        text_bits = len(self.texts).bit_length()
        keys = np.sort(
            self.owner[starts].view(np.uint64) << 64 - text_bits | hashes >> text_bits
        )
        duplicate_text_index = keys[~is_run_start(keys)] >> 64 - text_bits
        return np.bincount(
            duplicate_text_index.view(np.int64), minlength=len(self.texts)
        )

    def _repeated_lines(self) -> np.ndarray:
        lines = pc.split_pattern(self.texts, "\n")
        encoded = lines.flatten().dictionary_encode()
        num_distinct = len(encoded.dictionary)
        line_to_text = segment_ids(lines.value_lengths().to_numpy())
        keys = np.sort(line_to_text * num_distinct + encoded.indices.to_numpy())
        text_index, line_codes = np.divmod(keys[~is_run_start(keys)], num_distinct)
        duplicate_bytes = np.bincount(
            text_index, byte_lengths(encoded.dictionary)[line_codes], len(self.texts)
        )
        return duplicate_bytes / byte_lengths(self.texts).clip(min=1)

    def _compressibility(self) -> np.ndarray:
        compress = zstandard.ZstdCompressor(1).compress
        sizes = [
            len(compress(text))
            for text in self.texts.cast(pa.large_binary()).to_pylist()
        ]
        return 1 - sizes / byte_lengths(self.texts).clip(min=1)
