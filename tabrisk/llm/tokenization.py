"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tabrisk.llm.arrays import (
    chunk_by_weight,
    segment_offsets,
    concat_ranges,
    segment_sums,
)
from tabrisk.llm.texts import to_binary_array, byte_lengths, to_byte_buffer

# Leaves room for a batch's new words below one million, where Arrow's hash table quadruples.
_WORD_CACHE_SIZE = 750_000
_BYTES_PER_CALL = 1 << 15


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(directory) / name)


class Encoder:
    """Produces exactly the same ids as the tokenizer, without adding special tokens.

    A byte-level tokenizer never merges a word with its trailing whitespace. Each distinct word,
    including its leading whitespace, is therefore encoded once and cached, which is several times
    faster than encoding whole texts. Other tokenizers fall back to encoding whole texts.

    Broadcast the encoder so that executors need no copy of the file and each worker reuses its
    word cache across tasks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = _splits_before_spaces(json.loads(self._definition))
        self.largest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())
        self._tokenizer = self._token_bytes = None
        self._words = pa.array([], pa.binary())
        self._ids, self._id_counts = np.zeros((2, 0), np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the token count per text."""
        if self._tokenizer is None:
            self._load()
        if not self._by_word:
            ids = [np.int32(self._call(text)) for text in texts.to_pylist()]
            return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])

        words, words_per_text = _pretokenize(texts)
        cache_idx = self._remember(words)
        token_counts = self._id_counts[cache_idx]
        ids = self._ids[
            concat_ranges(segment_offsets(self._id_counts)[cache_idx], token_counts)
        ]
        return ids, segment_sums(token_counts, words_per_text)

    def _load(self) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._tokenizer = tokenizer

    def _call(self, text: str | list[str]) -> list[int]:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, then return each word's index in the cache."""
        if len(self._words) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            num_retained = _WORD_CACHE_SIZE * 3 // 4
            self._words, self._id_counts = (
                self._words[:num_retained],
                self._id_counts[:num_retained],
            )
            self._ids = self._ids[: self._id_counts.sum()]
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = encoded.dictionary[num_cached:].cast(pa.string())
        word_sizes = byte_lengths(new_words)
        chunks = chunk_by_weight(word_sizes, _BYTES_PER_CALL)
        id_chunks = [
            np.int32(self._call(new_words[chunk].to_numpy(False).tolist()))
            for chunk in chunks
        ]
        ids = np.concatenate([self._ids[:0], *id_chunks])
        word_bounds = np.searchsorted(
            segment_offsets(self._token_bytes[ids]), segment_offsets(word_sizes)
        )
        self._words = encoded.dictionary
        self._ids = np.concatenate([self._ids, ids])
        self._id_counts = np.concatenate(
            [self._id_counts, np.diff(word_bounds).astype(np.int32)]
        )
        return encoded.indices.to_numpy()[num_cached:]


def _splits_before_spaces(config: dict) -> bool:
    """Return whether tokens map directly to input bytes and never span a word and a later space."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or line feed that follows a known non-whitespace character.

    Only printable ASCII characters and two-byte characters from U+00C0 onward qualify.
    """
    data, offsets = to_byte_buffer(texts)
    is_non_whitespace = (data > 0x20) & (data < 0x7F)
    is_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_whitespace[:-1] & (
        (data[1:] == 0x20) | (data[1:] == 0x0A)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, np.diff(boundaries)), np.diff(
        np.searchsorted(boundaries, offsets)
    )
