"""Text helpers for Arrow tasks: size-bounded batching and byte, character and word access."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabrisk.llm.arrays import chunk_by_weight, segment_offsets, find_runs, segment_sums

# Processing a batch uses tens of times its text size in memory.
BATCH_BYTES = 4 << 20


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``limit`` bytes of ``column`` each. Larger values are kept intact."""
    for batch in batches:
        for chunk in chunk_by_weight(byte_lengths(batch[column]), limit):
            yield batch[chunk]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so that no key spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_key_start = find_runs(combined[key].to_numpy())[0][-1]
        if last_key_start:
            yield combined[:last_key_start]
        pending = [combined[last_key_start:]]
    yield from pending


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive segments of ``values``, of ``lengths`` elements each, as binary values."""
    offsets = segment_offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the count per text."""
    decoded = str(to_byte_buffer(texts)[0], "utf-8")
    return (
        np.frombuffer(decoded.encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


def map_characters(texts: pa.Array, replace: Callable[[str], str]) -> pa.Array:
    """Map each character to a single character, calling ``replace`` once per distinct character."""
    codes, lengths = code_points(texts)
    distinct_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros(distinct_codes.max(initial=0) + 1, "<u4")
    lookup[distinct_codes] = [ord(replace(chr(code))) for code in distinct_codes]
    mapped = str(lookup[codes], "utf-32-le")
    bounds = pairwise(segment_offsets(lengths).tolist())
    return pa.array([mapped[start:end] for start, end in bounds], pa.string())


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


class EncodedWords(NamedTuple):
    """The flattened, dictionary-encoded words of a text batch; ``codes`` index ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace. ``distinct`` may contain an unused empty string."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (byte_lengths(encoded.dictionary) > 0)[codes]
    words_per_text = segment_sums(is_word, word_lists.value_lengths().to_numpy())
    return EncodedWords(encoded.dictionary, codes[is_word], words_per_text)
