"""Vectorised helpers for processing a task's texts in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 1 << 21
CHUNK_ROWS = 1 << 10
# Symbols are hashed in blocks of this size to fit the CPU cache, regardless of text length.
STRETCH = 1 << 16
# 2^32 divided by the golden ratio, the standard multiplier for multiplicative hashing.
HASH_FACTOR = np.uint32(2654435761)

Pattern = Sequence[int]


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) indices of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.StringArray]:
    """Yield size-bounded chunks in order, without splitting any text. Nulls become empty strings."""
    sizes = (
        pc.binary_length(texts)
        .fill_null(0)
        .to_numpy()
        .clip(min=CHUNK_BYTES // CHUNK_ROWS)
    )
    for start, stop in iter_runs((np.cumsum(sizes) - sizes) // chunk_bytes):
        yield texts[start:stop].cast(pa.string()).fill_null("")


def text_udf(
    func: Callable[[pa.StringArray], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to a text column in chunks."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    return apply_in_chunks


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on whitespace and return all words with their source text indices."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    return (
        words.filter(is_nonempty),
        word_lists.value_parent_indices().filter(is_nonempty).to_numpy(),
    )


def concat_texts(texts: pa.StringArray) -> pa.StringScalar:
    """Concatenate all texts into a single string."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0]


def iter_pattern_hashes(
    symbols: np.ndarray,
    lengths: np.ndarray,
    patterns: Sequence[Pattern],
    hash_bits: int,
) -> Iterator[tuple[Pattern, np.ndarray, np.ndarray]]:
    """Slide offset patterns over the texts concatenated in `symbols` and hash the selected symbols.

    Yields batches of (pattern, text indices, hashes), with one entry per position where the pattern
    fits within a single text. Identical symbol sequences have the same hash under every pattern.
    """
    text_offsets = np.cumulative_sum(lengths, include_initial=True)
    overlap = max(pattern[-1] for pattern in patterns)
    for start in range(0, len(symbols), STRETCH):
        block = symbols[start : start + STRETCH + overlap].astype(np.uint32)
        lengths_in_block = np.diff(text_offsets.clip(start, start + len(block)))
        ids_in_block = np.flatnonzero(lengths_in_block)
        text_ids = np.repeat(ids_in_block, lengths_in_block[ids_in_block])
        for pattern in patterns:
            num_windows = max(min(STRETCH, len(block) - pattern[-1]), 0)
            hashes = np.ones(num_windows, np.uint32)
            for offset in pattern:
                hashes += block[offset : offset + num_windows]
                hashes *= HASH_FACTOR
            within_text = (
                text_ids[:num_windows]
                == text_ids[pattern[-1] : pattern[-1] + num_windows]
            )
            yield pattern, text_ids[:num_windows][within_text], hashes[within_text] >> (
                32 - hash_bits
            )


def ngram_profiles(
    texts: pa.StringArray,
    orders: Sequence[int],
    hash_bits: int,
    translation_table: bytes | None = None,
) -> np.ndarray:
    """Return the square roots of each text's hashed byte n-gram counts, quantised to uint8.

    If given, `translation_table` is applied to the bytes before hashing.
    """
    symbols = np.frombuffer(
        concat_texts(texts).as_buffer().to_pybytes().translate(translation_table),
        np.uint8,
    )
    lengths = pc.binary_length(texts).to_numpy()
    counts = np.zeros(len(texts) << hash_bits, np.int32)
    for _, text_ids, hashes in iter_pattern_hashes(
        symbols, lengths, [range(n) for n in orders], hash_bits
    ):
        np.add.at(counts, (text_ids << hash_bits) + hashes, np.int32(1))
    profiles = np.sqrt(counts.reshape(len(texts), -1), dtype=np.float32)
    profiles *= 255 / profiles.max(axis=1, keepdims=True).clip(min=1)
    return np.rint(profiles, out=profiles).astype(np.uint8)


def normalise_rows(profiles: np.ndarray) -> np.ndarray:
    """L2-normalise each row so that texts of different lengths are comparable."""
    rows = profiles.astype(np.float32)
    rows /= np.sqrt(np.einsum("ij,ij->i", rows, rows)).clip(min=1)[:, None]
    return rows


def to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def from_binary(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a uint8 matrix."""
    return np.frombuffer(b"".join(rows.to_pylist()), np.uint8).reshape(len(rows), -1)
