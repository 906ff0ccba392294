"""Weighted MinHash document signatures using consistent weighted sampling (Ioffe, 2010).

Each text is a bag of lowercased words weighted by term frequency. Each sample selects a word and a
quantised weight, such that two texts collide with probability equal to their generalised Jaccard
similarity: the sum of the minimum weights divided by the sum of the maximum weights.
Signatures depend only on the text, so they need no shuffle and stay valid as the corpus grows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, length, lit, sequence, size

from starloom.llm.texts import iter_chunks, split_words, to_binary

NUM_SAMPLES = 64
SAMPLE_BYTES = 4

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB
_FRACTION_BITS = 21


def signature(text: Column | str, samples: int = NUM_SAMPLES) -> Column:
    """Compute a signature of four bytes per sample over the full text, without truncation.

    Identical texts have identical signatures. Null, empty and blank texts have all-zero signatures.
    """
    return signatures(array(text), samples)[0]


def signatures(texts: Column, samples: int = NUM_SAMPLES) -> Column:
    """Compute the `signature` of each text in an array column, sampling shared terms only once."""

    @arrow_udf("array<binary>")
    def signatures_udf(text_lists: pa.Array) -> pa.Array:
        signature_chunks = [
            _compute_signatures(chunk, samples)
            for chunk in iter_chunks(text_lists.flatten())
        ]
        lengths = pc.list_value_length(text_lists).fill_null(0).to_numpy()
        return pa.ListArray.from_arrays(
            np.cumulative_sum(lengths, include_initial=True),
            pa.chunked_array(signature_chunks, pa.binary()).combine_chunks(),
        )

    return signatures_udf(texts)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching signature samples."""
    positions = sequence(lit(1), length(left), lit(SAMPLE_BYTES))
    width = lit(SAMPLE_BYTES)
    matches = F.filter(
        positions, lambda pos: left.substr(pos, width) == right.substr(pos, width)
    )
    return size(matches) / size(positions)


def _compute_signatures(texts: pa.StringArray, samples: int) -> pa.BinaryArray:
    encoded = texts.dictionary_encode()
    signature_matrix = np.zeros((len(encoded.dictionary), samples), ">u4")
    text_ids, term_ids, seeds, weights = _extract_weighted_terms(encoded.dictionary)
    nonempty_ids, offsets = np.unique(text_ids, return_index=True)
    log_weights = np.log(weights, dtype=np.float32)
    for sample_idx in range(samples):
        # Scores pack the rank in the high 32 bits and the sample hash in the low 32, which the cast keeps.
        scores = _draw_sample_scores(seeds, log_weights, sample_idx)
        signature_matrix[nonempty_ids, sample_idx] = np.minimum.reduceat(
            scores[term_ids], offsets
        )
    return to_binary(signature_matrix).take(encoded.indices)


def _extract_weighted_terms(texts: pa.StringArray) -> tuple[np.ndarray, ...]:
    """Return paired text and term indices, sorted by text, plus each term's word hash and weight."""
    words, text_ids = split_words(pc.utf8_lower(texts))
    words = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    text_word_keys, counts = np.unique(
        text_ids << 32 | words.indices.to_numpy(), return_counts=True
    )
    terms, term_ids = np.unique(
        counts << 32 | text_word_keys & 0xFFFFFFFF, return_inverse=True
    )
    return text_word_keys >> 32, term_ids, hashes[terms & 0xFFFFFFFF], terms >> 32


def _draw_sample_scores(
    seeds: np.ndarray, log_weights: np.ndarray, sample_idx: int
) -> np.ndarray:
    """Score each term for one sample. Random values depend only on the word and sample index."""
    bits_a, bits_b = (
        _mix_bits(seeds + _STEP * (2 * sample_idx + offset) % 2**64)
        for offset in (1, 2)
    )
    stride = _gamma_from_bits(bits_a)
    scale = _gamma_from_bits(bits_b)
    phase = _uniform_from_bits(bits_a, 2)
    step = np.floor(log_weights / stride + phase)
    rank = scale * np.exp(stride * (phase - step - 1))
    sample_hash = (bits_b >> 32).astype(np.uint32) + step.astype(np.uint32)
    # Positive floats sort in the same order as their bit patterns.
    return rank.view(np.uint32).astype(np.uint64) << 32 | sample_hash


def _mix_bits(state: np.ndarray) -> np.ndarray:
    state = (state ^ state >> 30) * _FIRST_FACTOR
    state = (state ^ state >> 27) * _SECOND_FACTOR
    return state ^ state >> 31


def _uniform_from_bits(bits: np.ndarray, field_idx: int) -> np.ndarray:
    """Extract one of three independent Uniform(0, 1) variates from 64 random bits."""
    bit_field = (bits >> field_idx * _FRACTION_BITS).astype(
        np.int32
    ) & 2**_FRACTION_BITS - 1
    return (bit_field.astype(np.float32) + 0.5) * 2.0**-_FRACTION_BITS


def _gamma_from_bits(bits: np.ndarray) -> np.ndarray:
    """Generate a Gamma(2, 1) variate as the sum of two exponential variates."""
    return -np.log(_uniform_from_bits(bits, 0) * _uniform_from_bits(bits, 1))
