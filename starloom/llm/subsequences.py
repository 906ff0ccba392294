"""A gap-weighted subsequence kernel (Lodhi et al., 2002) for words and sentences.

Word similarity is based on shared character subsequences. Gaps are allowed, with a decay factor per
skipped character, so a word with an inserted character stays similar to the original. The kernel
of two sentences is the sum over their words. Subsequences are hashed, and their weights are
normalised by word length so that every word contributes about equally.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.texts import Pattern, concat_texts, iter_pattern_hashes, split_words

# Maximum skipped characters by subsequence length. Both word boundaries count as characters.
MAX_SKIPS = {4: 2, 6: 1}
DECAY = 0.7
HASH_BITS = 22
# Longer sentences are split so that noise from many benign words does not mask a toxic one.
MAX_SENTENCE_WORDS = 12
# Minimum number of consecutive single letters to treat as a spelled-out word.
MIN_SPELLED_LETTERS = 4

PATTERNS = [
    (0, *offsets)
    for length, max_skips in MAX_SKIPS.items()
    for offsets in combinations(range(1, length + max_skips), length - 1)
]


def split_sentences(texts: pa.StringArray) -> tuple[pa.ListArray, np.ndarray]:
    """Return all sentences as lists of lowercase words, and each sentence's source text index.

    Non-letters are stripped, so `b.a.d` becomes `bad`, and spelled-out words such as `w o r s e`
    are rejoined. Consecutive duplicate words are collapsed into one.
    """
    sentences = pc.split_pattern_regex(pc.utf8_lower(texts), r"[.!?]+\s+|\n")
    words, sentence_ids = split_words(
        pc.replace_substring_regex(sentences.flatten(), r"[^\pL\pM\pZ\s]+", "")
    )
    words, sentence_ids = _drop_repeated_words(
        *_join_spelled_words(words, sentence_ids)
    )
    positions = np.arange(len(sentence_ids))
    positions -= np.maximum.accumulate(
        np.where(_group_start_mask(sentence_ids), positions, 0)
    )
    is_start = positions % MAX_SENTENCE_WORDS == 0
    return (
        _to_list_array(words, is_start),
        sentences.value_parent_indices().to_numpy()[sentence_ids[is_start]],
    )


def _join_spelled_words(
    words: pa.Array, sentence_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    is_single_letter = pc.utf8_length(words).to_numpy() == 1
    continues_run = (
        is_single_letter
        & np.roll(is_single_letter, 1)
        & ~_group_start_mask(sentence_ids)
    )
    run_ids = np.cumsum(~continues_run)
    is_start = ~continues_run | (np.bincount(run_ids)[run_ids] < MIN_SPELLED_LETTERS)
    return pc.binary_join(_to_list_array(words, is_start), ""), sentence_ids[is_start]


def _drop_repeated_words(
    words: pa.Array, sentence_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    keep_mask = _group_start_mask(sentence_ids)
    keep_mask[1:] |= pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    return words.filter(keep_mask), sentence_ids[keep_mask]


def _group_start_mask(group_ids: np.ndarray) -> np.ndarray:
    return np.diff(group_ids, prepend=-1) != 0


def _to_list_array(values: pa.Array, is_start: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_start), len(values)), values
    )


def _gap_weight(pattern: Pattern) -> float:
    return DECAY ** (pattern[-1] + 1 - len(pattern))


def _iter_subsequences(
    words: pa.StringArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (word indices, hashes, weights) covering every subsequence occurrence."""
    padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    code_points = np.frombuffer(concat_texts(padded).as_py().encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(padded).to_numpy()
    squared_norms = sum(
        (lengths - p[-1]).clip(min=0) * _gap_weight(p) ** 2 for p in PATTERNS
    )
    scale = 1 / np.sqrt(squared_norms.clip(min=1))
    for pattern, word_ids, hashes in iter_pattern_hashes(
        code_points, lengths, PATTERNS, HASH_BITS
    ):
        yield word_ids, hashes, _gap_weight(pattern) * scale[word_ids]


class Landmarks:
    """A small set of reference words for kernel evaluation, indexed by subsequence hash."""

    def __init__(self, words: pa.StringArray):
        word_ids, hashes, weights = map(
            np.concatenate, zip(*_iter_subsequences(words), strict=True)
        )
        order = np.argsort(hashes, kind="stable")
        self.count = len(words)
        self.word = word_ids[order]
        self.hashes = hashes[order]
        self.weights = weights[order]

    def kernel(self, words: pa.StringArray) -> np.ndarray:
        """Compute the kernel matrix between `words` and the landmarks."""
        kernel = np.zeros(len(words) * self.count, np.float32)
        for word_ids, hashes, weights in _iter_subsequences(words):
            match_starts = np.searchsorted(self.hashes, hashes)
            match_counts = np.searchsorted(self.hashes, hashes, "right") - match_starts
            query_idx = np.repeat(np.arange(len(hashes)), match_counts)
            match_idx = (
                np.arange(len(query_idx))
                + (match_starts + match_counts - np.cumsum(match_counts))[query_idx]
            )
            products = (weights[query_idx] * self.weights[match_idx]).astype(np.float32)
            np.add.at(
                kernel,
                word_ids[query_idx] * self.count + self.word[match_idx],
                products,
            )
        return kernel.reshape(len(words), self.count)

    def expansion(self, words: pa.StringArray, coefficients: np.ndarray) -> np.ndarray:
        """Compute `kernel(words) @ coefficients` at a per-word cost independent of landmark count."""
        weight_table = np.zeros(1 << HASH_BITS, np.float32)
        np.add.at(
            weight_table,
            self.hashes,
            (self.weights * coefficients[self.word]).astype(np.float32),
        )
        scores = np.zeros(len(words))
        for word_ids, hashes, weights in _iter_subsequences(words):
            np.add.at(scores, word_ids, weights * weight_table[hashes])
        return scores
