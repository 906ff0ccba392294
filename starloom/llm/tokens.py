"""Tokenization with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starloom.llm.texts import iter_chunks

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for the default vocabulary, applied before BPE merges. The group separates
# the common cases from the lookahead, which requires a slower regex engine.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# BPE merging is quadratic in word length, and very long runs overflow the regex engine.
RUN_WINDOW = 1000
_LONG_RUN_PATTERN = re.compile(rf"\S{{{RUN_WINDOW}}}|\s{{{RUN_WINDOW}}}")
# Each distinct word is encoded once per chunk. Larger chunks repeat less work but use more memory.
PORTION_BYTES = 1 << 24
# Lookup table of UTF-8 leading bytes that may start a whitespace character.
_MAYBE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Tokenizer:
    """BPE tokenizer using the tiktoken rank file at `path`, or the default in `$TOKENIZER_DIR`.

    The file is read on the driver and serialized with the tasks. Every text, even if null or empty,
    ends with the `end_of_text` token, whose id follows the highest rank in the file. Runs of
    thousands of whitespace or non-whitespace characters are split before tokenization.
    """

    def __init__(self, path: str | None = None, pattern: str = SPLIT_PATTERN):
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"Give the path of a rank file, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        rank_file = (
            Path(path)
            if path
            else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, rank_file.read_bytes().splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.pattern = pattern
        self.end_of_text = max(self.ranks.values()) + 1

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in each text."""

        @arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunks in self._encode_portions(batches):
                yield pa.concat_arrays([chunk.counts() for chunk in chunks])

        return count_tokens(text)

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array of token ids."""

        @arrow_udf("array<int>")
        def encode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from self._tokenize(batches)

        return encode_tokens(text)

    def _tokenize(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for chunks in self._encode_portions(batches):
            yield pa.concat_arrays([chunk.ids(self.end_of_text) for chunk in chunks])

    def _encode_portions(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[Iterator[_EncodedTexts]]:
        encoding = self.encoding()
        token_lengths = np.zeros(self.end_of_text, np.int32)
        token_lengths[list(self.ranks.values())] = list(map(len, self.ranks))

        def encode_chunk(texts: pa.StringArray) -> _EncodedTexts:
            segments = pa.array(
                map(_split_long_runs, texts.to_pylist()), pa.list_(pa.string())
            )
            offsets = segments.offsets.to_numpy()
            # With a custom pattern, tokens may span word boundaries.
            if self.pattern != SPLIT_PATTERN:
                return _EncodedTexts(
                    _encode_full_texts(segments.values, encoding),
                    np.arange(offsets[-1]),
                    offsets,
                )
            words, segment_offsets = _split_words(segments.values)
            word_tokens = _encode_words(words.dictionary, encoding, token_lengths)
            return _EncodedTexts(
                word_tokens, words.indices.to_numpy(), segment_offsets[offsets]
            )

        for texts in batches:
            yield map(encode_chunk, iter_chunks(texts, PORTION_BYTES))


class _EncodedTexts(NamedTuple):
    """Tokenized texts, dictionary-encoded by word.

    `distinct` holds the token ids of each distinct word, `words` holds indices into `distinct`, and
    `bounds` holds each text's offsets into `words`.
    """

    distinct: pa.ListArray
    words: np.ndarray
    bounds: np.ndarray

    def counts(self) -> pa.Int64Array:
        token_counts = self.distinct.value_lengths().to_numpy().take(self.words)
        return pa.array(
            np.diff(np.cumulative_sum(token_counts, include_initial=True)[self.bounds])
            + 1
        )

    def ids(self, end_of_text: int) -> pa.ListArray:
        # Arrow copies binary values in bulk, but copies lists element by element.
        token_ids = np.append(self.distinct.values.to_numpy(), np.int32(end_of_text))
        offsets = (
            np.append(self.distinct.offsets.to_numpy(), len(token_ids))
            * token_ids.itemsize
        )
        words_with_eot = np.insert(self.words, self.bounds[1:], len(self.distinct))
        data, offsets = _to_buffers(
            _from_buffers(token_ids, offsets, pa.binary()).take(words_with_eot)
        )
        text_offsets = (
            offsets[self.bounds + np.arange(len(self.bounds))] // token_ids.itemsize
        )
        return pa.ListArray.from_arrays(text_offsets, data.view(np.int32))


def _split_long_runs(text: str) -> list[str]:
    window_starts = range(RUN_WINDOW, len(text), RUN_WINDOW)
    split_points = [pos for pos in window_starts if _LONG_RUN_PATTERN.match(text, pos)]
    return [text[start:stop] for start, stop in pairwise([0, *split_points, len(text)])]


def _encode_full_texts(
    texts: pa.StringArray, encoding: tiktoken.Encoding
) -> pa.ListArray:
    token_ids, offsets = array("I"), [0]
    for text in texts.to_pylist():
        token_ids.fromlist(encoding.encode_ordinary(text))
        offsets.append(len(token_ids))
    return pa.ListArray.from_arrays(offsets, np.frombuffer(token_ids, np.int32))


def _split_words(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flat, dictionary-encoded array of all words, and each text's offsets into it."""
    data, offsets = _to_buffers(texts)
    is_boundary = _word_start_mask(data, offsets)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _from_buffers(
        data, word_offsets
    ).dictionary_encode(), word_offsets.searchsorted(offsets)


def _encode_words(
    words: pa.StringArray, encoding: tiktoken.Encoding, token_lengths: np.ndarray
) -> pa.ListArray:
    """Return the token ids of each word.

    Words are concatenated to reduce encoder calls, then separated using the tokens' byte lengths.
    """
    data, offsets = _to_buffers(words)
    needs_split = ~_word_start_mask(data, offsets)[offsets]
    needs_split[0] = True
    token_ids = _encode_full_texts(
        _from_buffers(data, offsets[needs_split]), encoding
    ).values
    token_offsets = np.cumulative_sum(
        token_lengths.take(token_ids.to_numpy()), include_initial=True
    )
    return pa.ListArray.from_arrays(token_offsets.searchsorted(offsets), token_ids)


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark `SPLIT_PATTERN` word starts where the text can be split without changing its tokens.

    These are a space or newline followed, in the same string, by a byte that cannot start
    whitespace, and any whitespace, digit or common punctuation mark that follows a letter in a-z.
    """
    is_start = np.zeros(len(data) + 1, bool)
    whitespace_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_start[whitespace_idx] = ~_MAYBE_WHITESPACE.take(data[1:].take(whitespace_idx))
    is_start[offsets - 1] = False
    is_start[1:-1] |= (
        (data[:-1] >= ord("a")) & (data[:-1] <= ord("z")) & (data[1:] < ord("A"))
    )
    return is_start


def _to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array, which must not be sliced."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _from_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    buffers = map(pa.py_buffer, (offsets.astype(np.int32), data))
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, *buffers])
