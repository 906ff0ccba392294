import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import tokens
from starloom.llm.jobs import packed_batches
from starloom.llm.packing import find_optimal_buckets, plan_batches, build_token_batches
from starloom.llm.tokens import Tokenizer
from tests.compare import collect_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    generate_text,
)

HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=11
)
PUBLISHED_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@given(HISTOGRAMS, st.data())
def test_optimal_buckets_minimize_padding(histogram, data):
    def padded_size(lengths):
        return sum(
            count * min(n for n in lengths if n >= length)
            for length, count in histogram.items()
        )

    num_buckets = data.draw(st.integers(1, len(histogram)))
    actual = find_optimal_buckets(histogram, num_buckets)
    candidates = (
        (*subset, max(histogram)) for subset in combinations(histogram, num_buckets - 1)
    )
    assert actual == sorted(set(actual)) and len(actual) == num_buckets
    assert padded_size(actual) == min(map(padded_size, candidates))


def test_batches_fill_token_budget_and_preserve_edge_case_tokens(spark, tokenizer):
    rows = [(n, generate_text(n, 1 + n % 90)) for n in range(300)] + [
        (7, "the same again")
    ] * 200
    docs = edge_case_documents(spark, rows)
    plan = plan_batches(docs, tokenizer, max_length=256, buckets=4, token_budget=1024)

    batches = defaultdict(list)
    for sequence in plan.collect():
        assert 0 < sequence.n_tokens <= sequence.padded_length
        batches[sequence.batch_id, sequence.padded_length].append(sequence.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    free_slots = [
        (length, 1024 // length - len(slots)) for (_, length), slots in batches.items()
    ]
    assert min(num_free for _, num_free in free_slots) == 0
    assert (
        max(Counter(length for length, num_free in free_slots if num_free).values())
        == 1
    )

    encode = tokenizer.encoding().encode_ordinary
    expected = Counter()
    packed = Counter()
    for row in EDGE_CASE_ROWS + rows:
        ids = (*encode(row[1] or ""), tokenizer.end_of_text)
        expected.update(ids[start : start + 256] for start in range(0, len(ids), 256))
    for _, matrix, lengths in build_token_batches(docs, plan, tokenizer).collect():
        assert len(set(map(len, matrix))) == 1
        packed.update(
            tuple(ids[:length]) for ids, length in zip(matrix, lengths, strict=True)
        )
    assert packed == expected


def test_packing_job_fills_batches_with_skewed_document(
    spark, tokenizer, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = {
        1: generate_text(1, 1500),
        2: None,
        None: generate_text(3),
        4: "the same again",
    }
    rows = [*texts.items(), *[(4, texts[4])] * 99]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    encode = tokenizer.encoding().encode_ordinary
    end_of_text = tokenizer.end_of_text
    ids = {doc_id: [*encode(text or ""), end_of_text] for doc_id, text in texts.items()}

    sequences = packed_batches(spark, str(tmp_path)).collect()
    slots = defaultdict(list)
    for row in sequences:
        chunk = ids[row.doc_key.doc_id][row.token_start :][: row.n_tokens]
        assert row.input_ids == chunk + [end_of_text] * (
            row.padded_length - row.n_tokens
        )
        slots[row.batch_id].append(row.slot)
    assert all(
        batch_slots == list(range(len(batch_slots))) for batch_slots in slots.values()
    )
    assert sum(row.n_tokens for row in sequences) == sum(
        len(ids[doc_id]) for doc_id, _ in rows
    )


def test_batch_plan_is_independent_of_partitioning(spark, tokenizer):
    docs = documents(
        spark, [(n % 40, generate_text(n % 40, 1 + n % 40)) for n in range(100)]
    )
    plans = (
        plan_batches(df, tokenizer, 32, 3, 128) for df in (docs, docs.repartition(5))
    )
    assert collect_rows(next(plans)) == collect_rows(next(plans))


def test_very_long_words_and_whitespace_runs_tokenize_losslessly(spark, tokenizer):
    texts = ["a" * 2_000_000, "Start" + " " * 2_000_000 + "end", "漢字" * 100_000]
    encoded = (
        documents(spark, enumerate(texts)).select(tokenizer.encode("text")).toArrow()
    )
    assert [
        tokenizer.encoding().decode(ids[:-1]) for ids in encoded[0].to_pylist()
    ] == texts


def get_token_ids(tokenizer, texts):
    (tokenized,) = tokenizer._tokenize([pa.array(texts, pa.string())])
    return pa.array(tokenized).to_pylist()


def test_repeated_words_are_encoded_once_across_texts(tokenizer, monkeypatch):
    texts = [f"Page{' some words that recur' * n}" for n in range(1, 100)]
    encoding = tokenizer.encoding()
    spy = Mock(wraps=encoding)
    monkeypatch.setattr(Tokenizer, "encoding", lambda _: spy)
    expected = [
        [*encoding.encode_ordinary(text), tokenizer.end_of_text] for text in texts
    ]
    assert get_token_ids(tokenizer, texts) == expected
    assert (
        "".join(call.args[0] for call in spy.encode_ordinary.call_args_list) == texts[0]
    )


def test_word_is_not_reencoded_when_followed_by_punctuation_or_newline(
    tokenizer, monkeypatch
):
    texts = ["One word", "One word.", "One word,", "One word\nNext", "One word.\nNext"]
    encoding = tokenizer.encoding()
    spy = Mock(wraps=encoding)
    monkeypatch.setattr(Tokenizer, "encoding", lambda _: spy)
    expected = [
        [*encoding.encode_ordinary(text), tokenizer.end_of_text] for text in texts
    ]
    assert get_token_ids(tokenizer, texts) == expected
    encoded = "".join(call.args[0] for call in spy.encode_ordinary.call_args_list)
    assert encoded == "One word.,\nNext"


def test_per_word_encoding_matches_full_text_encoding_for_any_whitespace(
    tokenizer, monkeypatch
):
    monkeypatch.setattr(tokens, "PORTION_BYTES", 1 << 20)
    rng = random.Random(1)
    whitespace = [c for c in map(chr, range(0x3001)) if c.isspace()]
    # The fuzzed texts are synthetic test data.
    parts = [
        *whitespace,
        *" " * 25,
        *"\n\n\n''sté7.«—漢あ😀\0́​",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    fuzzed_texts = [
        "".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)
    ]
    encode = Tokenizer(pattern=PUBLISHED_PATTERN).encoding().encode_ordinary
    for texts in (fuzzed_texts, [None], ["", ""], [" "], ["a\n ", "b", None, " c"]):
        expected = [[*encode(text or ""), tokenizer.end_of_text] for text in texts]
        assert get_token_ids(tokenizer, texts) == expected


def test_custom_pattern_is_applied_to_full_text():
    tokenizer = Tokenizer(pattern=r"\w+ \w+")
    text = "one two three four five"
    expected = [*tokenizer.encoding().encode_ordinary(text), tokenizer.end_of_text]
    assert get_token_ids(tokenizer, [text, None]) == [expected, [tokenizer.end_of_text]]


def test_empty_input_returns_no_batches(spark, tokenizer):
    assert plan_batches(documents(spark, []), tokenizer).collect() == []


def test_rejects_token_budget_below_max_length(spark, tokenizer):
    with pytest.raises(ValueError, match="longest sequence"):
        plan_batches(documents(spark, []), tokenizer, max_length=64, token_budget=63)
