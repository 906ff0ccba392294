"""Build training batches using optimal length bucketing to minimise padding.

Every sequence is padded to the length of its bucket. The bucket lengths that minimise padding are
found by dynamic programming over the sequence length histogram, which has at most `max_length`
entries regardless of corpus size. Planning shuffles only token counts, never texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    monotonically_increasing_id,
    struct,
)

from starloom.llm.corpus import DOC_KEY
from starloom.llm.tokens import Tokenizer
from starloom.operators.numbering import with_row_number
from starloom.operators.skew import (
    SALTS_PER_PARTITION,
    build_hot_group_predicate,
    skew_join,
)
from starloom.runtime import scratch_table, shuffle_partitions

MAX_LENGTH = 2048
NUM_BUCKETS = 16
TOKEN_BUDGET = 65_536


def find_optimal_buckets(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to `buckets` ascending bucket lengths that minimise padding for the histogram."""
    lengths = np.array(sorted(histogram), np.int64)
    if len(lengths) <= buckets:
        return lengths.tolist()
    cum_counts = np.cumulative_sum(
        [histogram[length] for length in lengths], include_initial=True
    )
    # cost[n] is the minimum padded token count for the n shortest lengths with the buckets so far.
    cost = np.append(0, lengths * cum_counts[1:])
    backpointers = []
    for _ in range(buckets - 1):
        cost, starts = _solve_next_bucket(cost, lengths, cum_counts)
        backpointers.append(starts)
    ends = [len(lengths)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends)]


def _solve_next_bucket(
    prev_cost: np.ndarray, lengths: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum cost and optimal start for each possible end of one additional bucket.

    Uses divide and conquer: the optimal start never decreases as the end increases, so each solved
    end narrows the search range on both sides of it.
    """
    min_cost = np.zeros_like(prev_cost)
    starts = np.zeros_like(prev_cost)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        min_end, max_end, min_start, max_start = stack.pop()
        if min_end <= max_end:
            end = (min_end + max_end) // 2
            candidates = np.arange(min_start, min(max_start, end - 1) + 1)
            costs = prev_cost[candidates] + lengths[end - 1] * (
                cum_counts[end] - cum_counts[candidates]
            )
            min_cost[end], starts[end] = costs.min(), candidates[costs.argmin()]
            stack.append((min_end, end - 1, min_start, starts[end]))
            stack.append((end + 1, max_end, starts[end], max_start))
    return min_cost, starts


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = MAX_LENGTH,
    buckets: int = NUM_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sequence, assigned to a batch of at most `token_budget` padded tokens.

    Columns: `doc_key`, the span `token_start` and `n_tokens`, `bucket`, `padded_length`, and
    `batch_id` and `slot`, both contiguous from 0. Only the last batch of a bucket may be partial.

    Long texts are split into sequences of up to `max_length` without truncation. Null or empty text
    yields only the end-of-text token. Every row is packed, including duplicates and rows with null
    ids. Within a bucket, `seed` shuffles the sequences deterministically on any cluster.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "A batch needs at least one bucket and room for the longest sequence"
        )
    token_counts = docs.select(expr(DOC_KEY), tokenizer.count("text").alias("tokens"))
    token_counts = scratch_table(
        token_counts.withColumn("row_id", monotonically_increasing_id())
    )
    # Row numbers give duplicate rows different hashes, so they are shuffled independently.
    sequences = (
        with_row_number(token_counts, ["doc_key", "row_id"])
        .selectExpr(
            "*", f"explode(sequence(0L, tokens - 1, {max_length}L)) AS token_start"
        )
        .selectExpr(
            "doc_key",
            "token_start",
            f"int(least(tokens - token_start, {max_length})) AS n_tokens",
            f"xxhash64(row_no, token_start, {seed}) AS draw",
        )
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    lengths = find_optimal_buckets(histogram, buckets) or [max_length]
    return _assign_batch_slots(sequences, histogram, lengths, token_budget)


def _assign_batch_slots(
    sequences: DataFrame,
    histogram: Mapping[int, int],
    lengths: list[int],
    token_budget: int,
) -> DataFrame:
    """Assign batch ids and slots, using range partitioning to spread large buckets across tasks."""
    sizes = [0] * len(lengths)
    for length, count in histogram.items():
        sizes[bisect_left(lengths, length)] += count
    capacities = [token_budget // length for length in lengths]
    batch_counts = [
        -(-size // capacity) for size, capacity in zip(sizes, capacities, strict=True)
    ]

    def index_by_bucket(values) -> str:
        return f"array({', '.join(map(str, values))})[bucket]"

    cases = (
        f"WHEN n_tokens <= {length} THEN {bucket}"
        for bucket, length in enumerate(lengths)
    )
    bucketed = sequences.selectExpr("*", f"CASE {' '.join(cases)} END AS bucket")
    offset_in_bucket = f"(row_no - 1 - {index_by_bucket(accumulate(sizes, initial=0))})"
    first_batch = index_by_bucket(accumulate(batch_counts, initial=0))
    return with_row_number(
        bucketed, ["bucket", "draw", "doc_key", "token_start"]
    ).selectExpr(
        "doc_key",
        "token_start",
        "n_tokens",
        "bucket",
        f"{index_by_bucket(lengths)} AS padded_length",
        f"{first_batch} + {offset_in_bucket} div {index_by_bucket(capacities)} AS batch_id",
        f"int({offset_in_bucket} % {index_by_bucket(capacities)}) AS slot",
    )


def pack_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Plan batches and return the output of `build_token_sequences` with a `doc_id` column."""
    sequences = build_token_sequences(docs, plan_batches(docs, tokenizer), tokenizer)
    return sequences.selectExpr("doc_key.doc_id", "*")


def build_token_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return the rows of `plan` with `input_ids`, partitioned by batch and sorted by `slot`.

    Rows are padded with the end-of-text token. Each document is tokenized once, however often it is
    packed. Only documents too large for one task are salted across several, which each tokenize it.
    """
    is_hot = build_hot_group_predicate(plan, ["doc_key"])
    num_salts = SALTS_PER_PARTITION * shuffle_partitions(plan.sparkSession)
    salt = expr(
        f"IF({is_hot or 'false'}, pmod(hash(batch_id, slot), {num_salts}), 0) AS part"
    )
    doc_plans = plan.groupBy("doc_key", salt).agg(
        collect_list(struct(plan.columns)).alias("rows")
    )
    # Join key types must match, including nullability, or the join shuffles the texts again.
    doc_key = expr(DOC_KEY).cast(plan.schema["doc_key"].dataType).alias("doc_key")
    texts = docs.select(doc_key, "text").dropDuplicates(["doc_key"])
    if is_hot:
        joined = skew_join(
            doc_plans, texts, "doc_key", "inner", keys_from=plan, spread_by="part"
        )
    else:
        joined = doc_plans.join(texts, "doc_key")
    padded_ids = (
        f"concat(ids, array_repeat({tokenizer.end_of_text}, padded_length - n_tokens))"
    )
    return (
        joined.select("rows", tokenizer.encode("text").alias("ids"))
        .selectExpr("inline(rows)", "ids")
        .selectExpr(*plan.columns, "slice(ids, token_start + 1, n_tokens) AS ids")
        .repartition("batch_id")
        .sortWithinPartitions("batch_id", "slot")
        .selectExpr(*plan.columns, f"{padded_ids} AS input_ids")
    )


def stack_batches(sequences: DataFrame) -> DataFrame:
    """Stack sequences by `batch_id` into an `input_ids` matrix with their unpadded `lengths`."""
    return (
        sequences.groupBy("batch_id")
        .agg(
            expr("sort_array(collect_list(struct(slot, n_tokens, input_ids))) AS rows")
        )
        .selectExpr(
            "batch_id", "rows.input_ids AS input_ids", "rows.n_tokens AS lengths"
        )
    )


def build_token_batches(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build the batches in `plan`, returning one row per batch as in `stack_batches`."""
    return stack_batches(build_token_sequences(docs, plan, tokenizer))
