"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated before the
search, so exact duplicates add no search cost.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from starloom.llm.corpus import DOC_KEY, key_by_document
from starloom.llm.texts import STRETCH, text_udf
from starloom.llm.vantage import BITS, SHARD_SIZE, find_hamming_edges
from starloom.operators.components import connected_components
from starloom.operators.skew import (
    build_hot_group_predicate,
    skew_join,
    with_group_aggregates,
)
from starloom.runtime import scratch_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_FIRST_DOC_KEY_EXPR = "min_by(doc_key, struct(doc_key.doc_id IS NULL, doc_key))"


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash as the bitwise strict majority of a text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than one shingle
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    return text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(text)


def _compute_fingerprints(shingle_words: int, texts: pa.StringArray) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), BITS), bool)
    for row_idx, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shifted_words = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), STRETCH):
            bits = np.unpackbits(hashes[start : start + STRETCH].view(np.uint8))
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
        fingerprint_bits[row_idx] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return `doc_key`, `fingerprint` and `first` (the group's canonical key) for each row of `docs`.

    Groups are connected components of fingerprints linked by a Hamming distance of at most
    `max_distance`. The canonical document has the smallest doc_id, with nulls last and ties broken
    by text hash. Null, empty and blank texts share fingerprint 0, which is matched like any other.
    Long texts are not truncated, duplicate rows get the same result, and other columns are ignored.
    Empty input returns no rows.
    """
    fingerprints_df = docs.select(
        expr(DOC_KEY), simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints_df = scratch_table(fingerprints_df)
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        expr(f"{_FIRST_DOC_KEY_EXPR} AS doc_key")
    )
    distinct_df = scratch_table(distinct_df)

    edges_df = find_hamming_edges(
        distinct_df.select("fingerprint"), max_distance, shard_size
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "component")
    members_df = distinct_df.join(components_df, "fingerprint", "left").selectExpr(
        "fingerprint", "doc_key", "nvl(component, fingerprint) AS component"
    )
    canonical_df = with_group_aggregates(
        members_df, ["component"], {"first": _FIRST_DOC_KEY_EXPR}
    )
    canonical_df = scratch_table(canonical_df.select("fingerprint", "first"))
    return skew_join(fingerprints_df, canonical_df, "fingerprint").select(
        "doc_key", "fingerprint", "first"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, with all columns of `docs`.

    If several rows match the group's canonical document, the remaining columns break the tie.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_df = groups_df.filter("doc_key = first").select("doc_key").distinct()
    keyed_df = key_by_document(docs)
    if is_hot := build_hot_group_predicate(docs, ["doc_id"]):
        keyed_df = key_by_document(docs.filter(f"NOT {is_hot}")).union(
            _deduplicate_by_doc_key(key_by_document(docs.filter(is_hot)))
        )
    # The join key of `canonical_df` needs no cast, so the window can reuse its partitioning.
    return _deduplicate_by_doc_key(canonical_df.join(keyed_df, "doc_key")).select(
        "doc.*"
    )


def _deduplicate_by_doc_key(df: DataFrame) -> DataFrame:
    """Keep one row per `doc_key`. If a shuffle is needed, each task deduplicates locally first."""
    window = Window.partitionBy("doc_key").orderBy(
        col("doc").dropFields("text").cast("string")
    )
    return (
        df.withColumn("place", row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )
