"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

Duplicate detection shuffles only line hashes and produces a compressed bitmap of the lines to keep
in each document. The bitmaps can be stored and applied whenever the texts are next read. Everything
runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from starloom.llm.corpus import DOC_KEY, TEXT_EXPR, ascii_lower, join_by_document
from starloom.operators.skew import build_hot_group_predicate
from starloom.runtime import scratch_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_WHITE_SPACE = r"' \t\n\u000B\u000C\r'"


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return `doc_key`, `n_lines`, `n_dropped` and a run-length encoded `keep` bitmap per document.

    `keep` lists the zero-based `first` and `last` position of each run of retained lines. Lines are
    compared after trimming ASCII whitespace and lowercasing A to Z. A line of at least `min_chars`
    found in at least `min_documents` is kept only in the document with the largest doc_id, which
    retains all its occurrences. Null ids rank lowest, and the text's hash breaks ties.

    Null or empty text counts as one empty line, and long texts are not truncated. Duplicate rows
    count as one document. Other columns are ignored, and empty input produces empty output.
    """
    stripped = (
        rf"transform(split({TEXT_EXPR}, '\n'), line -> btrim(line, {_WHITE_SPACE}))"
    )
    digest = f"unhex(left(sha2({ascii_lower('line')}, 256), 32))"
    hashes = f"transform({stripped}, line -> IF(length(line) >= {min_chars}, {digest}, NULL))"
    hashed = docs.selectExpr(DOC_KEY, f"{hashes} AS hashes")
    hashed = scratch_table(hashed.selectExpr("*", "size(hashes) AS n_lines"))

    lines = hashed.selectExpr("doc_key", "posexplode(hashes) AS (position, line_hash)")
    duplicate_lines = _find_duplicate_lines(
        lines.filter("line_hash IS NOT NULL"), min_documents
    )
    keep_runs = """zip_with(
        array_prepend(dropped, -1),
        array_append(dropped, n_lines),
        (before, after) -> named_struct('first', before + 1, 'last', after - 1))"""
    return (
        hashed.select("doc_key", "n_lines")
        .unionByName(duplicate_lines, allowMissingColumns=True)
        .groupBy("doc_key")
        .agg(
            expr("max(n_lines) AS n_lines"),
            expr("sort_array(collect_set(position)) AS dropped"),
        )
        .selectExpr(
            "doc_key",
            "bigint(n_lines) AS n_lines",
            "bigint(size(dropped)) AS n_dropped",
            f"filter({keep_runs}, run -> run.first <= run.last) AS keep",
        )
    )


def _find_duplicate_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the `doc_key` and `position` of each line to drop.

    Hot hashes that would skew a range partition bypass the range shuffle. There are at most a few
    per partition, so the documents that retain them are found by aggregation and broadcast.
    """
    is_hot = build_hot_group_predicate(lines, ["line_hash"])
    if not is_hot:
        return _find_later_occurrences(lines, min_documents)
    hot_lines = lines.filter(is_hot)
    owners = (
        hot_lines.groupBy("line_hash")
        .agg(
            expr("max(doc_key) AS owner"), expr("count(DISTINCT doc_key) AS documents")
        )
        .filter(f"documents >= {min_documents}")
    )
    return (
        hot_lines.join(broadcast(owners), "line_hash")
        .filter("doc_key <> owner")
        .select("doc_key", "position")
        .union(_find_later_occurrences(lines.filter(f"NOT {is_hot}"), min_documents))
    )


def _find_later_occurrences(lines: DataFrame, min_documents: int) -> DataFrame:
    """Find lines to drop by range-partitioning on hash and sorting the retained document first.

    Both window functions reuse the same shuffle and sort.
    """
    window_spec = "PARTITION BY line_hash ORDER BY doc_key DESC"
    return (
        lines.repartitionByRange("line_hash")
        .sortWithinPartitions("line_hash", desc("doc_key"), "position")
        .selectExpr("*", f"dense_rank() OVER ({window_spec}) AS place")
        .selectExpr("*", "max(place) OVER (PARTITION BY line_hash) AS documents")
        .filter(f"place > 1 AND documents >= {min_documents}")
        .select("doc_key", "position")
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row of `docs` as a `doc` struct, with `n_lines`, `n_dropped` and `kept_text`.

    Text with no dropped lines or no bitmap is unchanged, even if null. Text with all its lines
    dropped becomes an empty string.
    """
    positions = "flatten(transform(keep, run -> sequence(run.first, run.last)))"
    kept_lines = f"transform({positions}, position -> lines[position])"
    # Bind the lines to a lambda argument to avoid splitting the text again for each position.
    kept_text = rf"array_join(transform(array(split(doc.text, '\n')), lines -> {kept_lines})[0], '\n')"
    return join_by_document(docs, bitmaps, "left").selectExpr(
        "doc",
        "n_lines",
        "n_dropped",
        f"IF(n_dropped > 0, {kept_text}, doc.text) AS kept_text",
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return all rows and columns of `docs`, with `text` deduplicated by `build_keep_bitmaps`."""
    deduplicated = apply_keep_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars, min_documents)
    )
    updated_doc = col("doc").withField("text", col("kept_text"))
    return deduplicated.select(updated_doc.alias("doc")).select("doc.*")
