"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is the mean number of copies per document needed to reach its target share.
Each document's copy count is drawn from a Poisson distribution with that mean. The draw is derived
from a hash of the document, so results are deterministic across task retries and reruns.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import isfinite

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from starloom.llm.corpus import key_by_document, deterministic_uniform
from starloom.operators.skew import skew_join
from starloom.runtime import scratch_table, shuffle_partitions, create_small_df

TEMPERATURE = 2.0
# Maximum number of copies of a row generated by one task.
COPIES_PER_BLOCK = 1024


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
    size: str = "1",
) -> DataFrame:
    """Return the `size`, `target_weight` and required sampling `rate` of each `source`.

    `weights` are normalised to sum to 1 over sources with a positive size, and sources without a
    weight get a rate of 0. The default weight is the source's size raised to 1 / `temperature`,
    which balances large and small sources. The resampled corpus is `epochs` times as large as
    `docs`. Rows are measured by the SQL expression `size`, such as a token count; null counts as 0.
    A null source is treated as its own source, and duplicate rows are all counted.
    """
    if not all(
        isfinite(value) and value >= 0 for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    if not temperature > 0:
        raise ValueError("The temperature must be positive")
    sizes = (
        docs.selectExpr("struct(string(source) AS source) AS origin", f"{size} AS size")
        .groupBy("origin")
        .agg(expr("double(sum(greatest(size, 0))) AS size"))
    )
    if weights is None:
        weighted = sizes.selectExpr("*", f"pow(size, {1 / temperature}D) AS weight")
    else:
        weights_df = create_small_df(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
        weighted = sizes.join(
            weights_df.selectExpr("struct(source) origin", "weight"), "origin", "left"
        )
    weight_expr = "IF(size > 0, nvl(weight, 0), 0) AS weight"
    weighted = scratch_table(weighted.selectExpr("origin.source", "size", weight_expr))

    total_size, total_weight = weighted.selectExpr("sum(size)", "sum(weight)").first()
    if total_size and not total_weight:
        raise ValueError("No source of the documents has a positive weight")
    target = col("weight") / (total_weight or 1.0)
    rate = when(col("size") > 0, target * epochs * total_size / col("size")).otherwise(
        0.0
    )
    return weighted.select(
        "source", "size", target.alias("target_weight"), rate.alias("rate")
    )


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return resampled rows as `doc`, with `rate` and zero-based `copy`, sorted by `shuffle_key`.

    All columns are copied unchanged, including null, empty and long texts. Duplicate rows each get
    the same number of copies, and rows without an id are sampled by their text. Sort ties are
    broken by `doc_key` and `copy`. Empty input produces empty output.
    """
    cdfs = scratch_table(_build_poisson_cdfs(rates))
    keyed_docs = key_by_document(docs).selectExpr(
        "*", "struct(string(doc.source) AS source) AS origin"
    )
    # Keep `doc` last before each explode, or Spark resolves its fields incorrectly when pruning.
    blocks = (
        skew_join(keyed_docs, cdfs, "origin", "inner", spread_by="doc_key")
        .selectExpr("*", f"{deterministic_uniform('doc_key', seed)} AS draw")
        .selectExpr(
            "doc_key",
            "rate",
            "fewest + size(filter(cdf, p -> p <= draw)) copies",
            "doc",
        )
        .filter("copies > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {COPIES_PER_BLOCK}L)) AS start"
        )
    )
    if not cdfs.filter(f"rate > {COPIES_PER_BLOCK}").isEmpty():
        blocks = blocks.repartition(
            shuffle_partitions(docs.sparkSession), "doc_key", "start"
        )
    copy_indices = f"sequence(start, least(start + {COPIES_PER_BLOCK}, copies) - 1)"
    return (
        blocks.select("doc_key", "rate", "copies", "start", "doc")
        .selectExpr("doc_key", "doc", "rate", f"explode({copy_indices}) AS copy")
        .selectExpr("*", f"xxhash64(doc_key, {seed}, copy) AS shuffle_key")
        .orderBy("shuffle_key", "doc_key", "copy")
        .drop("doc_key")
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Return the Poisson `cdf` of each source's copy count, starting at the count `fewest`.

    The CDF covers all counts whose probability a 53-bit uniform draw can resolve. Probability
    masses are computed in log space, relative to the first, to avoid underflow at high rates.
    """
    half_width = "9 * sqrt(rate)"
    window = "OVER (PARTITION BY source ORDER BY copies)"
    return (
        rates.filter("rate > 0")
        .selectExpr(
            "source", "rate", f"greatest(floor(rate - {half_width}), 0) AS fewest"
        )
        .selectExpr(
            "*", f"explode(sequence(fewest, ceil(rate + {half_width}) + 12)) AS copies"
        )
        .selectExpr(
            "*", f"exp(sum(IF(copies = fewest, 0, ln(rate / copies))) {window}) AS mass"
        )
        .selectExpr(
            "*", f"sum(mass) {window} / sum(mass) OVER (PARTITION BY source) AS p"
        )
        .groupBy("source", "rate", "fewest")
        .agg(expr("sort_array(collect_list(p)) AS cdf"))
        .selectExpr("struct(source) AS origin", "rate", "fewest", "cdf")
    )
