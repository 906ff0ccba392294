"""Global row numbers and running sums, without moving the table into a single partition.

Rows are range-partitioned by the sort order, which must have no ties. A row's running total is the
total of all preceding partitions plus its running total within its own. Only one value per shuffle
partition is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import MAX_PREC, localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starloom.runtime import checkpoint

Order = Sequence[Column | str]

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
ROW_BITS = 33


def with_row_number(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a global `row_no`, starting at 1."""
    return _number_rows_by_range(df, order_by).drop("range_no")


def with_running_sum(df: DataFrame, order_by: Order, column: str) -> DataFrame:
    """Add `row_no` and the inclusive `running_sum` of `column`, which must not contain nulls."""
    numbered = _number_rows_by_range(df, order_by)
    partition_sum_expr = f"sum({column}) OVER (PARTITION BY range_no ORDER BY row_no)"
    running_sum_expr = (
        f"{_range_offset_expr(numbered, column)} + {partition_sum_expr} AS running_sum"
    )
    return numbered.selectExpr("* EXCEPT (range_no)", running_sum_expr)


def assign_surrogate_keys(
    new_rows: DataFrame,
    order_by: Order,
    existing: DataFrame | None = None,
    max_issued_key: int = 0,
) -> DataFrame:
    """Add a gapless `surrogate_key`, starting after `max_issued_key` and all existing keys.

    Keys follow `order_by`, so they are deterministic across reruns regardless of partitioning.
    """
    max_existing_key = (
        0
        if existing is None
        else existing.selectExpr("max(surrogate_key)").first()[0] or 0
    )
    numbered = with_row_number(new_rows, order_by)
    return numbered.selectExpr(
        f"row_no + {max(max_existing_key, max_issued_key)} surrogate_key",
        *new_rows.columns,
    )


def _number_rows_by_range(df: DataFrame, order_by: Order) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep them stable for all later steps.
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            f"(monotonically_increasing_id() & {2**ROW_BITS - 1}) + 1 AS row_in_range",
        )
    )
    row_no_expr = f"{_range_offset_expr(partitioned, '1')} + row_in_range AS row_no"
    return partitioned.selectExpr("* EXCEPT (row_in_range)", row_no_expr)


def _range_offset_expr(partitioned: DataFrame, value_expr: str) -> str:
    """Build an expression for the sum of `value_expr` over all preceding range partitions."""
    sums_by_range = dict(
        partitioned.groupBy("range_no").agg(expr(f"sum({value_expr})")).collect()
    )
    ordered_sums = (
        sums_by_range.get(range_no, 0)
        for range_no in range(max(sums_by_range, default=0))
    )
    with localcontext(prec=MAX_PREC):
        return f"array({', '.join(map(str, accumulate(ordered_sums, initial=0)))})[range_no]"
