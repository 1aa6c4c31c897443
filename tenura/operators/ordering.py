"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned into consecutive slices. Each slice computes its own running totals and
adds the total of all preceding slices, taken from an offsets table with one row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.expressions import (
    Expressions,
    with_expressions,
    to_aliased_columns,
)
from tenura.sources.scratch import materialize

SLICE_COLUMN = "slice_no"


def running_totals_from_slices(
    sliced_df: DataFrame,
    order: Sequence[Column],
    totals: Expressions,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute `running_totals` for rows that already have a `slice_no` ascending in sort order."""
    keys = [*within, SLICE_COLUMN]
    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy(*keys)
        .agg(
            *to_aliased_columns(
                **{name: f"sum({amount})" for name, amount in totals.items()}
            )
        )
        .select(
            *keys,
            *(
                F.sum(name).over(preceding_window).alias(f"{name}_before")
                for name in totals
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_final") for name in totals),
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.expr(f"coalesce({name}_before, 0)")
        + F.sum(F.expr(amount)).over(cumulative_window)
        for name, amount in totals.items()
    }
    # Without a hint, Spark broadcasts the narrower side, which may be the data rather than the offsets.
    totals_df = sliced_df.join(offsets_df.hint("shuffle_hash"), keys).withColumns(
        running_sums
    )
    return totals_df.drop(SLICE_COLUMN, *(f"{name}_before" for name in totals))


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    totals: Expressions,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive running sums over a total ordering, with each final total as `<name>_final`.

    The sums restart for each `within` key, which must not be null.
    """
    partitioned_df = df.repartitionByRange(*within, *order)
    # Range boundaries are sampled, so materialize to keep them stable across both reads of the slices.
    sliced_df = materialize(
        with_expressions(partitioned_df, **{SLICE_COLUMN: "spark_partition_id()"})
    )
    return running_totals_from_slices(sliced_df, order, totals, within)


def add_row_numbers(
    df: DataFrame, order: Sequence[Column], rank_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, over a total ordering."""
    return running_totals(df, order, {rank_column: "1L"}, within).drop(
        f"{rank_column}_final"
    )
