"""Summary reports computed from a large table in a single pass."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.expressions import (
    Expressions,
    with_expressions,
    literal,
    to_aliased_columns,
    constant_at,
    array_of_structs,
)
from tenura.sources.literals import create_dataframe
from tenura.sources.scratch import materialize

# Per-task sketches are merged in two stages: within this many buckets, then across buckets.
SKETCH_MERGE_GROUPS = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label: str, /, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames, adding a leading column with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label}", "*") for name, df in dfs.items()
    )


def cross_join_all(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned_df = union_all(single_row_dfs)
    return unioned_df.agg(
        *to_aliased_columns(**{name: f"max({name})" for name in unioned_df.columns})
    )


def explode_rows(
    df: DataFrame, id_columns: Sequence[str], row_exprs: Iterable[Expressions]
) -> DataFrame:
    """Explode each row into one row per entry in `row_exprs`, repeating the `id_columns`."""
    return df.selectExpr(*id_columns, f"inline({array_of_structs(row_exprs)})")


def summary_rows(
    df: DataFrame, row_exprs: Iterable[Expressions], keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per key and `row_exprs` entry. Without keys, even empty input yields rows."""
    return (
        df.groupBy(*keys)
        .agg(*to_aliased_columns(lines=array_of_structs(row_exprs)))
        .select(*keys, F.inline("lines"))
    )


def partial_aggregates(
    df: DataFrame, num_buckets: int, keys: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Aggregate by key and bucket of input partitions, so no single task merges all sketches."""
    bucketed_df = with_expressions(df, lane=f"spark_partition_id() % {num_buckets}")
    return (
        bucketed_df.groupBy(*keys, "lane")
        .agg(*to_aliased_columns(**aggregates))
        .drop("lane")
    )


def summary_reports(
    df: DataFrame, /, **reports: Iterable[Expressions]
) -> dict[str, DataFrame]:
    """Eagerly compute several `summary_rows` reports in a single pass."""
    aggregates = to_aliased_columns(
        **{name: array_of_structs(row_exprs) for name, row_exprs in reports.items()}
    )
    aggregated_df = materialize(df.agg(*aggregates))
    return {name: aggregated_df.select(F.inline(name)) for name in reports}


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both values are non-null.

    The correlation is null where either column is constant on those rows.
    """
    # Append an all-null row so every pair appears in the result, even for empty input.
    padded_df = df.union(
        create_dataframe(df.sparkSession, [[None] * len(df.columns)], df.schema)
    )
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    values_df = padded_df.select(
        *to_aliased_columns(
            values=f"array({', '.join(f'double({name})' for name in columns)})"
        )
    )
    # The pairs are literals, so the generated code stays small enough to compile for any number of pairs.
    row_exprs = (
        {
            "pair": literal(index),
            "a": literal(columns.index(a)),
            "b": literal(columns.index(b)),
        }
        for index, (a, b) in enumerate(pairs)
    )
    pairs_df = explode_rows(values_df, ["values"], row_exprs).selectExpr(
        "pair", "values[a] AS x", "values[b] AS y"
    )
    observations_df = with_expressions(
        pairs_df, x="if(y IS NULL, NULL, x)", y="if(x IS NULL, NULL, y)"
    )
    stats_df = observations_df.groupBy("pair").agg(
        *to_aliased_columns(
            feature_a=constant_at((a for a, _ in pairs), "pair"),
            feature_b=constant_at((b for _, b in pairs), "pair"),
            complete_rows="count(x)",
            varies="min(x) < max(x) AND min(y) < max(y)",
            pearson="try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))",
        )
    )
    # Floating-point error can leave a perfect correlation slightly off 1 or -1.
    clamped_pearson = (
        "if(feature_a = feature_b OR abs(pearson) > 1, sign(pearson), pearson)"
    )
    return with_expressions(
        stats_df, correlation=f"if(varies, {clamped_pearson}, NULL)"
    ).drop("pair", "varies", "pearson")
