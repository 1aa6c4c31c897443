"""Distribution profiles for numeric and date columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenura.functions.expressions import Expressions, with_expressions, double, literal
from tenura.functions.numbers import zero_if_null, percent, read_number
from tenura.operators.cleaning import clean_text, map_columns
from tenura.operators.quantiles import QUARTILES, exact_quantiles
from tenura.operators.summaries import (
    SKETCH_MERGE_GROUPS,
    partial_aggregates,
    summary_rows,
)
from tenura.plans.staging import EARLIEST_DATE
from tenura.settings import DEFAULTS, Settings
from tenura.sources.scratch import materialize

IQR_MULTIPLIER = 1.5
# Each merge group's sketch has a relative rank error of 1 / SKETCH_ACCURACY and is emitted as
# SKETCH_POINTS evenly spaced quantiles. The combined rank error is below 0.1% of the value count.
SKETCH_ACCURACY, SKETCH_POINTS = 4000, 2000


def parse_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given raw columns and parse them as numbers."""
    return map_columns(clean_text(df.select(*columns), columns), columns, read_number)


def outlier_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact summary statistics, quartiles and IQR outlier counts for raw numeric columns."""
    parsed = materialize(parse_numeric_columns(df, columns))
    quartiles = exact_quantiles(parsed, columns, QUARTILES)

    def build_metrics(name: str) -> Expressions:
        q1, median, q3 = map(double, quartiles[name])
        margin = f"{double(IQR_MULTIPLIER)} * ({q3} - {q1})"
        lower = f"{q1} - {margin}"
        upper = f"{q3} + {margin}"
        outlier_count = f"count_if({name} < {lower} OR {name} > {upper})"
        return {
            "column_name": literal(name),
            "value_count": f"count({name})",
            "mean_value": f"avg({name})",
            "std_value": f"stddev_samp({name})",
            "min_value": f"min({name})",
            "q1": q1,
            "median_value": median,
            "q3": q3,
            "max_value": f"max({name})",
            "lower_fence": lower,
            "upper_fence": upper,
            "outliers": outlier_count,
            "outlier_pct": percent(outlier_count, f"count({name})"),
        }

    return summary_rows(parsed, map(build_metrics, columns))


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    num_groups: int = SKETCH_MERGE_GROUPS,
) -> DataFrame:
    """Estimate quantiles of raw numeric columns in one pass, with one sketch per column and task."""
    fractions = ", ".join(
        double(point / SKETCH_POINTS) for point in range(1, SKETCH_POINTS + 1)
    )
    unpivoted = parse_numeric_columns(df, columns).unpivot(
        [], list(columns), "column_name", "number"
    )
    sketches = partial_aggregates(
        unpivoted,
        num_groups,
        ["column_name"],
        size="count(number)",
        points=f"percentile_approx(number, array({fractions}), {SKETCH_ACCURACY})",
    )
    ranked = with_expressions(
        sketches.selectExpr("column_name", "size", "explode(points) AS number"),
        reached="sum(size) OVER (PARTITION BY column_name ORDER BY number)",
        whole="sum(size) OVER (PARTITION BY column_name)",
    )

    def build_metrics(name: str, percentile: int) -> Expressions:
        column_filter = f"column_name = {literal(name)}"
        return {
            "column_name": literal(name),
            "percent_point": literal(percentile),
            "value_count": zero_if_null(
                f"max(whole DIV {SKETCH_POINTS}) FILTER (WHERE {column_filter})"
            ),
            "approx_value": f"min(number) FILTER (WHERE {column_filter} AND reached >= whole * {double(percentile / 100)})",
        }

    return summary_rows(
        ranked,
        (
            build_metrics(name, percentile)
            for name in columns
            for percentile in percentiles
        ),
    )


def with_date_numbers(cleaned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `<name>_number` column for each trimmed raw date, parsed as a YYYYMMDD number."""
    return with_expressions(
        cleaned, **{f"{name}_number": read_number(name) for name in columns}
    )


def implausible_dates(name: str, settings: Settings = DEFAULTS) -> Expressions:
    """Return aggregate expressions that count out-of-range dates in `with_date_numbers` output."""
    return {
        "before_1900": f"count_if({name}_number < {EARLIEST_DATE.year}0000)",
        "future_values": f"count_if({name}_number >= {settings.extraction_date.year + 1}0000)",
    }


def profile_raw_dates(
    df: DataFrame, columns: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile raw dates as YYYYMMDD numbers, counting negative, pre-1900 and future values."""
    parsed = with_date_numbers(clean_text(df, columns), columns)

    def build_metrics(name: str) -> Expressions:
        numeric_column = f"{name}_number"
        return {
            "column_name": literal(name),
            "missing_values": f"count(*) - count({name})",
            "non_numeric": f"count({name}) - count({numeric_column})",
            "minimum": f"min({numeric_column})",
            "maximum": f"max({numeric_column})",
            "negative_values": f"count_if({numeric_column} < 0)",
            **implausible_dates(name, settings),
        }

    return summary_rows(parsed, map(build_metrics, columns))


def date_ranges(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count, null count and range of each typed date column."""
    row_exprs = (
        {
            "column_name": literal(name),
            "known_values": f"count({name})",
            "missing_values": f"count(*) - count({name})",
            "earliest": f"min({name})",
            "latest": f"max({name})",
        }
        for name in columns
    )
    return summary_rows(staged, row_exprs)
