"""Exact quantiles for columns of any size.

Spark's exact `percentile` collects every distinct value in one task. This module uses a histogram
to locate the bin containing a target rank, then refines that bin until it holds a single value.
Each pass aggregates on the map side into a bounded number of bins and collects only the
requested ones. Two or three passes are typical.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tenura.functions.expressions import with_expressions, double, to_aliased_columns

QUARTILES = (0.25, 0.5, 0.75)

# The first pass needs no bounds: fewer than 200,000 logarithmic bins cover all doubles.
CELLS_PER_LOG_UNIT = 128
REFINEMENT_CELLS = 1 << 17


class _ValueRange(NamedTuple):
    """An inclusive range of values in one column; unbounded if `low` and `high` are None."""

    column: str
    low: float | None = None
    high: float | None = None

    def cell(self) -> str:
        """Return a bin index expression that is non-decreasing in the value and null outside the range."""
        value = f"double({self.column})"
        if self.low is None:
            scaled = f"signum({value}) * log1p(abs({value})) * {CELLS_PER_LOG_UNIT}"
            return f"if(isnan({value}), NULL, floor({scaled}))"
        low, high = double(self.low), double(self.high)
        scaled = (
            f"({value} - {low}) / {double(self.high - self.low)} * {REFINEMENT_CELLS}"
        )
        return f"if({value} >= {low} AND {value} <= {high}, floor({scaled}), NULL)"


class _Search(NamedTuple):
    """A search for the value at a zero-based rank within a value range."""

    span: _ValueRange
    rank: int

    def narrowed(self, bins: Sequence[Row]) -> "_Search":
        """Return this search narrowed to the bin that contains its rank."""
        [target_bin] = [
            row for row in bins if row.start <= self.rank < row.start + row.size
        ]
        return _Search(
            _ValueRange(self.span.column, target_bin.low, target_bin.high),
            self.rank - target_bin.start,
        )


def _find_candidate_cells(
    df: DataFrame, weight: str, positions: Mapping[_ValueRange, Sequence[str]]
) -> dict[_ValueRange, list[Row]]:
    """Return each range's bins within one rank of each position. Positions may use the range's `total`."""
    ranges = list(positions)
    stack_args = ", ".join(
        f"{i}, {value_range.cell()}, double({value_range.column})"
        for i, value_range in enumerate(ranges)
    )
    histograms_df = (
        df.selectExpr(
            f"stack({len(ranges)}, {stack_args}) AS (span_no, cell, value)",
            f"{weight} AS n",
        )
        .filter("cell IS NOT NULL")
        .groupBy("span_no", "cell")
        .agg(*to_aliased_columns(low="min(value)", high="max(value)", size="sum(n)"))
    )
    cumulative_df = with_expressions(
        histograms_df,
        start="sum(size) OVER (PARTITION BY span_no ORDER BY cell) - size",
        total="sum(size) OVER (PARTITION BY span_no)",
    )
    predicates = (
        f"span_no = {i} AND start <= {pos} + 1 AND start + size >= {pos}"
        for i, value_range in enumerate(ranges)
        for pos in positions[value_range]
    )
    bins = defaultdict(list)
    for row in cumulative_df.filter(" OR ".join(predicates)).collect():
        bins[ranges[row.span_no]].append(row)
    return dict(bins)


def _refine_searches(
    df: DataFrame, weight: str, searches: dict[tuple, _Search]
) -> dict[tuple, float]:
    """Refine all searches in shared passes until each converges to a single value."""
    while unresolved := {
        search for search in searches.values() if search.span.low < search.span.high
    }:
        ranks = defaultdict(list)
        for value_range, rank in sorted(unresolved):
            ranks[value_range].append(f"{rank}L")
        bins = _find_candidate_cells(df, weight, ranks)
        searches = {
            key: search.narrowed(bins[search.span]) if search in unresolved else search
            for key, search in searches.items()
        }
    return {key: search.span.low for key, search in searches.items()}


def _interpolate(low: float, high: float, weight: Fraction) -> float:
    if low == high:
        return low
    if math.isinf(low) or math.isinf(high):
        return low if math.isinf(low) else high
    return float(Fraction(low) + (Fraction(high) - Fraction(low)) * weight)


def between_ranks(probability: Fraction, size: int) -> Fraction:
    """Return the zero-based position of a linearly interpolated quantile."""
    return probability * (size - 1)


def nearest_rank(probability: Fraction, size: int) -> Fraction:
    """Return the position of the smallest value whose cumulative share is at least `probability`."""
    return Fraction(max(math.ceil(probability * size) - 1, 0))


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    weight: str = "1",
    position: Callable[[Fraction, int], Fraction] = between_ranks,
) -> dict[str, list[float | None]]:
    """Compute quantiles per column using `between_ranks` or `nearest_rank`; None for empty columns.

    Null and NaN are ignored. Each row counts `weight` times. The DataFrame is read once per pass and
    must return the same rows each time, so materialize it first unless it is a plain scan.
    """
    if not probabilities or not all(
        0 <= probability <= 1 for probability in probabilities
    ):
        raise ValueError("quantiles need fractions between 0 and 1")
    approx_positions = [
        f"{double(probability)} * (total - 1)" for probability in probabilities
    ]
    initial_bins = _find_candidate_cells(
        df, weight, {_ValueRange(name): approx_positions for name in columns}
    )
    positions = {
        (value_range.column, probability): position(
            Fraction(str(probability)), bins[0].total
        )
        for value_range, bins in initial_bins.items()
        for probability in probabilities
    }
    searches = {
        (name, rank): _Search(_ValueRange(name), rank).narrowed(
            initial_bins[_ValueRange(name)]
        )
        for (name, _), pos in positions.items()
        for rank in (math.floor(pos), math.ceil(pos))
    }
    values = _refine_searches(df, weight, searches)
    quantiles = {
        (name, probability): _interpolate(
            values[name, math.floor(pos)], values[name, math.ceil(pos)], pos % 1
        )
        for (name, probability), pos in positions.items()
    }
    return {
        name: [quantiles.get((name, probability)) for probability in probabilities]
        for name in columns
    }


def exact_medians(
    df: DataFrame, columns: Sequence[str], weight: str = "1"
) -> dict[str, float | None]:
    """Compute the exact median per column, averaging the two middle values for an even count."""
    return {
        name: quantiles[0]
        for name, quantiles in exact_quantiles(df, columns, [0.5], weight).items()
    }
