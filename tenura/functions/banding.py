"""Binning of numeric values into ordered, labelled bands."""

from collections.abc import Sequence
from dataclasses import dataclass

from tenura.functions.expressions import Scalar, double, case_when, literal


@dataclass(frozen=True)
class Bands:
    """Ascending bands separated by `edges`. Null, NaN and out-of-range values map to null.

    Duplicate edges, which can occur with quantiles, are allowed and produce empty bands.

    Attributes:
        labels: one label per band, `len(edges) + 1` in total.
        edges: boundaries between adjacent bands.
        edge_goes_up: if true, a value equal to an edge falls in the upper band (left-closed intervals).
        at_least: inclusive lower bound of the valid range.
        above: exclusive lower bound of the valid range.
        at_most: inclusive upper bound of the valid range.
    """

    labels: Sequence[Scalar]
    edges: Sequence[float]
    edge_goes_up: bool = False
    at_least: float | None = None
    above: float | None = None
    at_most: float | None = None

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError("bands need exactly one label more than they have edges")
        if list(self.edges) != sorted(self.edges):
            raise ValueError("band edges must ascend")

    def label(self, value: str) -> str:
        """Return an expression that maps a numeric value to its band label."""
        bounds = (("<", self.at_least), ("<=", self.above), (">", self.at_most))
        invalid_conditions = [f"{value} IS NULL", f"isnan({value})"]
        invalid_conditions += [
            f"{value} {op} {double(bound)}" for op, bound in bounds if bound is not None
        ]
        edge_op = "<" if self.edge_goes_up else "<="
        band_cases = [
            (f"{value} {edge_op} {double(edge)}", label)
            for edge, label in zip(self.edges, self.labels)
        ]
        return case_when(
            [(" OR ".join(invalid_conditions), None), *band_cases], self.labels[-1]
        )

    def position(self, label: str) -> str:
        """Return an expression for a label's 1-based band index, or null for an unknown label."""
        return case_when(
            (f"{label} = {literal(name)}", index)
            for index, name in enumerate(self.labels, 1)
        )
