"""Tests for profiles with no exact SQL equivalent: sketches and the feature dictionary."""

import numpy as np
import pytest

from tenura.plans.snapshot import SNAPSHOT_TABLE
from tenura.profiling import queries
from tenura.profiling.distributions import outlier_profile, approximate_quantiles
from tenura.statements import build_statement
from tests.support import collect_rows, run_duckdb_query

DELIVERIES = pytest.mark.parametrize("delivery", ["sample_folder", "messy_folder"])


@DELIVERIES
def test_approximate_quantiles_are_within_rank_error_tolerance(
    request, spark, delivery
):
    folder = request.getfixturevalue(delivery)
    cells_pdf = (
        run_duckdb_query(folder, build_statement("export_cells"))
        .to_pandas()
        .dropna(subset="number")
    )
    estimates = collect_rows(queries.approx_numeric_quantiles(spark, folder))
    assert len(estimates) == 20
    for row in estimates:
        values = cells_pdf.number[
            cells_pdf.column_name == row["column_name"]
        ].to_numpy()
        estimate = row["approx_value"]
        fraction = row["percent_point"] / 100
        assert row["value_count"] == len(values) and estimate in values
        assert np.sum(values < estimate) <= (fraction + 0.001) * len(values) + 1
        assert np.sum(values <= estimate) >= (fraction - 0.001) * len(values) - 1
