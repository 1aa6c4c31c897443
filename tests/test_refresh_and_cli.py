"""End-to-end tests for the refresh pipeline and the CLI that runs its jobs."""

from pathlib import Path

import pytest
from tenura.cli import main
from tenura.governance.registry import REGISTRY_TABLE
from tenura.plans.target import TARGET_TABLE
from tenura.warehouse.schema import FACT_SCORING


def published_versions(store):
    return set(Path(store.folder.path).rglob("_v*.json"))


def test_registry_reporting_and_maintenance_jobs_run_after_refresh(
    store, tiny_folder, capsys
):
    def run_job(job, *options):
        return main(
            [job, "--input", tiny_folder, "--output", store.folder.path, *options]
        )

    assert [
        run_job("refresh", "--boosting-rounds", "2"),
        run_job("track"),
        run_job("register"),
    ] == [0, 0, 0]
    version = (
        store.table(REGISTRY_TABLE)
        .read()
        .selectExpr("string(max(model_version))")
        .first()[0]
    )
    assert [
        run_job("factors", "--model-version", model_version)
        for model_version in (version, "999999")
    ] == [0, 1]
    assert (
        not store.table(FACT_SCORING.name)
        .read()
        .filter("top_risk_factor IS NOT NULL")
        .isEmpty()
    )
    assert [
        run_job("movements", "--since", "2026-02-12"),
        run_job("drift"),
        run_job("superseded"),
    ] == [0, 0, 0]
    stdout = capsys.readouterr().out
    assert all(
        word in stdout
        for word in ("entered", "stability_index", "tables/fact_churn_scoring/")
    )


def test_job_with_missing_input_reports_error(store, capsys):
    assert main(["stage", "--output", store.folder.path]) == 1
    assert main(["target", "--output", store.folder.path]) == 1
    stderr = capsys.readouterr().err
    assert "needs --input" in stderr and "nothing has been published" in stderr
