"""Model registry that maps churn model versions to training runs."""

from pyspark.sql import DataFrame

from tenura.errors import MissingInputError
from tenura.functions.dates import to_utc_wall_clock
from tenura.functions.expressions import (
    with_expressions,
    double,
    literal,
    to_aliased_columns,
)
from tenura.functions.numbers import zero_if_null
from tenura.governance.tracking import EXPERIMENT, FINISHED, RUNS, track_runs
from tenura.models.training import TRAINED_COMPARISON
from tenura.scoring.feed import ACTIVE_MODEL, filter_active_model
from tenura.settings import DEFAULTS, Settings
from tenura.sources.literals import create_dataframe
from tenura.sources.schemas import RUN_METRICS
from tenura.sources.store import Store, StoredModel

REGISTRY_TABLE = "model_registry"
MODEL_URI = "concat('runs:/', run_id, '/model')"


def get_current_run_id(runs_df: DataFrame) -> str:
    """Return the id of the active model's latest finished run, or raise `MissingInputError`."""
    is_finished = (
        f"run_name = {literal(ACTIVE_MODEL)} AND run_status = {literal(FINISHED)}"
    )
    latest_run_expr = (
        f"max_by(run_id, struct(start_time, run_id)) FILTER (WHERE {is_finished})"
    )
    experiment_runs_df = runs_df.filter(f"experiment = {literal(EXPERIMENT)}")
    summary = experiment_runs_df.agg(
        *to_aliased_columns(runs="count(*)", run_id=latest_run_expr)
    ).first()
    if not summary.runs:
        raise MissingInputError(f"there is no experiment {EXPERIMENT}")
    if summary.run_id is None:
        raise MissingInputError(f"{EXPERIMENT} has no finished {ACTIVE_MODEL} run")
    return summary.run_id


def get_recorded_versions(runs_df: DataFrame) -> DataFrame:
    """Return registry entries for runs whose `registered_version` consists of one to nine digits."""
    is_valid_version = "length(registered_version) BETWEEN 1 AND 9 AND registered_version NOT RLIKE '[^0-9]'"
    return runs_df.filter(is_valid_version).selectExpr(
        "try_cast(registered_version AS INT) AS model_version",
        "run_id",
        f"{MODEL_URI} AS model_uri",
    )


def _get_max_version(entries_df: DataFrame) -> int | None:
    return (
        entries_df.agg(*to_aliased_columns(version="max(model_version)"))
        .first()
        .version
    )


def register_model(
    store: Store, runs_df: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Register a run as the next version and return all registry entries with an `is_new` flag.

    Defaults to the current run. A missing registry is first backfilled from the versions in `runs_df`.
    """
    run_id = run_id or get_current_run_id(runs_df)
    registry = store.table(REGISTRY_TABLE)
    entries_df = (
        registry.read()
        if registry.exists()
        else registry.replace(get_recorded_versions(runs_df))
    )
    version = (_get_max_version(entries_df) or 0) + 1
    new_entry_df = create_dataframe(
        store.spark, [(version, run_id)], "model_version int, run_id string"
    )
    updated_df = registry.append(with_expressions(new_entry_df, model_uri=MODEL_URI))
    return with_expressions(updated_df, is_new=f"model_version = {version}")


def release_model(store: Store, settings: Settings = DEFAULTS) -> int:
    """Log the saved boosted model and its test metrics as a run, register it, and return its version."""
    run = track_runs(
        store, filter_active_model(store.table(TRAINED_COMPARISON).read()), settings
    ).first()
    if run is None or run.model_folder is None:
        raise MissingInputError(
            f"no {ACTIVE_MODEL} model has been trained in {store.folder.path}"
        )
    return _get_max_version(register_model(store, store.table(RUNS).read(), run.run_id))


def load_registered_runs(store: Store) -> DataFrame:
    """Load all registry entries, left-joined to their runs on `run_id`."""
    return (
        store.table(REGISTRY_TABLE)
        .read()
        .join(store.table(RUNS).read(), "run_id", "left")
    )


def load_registered_model(store: Store, version: int) -> StoredModel:
    """Return the model for a registered version. Raise if the version is unknown or its run has no model."""
    entries_df = load_registered_runs(store).filter(
        f"model_version = {literal(version)}"
    )
    run = entries_df.orderBy("model_folder", ascending=False).first()
    if run is None:
        raise MissingInputError(f"the registry has no version {version}")
    if run.model_folder is None:
        raise MissingInputError(f"run {run.run_id} of version {version} holds no model")
    return store.model(run.run_name).as_of(run.model_folder)


def summarise_governance(
    runs_df: DataFrame, entries_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row for model owners with the current run, its metrics and the latest registered version."""
    run_id = get_current_run_id(runs_df)
    version = _get_max_version(entries_df)
    return runs_df.filter(f"run_id = {literal(run_id)}").select(
        "run_id",
        "run_name",
        "experiment",
        *to_aliased_columns(
            started=f"date_format({to_utc_wall_clock('start_time')}, 'dd/MM/yyyy HH:mm')",
            **{
                name: zero_if_null(f"bround(metrics.{name}, 4)") for name in RUN_METRICS
            },
            latest_version=f"int({literal(version)})",
            registry_status=literal(
                "NOT_REGISTERED" if version is None else "REGISTERED"
            ),
            decision_threshold=double(settings.decision_threshold),
        ),
    )
