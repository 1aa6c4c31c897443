"""Run tracking and model registration for one delivery folder, using a scratch store."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tenura.functions.expressions import double, literal
from tenura.governance import registry
from tenura.models.classifiers import BOOSTED, ChurnModel
from tenura.models.split import assign_split
from tenura.operators.concurrency import run_concurrently
from tenura.operators.summaries import explode_rows, union_all
from tenura.plans.modelling import MODELLING_TABLE
from tenura.scoring.queries import model_comparison
from tenura.settings import DEFAULTS
from tenura.sources.delivery import Delivery
from tenura.sources.schemas import RUN_METRICS
from tenura.sources.scratch import materialize
from tenura.sources.store import Store


def _score_with_version(
    customers_df: DataFrame, store: Store, release_no: int, version: int
) -> DataFrame:
    run = (
        registry.load_registered_runs(store)
        .filter(f"model_version = {version}")
        .first()
    )
    model = ChurnModel.load(registry.load_registered_model(store, version).current())
    return model.score(customers_df).selectExpr(
        f"{release_no} AS release_no",
        *(
            f"{literal(run[name])} AS {name}"
            for name in ("model_version", "run_id", "model_uri")
        ),
        *("customer_no", "churn", "split", "churn_probability"),
        f"{double(run.metrics.roc_auc)} AS logged_roc_auc",
    )
