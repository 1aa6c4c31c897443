"""Queries for models trained on one delivery folder and their predictions for its customers.

The boosted model is saved in this application's scratch space. Queries that use it load the model
trained on the same export, training it first if the application has not done so yet.
"""

from pyspark.sql import DataFrame, SparkSession
from tenura.models.classifiers import BOOSTED
from tenura.models.split import assign_split, describe_split
from tenura.operators.concurrency import run_concurrently
from tenura.plans.modelling import MODELLING_TABLE, modelling_from_export
from tenura.plans.target import target_from_export
from tenura.sources.delivery import EXPORT, Delivery
from tenura.sources.scratch import materialize
from tenura.sources.store import Store, StoredModel


def _load_modelling_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return modelling_from_export(Delivery(spark, folder).export())


def _with_modelling(store: Store, folder: str) -> Store:
    store.table(MODELLING_TABLE).replace(_load_modelling_dataset(store.spark, folder))
    return store


def _model_store(spark: SparkSession, folder: str) -> Store:
    return Store.scratch(
        spark, f"model-{Delivery(spark, folder).locate(EXPORT).stamp()}"
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible, stratified 80/20 train/test split of the customers, with class weights."""
    target_df = target_from_export(Delivery(spark, folder).export())
    return describe_split(
        materialize(assign_split(materialize(target_df.select("customer_no", "churn"))))
    )
