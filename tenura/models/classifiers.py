"""The four churn classifiers and the model that bundles one with its preprocessing."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.ml import Estimator, Model
from pyspark.ml import classification as ml
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tenura.models.boosting import fit_boosted_trees
from tenura.models.ensemble import Ensemble
from tenura.models.forest import fit_forest
from tenura.models.preparation import Preparation
from tenura.models.split import ClassSizes
from tenura.plans.features import MODEL_FEATURES
from tenura.settings import DEFAULTS, Settings
from tenura.sources.files import Location
from tenura.sources.scratch import materialize, get_checkpoint_dir

LOGISTIC = "logistic_regression"
TREE = "decision_tree"
FOREST = "random_forest"
BOOSTED = "boosted_trees"

CLASSIFIER_FOLDER = "classifier"
KIND_FILE = "classifier_kind.txt"
MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        ml.LogisticRegressionModel,
        ml.DecisionTreeClassificationModel,
        ml.RandomForestClassificationModel,
        ml.GBTClassificationModel,
    )
}


def _logistic(class_sizes: ClassSizes, settings: Settings) -> Estimator:
    # Spark averages the loss over the total weight, so this is equivalent to adding an L2 penalty of
    # half the squared coefficients to the summed loss.
    return ml.LogisticRegression(
        regParam=1 / class_sizes.total, standardization=False, maxIter=3000
    )


def _tree(class_sizes: ClassSizes, settings: Settings) -> Estimator:
    return ml.DecisionTreeClassifier(
        maxDepth=8, minInstancesPerNode=20, seed=settings.model_seed
    )


def _forest(class_sizes: ClassSizes, settings: Settings) -> Estimator:
    # Cache node IDs to avoid sending the partially built forest to every task at every level.
    return ml.RandomForestClassifier(
        numTrees=300,
        maxDepth=12,
        minInstancesPerNode=10,
        cacheNodeIds=True,
        seed=settings.model_seed,
    )


def _boosted(
    rows: DataFrame,
    preparation: Preparation,
    class_sizes: ClassSizes,
    settings: Settings,
) -> Model:
    encoded_df = preparation.encode(rows).select("customer_no", "churn", "codes")
    num_blocks = training_task_count(class_sizes.total, settings)
    return fit_boosted_trees(
        encoded_df,
        preparation.sources,
        class_sizes.stayers / class_sizes.churners,
        num_blocks,
        settings,
    )


def _fit_at_once(estimator: Estimator, train_df: DataFrame, rows: int) -> Model:
    return estimator.fit(train_df)


@dataclass(frozen=True)
class ClassifierSpec:
    """The estimator factory, sample weight expression and fit function for a Spark ML classifier."""

    estimator: Callable[[ClassSizes, Settings], Estimator]
    weight: Callable[[ClassSizes], str]
    fit: Callable[[Estimator, DataFrame, int], Model] = _fit_at_once

    def __call__(
        self,
        rows: DataFrame,
        preparation: Preparation,
        class_sizes: ClassSizes,
        settings: Settings,
    ) -> Model:
        # Spark samples rows by position within a partition. Deterministic partitioning and ordering
        # give the same model on any cluster, and the checkpoint preserves them if executors are lost.
        num_partitions = training_task_count(class_sizes.total, settings)
        partitioned_df = rows.repartition(
            num_partitions, "customer_no"
        ).sortWithinPartitions("customer_no")
        train_df = preparation.encode(partitioned_df).selectExpr(
            "features",
            "double(churn) AS label",
            f"{self.weight(class_sizes)} AS weight",
        )
        estimator = self.estimator(class_sizes, settings).setWeightCol("weight")
        return _drop_training_summary(
            self.fit(estimator, materialize(train_df), class_sizes.total)
        )


CLASSIFIER_SPECS = {
    LOGISTIC: ClassifierSpec(
        _logistic, lambda class_sizes: class_sizes.balanced_weight
    ),
    TREE: ClassifierSpec(_tree, lambda class_sizes: "1D"),
    FOREST: ClassifierSpec(
        _forest, lambda class_sizes: class_sizes.balanced_weight, fit_forest
    ),
    BOOSTED: _boosted,
}


def training_task_count(rows: int, settings: Settings = DEFAULTS) -> int:
    """Return the number of tasks used to fit any classifier on the given number of rows.

    Each training iteration scans a task's rows and then merges one partial aggregate per task. The
    square root keeps the ratio of those two costs constant as the data grows.
    """
    return math.ceil(math.sqrt(rows / settings.training_grain))


def _drop_training_summary(classifier: Model) -> Model:
    """Drop the training summary through the JVM, as PySpark has no API for this.

    The summary references the session. Once a session has used an `Observation`, Spark 4.1 can no
    longer serialize it for executors, so scoring would fail.
    """
    if getattr(classifier, "hasSummary", False):
        classifier._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return classifier


@dataclass(frozen=True)
class ChurnModel:
    """A fitted classifier and its feature preprocessing, saved and loaded together.

    `saved_classifier` is the folder that the classifier was loaded from, if any.
    """

    preparation: Preparation
    classifier: Model
    saved_classifier: Location | None = None

    @classmethod
    def fit(
        cls,
        fit_classifier: Callable[[DataFrame, Preparation, ClassSizes, Settings], Model],
        rows: DataFrame,
        preparation: Preparation,
        class_sizes: ClassSizes,
        settings: Settings = DEFAULTS,
    ) -> "ChurnModel":
        """Train on labelled rows with the given class sizes. Raises if either class is missing."""
        class_sizes.require_both()
        return cls(
            preparation, fit_classifier(rows, preparation, class_sizes, settings)
        )

    @classmethod
    def load(cls, folder: Location) -> "ChurnModel":
        """Load a model from a folder written by `save`."""
        model_class = MODEL_CLASSES[(folder / KIND_FILE).read_text()]
        model_dir = folder / CLASSIFIER_FOLDER
        return cls(
            Preparation.load(folder), model_class.load(model_dir.path), model_dir
        )

    def save(self, folder: Location) -> None:
        """Save the classifier and its preprocessing parameters to a new folder."""
        self.classifier.save((folder / CLASSIFIER_FOLDER).path)
        self.preparation.save(folder)
        folder.create_text(KIND_FILE, type(self.classifier).__name__)

    @cached_property
    def _ensemble(self) -> Ensemble:
        """The boosted trees. Spark ML exposes their nodes to Python only through the saved model."""
        model_dir = self.saved_classifier
        if model_dir is None:
            spark = SparkSession.active()
            model_dir = (
                Location(spark, get_checkpoint_dir(spark)) / f"classifier-{uuid4().hex}"
            )
            self.classifier.save(model_dir.path)
        return Ensemble.load(model_dir)

    def score(self, customers_df: DataFrame, *encoded_cols: str) -> DataFrame:
        """Add `churn_probability` and the requested encoded columns. Raises on missing feature columns."""
        df = self.preparation.encode(customers_df)
        if isinstance(self.classifier, ml.GBTClassificationModel):
            probability = self._ensemble.probability(
                "codes", self.preparation.sources, len(MODEL_FEATURES)
            )
        else:
            df = self.classifier.transform(df)
            probability = vector_to_array("probability")[1]
        return df.select(
            *customers_df.columns, *encoded_cols, probability.alias("churn_probability")
        )
