"""Imputation and categorical encoding, fitted on the training set and applied to any customer.

Each categorical feature costs one hash lookup and one sparse vector entry, regardless of cardinality.
"""

import json
from collections import defaultdict
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame

from tenura.functions.expressions import with_expressions, double, literal
from tenura.operators.checks import require_columns
from tenura.operators.concurrency import run_concurrently
from tenura.operators.grouping import value_counts
from tenura.operators.quantiles import exact_medians
from tenura.plans.features import MODEL_CATEGORIES, MODEL_FEATURES, MODEL_NUMBERS
from tenura.sources.files import Location

FILE_NAME = "preparation.json"


class EncodedInput(NamedTuple):
    """One element of the encoded feature vector: a numeric feature or a one-hot category indicator."""

    feature: str
    category: str | None = None

    @property
    def name(self) -> str:
        """The human-readable name of the input."""
        return (
            self.feature if self.category is None else f"{self.feature}_{self.category}"
        )


def _category_counts(df: DataFrame) -> dict[str, dict[str, int]]:
    categories_df = df.selectExpr(
        *(f"string({name}) AS {name}" for name in MODEL_CATEGORIES)
    )
    counts_df = value_counts(categories_df, MODEL_CATEGORIES).filter(
        "value IS NOT NULL"
    )
    counts = defaultdict(dict)
    for name, value, count in sorted(counts_df.collect()):
        counts[name][value] = count
    return counts


@dataclass(frozen=True)
class Preparation:
    """Imputation values and category vocabularies learned from the training set."""

    medians: dict[str, float]
    modes: dict[str, str | None]
    categories: dict[str, list[str]]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Preparation":
        """Compute exact medians, modes (the smallest value on ties) and category vocabularies."""
        medians, counts = run_concurrently(
            lambda: exact_medians(train_df, MODEL_NUMBERS),
            lambda: _category_counts(train_df),
        )
        return cls(
            medians={name: median or 0.0 for name, median in medians.items()},
            modes={
                name: max(counts[name], key=counts[name].get, default=None)
                for name in MODEL_CATEGORIES
            },
            categories={name: list(counts[name]) for name in MODEL_CATEGORIES},
        )

    @classmethod
    def load(cls, folder: Location) -> "Preparation":
        """Load the preprocessing parameters from a folder written by `save`."""
        return cls(**json.loads((folder / FILE_NAME).read_text()))

    def save(self, folder: Location) -> None:
        """Save the preprocessing parameters to a folder as a single JSON file."""
        folder.create_text(FILE_NAME, json.dumps(asdict(self), indent=1))

    @property
    def inputs(self) -> list[EncodedInput]:
        """The elements of the encoded vector: numeric features, then one-hot indicators."""
        indicators = [
            EncodedInput(name, category)
            for name in MODEL_CATEGORIES
            for category in self.categories[name]
        ]
        return [*map(EncodedInput, MODEL_NUMBERS), *indicators]

    @property
    def sources(self) -> list[tuple[int, int | None]]:
        """For each of the `inputs`, its feature index in `codes` and its category code (None if numeric)."""
        return [(MODEL_FEATURES.index(name), None) for name in MODEL_NUMBERS] + [
            (MODEL_FEATURES.index(name), code)
            for name in MODEL_CATEGORIES
            for code in range(len(self.categories[name]))
        ]

    def _imputed(self, name: str) -> str:
        if name in MODEL_NUMBERS:
            return (
                f"coalesce(nanvl(double({name}), NULL), {double(self.medians[name])})"
            )
        return f"coalesce(string({name}), {literal(self.modes[name])})"

    def _imputed_rows(self, customers_df: DataFrame) -> DataFrame:
        return with_expressions(
            customers_df, **{name: self._imputed(name) for name in MODEL_FEATURES}
        )

    def _indicator(self, name: str) -> str:
        return f"concat({literal(f'{name}_')}, {self._imputed(name)})"

    @property
    def _indexed(self) -> list[str]:
        """The categorical features with at least one non-null value in the training set."""
        return [name for name in MODEL_CATEGORIES if self.categories[name]]

    @cached_property
    def _indexers(self) -> PipelineModel:
        def build_indexer(name: str) -> StringIndexerModel:
            labels = [EncodedInput(name, value).name for value in self.categories[name]]
            return StringIndexerModel.from_labels(
                labels, f"{name}_indicator", f"{name}_code", "keep"
            )

        return PipelineModel(list(map(build_indexer, self._indexed)))

    def _coded(self, customers_df: DataFrame) -> DataFrame:
        """Add `<feature>_code`: the imputed number, or the category index (the vocabulary size if unseen)."""
        require_columns(customers_df, MODEL_FEATURES, "the table to score")
        prepared_df = with_expressions(
            customers_df,
            **{f"{name}_code": self._imputed(name) for name in MODEL_NUMBERS},
            **{
                f"{name}_code": "0D"
                for name in MODEL_CATEGORIES
                if not self.categories[name]
            },
            **{f"{name}_indicator": self._indicator(name) for name in self._indexed},
        )
        return self._indexers.transform(prepared_df)

    def encode(self, customers_df: DataFrame) -> DataFrame:
        """Add the `inputs` as the sparse vector `features`, and each model feature's code as `codes`.

        Unseen categories are one-hot encoded as all zeros. Other columns are unchanged.
        """
        encoded_df = self._coded(customers_df)
        one_hot_cols = [f"{name}_slots" for name in self._indexed]
        if one_hot_cols:
            # The encoder drops the last index, which is reserved for unseen values. Fitting reads no rows.
            encoder = OneHotEncoder(
                inputCols=[f"{name}_code" for name in self._indexed],
                outputCols=one_hot_cols,
            )
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        input_cols = [*(f"{name}_code" for name in MODEL_NUMBERS), *one_hot_cols]
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(encoded_df)
        codes_expr = (
            f"array({', '.join(f'{name}_code' for name in MODEL_FEATURES)}) AS codes"
        )
        # Clear the metadata so trees treat indicators as continuous and split them on a threshold.
        return assembled_df.selectExpr(
            *customers_df.columns, codes_expr, "features"
        ).withMetadata("features", {})

    def input_means(self, customers_df: DataFrame) -> list[float]:
        """Return the mean of each of the `inputs` over `customers_df`, which must not be empty."""
        imputed_df = self._imputed_rows(customers_df)
        (row_count, *means), counts = run_concurrently(
            lambda: imputed_df.selectExpr(
                "count(*)", *(f"avg({name})" for name in MODEL_NUMBERS)
            ).first(),
            lambda: _category_counts(imputed_df),
        )
        indicators = self.inputs[len(means) :]
        return [
            *means,
            *(counts[name].get(value, 0) / row_count for name, value in indicators),
        ]

    def readable(self, customers_df: DataFrame) -> DataFrame:
        """Return a human-readable encoding: numeric features imputed in place, plus active indicator names."""
        indicator_exprs = (
            f"if({name}_code < {len(self.categories[name])}, {self._indicator(name)}, NULL)"
            for name in MODEL_CATEGORIES
        )
        readable_df = with_expressions(
            self._coded(customers_df),
            **{name: self._imputed(name) for name in MODEL_NUMBERS},
            indicators=f"sort_array(array_compact(array({', '.join(indicator_exprs)})))",
            encoded_width=literal(len(self.inputs)),
        )
        return readable_df.select(*customers_df.columns, "indicators", "encoded_width")
