"""A reproducible, stratified train/test split with exact class proportions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.errors import DataCheckError
from tenura.functions.expressions import with_expressions, if_else, literal
from tenura.functions.numbers import ratio
from tenura.operators.concurrency import map_concurrently
from tenura.operators.ordering import SLICE_COLUMN, running_totals_from_slices
from tenura.settings import DEFAULTS, Settings

TEST_FRACTION = 0.2
TRAIN, TEST = "train", "test"
# Number of leading bits of the customer hash used to bucket each class into evenly sized slices.
SLICE_BITS = 14


def assign_split(customers_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `split`, assigning the 20% of each class with the lowest seeded hashes to the test set.

    The assignment is based on customer numbers and is independent of row order and partitioning.
    """
    hashed_df = with_expressions(
        customers_df, draw=f"xxhash64({settings.seed}L, customer_no)"
    )
    ranked_df = running_totals_from_slices(
        with_expressions(
            hashed_df, **{SLICE_COLUMN: f"shiftright(draw, {64 - SLICE_BITS})"}
        ),
        order=[F.asc("draw"), F.asc("customer_no")],
        totals={"place": "1L"},
        within=["churn"],
    )
    is_test = f"place <= round({TEST_FRACTION} * place_final)"
    return with_expressions(ranked_df, split=if_else(is_test, TEST, TRAIN)).select(
        *customers_df.columns, "split"
    )


@dataclass(frozen=True)
class ClassSizes:
    """The number of non-churners and churners in a training or test set."""

    stayers: int
    churners: int

    @classmethod
    def of(cls, customers_df: DataFrame) -> "ClassSizes":
        """Count the labelled rows in each class."""
        return cls(
            *customers_df.selectExpr(
                "count_if(churn = 0)", "count_if(churn = 1)"
            ).first()
        )

    @property
    def total(self) -> int:
        """The total row count across both classes."""
        return self.stayers + self.churners

    @property
    def own(self) -> str:
        """SQL expression for the size of a row's class."""
        return f"if(churn = 1, {self.churners}L, {self.stayers}L)"

    @property
    def balanced_weight(self) -> str:
        """SQL expression for a sample weight that balances the classes and preserves the total weight."""
        return ratio(f"{self.total}L", f"2 * {self.own}")

    @property
    def ratio_weight(self) -> str:
        """SQL expression that weights churners by the non-churner to churner ratio, and non-churners by 1."""
        return f"if(churn = 1, {ratio(f'{self.stayers}L', f'{self.churners}L')}, 1)"

    def require_both(self) -> None:
        """Raise `DataCheckError` if either class is empty, since training needs both."""
        if not (self.stayers and self.churners):
            raise DataCheckError(
                f"training needs both classes, not {self.churners} churners of {self.total} rows"
            )


def describe_split(split_df: DataFrame) -> DataFrame:
    """Return each customer's split assignment, with class sizes and the training weights derived from them."""
    train_sizes, test_sizes = map_concurrently(
        [TRAIN, TEST],
        lambda split_name: ClassSizes.of(
            split_df.filter(f"split = {literal(split_name)}")
        ),
    )
    return with_expressions(
        split_df.select("customer_no", "churn", "split"),
        class_train_size=train_sizes.own,
        class_test_size=test_sizes.own,
        balanced_weight=train_sizes.balanced_weight,
        ratio_weight=train_sizes.ratio_weight,
    )
