"""Business parameters shared by the jobs."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Dates and thresholds for a run. Jobs never derive business dates from the system clock.

    Attributes:
        extraction_date: date the core-banking export was extracted.
        reference_date: cutoff date for churn prediction; features must be known by this date.
        horizon_months: length of the churn window following the reference date.
        campaign_threshold: days with more account closures than this count as administrative campaigns.
        as_of: snapshot date for warehouse facts.
        decision_threshold: probability at or above which a customer is predicted to churn.
        seed: random seed for the train/test split.
        model_seed: random seed for row and feature subsampling in tree models.
        boosting_rounds: number of trees in the boosted model.
        least_leaf_share: minimum fraction of the training weight per leaf in the boosted model. It
            substitutes for leaf value regularization, which Spark lacks, and is independent of table size.
        training_grain: training on n rows uses ceil(sqrt(n / training_grain)) partitions. Like the
            seed, it affects row subsampling, so keep it fixed to reproduce a model.
    """

    extraction_date: date = date(2026, 2, 19)
    reference_date: date = date(2024, 12, 31)
    horizon_months: int = 12
    campaign_threshold: int = 3000
    as_of: date = date(2026, 2, 19)
    decision_threshold: float = 0.5
    seed: int = 42
    model_seed: int = 42
    boosting_rounds: int = 500
    least_leaf_share: float = 0.05
    training_grain: int = 1000

    def __post_init__(self) -> None:
        for name in ("horizon_months", "boosting_rounds", "training_grain"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if not 0 <= self.least_leaf_share < 0.5:
            raise ValueError("least_leaf_share must be at least 0 and below 0.5")
        if not 0 <= self.decision_threshold <= 1:
            raise ValueError("decision_threshold must lie between 0 and 1")


DEFAULTS = Settings()
