"""Star schema table definitions: columns, keys and overwrite rules."""

from collections.abc import Mapping
from dataclasses import dataclass

AUDIT_COLUMNS = {"created_at": "timestamp", "updated_at": "timestamp"}


@dataclass(frozen=True)
class Dimension:
    """A dimension table whose rows are matched on a natural key and referenced by a surrogate key.

    `key_lanes` is the number of tasks that can generate surrogate keys in parallel.
    """

    name: str
    surrogate_key: str
    keys: tuple[str, ...]
    columns: Mapping[str, str]
    key_lanes: int = 1


@dataclass(frozen=True)
class Fact:
    """A fact table partitioned by day. Loads never overwrite its `protected` columns."""

    name: str
    day_key: str
    keys: tuple[str, ...]
    columns: Mapping[str, str]
    references: Mapping[str, Dimension]
    protected: tuple[str, ...] = ()


DIM_DATE = Dimension(
    "dim_date",
    "date_key",
    ("date_key",),
    {
        "date_key": "int",
        "full_date": "date",
        "day_number": "int",
        "day_name": "string",
        "month_number": "int",
        "month_name": "string",
        "quarter_number": "int",
        "year_number": "int",
        "year_month": "string",
    },
)
DIM_BRANCH = Dimension(
    "dim_branch",
    "branch_key",
    ("branch_code",),
    {
        "branch_key": "bigint",
        "branch_code": "string",
        "zone": "string",
        **AUDIT_COLUMNS,
    },
)
DIM_CUSTOMER = Dimension(
    "dim_customer",
    "customer_key",
    ("customer_id",),
    {
        "customer_key": "bigint",
        "customer_id": "string",
        "age": "double",
        "age_group": "string",
        "tenure": "decimal(10,2)",
        "tenure_group": "string",
        "salary": "double",
        "salary_band": "string",
        "customer_segment": "string",
        "kyc_status": "string",
        "residence_status": "string",
        **AUDIT_COLUMNS,
        "marital_status": "string",
        "customer_type": "string",
        "kyc_score": "string",
        "file_status": "string",
        "review_status": "string",
        "is_tunisian": "boolean",
        "is_resident": "boolean",
        "completed_file": "boolean",
    },
    key_lanes=16_384,
)
DIM_RISK = Dimension(
    "dim_risk",
    "risk_key",
    ("risk_level",),
    {
        "risk_key": "bigint",
        "risk_level": "string",
        "risk_priority": "int",
        "declared_min": "double",
        "declared_max": "double",
        "min_probability": "double",
        "max_probability": "double",
        "median_probability": "double",
        "recommended_action": "string",
        **AUDIT_COLUMNS,
    },
)
DIM_MODEL = Dimension(
    "dim_model",
    "model_key",
    ("model_name", "model_version"),
    {
        "model_key": "bigint",
        "model_name": "string",
        "model_version": "string",
        "decision_threshold": "double",
        "roc_auc": "double",
        "pr_auc": "double",
        "precision_score": "double",
        "recall_score": "double",
        "f1_score": "double",
        "model_status": "string",
        **AUDIT_COLUMNS,
    },
)

FACT_SNAPSHOT = Fact(
    "fact_customer_snapshot",
    "date_key",
    ("customer_key", "date_key"),
    {
        "customer_key": "bigint",
        "date_key": "int",
        "branch_key": "bigint",
        "account_count": "bigint",
        "total_balance": "double",
        "avg_balance": "double",
        "active_accounts": "bigint",
        "active_account_ratio": "double",
        "actual_churn": "int",
        "is_active": "boolean",
        "high_value_customer": "boolean",
    },
    {"customer_key": DIM_CUSTOMER, "date_key": DIM_DATE, "branch_key": DIM_BRANCH},
)
FACT_SCORING = Fact(
    "fact_churn_scoring",
    "scoring_date_key",
    ("customer_key", "scoring_date_key", "model_key"),
    {
        "customer_key": "bigint",
        "scoring_date_key": "int",
        "model_key": "bigint",
        "risk_key": "bigint",
        "branch_key": "bigint",
        "churn_probability": "double",
        "churn_score": "double",
        "predicted_churn": "int",
        "decision_threshold": "double",
        "actual_churn": "int",
        "top_risk_factor": "string",
        "top_protective_factor": "string",
    },
    {
        "customer_key": DIM_CUSTOMER,
        "scoring_date_key": DIM_DATE,
        "model_key": DIM_MODEL,
        "risk_key": DIM_RISK,
        "branch_key": DIM_BRANCH,
    },
    protected=("top_risk_factor", "top_protective_factor"),
)

DIMENSIONS = (DIM_DATE, DIM_BRANCH, DIM_CUSTOMER, DIM_RISK, DIM_MODEL)
FACTS = (FACT_SNAPSHOT, FACT_SCORING)

# Tables that are fully overwritten on every load, and their primary keys.
RAW_LAYER = "stg_customer_raw"
TARGET_LAYER = "customer_target"
FEATURE_LAYER = "customer_features"
LAYER_KEYS = {
    RAW_LAYER: ("line_no",),
    TARGET_LAYER: ("customer_no",),
    FEATURE_LAYER: ("customer_no",),
}
