"""Schemas of the input datasets delivered by the bank."""

from collections.abc import Mapping
from typing import NamedTuple

LINE_NO = "line_no"

# Fields of the core-banking export, in source order.
EXPORT_FIELDS = (
    "customer_no",
    "nationality",
    "residence",
    "marital_status",
    "date_of_birth",
    "cust_opening_date",
    "nature_client",
    "partyclass",
    "industry",
    "lob",
    "salary",
    "score_kyc",
    "completed_file",
    "last_review_date",
    "next__review_date",
    "branch",
    "account_no",
    "account_status",
    "account_category",
    "account_type_desc",
    "accountnature",
    "currency",
    "acct_opening_date",
    "acct_close_date",
    "closure_reason",
    "acct_balance",
    "product_group",
    "product_line",
    "product",
    "product_status",
    "amount",
    "fixedrate",
    "startdate",
    "maturitydate",
)

# Date fields that always use the YYYYMMDD format.
STANDARD_DATES = (
    "date_of_birth",
    "cust_opening_date",
    "last_review_date",
    "next__review_date",
    "acct_opening_date",
    "acct_close_date",
)
# Date fields that may also use the seven-character format.
PRODUCT_DATES = ("startdate", "maturitydate")
ALL_DATES = STANDARD_DATES + PRODUCT_DATES
NUMBERS = ("salary", "acct_balance", "amount", "fixedrate")


class ReferenceTable(NamedTuple):
    """An input lookup table that maps the codes in one export field to readable labels."""

    dataset: str
    code: str
    label: str
    export_field: str
    staged_label: str
    code_after: str | None = None


BRANCHES = ReferenceTable("ref_branch", "account_officer", "area", "branch", "lib_zone")
REFERENCE_TABLES = (
    ReferenceTable(
        "ref_category",
        "category_id",
        "category_description",
        "account_category",
        "lib_category",
    ),
    ReferenceTable(
        "ref_currency", "currency_code", "ccy_name", "currency", "lib_currency"
    ),
    ReferenceTable(
        "ref_industry",
        "industry_code",
        "industry_description",
        "industry",
        "lib_industry",
    ),
    ReferenceTable("ref_lob", "target_code", "target_description", "lob", "lib_lob"),
    ReferenceTable(
        "ref_closure_reason",
        "recid",
        "description",
        "closure_reason",
        "lib_closure",
        "*",
    ),
    BRANCHES,
)

# The metrics recorded for a training run.
RUN_METRICS = (
    "accuracy",
    "precision_score",
    "recall_score",
    "f1_score",
    "roc_auc",
    "pr_auc",
)


def _string_schema_with_line_no(*fields: str) -> dict[str, str]:
    return {LINE_NO: "bigint", **dict.fromkeys(fields, "string")}


# Required columns and their types for each dataset.
DATASET_SCHEMAS = {
    "account_export": _string_schema_with_line_no(*EXPORT_FIELDS),
    **{
        table.dataset: _string_schema_with_line_no(table.code, table.label)
        for table in REFERENCE_TABLES
    },
    # The remaining columns use the source system's names and are resolved at load time.
    "customer_feed": _string_schema_with_line_no(),
    "score_feed": {
        "score_id": "bigint",
        "customer_no": "string",
        "model_name": "string",
        "scored_at": "timestamp",
        "churn_probability": "double",
        "flagged": "int",
    },
    "score_requests": {
        "request_id": "bigint",
        "sent_at": "timestamp",
        "body": "string",
    },
    "dwh_customer": {
        "customer_key": "bigint",
        "customer_id": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "model_runs": {
        "run_id": "string",
        "experiment": "string",
        "run_name": "string",
        "run_status": "string",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "metrics": f"struct<{', '.join(f'{name}: double' for name in RUN_METRICS)}>",
        "params": "array<struct<param: string, setting: string>>",
        "registered_version": "string",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
