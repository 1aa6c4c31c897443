"""Staging: deduplicate, type, validate and label the raw export.

Staging never imputes values or drops a distinct record. Invalid dates are set to null,
inconsistent dates are flagged, and an audit report records the violation count per rule.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tenura.functions.dates import read_date, normalise_century, years_between
from tenura.functions.expressions import with_expressions, is_true, literal
from tenura.functions.numbers import read_number
from tenura.operators.cleaning import clean_text, deduplicate_records, nullify_missing
from tenura.operators.concurrency import run_concurrently
from tenura.operators.summaries import summary_rows
from tenura.plans.audit import (
    DEDUPLICATION_METRICS,
    conversion_metrics,
    convert_columns,
)
from tenura.plans.labels import CodeBook, compute_label_coverage
from tenura.settings import DEFAULTS, Settings
from tenura.sources.delivery import Delivery, present_fields
from tenura.sources.schemas import (
    ALL_DATES,
    REFERENCE_TABLES,
    EXPORT_FIELDS,
    LINE_NO,
    NUMBERS,
    PRODUCT_DATES,
    STANDARD_DATES,
)
from tenura.sources.store import Store

STAGING_TABLE = "staging_build"

NULLED, FLAGGED = "nulled", "flagged"
EARLIEST_DATE = date(1900, 1, 1)
MIN_AGE, MAX_AGE = 15, 100
# Event dates that must not be later than the extraction date.
PAST_DATE_FIELDS = ("acct_opening_date", "acct_close_date", "cust_opening_date")
# Maps each flag column to a date pair. The flag is set when the first date precedes the second.
DATE_ORDER_CHECKS = {
    "flag_cloture_avant_ouverture": ("acct_close_date", "acct_opening_date"),
    "flag_compte_avant_client": ("acct_opening_date", "cust_opening_date"),
    "flag_echeance_incoherente": ("maturitydate", "startdate"),
}

STAGED_FIELDS = (
    *EXPORT_FIELDS,
    *DATE_ORDER_CHECKS,
    *(table.staged_label for table in REFERENCE_TABLES),
)
STAGED_COLUMNS = (LINE_NO, *STAGED_FIELDS)
CONVERSION_METRICS = conversion_metrics(STAGING_TABLE, ALL_DATES + NUMBERS)


class ConsistencyRule(NamedTuple):
    """A field consistency check. Violations are marked in a boolean column named after the rule."""

    name: str
    broken: str
    fields: tuple[str, ...]
    action: str = NULLED
    always_journalled: bool = False


def build_consistency_rules(extraction_date: date) -> list[list[ConsistencyRule]]:
    """Return the rules grouped into ordered steps. Each step runs on the previous step's output."""
    min_date = literal(EARLIEST_DATE)
    max_date = literal(extraction_date)
    age = years_between("date_of_birth", max_date)
    invalid_age = f"{age} < {MIN_AGE} OR {age} > {MAX_AGE}"
    return [
        [
            ConsistencyRule(f"{field}_before_1900", f"{field} < {min_date}", (field,))
            for field in STANDARD_DATES
        ],
        [
            ConsistencyRule(
                "age_out_of_range",
                invalid_age,
                ("date_of_birth",),
                always_journalled=True,
            )
        ],
        [
            ConsistencyRule(flag, " < ".join(fields), fields, FLAGGED, True)
            for flag, fields in DATE_ORDER_CHECKS.items()
        ],
        [
            ConsistencyRule(
                f"{field}_after_extraction", f"{field} > {max_date}", (field,)
            )
            for field in PAST_DATE_FIELDS
        ],
    ]


def deduplicate_export(
    export: DataFrame, output_fields: Sequence[str] = EXPORT_FIELDS
) -> DataFrame:
    """Keep the first occurrence of each record. Rows that differ in padding are not duplicates."""
    return deduplicate_records(
        nullify_missing(export, EXPORT_FIELDS), EXPORT_FIELDS, LINE_NO, output_fields
    )


def _parse_fields(df: DataFrame) -> DataFrame:
    fields = present_fields(df)
    normalised = {name: normalise_century(name) for name in PRODUCT_DATES}
    normalised["completed_file"] = is_true("completed_file = 'YES'")
    cleaned = with_expressions(
        clean_text(df, fields),
        **{name: normalised[name] for name in fields if name in normalised},
    )
    return convert_columns(
        cleaned,
        dict.fromkeys(ALL_DATES, read_date) | dict.fromkeys(NUMBERS, read_number),
    )


def stage_rows(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Trim, cast and validate the export fields present in `df`, without a shuffle.

    Duplicates always follow their original row, so queries that take first values or distinct
    counts can start here, read only the fields they need and skip `deduplicate_export`.
    """
    staged = _parse_fields(df)
    fields = set(df.columns)
    for step in build_consistency_rules(settings.extraction_date):
        rules = [rule for rule in step if fields.issuperset(rule.fields)]
        nullify_exprs = {
            field: f"if({rule.broken}, NULL, {field})"
            for rule in rules
            for field in rule.fields
            if rule.action == NULLED
        }
        staged = with_expressions(
            staged,
            **nullify_exprs,
            **{rule.name: is_true(rule.broken) for rule in rules},
        )
    return staged


def build_staging(
    export: DataFrame, code_book: CodeBook, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the staging table, with one typed and labelled row per distinct record."""
    labelled = code_book.label(stage_rows(deduplicate_export(export), settings))
    return labelled.selectExpr(*STAGED_COLUMNS)


def _count_rule_violations(staged: DataFrame, settings: Settings) -> DataFrame:
    row_exprs = (
        {
            "regle": literal(rule.name),
            "lignes_concernees": f"count_if({rule.name})",
            "action": literal(rule.action),
            "always": literal(rule.always_journalled),
        }
        for step in build_consistency_rules(settings.extraction_date)
        for rule in step
    )
    return (
        summary_rows(staged, row_exprs)
        .filter("always OR lignes_concernees > 0")
        .drop("always")
    )


def rule_violation_report(
    export: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the distinct records that each consistency rule nulls or flags."""
    return _count_rule_violations(
        stage_rows(deduplicate_export(export, ALL_DATES), settings), settings
    )


def staging_conversions(export: DataFrame) -> DataFrame:
    """Count the dates and numbers that fail to parse in the deduplicated export."""
    return summary_rows(
        _parse_fields(deduplicate_export(export, ALL_DATES + NUMBERS)),
        CONVERSION_METRICS,
    )


def run_staging(
    delivery: Delivery, store: Store, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the staging table and its reports, reading the export once.

    Each stored row has an `audit` struct with its occurrence count, parse results and rule
    violations. It adds little storage and saves the reports from scanning wider columns.
    """
    export, code_book = run_concurrently(
        delivery.sized().export, lambda: CodeBook(delivery)
    )
    labelled = code_book.label(stage_rows(deduplicate_export(export), settings))
    audit_columns = [name for name in labelled.columns if name not in STAGED_COLUMNS]
    stored = store.table(STAGING_TABLE).replace(
        labelled.selectExpr(
            *STAGED_COLUMNS, f"struct({', '.join(audit_columns)}) AS audit"
        )
    )
    audit = stored.select("audit.*", *DATE_ORDER_CHECKS)
    store.write_reports(
        staging_journal=_count_rule_violations(audit, settings),
        staging_repeats=summary_rows(audit, DEDUPLICATION_METRICS),
        staging_conversions=summary_rows(audit, CONVERSION_METRICS),
        label_coverage=compute_label_coverage(stored),
    )
    return stored.drop("audit")
