"""The clean export: typed, imputed and deduplicated input for the extraction-day features.

Unlike staging, this job imputes missing values and deduplicates only after trimming and imputation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenura.errors import DataCheckError
from tenura.functions.dates import read_date
from tenura.functions.expressions import (
    Expressions,
    double,
    literal,
    to_aliased_columns,
)
from tenura.functions.numbers import zero_if_null, percent, read_number
from tenura.functions.text import without_point_zero
from tenura.operators.cleaning import clean_text, deduplicate_records, map_columns
from tenura.operators.concurrency import map_concurrently, run_concurrently
from tenura.operators.quantiles import exact_medians
from tenura.operators.summaries import summary_reports, summary_rows
from tenura.plans.audit import (
    DEDUPLICATION_METRICS,
    conversion_metrics,
    convert_columns,
)
from tenura.sources.delivery import Delivery, present_fields
from tenura.sources.schemas import EXPORT_FIELDS, LINE_NO, NUMBERS, STANDARD_DATES
from tenura.sources.scratch import materialize
from tenura.sources.store import Store

CLEAN_TABLE = "clean_export"
CLEAN_COLUMNS = (LINE_NO, *EXPORT_FIELDS)

FIRST_YEAR, LAST_YEAR = 1900, 2100

# Fill values for nulls: a missing customer attribute is unknown, while an account attribute may not apply.
UNKNOWN = "UNKNOWN"
NOT_APPLICABLE = "NOT_APPLICABLE"
TEXT_FILL_VALUES = {
    "marital_status": UNKNOWN,
    "nature_client": UNKNOWN,
    "score_kyc": UNKNOWN,
    "completed_file": UNKNOWN,
    "account_status": NOT_APPLICABLE,
    "account_type_desc": NOT_APPLICABLE,
    "accountnature": NOT_APPLICABLE,
    "currency": NOT_APPLICABLE,
    "closure_reason": NOT_APPLICABLE,
    "product_group": NOT_APPLICABLE,
    "product_line": NOT_APPLICABLE,
    "product": NOT_APPLICABLE,
    "product_status": NOT_APPLICABLE,
}

CONVERSION_METRICS = conversion_metrics(CLEAN_TABLE, STANDARD_DATES)
# Row count and an order-independent checksum. Rows are distinct, so no duplicates cancel out under XOR.
CHECKSUM_EXPRESSIONS = ("count(*)", f"bit_xor(xxhash64({', '.join(CLEAN_COLUMNS)}))")


def _read_plausible_date(text: str) -> str:
    in_range = f"{text} >= '{FIRST_YEAR}' AND {text} < '{LAST_YEAR + 1}'"
    return f"if({in_range}, {read_date(text, point_zero=True)}, NULL)"


def parse_export_fields(export_df: DataFrame) -> DataFrame:
    """Trim the available export fields, normalise IDs, and parse dates and numbers."""
    cleaned_df = clean_text(export_df, present_fields(export_df))
    id_columns = present_fields(export_df, ["customer_no", "account_no"])
    parsers = dict.fromkeys(STANDARD_DATES, _read_plausible_date) | dict.fromkeys(
        NUMBERS, read_number
    )
    return convert_columns(
        map_columns(cleaned_df, id_columns, without_point_zero), parsers
    )


def median_salary(export_df: DataFrame) -> float | None:
    """Return the exact median of parseable salaries, including duplicates, or None if there are none."""
    salary_counts_df = export_df.groupBy("salary").agg(
        *to_aliased_columns(copies="count(*)")
    )
    salaries_df = materialize(
        parse_export_fields(salary_counts_df).select("salary", "copies")
    )
    return exact_medians(salaries_df, ["salary"], "copies")["salary"]


def impute_missing_values(
    export_df: DataFrame, default_salary: float | None
) -> DataFrame:
    """Parse the export and fill nulls from `TEXT_FILL_VALUES` and `default_salary`, keeping duplicates."""
    fill_values = {name: literal(value) for name, value in TEXT_FILL_VALUES.items()} | {
        "salary": double(default_salary)
    }
    return map_columns(
        parse_export_fields(export_df),
        present_fields(export_df, fill_values),
        lambda name: f"coalesce({name}, {fill_values[name]})",
    )


def clean_records(
    export_df: DataFrame,
    default_salary: float | None,
    output_columns: Sequence[str] = EXPORT_FIELDS,
) -> DataFrame:
    """Impute and deduplicate the export, returning `output_columns` and source row counts as `copies`."""
    return deduplicate_records(
        impute_missing_values(export_df, default_salary),
        EXPORT_FIELDS,
        LINE_NO,
        output_columns,
    )


def _imputation_metrics(column: str) -> Expressions:
    nulls_before = f"count_if({column} IS NULL)"
    if column in TEXT_FILL_VALUES:
        treatment = TEXT_FILL_VALUES[column]
        nulls_after = "0L"
    elif column == "salary":
        treatment = "MEDIAN"
        nulls_after = f"if(count(salary) > 0, 0, {nulls_before})"
    else:
        treatment, nulls_after = "NONE", nulls_before
    return {
        "column_name": literal(column),
        "treatment": literal(treatment),
        "missing_before": nulls_before,
        "missing_before_pct": zero_if_null(percent(nulls_before, "count(*)")),
        "missing_after": nulls_after,
        "missing_after_pct": zero_if_null(percent(nulls_after, "count(*)")),
    }


IMPUTATION_METRICS = [_imputation_metrics(name) for name in EXPORT_FIELDS]


def build_imputation_report(export_df: DataFrame) -> DataFrame:
    """Report each parsed field's null count before and after imputation, over all export rows."""
    return summary_rows(parse_export_fields(export_df), IMPUTATION_METRICS)


def clean_conversions(export_df: DataFrame) -> DataFrame:
    """Report how many standard dates are unparseable or out of range, over all export rows."""
    return summary_rows(
        parse_export_fields(export_df.select(*STANDARD_DATES)), CONVERSION_METRICS
    )


def _write_and_verify(delivery: Delivery, store: Store) -> DataFrame:
    default_salary = median_salary(delivery.export())
    clean_df = store.table(CLEAN_TABLE).replace(
        clean_records(delivery.export(), default_salary)
    )

    def verify_checksum(csv_df: DataFrame) -> None:
        actual, expected = map_concurrently(
            [csv_df, clean_df], lambda df: df.selectExpr(*CHECKSUM_EXPRESSIONS).first()
        )
        if actual != expected:
            raise DataCheckError(
                "the clean export does not read back as it was written"
            )

    run_concurrently(
        lambda: store.csv(CLEAN_TABLE, compressed=True).replace(
            clean_df.selectExpr(*CLEAN_COLUMNS), check=verify_checksum
        ),
        lambda: store.write_reports(
            clean_repeats=summary_rows(clean_df, DEDUPLICATION_METRICS)
        ),
    )
    return clean_df.selectExpr(*CLEAN_COLUMNS)


def run_clean_export(delivery: Delivery, store: Store) -> DataFrame:
    """Write the clean export table, a checksum-verified CSV copy and the audit reports."""
    reports = {
        "clean_conversions": CONVERSION_METRICS,
        "clean_filling": IMPUTATION_METRICS,
    }
    clean_df, _ = run_concurrently(
        lambda: _write_and_verify(delivery, store),
        lambda: store.write_reports(
            **summary_reports(parse_export_fields(delivery.export()), **reports)
        ),
    )
    return clean_df
