"""Audit metrics for removed duplicates and failed conversions, shared by both cleaning jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tenura.functions.expressions import Expressions, with_expressions, literal
from tenura.functions.numbers import zero_if_null, percent
from tenura.operators.cleaning import WIDE, ColumnRule, break_codegen
from tenura.sources.delivery import present_fields

# Computed over the output of `deduplicate_records`.
DEDUPLICATION_METRICS = [
    {
        "delivered_rows": zero_if_null("sum(copies)"),
        "kept_rows": "count(*)",
        "removed_repeats": zero_if_null("sum(copies - 1)"),
    }
]


def convert_columns(df: DataFrame, parsers: Mapping[str, ColumnRule]) -> DataFrame:
    """Apply the parsers to existing columns, flagging non-null values before and after conversion."""
    columns = present_fields(df, parsers)
    typed_df = with_expressions(
        df,
        **{name: parsers[name](name) for name in columns},
        **{f"{name}_present": f"{name} IS NOT NULL" for name in columns},
    )
    flagged_df = with_expressions(
        typed_df, **{f"{name}_converted": f"{name} IS NOT NULL" for name in columns}
    )
    return break_codegen(flagged_df) if len(df.columns) >= WIDE else flagged_df


def conversion_metrics(job_name: str, columns: Iterable[str]) -> list[Expressions]:
    """Build per-column metrics for present, converted and failed values after `convert_columns`."""

    def build_column_metrics(name: str) -> Expressions:
        present = f"count_if({name}_present)"
        converted = f"count_if({name}_converted)"
        return {
            "job_name": literal(job_name),
            "column_name": literal(name),
            "present_values": present,
            "converted_values": converted,
            "failed_values": f"{present} - {converted}",
            "failure_pct": zero_if_null(percent(f"{present} - {converted}", present)),
        }

    return [build_column_metrics(name) for name in columns]
