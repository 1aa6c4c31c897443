"""Look up readable labels for the export's codes in the delivered reference tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenura.functions.expressions import literal, to_aliased_columns
from tenura.functions.numbers import zero_if_null, percent
from tenura.operators.cleaning import clean_text
from tenura.operators.concurrency import map_concurrently
from tenura.operators.grouping import first_row_per_key
from tenura.operators.joins import fits_broadcast, look_up
from tenura.operators.summaries import explode_rows, summary_rows, union_all
from tenura.sources.delivery import Delivery
from tenura.sources.schemas import BRANCHES, REFERENCE_TABLES, LINE_NO, ReferenceTable
from tenura.sources.scratch import materialize


def _read_code_list(delivery: Delivery, table: ReferenceTable) -> DataFrame:
    code_expr = table.code
    if table.code_after:
        code_expr = f"substring_index({code_expr}, {literal(table.code_after)}, -1)"
    return delivery.read(table.dataset).select(
        LINE_NO,
        *to_aliased_columns(
            field=literal(table.export_field), code=code_expr, label=table.label
        ),
    )


class CodeBook:
    """Code-to-label lookup, deduplicated to each code's first entry even if its label is null."""

    def __init__(
        self,
        delivery: Delivery,
        code_lists: Sequence[ReferenceTable] = REFERENCE_TABLES,
    ) -> None:
        entries_df = union_all(
            map_concurrently(code_lists, lambda table: _read_code_list(delivery, table))
        )
        valid_df = clean_text(entries_df, ["code"]).filter("code IS NOT NULL")
        self.code_lists = code_lists
        self.entries = materialize(
            first_row_per_key(valid_df, ["field", "code"], [LINE_NO], ["label"])
        )
        self._broadcast = fits_broadcast(self.entries)

    def label(self, df: DataFrame) -> DataFrame:
        """Add one label column per reference table. Codes must be trimmed; unmatched codes get null."""
        labelled_df = df
        for table in self.code_lists:
            lookup_df = self.entries.filter(
                f"field = {literal(table.export_field)}"
            ).selectExpr(
                f"code AS {table.export_field}", f"label AS {table.staged_label}"
            )
            labelled_df = look_up(
                labelled_df, lookup_df, table.export_field, self._broadcast
            )
        return labelled_df


def compute_label_coverage(staged_df: DataFrame) -> DataFrame:
    """Report coded rows, labelled rows, unlabelled codes and coverage per reference table.

    Every row should have a branch, so branch coverage uses all rows as its denominator.
    """
    unpivoted_df = explode_rows(
        staged_df,
        [],
        (
            {
                "field": literal(table.export_field),
                "code": table.export_field,
                "labelled": f"{table.staged_label} IS NOT NULL",
            }
            for table in REFERENCE_TABLES
        ),
    )
    counts_df = unpivoted_df.groupBy("field", "code", "labelled").agg(
        *to_aliased_columns(rows="count(*)")
    )

    def build_coverage_exprs(table: ReferenceTable) -> dict[str, str]:
        field_filter = f"field = {literal(table.export_field)}"

        def count_rows(condition: str) -> str:
            return zero_if_null(
                f"sum(rows) FILTER (WHERE {field_filter} AND {condition})"
            )

        denominator_filter = "true" if table is BRANCHES else "code IS NOT NULL"
        return {
            "code_column": literal(table.export_field),
            "coded_rows": count_rows("code IS NOT NULL"),
            "labelled_rows": count_rows("labelled"),
            "unlabelled_codes": f"count_if({field_filter} AND code IS NOT NULL AND NOT labelled)",
            "coverage_pct": zero_if_null(
                percent(count_rows("labelled"), count_rows(denominator_filter))
            ),
        }

    return summary_rows(counts_df, map(build_coverage_exprs, REFERENCE_TABLES))
