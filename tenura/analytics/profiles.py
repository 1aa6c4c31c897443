"""Customer profile lookup and display formatting for advisers."""

from pyspark.sql import DataFrame

from tenura.functions.expressions import with_expressions, if_else, case_when, literal
from tenura.operators.cleaning import normalise_ids
from tenura.plans.features import MODEL_FEATURES

NOT_AVAILABLE = "Not available"
# Display labels for marital status codes. Unmapped codes are shown unchanged.
MARITAL_STATUS_LABELS = {
    "M": "Married",
    "C": "Single",
    "D": "Divorced",
    "S": "Separated",
}


def _format_review_status(days: str) -> str:
    return (
        f"CASE WHEN {days} > 0 THEN format_string('Review due in %s days', {days})"
        f" WHEN {days} = 0 THEN 'Review due today'"
        f" WHEN {days} < 0 THEN format_string('Overdue by %s days', -{days})"
        f" ELSE {literal(NOT_AVAILABLE)} END"
    )


def _format_marital_status(code: str) -> str:
    mapped_label = case_when(
        (f"{code} = {literal(key)}", label)
        for key, label in MARITAL_STATUS_LABELS.items()
    )
    return f"coalesce({mapped_label}, {code}, {literal(NOT_AVAILABLE)})"


def look_up_profiles(
    modelling: DataFrame, requests: DataFrame, id_column: str
) -> DataFrame:
    """Return model features, display labels and a `found` flag for each requested customer."""
    requested_ids = normalise_ids(
        requests.selectExpr(f"{id_column} AS customer_no"), ["customer_no"]
    )
    profiles = with_expressions(
        modelling.selectExpr("customer_no", "true AS found", *MODEL_FEATURES),
        review_text=_format_review_status("jours_avant_prochaine_revue"),
        marital_text=_format_marital_status("situation_familiale"),
        file_text=if_else("dossier_complet", "Yes", "No"),
    )
    distinct_ids = requested_ids.distinct().filter("customer_no IS NOT NULL")
    return with_expressions(
        distinct_ids.join(profiles, "customer_no", "left"), found="found IS NOT NULL"
    )
