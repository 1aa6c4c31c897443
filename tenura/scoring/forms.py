"""Parse and validate the JSON bodies of customer scoring requests."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tenura.functions.expressions import with_expressions, case_when, literal
from tenura.plans.features import MODEL_CATEGORIES, MODEL_FEATURES, MODEL_NUMBERS

VALID = "valid"
IS_VALID = f"(request_status = {literal(VALID)})"
VALIDATION_COLUMNS = (
    "request_id",
    "sent_at",
    "request_status",
    "missing_count",
    "missing_names",
)

REQUIRED_KEYS = tuple(sorted(name.upper() for name in MODEL_FEATURES))
STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _extract_json_values(json_expr: str, keys: Iterable[str]) -> str:
    """Extract each key's last value as text. Strings are unquoted; other values are kept as written."""
    schema = ", ".join(f"`{key}` string" for key in keys)
    return f"from_json({json_expr}, {literal(schema)}, {STRICT_JSON_OPTIONS})"


def _top_level_keys(body: str) -> str:
    """Extract the top-level keys, or null unless the body is exactly one well-formed JSON object.

    Spark stops parsing after the first value. To detect trailing content, the body is parsed
    wrapped in an object and again in an array, since trailing content cannot be valid in both.
    """
    wrapped = f"""concat('{{"form":', {body}, '}}')"""
    entries = (
        f"from_json({wrapped}, 'form map<string, string>', {STRICT_JSON_OPTIONS}).form"
    )
    return f"if(json_array_length(concat('[', {body}, ']')) = 1, map_keys({entries}), NULL)"


def _extract_quote_marked_values(body: str, features: Sequence[str]) -> str:
    """Extract features as a struct of strings, marking quoted values with a leading space.

    Spark parses 4 and "4" identically. A space after every quote keeps the JSON valid and marks strings.
    """
    marked = _extract_json_values(
        f"""replace({body}, '"', '" ')""", (f" {name.upper()}" for name in features)
    )
    return (
        f"cast({marked} AS struct<{', '.join(f'{name}: string' for name in features)}>)"
    )


def was_quoted(name: str) -> str:
    """Return a predicate for a categorical feature sent as a JSON string. Requires the `marked` column."""
    return f"startswith(marked.{name}, ' ')"


def _as_number(marked_value: str) -> str:
    """Cast an `_extract_quote_marked_values` field to double. Spark renders overflow as "Infinity"."""
    return f"""if(startswith({marked_value}, ' '), NULL, try_cast(btrim({marked_value}, '"') AS DOUBLE))"""


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming requests. Rows with the same `request_id` are assumed identical."""
    return requests.dropDuplicates(["request_id"])


def parse_requests(requests: DataFrame, marked: bool = False) -> DataFrame:
    """Return each request's validation status and, if valid, its features. Malformed bodies never raise.

    Categorical features are strings regardless of JSON type. `marked` adds the column `was_quoted` needs.
    """
    parsed = with_expressions(
        requests,
        keys=_top_level_keys("body"),
        numbers=_extract_quote_marked_values("body", MODEL_NUMBERS),
        categories=_extract_json_values("body", map(str.upper, MODEL_CATEGORIES)),
    )
    required_keys = f"array({', '.join(map(literal, REQUIRED_KEYS))})"
    extracted = with_expressions(
        parsed,
        absent=f"if(array_size(keys) > 0, array_except({required_keys}, keys), NULL)",
        **{name: _as_number(f"numbers.{name}") for name in MODEL_NUMBERS},
        **{name: f"categories.{name.upper()}" for name in MODEL_CATEGORIES},
    )
    has_invalid_number = " OR ".join(
        f"{name} IS NULL AND numbers.{name} IS NOT NULL" for name in MODEL_NUMBERS
    )
    error_cases = [
        ("absent IS NULL", "bad_body"),
        ("array_size(absent) > 0", "missing_features"),
        (has_invalid_number, "bad_value"),
    ]
    validated = with_expressions(
        extracted,
        request_status=case_when(error_cases, VALID),
        missing_count="array_size(absent)",
        missing_names="array_join(absent, ',')",
    )
    extra_columns = (
        [f"{_extract_quote_marked_values('body', MODEL_CATEGORIES)} AS marked"]
        if marked
        else []
    )
    return validated.selectExpr(*VALIDATION_COLUMNS, *MODEL_FEATURES, *extra_columns)
