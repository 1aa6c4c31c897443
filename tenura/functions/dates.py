"""Parsing and arithmetic for core-banking dates."""

from tenura.functions.expressions import literal

DAYS_PER_YEAR = 365.25


def read_date(text: str, point_zero: bool = False) -> str:
    """Parse a trimmed YYYYMMDD string as a date. Invalid dates, including year 0000, become null.

    With `point_zero`, also accept the trailing `.0` that spreadsheets append.
    """
    pattern = "^(?!0000)[0-9]{8}" + ("([.]0)?$" if point_zero else "$")
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return f"if({text} RLIKE '{pattern}', try_cast({iso_date} AS DATE), NULL)"


def normalise_century(text: str) -> str:
    """Convert seven-character dates (a marker, then YYMMDD) to 20YYMMDD, leaving others unchanged."""
    return f"if(length({text}) = 7, concat('20', substr({text}, 2)), {text})"


def years_between(start: str, end: str) -> str:
    """Compute the fractional years from `start` to `end`."""
    return f"(datediff({end}, {start}) / {literal(DAYS_PER_YEAR)})"


def rounded_years_between(start: str, end: str, decimals: int) -> str:
    """Round `years_between`. Whole-day intervals never produce a tie, so double precision is sufficient.

    Using `rint` avoids the decimal arithmetic of `round`. Adding zero normalises -0.0 to 0.0.
    """
    scale = 10**decimals
    return f"(rint({years_between(start, end)} * {scale}) / {scale} + 0)"


def date_key(date_expr: str) -> str:
    """Convert a date to an integer YYYYMMDD key."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def to_utc_wall_clock(timestamp: str) -> str:
    """Convert a timestamp to a UTC TIMESTAMP_NTZ, regardless of the session time zone."""
    return f"(TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds({timestamp})))"
