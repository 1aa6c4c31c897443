"""SQL expressions for normalising whitespace, missing values and identifiers in source text."""

from tenura.functions.expressions import literal, is_in

# The characters with the Unicode White_Space property.
ASCII_WHITESPACE = "\t\n\v\f\r "
MULTIBYTE_SPACE_CODE_POINTS = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
UNICODE_WHITESPACE = ASCII_WHITESPACE + "".join(map(chr, MULTIBYTE_SPACE_CODE_POINTS))

# Strings treated as null after trimming. NA is excluded because it is a country code.
NULL_STRINGS = ("", "NULL")


def trimmed(text: str) -> str:
    """The text without leading and trailing Unicode white space."""
    # btrim slows down as its trim set grows, so use the smaller set for ASCII-only values.
    is_ascii = f"length({text}) = octet_length({text})"
    return f"btrim({text}, if({is_ascii}, {literal(ASCII_WHITESPACE)}, {literal(UNICODE_WHITESPACE)}))"


def null_if_in(text: str, tokens: tuple[str, ...]) -> str:
    """Replace the text with null if it exactly matches one of the tokens."""
    return f"if({is_in(text, tokens)}, NULL, {text})"


def unless_missing(text: str) -> str:
    """Return null if the trimmed text is in `NULL_STRINGS`, otherwise the original untrimmed text."""
    # Only trim values that may start with whitespace or that have extra characters after a null string.
    null_literals = [literal(token) for token in NULL_STRINGS if token]
    prefix_checks = (
        f"startswith({text}, {token}) AND {text} > {token}" for token in null_literals
    )
    needs_trim = " OR ".join([f"{text} < '!'", f"{text} > '~'", *prefix_checks])
    return f"if({is_in(f'if({needs_trim}, {trimmed(text)}, {text})', NULL_STRINGS)}, NULL, {text})"


def without_point_zero(text: str) -> str:
    """Strip the spreadsheet-added `.0` suffix from trimmed text, returning null if the text is just `.0`."""
    return (
        f"CASE WHEN NOT endswith({text}, '.0') THEN {text}"
        f" WHEN length({text}) > 2 THEN substr({text}, 1, length({text}) - 2) END"
    )


def contains_any(text: str, keywords: tuple[str, ...]) -> str:
    """Check whether the text contains any of the keywords as a literal substring."""
    return (
        "("
        + " OR ".join(f"contains({text}, {literal(keyword)})" for keyword in keywords)
        + ")"
    )
