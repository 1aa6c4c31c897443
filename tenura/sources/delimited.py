"""Reader for semicolon-delimited input files."""

from codecs import BOM_UTF8
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tenura.errors import UnsupportedFormatError
from tenura.functions.expressions import (
    with_expressions,
    is_true,
    literal,
    to_aliased_columns,
    is_in,
)
from tenura.functions.numbers import zero_if_null
from tenura.functions.text import trimmed
from tenura.operators.checks import require_names
from tenura.operators.cleaning import nullify_missing
from tenura.operators.joins import fits_broadcast, look_up
from tenura.sources.schemas import LINE_NO, to_ddl
from tenura.sources.scratch import materialize

# Supported encodings, mapped to their JVM charset names.
ENCODINGS = {"utf-8": "UTF-8", "latin-1": "ISO-8859-1"}

# Quotes inside quoted values are escaped by doubling; backslashes and whitespace are preserved.
QUOTE_OPTIONS = {
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches a UTF-8 BOM decoded in either encoding, and the quotes that a BOM stops the parser from stripping.
HEADER_CLEANUP_PATTERN = "|".join(
    [*(f"^{BOM_UTF8.decode(encoding)}" for encoding in ENCODINGS), '"']
)
CARRIAGE_RETURN = literal("\r")
LINE_FEED = literal("\n")

# Parse every record in full and fail on a wrong field count or an unescaped quote.
STRICT_PARSE_OPTIONS = {
    "mode": "FAILFAST",
    "columnPruning": "false",
    "unescapedQuoteHandling": "RAISE_ERROR",
}

# Files up to this size may skip repartitioning after parsing.
MAX_FILE_BYTES_PER_TASK = 128 << 20


@dataclass(frozen=True)
class Dialect:
    """CSV format options declared by the source system.

    Attributes:
        encoding: one of `ENCODINGS`.
        line_breaks: whether values may contain line breaks. If not, files can be split across tasks.
    """

    encoding: str = "utf-8"
    line_breaks: bool = True

    def __post_init__(self) -> None:
        if self.encoding.lower() not in ENCODINGS:
            raise UnsupportedFormatError(
                f"encoding {self.encoding} is not one of {', '.join(ENCODINGS)}"
            )


def _column_names(raw_columns: Sequence[str]) -> str:
    """Build an expression that converts header fields to an array of trimmed, lowercase names."""
    cleaned_name = f"regexp_replace(cell, {literal(HEADER_CLEANUP_PATTERN)}, '')"
    return f"transform(array({', '.join(raw_columns)}), cell -> lower({trimmed(cleaned_name)}))"


def _detect_line_separator(text_df: DataFrame) -> str:
    header = text_df.selectExpr(f"endswith(value, {CARRIAGE_RETURN})").first()
    return "\r\n" if header and header[0] else "\n"


def _validate_balanced_quotes(
    records_df: DataFrame, last_column: str, text_df: DataFrame
) -> DataFrame:
    """Fail if the last column contains a multiline value in a file with unbalanced quotes.

    An unclosed quote in that column consumes the rest of the file without changing the field count.
    """
    quote_count = "sum(octet_length(value) - octet_length(replace(value, '\"')))"
    unbalanced_df = (
        text_df.groupBy("_metadata.file_path")
        .agg(*to_aliased_columns(quotes=quote_count))
        .filter("quotes % 2 = 1")
    )
    unbalanced_files = [row.file_path for row in unbalanced_df.collect()]
    if not unbalanced_files:
        return records_df
    has_unclosed_quote = is_true(
        f"{is_in('file', unbalanced_files)} AND contains({last_column}, {LINE_FEED})"
    )
    return records_df.filter(
        f"assert_true(NOT {has_unclosed_quote}, concat(file, ': a quote is never closed')) IS NULL"
    )


def _are_file_sizes_balanced(spark: SparkSession, path: str) -> bool:
    """Return True if no file exceeds the per-task limit, half the input or twice the bytes per core."""
    files_df = spark.read.format("binaryFile").load(path)
    max_bytes, total_bytes = files_df.selectExpr(
        zero_if_null("max(length)"), zero_if_null("sum(length)")
    ).first()
    return max_bytes <= min(
        MAX_FILE_BYTES_PER_TASK,
        2 * total_bytes / spark.sparkContext.defaultParallelism,
        total_bytes / 2,
    )


def _add_line_numbers(records_df: DataFrame) -> DataFrame:
    """Number records from 1, ordered by file name and position. Each file's header row gets null."""
    splits_df = records_df.groupBy("file", "offset").agg(
        *to_aliased_columns(
            start="min(position) + int(offset = 0)",
            records="count(*) - int(offset = 0)",
        )
    )
    # The unpartitioned window only processes one row per file split.
    splits_df = materialize(
        with_expressions(
            splits_df, earlier="sum(records) OVER (ORDER BY file, offset) - records"
        )
    )
    joined_df = look_up(
        records_df, splits_df, ["file", "offset"], fits_broadcast(splits_df)
    )
    return with_expressions(
        joined_df, line_no="if(position < start, NULL, earlier + position - start + 1)"
    )


def _validate_and_drop_headers(
    records_df: DataFrame,
    raw_columns: Sequence[str],
    header_names: Sequence[str | None],
) -> DataFrame:
    """Drop rows without a line number. Each must match the expected header, ignoring padding."""
    header_matches = f"{_column_names(raw_columns)} <=> array({', '.join(map(literal, header_names))})"
    line_ending_matches = (
        f"NOT coalesce(endswith({raw_columns[-1]}, {CARRIAGE_RETURN}), false)"
    )
    error_message = literal(
        f": neither a readable {LINE_NO} nor the expected header and line end: "
    )
    return records_df.filter(
        f"CASE WHEN {LINE_NO} IS NOT NULL THEN true WHEN {header_matches} AND {line_ending_matches} THEN false"
        f" ELSE raise_error(concat(file, {error_message}, concat_ws(';', {', '.join(raw_columns)}))) END"
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str],
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read delimited files as strings, lowercasing column names and converting missing values to null.

    Types are not inferred, so leading zeros and padding are preserved. All files must have the same
    header and line endings; a malformed file raises an error that names it. Without a `line_no`
    column, records are numbered in file name order. Multiline files are not splittable, so if they
    are large or few, their rows are repartitioned after parsing to parallelize downstream work.
    """
    text_df = spark.read.text(path, lineSep="\n")
    reader = spark.read.options(
        **QUOTE_OPTIONS,
        **STRICT_PARSE_OPTIONS,
        sep=";",
        encoding=ENCODINGS[dialect.encoding.lower()],
    )
    # Set lineSep explicitly, since auto-detection would also normalize CRLF inside values.
    reader = reader.options(
        lineSep=_detect_line_separator(text_df), multiLine=dialect.line_breaks
    )
    sample_df = reader.csv(path)
    raw_columns = sample_df.columns
    header_names = (
        sample_df.selectExpr(_column_names(raw_columns)).first()[0]
        if raw_columns
        else []
    )
    require_names(
        header_names, [name for name in required_columns if name != LINE_NO], path
    )

    records_df = reader.csv(
        path, to_ddl(dict.fromkeys(raw_columns, "string"))
    ).selectExpr(
        *raw_columns,
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS offset",
        "monotonically_increasing_id() AS position",
    )
    if dialect.line_breaks:
        records_df = _validate_balanced_quotes(records_df, raw_columns[-1], text_df)
        if not _are_file_sizes_balanced(spark, path):
            records_df = records_df.repartition("position")
    if LINE_NO in header_names:
        numbered_df = with_expressions(
            records_df,
            line_no=f"try_cast({raw_columns[header_names.index(LINE_NO)]} AS BIGINT)",
        )
    else:
        numbered_df = _add_line_numbers(materialize(records_df))
    column_map = {
        name: raw_column
        for name, raw_column in zip(header_names, raw_columns)
        if name and name != LINE_NO
    }
    cleaned_df = nullify_missing(
        _validate_and_drop_headers(numbered_df, raw_columns, header_names),
        list(column_map.values()),
    )
    return cleaned_df.selectExpr(LINE_NO, *column_map.values()).toDF(
        LINE_NO, *column_map
    )
