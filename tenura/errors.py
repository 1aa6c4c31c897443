"""Exceptions that abort a job before it publishes invalid data."""


class JobError(Exception):
    """Base class for this library's exceptions."""


class MissingInputError(JobError):
    """A required table, column, model or run does not exist."""


class UnsupportedFormatError(JobError):
    """An input dataset has an unsupported format or encoding."""


class DataCheckError(JobError):
    """The data failed a validation check that downstream jobs rely on."""


class KeyViolationError(DataCheckError):
    """Rows violate a key constraint on a warehouse table. The table is left unchanged."""

    def __init__(self, table: str, rule: str, rows: int) -> None:
        super().__init__(f"{table} refuses the load: {rule} in {rows} rows")
        self.table = table
        self.rule = rule
        self.rows = rows
