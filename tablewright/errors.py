"""Exceptions for invalid input and job failures."""


class TablewrightError(Exception):
    """Base class for all tablewright exceptions."""


class ConfigurationError(TablewrightError):
    """A setting required by a job is missing or invalid."""


class SchemaError(TablewrightError):
    """A column is missing or has the wrong type."""


class DuplicateKeyError(TablewrightError):
    """A key that must be unique occurs more than once."""


class VerificationError(TablewrightError):
    """Rows read back after a write do not match the expected rows."""


class TableStateError(TablewrightError):
    """A stored table does not exist yet, or another writer changed it."""


class TooManyColumnsError(TablewrightError):
    """A pivot would exceed the caller's column limit."""


class QueryError(TablewrightError):
    """A SQL query has a syntax error, a missing parameter or an unresolved reference."""


class ScriptError(TablewrightError):
    """A script statement failed. Rerunning the script resumes from that statement."""

    def __init__(self, statement_no: int, reason: str):
        super().__init__(f"statement {statement_no} failed: {reason}")
        self.statement_no = statement_no
