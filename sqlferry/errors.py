"""Errors raised when a transfer cannot proceed without losing or corrupting data."""


class FerryError(Exception):
    """Base class for all data and table errors raised by this library."""


class TableMissingError(FerryError):
    """The target table does not exist and the job is not allowed to create it."""


class TableNotEmptyError(FerryError):
    """The target table contains rows but the job requires it to be empty."""


class SchemaMismatchError(FerryError):
    """The input columns do not match the expected schema."""


class InvalidRowError(FerryError):
    """A row does not conform to the target schema, so the entire load was aborted."""


class LossyMappingError(FerryError):
    """The target database has no column type that can store the values losslessly."""


class IncompleteLoadError(FerryError):
    """The number of rows loaded differs from the number sent."""


class SqlFetchError(FerryError):
    """The SQL query could not be fetched from its file or URL."""
