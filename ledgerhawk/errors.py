"""Errors that a job raises instead of producing a wrong or partial result."""


class LedgerhawkError(Exception):
    """Base class for all ledgerhawk exceptions."""


class MissingInputError(LedgerhawkError):
    """A table, directory, model or model component does not exist."""


class SchemaError(LedgerhawkError):
    """An input is missing required columns or is internally inconsistent."""


class TooLargeError(LedgerhawkError):
    """Data that must be broadcast to every executor exceeds its size limit."""


class ConfigurationError(LedgerhawkError, ValueError):
    """The session configuration or job options are invalid."""
