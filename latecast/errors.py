"""Exceptions that jobs report to the operator as readable error messages."""


class LatecastError(Exception):
    """Base class for errors explicitly raised by this library."""


class MissingInputError(LatecastError):
    """A required table, directory or saved model does not exist."""


class LeakageError(LatecastError):
    """An outcome or PII column was requested as a model feature."""


class UntrainableDataError(LatecastError):
    """No model can be fitted to the given order lines."""


class UnhealthyServiceError(LatecastError):
    """The live service has not produced any aggregates."""
