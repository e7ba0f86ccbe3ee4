"""Exceptions raised by jobs."""


class DataError(ValueError):
    """Raised when the input data violates an assumption required for a correct result."""


class ConvergenceError(RuntimeError):
    """Raised when model training stops before converging."""
