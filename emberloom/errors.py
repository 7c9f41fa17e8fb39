"""Custom exceptions."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm fails to converge."""
