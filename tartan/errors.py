"""Exceptions for problems that the caller can fix."""


class TartanError(ValueError):
    """A job cannot run on the input or settings it was given."""


class InvalidModel(TartanError):
    """A model is missing, malformed or too large to send to every task."""


class InvalidSettings(TartanError):
    """A setting is unknown or out of range."""


class WidthMismatch(TartanError):
    """A model was built for a matrix with a different number of columns."""


class TooFewRows(TartanError):
    """The matrix has fewer valid rows than the requested number of clusters."""


class StateConflict(TartanError):
    """A folder holds someone else's files, or state that was built with another model or other settings."""
