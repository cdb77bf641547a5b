"""Exceptions raised when a job cannot process its input."""


class InputError(ValueError):
    """The input is invalid; the message explains what to fix."""


class MissingColumnError(InputError):
    """A table is missing a required column."""


class BadSettingError(InputError):
    """A sample has an invalid ratio or solids content in strict mode."""


class TooFewRowsError(InputError):
    """There are not enough rows to fit or cross-validate a model."""


class NotConvergedError(InputError):
    """A model fit reached its iteration limit without converging."""
