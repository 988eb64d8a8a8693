"""Exceptions raised when a job cannot produce a valid result."""


class InputError(ValueError):
    """An argument or input table is invalid."""


class EmptyTrainingSetError(InputError):
    """A model has no matured signups to train on."""


class NothingToCompareError(InputError):
    """Two forecasts have no matching rows to compare."""


class NotFittedError(RuntimeError):
    """A model was used for prediction before it was fitted."""
