"""Exceptions for non-retryable job failures."""


class JobRefused(Exception):
    """A job failed because of a data problem rather than a transient fault."""


class MissingInput(JobRefused):
    """An input path does not exist."""


class DataValidationError(JobRefused):
    """Data violated a validation rule."""


class NoModel(JobRefused):
    """No loadable model was found in the registry."""


class NotEnoughData(JobRefused):
    """The input lacks usable data, e.g. it has no valid rows or no fraud examples to train on."""
