"""Exceptions that callers may want to handle separately."""


class SettingsError(ValueError):
    """A setting is missing or invalid."""


class MissingColumnError(ValueError):
    """An input table is missing a required column."""


class NotTrainedError(ValueError):
    """Recommendations were requested before the model was fitted or loaded."""


class IncompleteOutputError(RuntimeError):
    """A saved output is missing, or the job that wrote it did not finish."""


class ChangedInputError(RuntimeError):
    """Rows that a stream has already processed are missing from its input."""
