"""Custom exceptions raised by the library."""


class DataQualityError(ValueError):
    """Raised when data fails an enforced quality check."""


class RejectedStatementError(ValueError):
    """Raised when a SQL statement fails validation and is not executed."""


class ModelError(ValueError):
    """Raised when a model cannot be fitted to the training data."""
