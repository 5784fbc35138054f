"""Error type raised when an input table does not have the expected shape."""


class DataValidationError(ValueError):
    """An input table is missing columns, rows or date headers the run needs."""
