"""Exceptions raised by marketlake jobs."""


class MarketLakeError(Exception):
    """Base class for all exceptions raised by this library."""


class InvalidInput(MarketLakeError, ValueError):
    """An input is missing or malformed, so nothing was published from it."""


class IncompleteOutput(MarketLakeError):
    """The written output does not reconcile with the input; rerun the job to complete it."""


class TooLarge(MarketLakeError):
    """Metadata that must fit in a single process, such as a column list, exceeds its size limit."""
