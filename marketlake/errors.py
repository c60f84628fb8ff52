"""Exception types raised by the library."""


class MarketLakeError(Exception):
    """Base class for all marketlake exceptions."""


class ConfigurationError(MarketLakeError):
    """A job received invalid arguments, declarations or curated lists."""


class ConcurrentWriteError(MarketLakeError):
    """Another writer committed a new table version after this writer read the table."""


class PolicyError(MarketLakeError):
    """A consumer's SQL statement violated the query policy and was not run."""


class QueryTimeoutError(MarketLakeError):
    """A consumer's SQL statement exceeded its timeout and was cancelled."""
