"""Exception types that callers can handle separately."""


class PollhouseError(Exception):
    """Base class for the errors raised by this package."""


class ConfigurationError(PollhouseError, ValueError):
    """An endpoint, feed or storage mode is unknown or misconfigured."""


class SchemaError(PollhouseError, ValueError):
    """A schema is invalid, or is incompatible with the data or another schema."""


class LoadError(PollhouseError):
    """An entire feed failed to load, as opposed to individual runs containing bad data."""


class BackupError(PollhouseError):
    """A backup is incomplete, or one of its files is missing or has been modified."""


class ModelError(PollhouseError):
    """A model could not be fitted as requested."""


class TableNotFoundError(PollhouseError, LookupError):
    """The table was never created or has been dropped."""


class TableExistsError(PollhouseError):
    """The write requires a new or empty table."""


class ConcurrentWriteError(PollhouseError):
    """Another writer committed first. Nothing was changed, and the write can be retried."""
