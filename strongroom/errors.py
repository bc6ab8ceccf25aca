"""Exceptions raised when a job cannot continue."""


class ArchiveError(Exception):
    """A job rejected its input or settings; stored tables remain intact."""


class SettingsError(ArchiveError, ValueError):
    """A setting is missing or invalid."""


class NullKeyError(ArchiveError):
    """A load contains rows with a null key, so none of it is merged."""


class MissingInputError(ArchiveError):
    """A required input is empty."""


class ConcurrentWriteError(ArchiveError):
    """Another writer changed the same rows of a table first."""
