"""Exceptions raised by jobs."""


class JobError(Exception):
    """Base class for job failures."""


class SourceNotFoundError(JobError):
    """A required input does not exist."""


class DestinationExists(JobError):
    """An output already exists and must not be overwritten."""


class IncompatibleTableError(JobError, ValueError):
    """A table does not have the type or layout that the job requires."""


class DataValidationError(JobError):
    """Written data does not match its source or fails the checks required for publishing."""


class JobStopped(JobError):
    """A job was deliberately stopped between steps and will resume when rerun."""
