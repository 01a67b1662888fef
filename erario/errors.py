"""Exceptions raised to abort a job."""


class JobError(Exception):
    """A job cannot proceed with its input data."""


class MissingDataError(JobError):
    """A required snapshot, month, table or layer does not exist."""


class ExtractionAbortedError(JobError):
    """The member list is incomplete or invalid, so no snapshot can be built from it."""


class MalformedSnapshotError(JobError):
    """An entire snapshot was rejected because one of its files is not a well-formed JSON array."""


class QualityError(JobError):
    """At least one error-level data quality check failed."""


class ConvergenceError(JobError):
    """An iterative algorithm reached its iteration limit without converging."""
