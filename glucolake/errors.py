"""Exceptions that abort a job. All of them leave stored tables unchanged."""


class JobError(RuntimeError):
    """Base class for job failures that the user can fix."""


class NoInputError(JobError):
    """No input file, stored table or valid reading was found."""


class SchemaMismatchError(JobError):
    """A table is missing required columns, or has extra columns that the job would drop."""


class ConcurrentWriteError(JobError):
    """Another job committed to the same location while this one was writing."""
