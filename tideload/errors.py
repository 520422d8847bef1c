"""Exceptions raised by load jobs."""

from py4j.protocol import Py4JJavaError


class LoadError(Exception):
    """Base class for all errors in this library."""


class InvalidJob(LoadError, ValueError):
    """A setting is missing, unknown or conflicts with another setting."""


class SchemaMismatch(LoadError):
    """The source schema is incompatible with the target under the configured policy."""


class SourceMissing(LoadError):
    """The source path or table does not exist."""


class TargetMissing(LoadError):
    """The target of an append or upsert does not exist."""


class CommitUnderway(LoadError):
    """A folder has a commit in progress, so reading it could return a partial batch."""


class Busy(LoadError):
    """Another run holds the lease on the target or job. Nothing was changed, so the run can be retried later."""


class ConnectionFailed(LoadError):
    """A database connection failed; `fault` is authentication, network, missing_driver or other."""

    def __init__(self, message: str, fault: str):
        super().__init__(message)
        self.fault = fault


class RunFailed(LoadError):
    """A run failed for any other reason. The original exception is chained as the cause."""


def get_error_message(error: Exception) -> str:
    """Return the first line of the error message. For JVM errors, use the Java exception, not the Py4J wrapper."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
