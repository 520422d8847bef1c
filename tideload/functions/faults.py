"""Classify database connection failures from log messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideload.functions.columns import any_of, case_when

# Lowercase phrases that identify each error class. The first matching class takes precedence.
ERROR_PHRASES = {
    "authentication": (
        "authentication failed",
        "password",
        "role",
        "permission denied",
    ),
    "network": (
        "could not connect",
        "timeout",
        "host",
        "connection refused",
        "no route",
    ),
}
OTHER_ERROR_CLASS = "other"


def classify_error(message: Column) -> Column:
    """Return the error class for each message."""
    lower_message = F.lower(message)
    return case_when(
        (any_of(lower_message.contains(phrase) for phrase in phrases), error_class)
        for error_class, phrases in ERROR_PHRASES.items()
    ).otherwise(OTHER_ERROR_CLASS)
