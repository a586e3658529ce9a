"""Expressions for parsing and validating IDs, where 0 is the sentinel for a missing ID."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ID formats: digits only in URL paths and stored documents; an optional sign and
# surrounding spaces are also allowed in query parameters and request bodies.
DIGITS_PATTERN = r"\A[0-9]+\z"
PADDED_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def parse_id(text: Column, pattern: str = PADDED_INTEGER_PATTERN) -> Column:
    """Parse text as a bigint, returning null if it does not match `pattern` or overflows."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def is_set(column: str) -> Column:
    """Check whether an ID is neither null nor 0. Never returns null and supports predicate pushdown."""
    return F.col(column).isNotNull() & (F.col(column) != 0)


def is_unset(column: str) -> Column:
    """Check whether an ID is null or 0."""
    return F.col(column).isNull() | (F.col(column) == 0)


def has_question_key() -> Column:
    """Check for a complete question key. 0 is valid for `test_id` and `question_no`, but not `book_id`."""
    return (
        is_set("book_id")
        & F.col("test_id").isNotNull()
        & F.col("question_no").isNotNull()
    )
