"""Column expressions for question text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(column: str) -> Column:
    """Check whether a string is neither null nor empty. Whitespace-only strings count as non-empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def text_digest(text: Column) -> Column:
    """Hash the full text with SHA-256, so shuffles move a 32-byte digest instead of the text."""
    return F.unhex(F.sha2(text, 256))


def model_input_digest() -> Column:
    """Hash the subject and exact question text, so identical model inputs share a digest."""
    subject = F.col("subject_id").cast("string")
    return text_digest(F.concat(subject, F.lit(":"), F.col("question_text")))


def distinct_words(text: Column) -> Column:
    """Return the distinct words, lowercased by Turkish rules: İ becomes i, and I becomes ı."""
    normalized = F.replace(
        F.replace(text, F.lit("İ"), F.lit("i")), F.lit("I"), F.lit("ı")
    )
    return F.array_distinct(
        F.regexp_extract_all(F.lower(normalized), F.lit(r"[\p{L}\p{M}]+"), 0)
    )
