"""ASCII-only case conversion."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Convert A-Z to lowercase, leaving other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Convert a-z to uppercase, leaving other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)
