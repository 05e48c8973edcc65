"""Column expressions over the words of a text: its runs of characters other than space and ``\\x09``-``\\x0D``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
#: The same characters as a class for regular expressions.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE_CLASS}+"), "")


def source_key(source: Column) -> Column:
    """A join key for a nullable source name that keeps null apart from every string."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
