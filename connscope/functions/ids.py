"""Project id validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid object id: exactly 24 hexadecimal digits, either case.  \A and \z
# anchor the whole text (a JVM "$" would also accept a trailing newline).
OBJECT_ID_PATTERN = r"\A[0-9a-fA-F]{24}\z"


def is_object_id(c: Column) -> Column:
    """True for an id of exactly 24 hex digits, False otherwise (NULL stays NULL)."""
    return c.rlike(OBJECT_ID_PATTERN)


def normalized_gid(c: Column) -> Column:
    """Lower-case form of a valid id; NULL for NULL or malformed text."""
    return F.when(is_object_id(c), F.lower(c))
