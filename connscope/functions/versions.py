"""Dotted version texts as keys that compare like versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_numbers(text: Column, parts: int | None = None) -> Column:
    """The leading numbers of a version as a text that orders as versions do.

    ``4.10-beta`` has the numbers 4 and 10.  Each is written as the count of its
    digits, four wide, and the digits, so that texts compare as the numbers do,
    whatever their size; missing ones count as 0.
    With ``parts``, only so many numbers are taken.  NULL when the text doesn't
    start with a digit.
    """
    more = "*" if parts is None else f"{{0,{parts - 1}}}"
    numbers = F.regexp_substr(text, F.lit(rf"\A[0-9]+(\.[0-9]+){more}"))
    # Zeros at the end say nothing: 4.0 is 4.
    digits = F.transform(F.split(F.regexp_replace(numbers, r"(\.0+)+\z", ""), "[.]"), lambda n: F.ltrim(n, F.lit("0")))
    return F.array_join(F.transform(digits, lambda n: F.concat(F.lpad(F.length(n).cast("string"), 4, "0"), n)), "")
