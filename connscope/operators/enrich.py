"""Platform enrichment and the table of rows whose platform text fails to parse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.functions.platform import parse_platform


def enrich_platform(df: DataFrame, profile="monthly", d: str = "d", p: str = "p") -> DataFrame:
    """Add ``lver lver_scala fr fr_version prov`` parsed from driver name and platform."""
    fields = parse_platform(F.col(d), F.col(p), profile)
    return df.select("*", *[fields[k] for k in ("lver", "lver_scala", "fr", "fr_version", "prov")])


def platform_errors(df: DataFrame, profile="monthly", d: str = "d", p: str = "p") -> DataFrame:
    """Rows of a parsed driver family whose platform is NULL or fails its rule.

    Adds ``reason``: ``null_platform`` or ``unparsable``.  Drivers no rule
    covers never appear.
    """
    parsed = parse_platform(F.col(d), F.col(p), profile)["parsed"]
    reason = F.when(F.col(p).isNull(), F.lit("null_platform")).otherwise(F.lit("unparsable"))
    return df.where(parsed == F.lit(False)).withColumn("reason", reason)
