"""Declared schemas of the input tables and of the published tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Flat handshakes in the warehouse layout: nested paths joined by "__".
FLAT_COLUMNS = (
    "rt",
    "gid__oid",
    "mv",
    "processed_date",
    "entries__raw__driver__name",
    "entries__raw__driver__version",
    "entries__raw__os__name",
    "entries__raw__os__architecture",
    "entries__raw__os__version",
    "entries__raw__application__name",
    "entries__raw__platform",
)

HANDSHAKES = T.StructType(
    [T.StructField("rt", T.TimestampType())]
    + [T.StructField(c, S) for c in FLAT_COLUMNS[1:]]
)

# The flat layout produced from nested documents has no load date.
FLAT_FROM_BATCHES = T.StructType([f for f in HANDSHAKES.fields if f.name != "processed_date"])

ENTRY = T.StructType(
    [
        T.StructField(
            "raw",
            T.StructType(
                [
                    T.StructField("driver", T.StructType([T.StructField("name", S), T.StructField("version", S)])),
                    T.StructField(
                        "os",
                        T.StructType(
                            [T.StructField("name", S), T.StructField("architecture", S), T.StructField("version", S)]
                        ),
                    ),
                    T.StructField("application", T.StructType([T.StructField("name", S)])),
                    T.StructField("platform", S),
                ]
            ),
        )
    ]
)

HANDSHAKE_BATCHES = T.StructType(
    [
        T.StructField("rt", T.TimestampType()),
        T.StructField("gid", S),
        T.StructField("mv", S),
        T.StructField("entries", T.ArrayType(ENTRY)),
    ]
)

OID = T.StructType([T.StructField("oid", S)])

BILLING = T.StructType(
    [
        T.StructField("usage_date", T.DateType()),
        T.StructField("org_id", OID),
        T.StructField("sku_name", S),
        T.StructField("daily_net_revenue", T.DecimalType(18, 2)),
    ]
)

PROJECTS = T.StructType(
    [
        T.StructField("group_id", OID),
        T.StructField("group_org_id", OID),
        T.StructField("group_internal_flag", T.BooleanType()),
    ]
)

CLUSTER_HISTORY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("cluster_id", S),
        T.StructField("bi_connector", T.BooleanType()),
        T.StructField("ca_instance_size", S),
    ]
)

DRIVER_SUPPORT = T.StructType([T.StructField(c, S) for c in ("driver", "version", "oldest_server", "newest_server")])

# Canonical handshake columns every operator works on.
CANONICAL = ("ts", "d", "dv", "gid", "os", "osa", "osv", "a", "p", "sv")

# Platform fields added by enrichment.
PLATFORM_FIELDS = ("lver", "lver_scala", "fr", "fr_version", "prov")

INTEGERS = {"day", "month", "year", "m", "y"}


def result_schema(columns) -> T.StructType:
    """The schema of a daily or monthly table: whole calendar parts, a timestamp ``ts``, and text."""
    types = {"ts": T.TimestampType()} | dict.fromkeys(INTEGERS, T.IntegerType())
    return T.StructType([T.StructField(c, types.get(c, S)) for c in columns])


# Group keys of the daily tables (the internal one also keys on "a").
DAILY_KEYS = ("d", "dv", "gid", "os", "osa", "osv", "p", "sv", "day", "month", "year")
DAILY_INTERNAL_COLUMNS = ("d", "dv", "gid", "os", "osa", "osv", "p", "a", "sv", "day", "month", "year", "ts")
DAILY_EXTERNAL_COLUMNS = DAILY_KEYS + ("ts",) + PLATFORM_FIELDS

# Group keys and columns of the monthly history.
MONTHLY_KEYS = ("d", "dv", "gid", "os", "osa", "osv", "p", "sv", "m", "y")
MONTHLY_COLUMNS = MONTHLY_KEYS + ("ts",) + PLATFORM_FIELDS
