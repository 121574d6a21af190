"""Data-quality checks on the raw tables: repeats, bad ids, late loads, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope import schemas, vocab
from connscope.functions.apps import in_names
from connscope.functions.ids import is_object_id, normalized_gid

# A load date written yyyy-MM-dd that names a real calendar day.
DATE_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _met(digest: F.Column, bits: F.Column) -> F.Column:
    """Whether the bitmap ``bits`` of the digest's bucket has the digest's bit."""
    at = F.bitmap_bit_position(digest)
    byte = F.conv(F.hex(F.substring(bits, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))


def copies(df: DataFrame, columns, count_col: str = "copies") -> DataFrame:
    """One row per distinct row (NULL equals NULL) with its number of copies.

    Only digests of all rows are shuffled.  Those that recur are marked in a
    bitmap, 16 MB at most, that goes to every task.  Rows that it doesn't mark
    have no copies and stay where they are; the others are compared whole.
    """
    digest = F.xxhash64(*columns)
    place = F.pmod("digest", F.lit(2**27))
    recurring = df.groupBy(digest.alias("digest")).count().where(F.col("count") > 1).select(place.alias("place"))
    marked = recurring.groupBy(F.bitmap_bucket_number("place").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("__bits")
    ).checkpoint()
    own = F.pmod(digest, F.lit(2**27))
    rows = df.select(*columns, own.alias("__place")).join(F.broadcast(marked), F.bitmap_bucket_number("__place") == F.col("__bucket"), "left")
    met = _met(F.col("__place"), F.col("__bits"))
    compared = rows.where(met).groupBy(*columns).agg(F.count(F.lit(1)).alias(count_col))
    return rows.where(~met).select(*columns, F.lit(1).cast("long").alias(count_col)).unionByName(compared)


def valid_date_text(c) -> F.Column:
    """True when ``c`` is a real calendar date written ``yyyy-MM-dd``."""
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.coalesce(
        c.rlike(DATE_TEXT_PATTERN) & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == c), F.lit(False)
    )


def quarantine_reason(gid_col: str = "gid__oid", date_col: str = "processed_date") -> F.Column:
    """First failing check of a flat handshake, or NULL for a clean row."""
    g = F.col(gid_col)
    return (
        F.when(g.isNull(), "null_gid")
        .when(~is_object_id(g), "bad_gid")
        .when(~valid_date_text(F.col(date_col)), "bad_processed_date")
    )


def lag_days(date_text: str = "processed_date", ts: str = "rt") -> F.Column:
    """Days between the load date and the UTC date of the event."""
    return F.datediff(F.try_to_date(F.col(date_text), "yyyy-MM-dd"), F.to_date(F.col(ts)))


def late_arrivals(handshakes: DataFrame) -> DataFrame:
    """Per load date: rows on time (lag 0 or 1), late (2 or more), early (negative), worst lag."""
    lag = lag_days()
    return handshakes.groupBy("processed_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag.between(0, 1)).alias("on_time"),
        F.count_if(lag >= 2).alias("late"),
        F.count_if(lag < 0).alias("early"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def late_rows_lost(handshakes: DataFrame, first, end) -> DataFrame:
    """Per event month: rows, rows loaded after the grace day, rows loaded before the month."""
    from connscope.functions.calendar import ts_literal

    rows = handshakes.where((F.col("rt") >= ts_literal(first)) & (F.col("rt") < ts_literal(end)))
    period = F.trunc("rt", "month")
    with_p = rows.withColumn("period", period)
    next_first = F.date_format(F.add_months(F.col("period"), 1), "yyyy-MM-dd")
    this_first = F.date_format(F.col("period"), "yyyy-MM-dd")
    return with_p.groupBy("period").agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.count_if(F.col("processed_date") > next_first).alias("lost_rows"),
        F.count_if(F.col("processed_date") < this_first).alias("early_rows"),
    )


def normalize_ids(handshakes: DataFrame) -> DataFrame:
    """Each distinct raw id text with its canonical form, validity and row count."""
    per_raw = handshakes.where(F.col("gid__oid").isNotNull()).groupBy(F.col("gid__oid").alias("raw")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    gid = normalized_gid(F.col("raw"))
    return per_raw.select("raw", gid.alias("gid"), gid.isNotNull().alias("valid"), "rows")


def unknown_drivers(handshakes: DataFrame, known=vocab.MONTHLY_DRIVERS) -> DataFrame:
    """Driver names outside the allow-list (NULL included) with volume, reach and sightings."""
    d = F.col("entries__raw__driver__name")
    rows = handshakes.where(~in_names(d, known))
    return rows.groupBy(d.alias("d")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("gid__oid").alias("projects"),
        F.min("rt").alias("first_ts"),
        F.max("rt").alias("last_ts"),
    )


def with_valid_gid(handshakes: DataFrame) -> DataFrame:
    """Rows with a well-formed id, which is lower-cased into ``gid``."""
    return handshakes.withColumn("gid", normalized_gid(F.col("gid__oid"))).where(F.col("gid").isNotNull())


def orphan_projects(handshakes: DataFrame, projects: DataFrame) -> DataFrame:
    """Well-formed project ids missing from the projects table, with their volume.

    The handshakes are reduced to one row per id before the anti-join, so a
    hot project never meets the join as millions of rows.
    """
    per_gid = with_valid_gid(handshakes).groupBy("gid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("rt").alias("first_ts"),
        F.max("rt").alias("last_ts"),
        F.countDistinct("entries__raw__driver__name").alias("drivers"),
    )
    known = projects.select(F.col("group_id.oid").alias("gid")).where(F.col("gid").isNotNull())
    return per_gid.join(known, "gid", "left_anti")


def first_last_seen(handshakes: DataFrame, projects: DataFrame) -> DataFrame:
    """Lifetime summary per well-formed project id."""
    rows = with_valid_gid(handshakes)
    per_gid = rows.groupBy("gid").agg(
        F.min("rt").alias("first_ts"),
        F.max("rt").alias("last_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("entries__raw__driver__name").alias("drivers"),
        # A set of months is small, and a second distinct count would expand every row.
        F.size(F.collect_set(F.year("rt") * 100 + F.month("rt"))).cast("long").alias("active_months"),
    )
    known = projects.select(F.col("group_id.oid").alias("gid"), F.lit(True).alias("in_projects")).where(
        F.col("gid").isNotNull()
    ).distinct()
    return per_gid.join(known, "gid", "left").select(
        "gid", "first_ts", "last_ts", "rows", "drivers", "active_months",
        F.coalesce(F.col("in_projects"), F.lit(False)).alias("in_projects"),
    )


def latest_driver_version(handshakes: DataFrame, known=vocab.MONTHLY_DRIVERS) -> DataFrame:
    """Per project and driver, the version seen most recently.

    ``max(struct(rt, dv))`` picks the latest row and, among rows sharing
    that time, the greatest version (NULL sorts lowest, so it wins only
    when every tied row has NULL).  It is an ordinary aggregate, combined
    map-side, so a hot project needs no window over all its rows.
    """
    rows = with_valid_gid(handshakes).where(in_names(F.col("entries__raw__driver__name"), known))
    latest = F.max(F.struct(F.col("rt"), F.col("entries__raw__driver__version").alias("dv")))
    out = rows.groupBy("gid", F.col("entries__raw__driver__name").alias("d")).agg(
        latest.alias("latest"), F.min("rt").alias("first_ts")
    )
    return out.select("gid", "d", F.col("latest.dv").alias("dv"), "first_ts", F.col("latest.rt").alias("last_ts"))


def batch_quality(batches: DataFrame) -> DataFrame:
    """Daily shape checks of nested documents.

    Repeats are counted by grouping identical documents first, so the day
    totals need no self-join.  A digest stands for each document's list, so
    the lists themselves are never shuffled.
    """
    per_doc = batches.select(
        "rt", "gid", "mv",
        F.when(F.col("entries").isNotNull(), F.size("entries")).alias("held"),
        F.sha2(F.to_json("entries", {"ignoreNullFields": "false"}), 256).alias("digest"),
    ).groupBy("rt", "gid", "mv", "held", "digest").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy(F.to_date("rt").alias("date")).agg(
        F.sum("n").alias("documents"),
        F.sum(F.col("n") - 1).alias("repeated"),
        F.sum(F.when(F.col("held").isNull(), F.col("n")).otherwise(0)).alias("null_lists"),
        F.sum(F.when(F.col("held") == 0, F.col("n")).otherwise(0)).alias("empty_lists"),
        F.sum(F.coalesce("held", F.lit(0)) * F.col("n")).alias("entries"),
        F.sum(F.when(F.col("gid").isNull(), F.col("n")).otherwise(0)).alias("null_gid"),
    ).select(
        "date", *[F.col(c).cast("long").alias(c) for c in ("documents", "repeated", "null_lists", "empty_lists", "entries", "null_gid")]
    )


def billing_checks(billing: DataFrame) -> DataFrame:
    """Monthly checks of billing lines."""
    per_line = billing.groupBy(*billing.columns).agg(F.count(F.lit(1)).alias("n"))
    amt = F.col("daily_net_revenue")
    n = F.col("n")

    def count_where(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    return per_line.groupBy(F.trunc("usage_date", "month").alias("period")).agg(
        F.sum(n).cast("long").alias("lines"),
        count_where(F.col("org_id").isNull() | F.col("org_id.oid").isNull()).alias("null_org"),
        count_where(amt.isNull()).alias("null_amount"),
        count_where(amt < 0).alias("credits"),
        count_where(amt == 0).alias("zero"),
        F.sum(n - 1).cast("long").alias("repeated"),
        F.sum(amt * n).cast("decimal(28,2)").alias("net"),
    )


FLAT = list(schemas.FLAT_COLUMNS)
