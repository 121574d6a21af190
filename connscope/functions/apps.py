"""Predicates on driver and application names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from connscope import vocab


def _any(preds) -> Column:
    return reduce(lambda x, y: x | y, preds)


def contains_any(c: Column, substrings) -> Column:
    """True when ``c`` contains one of ``substrings`` (case-sensitive)."""
    return _any([c.contains(s) for s in substrings])


def is_internal_app(a: Column, internal=vocab.INTERNAL_APPS) -> Column:
    """Vendor-internal tool: the name contains an internal substring.

    A NULL application is never internal, so the result is never NULL.
    """
    return F.coalesce(contains_any(a, internal), F.lit(False))


def is_excluded_app(
    a: Column,
    exact=vocab.EXCLUDED_APPS_EXACT,
    prefixes=vocab.EXCLUDED_APPS_PREFIX,
    any_case_prefix=vocab.EXCLUDED_APPS_PREFIX_ANY_CASE,
) -> Column:
    """Application the monthly reports leave out; NULL names are kept (False)."""
    pred = a.isin(list(exact)) | _any([a.startswith(p) for p in prefixes])
    if any_case_prefix:
        pred = pred | F.lower(a).startswith(any_case_prefix.lower())
    return F.coalesce(pred, F.lit(False))


def in_names(c: Column, names) -> Column:
    """Exact membership; NULL is never a member."""
    return F.coalesce(c.isin(list(names)), F.lit(False))


def driver_family(d: Column, families=vocab.FAMILIES) -> Column:
    """Family label: the first listed substring ``d`` contains, else ``d`` itself."""
    expr = None
    for needle, label in families:
        cond = d.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(d)


def revenue_category(sku: Column, support_sku: str = vocab.SUPPORT_SKU) -> Column:
    """'support' for the support SKU (exact), else 'infrastructure', NULL included."""
    return F.when(sku == support_sku, F.lit("support")).otherwise(F.lit("infrastructure"))


def connector_tags(d: Column, a: Column) -> Column:
    """The connectors a handshake belongs to, as an array: Spark and Kafka by
    driver name, the BI connector (``bic``) by application name.  A handshake
    can belong to two connectors."""
    return F.array_compact(F.array(
        F.when(in_names(d, vocab.SPARK), F.lit("spark")),
        F.when(in_names(d, vocab.KAFKA), F.lit("kafka")),
        F.when(in_names(a, vocab.BIC_APPS), F.lit("bic")),
    ))
