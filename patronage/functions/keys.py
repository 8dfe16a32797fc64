"""Customer keys and money as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space, as Java's \s defines it.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def customer_key(raw: Column) -> Column:
    """Read a raw review customer key as a purchase customer id.

    The text is trimmed of surrounding white space and a trailing ``.`` plus
    digits is dropped; what is left must be a 32-bit integer with optional
    sign and leading zeros.  Anything else (``'abc'``, ``''``, ``'.5'``,
    NULL, out-of-range numbers) gives NULL.  So ``'7'``, ``' 7'``, ``'007'``
    and ``'7.0'`` all read as 7.
    """
    core = F.regexp_replace(strip_space(raw), r"\.[0-9]+$", "")
    return F.when(core.rlike(r"^[+-]?[0-9]+$"), core.try_cast("int"))


def key_issue(raw: Column, has_purchases: Column) -> Column:
    """Name the first problem of a raw review customer key, or ``'ok'``."""
    trimmed = strip_space(raw)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(trimmed == "", F.lit("empty"))
        .when(customer_key(raw).isNull(), F.lit("non_numeric"))
        .when(trimmed != raw, F.lit("padded"))
        .when(trimmed.rlike(r"\.[0-9]+$"), F.lit("decimal_form"))
        .when(F.regexp_replace(trimmed, r"^[+-]", "").startswith("0"), F.lit("leading_zeros"))
        .when(~F.coalesce(has_purchases, F.lit(False)), F.lit("no_purchases"))
        .otherwise(F.lit("ok"))
    )


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price, each as a 32-bit float, product in 32-bit float.

    Signs are kept and a NULL factor gives NULL.  The explicit casts make the
    result independent of ANSI mode, which would otherwise widen to double.
    """
    return quantity.cast("float") * unit_price.cast("float")


def exact_line_amount(quantity: Column, unit_price: Column) -> Column:
    """Quantity times a DECIMAL(8,3) price as an exact decimal."""
    return quantity.cast("decimal(10,0)") * unit_price.cast("decimal(8,3)")


def country_key(country: Column) -> Column:
    """Fold country spellings: trim surrounding white space and uppercase."""
    return F.upper(strip_space(country))


def month_of(ts: Column) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM``; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM")
