"""Filter captures by a URL list as it stood when each page was fetched.

List entries are dated: from its day on, an entry blocks or allows a host and
its subdomains.  Entries become validity intervals, and each capture is judged by
the intervals that hold at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """The lower-case host of a URL without port, user or final dot; null if it has none."""
    found = F.regexp_extract(url, r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(F.rtrim(found, F.lit("."))), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries into intervals: ``listed_host``, ``blocked``, ``valid_from``, ``valid_to``.

    ``entries`` has ``host``, ``blocked`` (boolean) and ``listed_at``.  An entry
    holds until the next one for the same host; the last has no end.  Of entries
    with the same host and time, a block wins.  Incomplete entries are ignored.
    """
    dated = entries.where("host is not null and blocked is not null and listed_at is not null")
    dated = dated.groupBy(F.lower("host").alias("listed_host"), "listed_at").agg(F.max("blocked").alias("blocked"))
    later = F.lead("listed_at").over(Window.partitionBy("listed_host").orderBy("listed_at"))
    return dated.select("listed_host", "blocked", F.col("listed_at").alias("valid_from"), later.alias("valid_to"))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture by the list at its fetch time.

    ``captures`` has ``url`` and ``fetched_at``; its columns come back with
    ``url_host``, ``blocked`` and ``blocked_by``, the listed host that decided,
    which replace columns of these names.
    The entry for the longest matching host counts, so an allowed subdomain
    stays allowed under a blocked domain.  A capture without host or time, or
    without a valid entry, is not blocked.  Repeated rows come back repeated.
    """
    added = ("url_host", "blocked", "blocked_by")
    own = [F.col(f"capture.`{c}`").alias(c) for c in captures.columns if c.lower() not in added]
    at = captures.select(host(F.col("url")).alias("url_host"), "fetched_at", F.struct("*").alias("capture"))
    # Look entries up once per host and month, not once per capture.  A month's rules
    # are the entries it began with and those dated in it, however long a host's history is.
    at = at.withColumn("month", F.trunc(F.to_date("fetched_at"), "month"))
    labels = F.split("url_host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = at.where("url_host is not null and month is not null").select("url_host", "month").distinct()
    entry = F.struct(F.length("listed_host").alias("size"), "valid_from", "valid_to", "blocked", "listed_host")
    rules = (
        asked.withColumn("listed_host", F.explode(parents))
        .join(validity_intervals(entries), "listed_host")
        .where("valid_from < add_months(month, 1) and (valid_to is null or valid_to > month)")
        .groupBy("url_host", "month")
        .agg(F.collect_list(entry).alias("rules"))
    )
    held = F.filter(
        "rules",
        lambda r: (r.valid_from <= F.col("fetched_at")) & (r.valid_to.isNull() | (F.col("fetched_at") < r.valid_to)),
    )
    verdict = F.array_max(held)
    blocked = F.coalesce(verdict.blocked, F.lit(False))
    return at.join(rules, ["url_host", "month"], "left").select(
        *own, "url_host", blocked.alias("blocked"), F.when(blocked, verdict.listed_host).alias("blocked_by")
    )
