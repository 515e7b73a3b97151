"""Checking crawled URLs against the block lists that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.llm.common import stored

AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"
PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)"


def url_host(url: Column) -> Column:
    """Lower-case host without port, user or closing dot; empty if there is none."""
    return F.rtrim(F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), AUTHORITY, 1)), F.lit("."))


def url_keys(url: Column, depth: int) -> Column:
    """List patterns that would cover ``url``: its host, the domains above it, and the
    host with the first 1 to ``depth`` parts of the path."""
    host, labels = url_host(url), F.split(url_host(url), r"\.")
    parts = F.filter(F.split(F.regexp_extract(F.coalesce(url, F.lit("")), PATH, 1), "/"), lambda p: p != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(
        F.slice(parts, 1, depth), lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(parts, 1, i + 1), "/"))
    )
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(domains, paths)))


def _normal(pattern: Column) -> Column:
    """A list pattern as ``url_keys`` writes it: host in lower case, path as it is, no closing slash."""
    host = F.substring_index(pattern, "/", 1)
    return F.concat(F.lower(host), F.substr(F.rtrim(pattern, F.lit("/")), F.length(host) + 1))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list changes into periods: ``pattern``, ``category``, ``since``, ``until``.

    ``entries`` has ``pattern``, ``action`` (``add`` or ``remove``), ``category`` and ``listed_on``.
    A pattern is listed from the time of its ``add`` up to that of the next change, a date
    being its midnight; ``until`` is null while it still is.  Of several changes at one time an
    ``add`` counts, with the first category in order.  Case counts in paths, not in hosts.  Rows without
    pattern or date, or with another action, say nothing.
    """
    changes = (
        entries.filter(F.col("pattern").isNotNull() & F.col("listed_on").isNotNull() & F.col("action").isin("add", "remove"))
        .groupBy(_normal(F.col("pattern")).alias("pattern"), F.col("listed_on").cast("timestamp").alias("since"))
        .agg(F.min(F.struct("action", "category")).alias("change"))
    )
    order = Window.partitionBy("pattern").orderBy("since")
    return (
        changes.withColumn("until", F.lead("since").over(order))
        .filter("change.action = 'add'")
        .select("pattern", "change.category", "since", "until")
    )


def filter_urls(captures: DataFrame, entries: DataFrame, url_col: str = "url", fetched_col: str = "fetched_at") -> DataFrame:
    """Add ``blocked``, ``pattern`` and ``category`` to every capture.

    A capture is blocked if a pattern that covers its URL was listed at the time of the
    fetch; a pattern is a domain, which covers its subdomains too, or a host with the
    start of a path.  The longest such pattern is named.  See ``validity_intervals`` for
    ``entries``.

    The as-of join has two steps.  Per pattern, the days asked for and the listing periods are
    put in one order, and each day takes the last period begun before it.  Together with
    the periods that begin on the day, these are compared with the time of each fetch.
    However many captures a site has, an ordered group holds a row a day at most.

    A null or malformed URL, or a null time, is never blocked.  All captures are returned,
    repeated ones too.  Other columns pass through; existing ones named like the three
    results are replaced.
    """
    periods = stored(validity_intervals(entries), "url-periods")
    depth = periods.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0
    columns = [c for c in captures.columns if c not in ("blocked", "pattern", "category")]
    rows = captures.select(F.struct(*columns).alias("row"), F.col(url_col).alias("url"), F.col(fetched_col).cast("timestamp").alias("at"))
    keys = rows.select("url", "at").dropna().distinct().withColumn("pattern", F.explode(url_keys(F.col("url"), depth)))
    period = F.struct("since", "until", "category").alias("period")
    day = F.to_date("since").alias("day")
    midnights = keys.select("pattern", F.to_date("at").alias("day")).distinct().withColumn("since", F.col("day").cast("timestamp"))
    # A period that begins at midnight counts among those of the day.
    order = Window.partitionBy("pattern").orderBy("since", F.col("period").isNotNull())
    before = F.last("period", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    earlier = (
        midnights.unionByName(periods.select("pattern", "since", period), allowMissingColumns=True)
        .withColumn("before", before)
        .filter(F.col("period").isNull() & F.col("before").isNotNull())
        .select("pattern", "day", F.col("before").alias("period"))
    )
    listed = earlier.unionByName(periods.select("pattern", day, period)).groupBy("pattern", "day").agg(F.collect_list("period").alias("periods"))
    hits = (
        keys.withColumn("day", F.to_date("at"))
        .join(listed, ["pattern", "day"])
        .select("url", "at", "pattern", F.inline("periods"))
        .filter((F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
        .groupBy("url", "at")
        .agg(F.max(F.struct(F.length("pattern").alias("length"), "pattern", "category")).alias("hit"))
    )
    return rows.join(hits, ["url", "at"], "left").select(
        "row.*", F.col("hit").isNotNull().alias("blocked"), F.col("hit.pattern").alias("pattern"), F.col("hit.category").alias("category")
    )
