"""Dated URL lists applied to captures as they stood when each page was fetched.

List entries are events: an address is added or removed on a day. They become
intervals of validity, and an as-of join finds the intervals that hold on the day
of a capture. Captures are first reduced to distinct places and days, so a host
with very many pages is looked up once a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without port and user, or null."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def path_of(url: Column, depth: int) -> Column:
    """The first ``depth`` parts of a URL's path, in lower case."""
    path = F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+/([^?#]*)", 1), F.lit(""))
    parts = F.array_remove(F.split(F.lower(path), "/"), "")
    return F.slice(parts, 1, depth)


def intervals(entries: DataFrame) -> DataFrame:
    """(address, category, since, until) from events (address, category, day, listed).

    An entry holds from the day it is added up to, not including, the day it is
    removed; ``until`` is null while it stands. Added and removed on one day
    counts as removed. Events with a null address or day are ignored.
    """
    events = entries.where("address is not null and day is not null").select(F.rtrim(F.lower("address"), F.lit("/")).alias("address"), "category", F.to_date("day").alias("since"), F.coalesce("listed", F.lit(False)).alias("listed"))
    daily = events.groupBy("address", "category", "since").agg(F.min("listed").alias("listed"))
    until = F.lead("since").over(Window.partitionBy("address", "category").orderBy("since"))
    return daily.withColumn("until", until).where("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (with ``url`` and ``fetched_at``) and what the list said at the time of each.

    An address is a host, which covers its subdomains, or a host with the first
    parts of a path (``example.org/forum/old``), which covers all below it. New columns: ``blocked``, and the
    longest matching ``entry`` with its ``entry_category``, null if none; columns
    of these names are replaced. A capture whose URL has no host or whose time is
    null is not blocked. Repeated rows stay.
    """
    names = [c for c in captures.columns if c not in ("blocked", "entry", "entry_category")]
    standing = intervals(entries)
    # No longer path can match, so captures are told apart only by so many parts.
    depth = standing.agg(F.max(F.size(F.split("address", "/")))).first()[0] or 1
    path = path_of(F.col("url"), depth - 1) if depth > 1 else F.array().cast("array<string>")
    own = captures.select(*(F.col(f"`{c}`") for c in names), host_of(F.col("url")).alias("host_"), path.alias("path_"), F.to_date("fetched_at").alias("day_"))
    places = own.select("host_", "path_", "day_").where("host_ is not null and day_ is not null").distinct()
    parts = F.split("host_", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    paths = F.transform(F.sequence(F.lit(0), F.size("path_")), lambda i: F.array_join(F.slice("path_", 1, i), "/"))
    addresses = F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.when(p == "", d).otherwise(F.concat(d, F.lit("/"), p)))))
    asked = places.withColumn("address", F.explode(addresses))
    held = asked.join(standing, "address").where("day_ >= since and (until is null or day_ < until)")
    best = F.max(F.struct(F.length("address"), "address", "category")).alias("best")
    verdict = held.groupBy("host_", "path_", "day_").agg(best)
    return own.join(verdict, ["host_", "path_", "day_"], "left").select(
        *(F.col(f"`{c}`") for c in names), F.col("best").isNotNull().alias("blocked"), F.col("best.address").alias("entry"), F.col("best.category").alias("entry_category")
    )
