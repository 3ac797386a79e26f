"""Block lists that change over time, applied to page captures.

A list is a log of dated changes: an entry (a domain, or a page as domain/path)
is added or removed.  Changes become validity intervals, intervals become
timelines of the lists that hold a host or a page, and an as-of join gives every
capture the lists that held it when it was fetched, however the lists look now.

Only DataFrame operations are used.  Timelines have no overlaps, so the join
makes one row for each capture.  A host may hold a large share of the captures, so
its captures are dealt over several parts and its short timeline is copied to each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


HOST_PARTS = 16


def url_host(url: Column) -> Column:
    """The host in lower case, without user, port or final dot; null if there is none.
    What stands before a colon and a digit is a host with its port, not a scheme."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:(?![0-9]))?+(?://)?+(?:[^/?#@]*@)?+([^/?#:]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def url_page(url: Column) -> Column:
    """Host and path, without query, fragment and final slashes."""
    path = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?+(?://)?+[^/?#]*(/[^?#]*)", 1)
    return F.concat(url_host(url), F.regexp_replace(path, "/+$", ""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list_name, entry, valid_from, valid_until) from changes (list_name, entry,
    action 'add' or 'remove', changed_at).  An entry is valid from its addition up
    to, not including, its removal; ``valid_until`` is null while it stands.
    Repeated changes count once; at the same instant a removal comes last.  Rows
    with a null are ignored."""
    own = Window.partitionBy("list_name", "entry").orderBy("changed_at", "action")
    entry = F.when(F.col("entry").contains("/"), url_page(F.col("entry"))).otherwise(url_host(F.col("entry")))
    turns = (changes.select("list_name", entry.alias("entry"), "action", "changed_at").dropna()
             .where(F.col("action").isin("add", "remove"))
             .withColumn("_before", F.lag("action", 1, "remove").over(own)).where("action <> _before"))
    return (turns.withColumn("valid_until", F.lead("changed_at").over(own)).where("action = 'add'")
            .where("valid_until is null or valid_until > changed_at")
            .select("list_name", "entry", F.col("changed_at").alias("valid_from"), "valid_until"))


def timelines(intervals: DataFrame, key: str) -> DataFrame:
    """(key, since, until, lists): for each key the times between two changes, with
    the sorted lists that held it then.  Times without a list are left out."""
    edges = intervals.select(key, F.explode(F.array("valid_from", "valid_until")).alias("since")).where("since is not null")
    steps = edges.distinct().withColumn("until", F.lead("since").over(Window.partitionBy(key).orderBy("since")))
    return (steps.join(intervals, key).where("valid_from <= since and (valid_until is null or valid_until > since)")
            .groupBy(key, "since", "until").agg(F.sort_array(F.collect_set("list_name")).alias("lists")))


def _as_of(captures: DataFrame, timeline: DataFrame, key: str, into: str) -> DataFrame:
    at = timeline.withColumnsRenamed({key: "_key", "since": "_since", "until": "_until", "lists": into}).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    held = ((F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_copy")) & (F.col("_fetched") >= F.col("_since"))
            & (F.col("_until").isNull() | (F.col("_fetched") < F.col("_until"))))
    return captures.join(at, held, "left").drop("_key", "_copy", "_since", "_until")


def filter_urls(captures: DataFrame, changes: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with ``host``, ``lists`` (the sorted names of the lists that held
    the page, its host or a parent domain when it was fetched) and ``kept`` (no list
    did).  A capture without url or fetch time is on no list."""
    intervals = validity_intervals(changes)
    simple = [f.name for f in captures.schema if isinstance(f.dataType, (T.StringType, T.NumericType, T.TimestampType))]
    part = F.pmod(F.xxhash64(*[F.col(f"`{name}`") for name in simple]), F.lit(HOST_PARTS)).cast("int")
    rows = captures.withColumn("_part", part).drop("host", "lists", "kept").withColumns(
        {"host": url_host(F.col(url)), "_page": url_page(F.col(url)), "_fetched": F.col(fetched).cast("timestamp")})
    hosts = rows.select("host").where("host is not null").distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    by_domain = intervals.where("not contains(entry, '/')")
    by_host = hosts.select("host", F.explode(domains).alias("entry")).join(by_domain, "entry").drop("entry")
    by_page = intervals.where("contains(entry, '/')").withColumnRenamed("entry", "_page")
    found = _as_of(_as_of(rows, timelines(by_host, "host"), "host", "_of_host"), timelines(by_page, "_page"), "_page", "_of_page")
    none = F.array().cast("array<string>")
    lists = F.array_sort(F.array_union(F.coalesce("_of_host", none), F.coalesce("_of_page", none)))
    return found.withColumn("lists", lists).withColumn("kept", F.size("lists") == 0).drop(
        "_page", "_part", "_fetched", "_of_host", "_of_page")
