"""Filtering web captures by block lists that change over time.

A list is a log of dated changes: a domain is added, later perhaps removed.
Changes become validity intervals, and each capture is judged by the entries
that were active when it was fetched, so a page is neither blocked by an entry
that came later nor freed by a later removal.  An entry covers its domain and
all hosts below it; of several active entries the most specific one counts.

Hosts are looked up once each; their intervals then join the captures by host,
and adaptive execution splits a host that has very many captures.

Captures without a host or a time are never blocked.  Of two changes of a
domain at the same time, the removal counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditshare.plans.session import materialize

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without a final dot; NULL if it has none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    return F.when(host != "", host)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``domain``, ``valid_from`` and ``valid_to`` (exclusive, NULL if still valid) from changes (``domain``, ``changed_at``, ``listed``)."""
    dated = changes.groupBy(F.lower("domain").alias("domain"), "changed_at").agg(F.min("listed").alias("listed"))
    order = Window.partitionBy("domain").orderBy("changed_at")
    return (
        dated.filter("domain is not null and changed_at is not null")
        .withColumn("valid_to", F.lead("changed_at").over(order))
        .filter("listed")
        .select("domain", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def filter_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked`` and the ``blocked_by`` domain; repeated rows stay, each with its verdict."""
    whole = F.struct(*[captures[c] for c in captures.columns]).alias("_capture")
    hosted = captures.select(whole, host_of(captures[url_col]).alias("_host"), captures[time_col].alias("_at"))
    labels = F.split("_host", r"\.")
    levels = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )
    hosts = hosted.select("_host").filter("_host is not null").distinct()
    listed = materialize(
        hosts.select(F.col("_host").alias("_listed_host"), F.explode(levels).alias("domain"))
        .join(validity_intervals(changes), "domain")
        .groupBy("_listed_host")
        .agg(F.array_sort(F.collect_list(F.struct((-F.length("domain")).alias("rank"), "domain", "valid_from", "valid_to"))).alias("_entries"))
    )
    at = F.col("_at")
    active = F.filter("_entries", lambda e: (e["valid_from"] <= at) & (e["valid_to"].isNull() | (at < e["valid_to"])))
    by = F.get(active, F.lit(0))["domain"]
    return hosted.join(listed, hosted["_host"] == listed["_listed_host"], "left").select("_capture", by.alias("_by")).select(
        "_capture.*", F.col("_by").isNotNull().alias("blocked"), F.col("_by").alias("blocked_by")
    )
