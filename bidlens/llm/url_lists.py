"""URL filtering against lists that change over time.

A list is a log of dated additions and removals of hosts, domains and path
prefixes.  The log becomes validity intervals, and every capture is judged by
the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def validity_intervals(log: DataFrame, entry: str = "entry", action: str = "action", at: str = "listed_at") -> DataFrame:
    """``entry, valid_from, valid_to`` from ``add`` and ``remove`` events; an open interval ends at null.

    Events without an entry or time are ignored.  Of events at the same time,
    ``remove`` comes last; repeated additions continue the interval.
    """
    events = log.select(F.lower(F.trim(F.col(entry))).alias("entry"), F.col(action).alias("action"), F.col(at).alias("valid_from")).where("entry is not null and valid_from is not null")
    by_time = Window.partitionBy("entry").orderBy("valid_from")
    latest = events.groupBy("entry", "valid_from").agg(F.max("action").alias("action"))
    changes = latest.withColumn("before", F.lag("action").over(by_time)).where(~F.col("action").eqNullSafe(F.col("before")))
    return changes.withColumn("valid_to", F.lead("valid_from").over(by_time)).where("action = 'add'").select("entry", "valid_from", "valid_to")


def url_keys(url: Column) -> Column:
    """What a list entry for this URL can look like: its host, each parent domain, and the host with each path prefix."""
    parts = lambda k: F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)(?::\d+)?([^?#]*)", k)
    labels = F.split(F.lower(parts(1)), r"\.")
    folders = F.filter(F.split(F.lower(parts(2)), "/"), lambda x: x != "")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.when(F.size(folders) > 0, F.transform(F.sequence(F.lit(1), F.size(folders)), lambda i: F.concat(F.lower(parts(1)), F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i), "/"))))
    return F.array_distinct(F.filter(F.concat(domains, F.coalesce(prefixes, F.array().cast("array<string>"))), lambda k: k != ""))


def judge_captures(captures: DataFrame, intervals: DataFrame, id: str = "page_id", url: str = "url", at: str = "fetched_at") -> DataFrame:
    """``id, url, fetched_at, blocked, entry``: each capture with the longest entry that was active at its fetch time.

    Null URLs, URLs without a host and captures without a time match nothing
    and are not blocked.  Repeated captures are judged each.
    """
    rows = captures.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(at).alias("at"))
    # one key set per distinct URL and time: repeated captures cost one row
    keys = rows.where("url is not null and at is not null").select("url", "at").distinct().select("url", "at", F.explode(url_keys(F.col("url"))).alias("entry"))
    active = keys.join(intervals, "entry").where("at >= valid_from and (valid_to is null or at < valid_to)")
    verdicts = active.groupBy("url", "at").agg(F.max(F.struct(F.length("entry").alias("n"), "entry")).entry.alias("entry"))
    judged = rows.join(verdicts, ["url", "at"], "left")
    return judged.select(F.col("id").alias(id), F.col("url").alias(url), F.col("at").alias(at), F.col("entry").isNotNull().alias("blocked"), "entry")
