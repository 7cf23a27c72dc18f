"""URL filtering against the list entries that were active when a page was fetched.

Dated additions and removals of an entry become validity intervals. A capture is looked up under
each domain and path prefix of its URL, as of its fetch time. Everything runs as DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.common import staged


def _address(url: str | Column) -> Column:
    """A URL without scheme, user, port and fragment, its host in lower case, as host and rest."""
    bare = F.regexp_replace(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//", "")
    bare = F.regexp_replace(bare, "#.*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*", 0), r"^.*@|\.?(?::\d*)?$", ""))
    return F.struct(host.alias("host"), F.regexp_extract(bare, r"^[^/?]*(.*)$", 1).alias("rest"))


def lookup_keys() -> Column:
    """What an entry may say to match: the host, each parent domain, and the host with each leading
    part of the path that ends in a slash, or with the whole path and query."""
    return F.expr("""array_distinct(concat(
        transform(sequence(1, size(labels)), i -> array_join(slice(labels, i, size(labels)), '.')),
        transform(sequence(1, size(steps)), i -> concat(address.host, array_join(slice(steps, 1, i), '/'),
                                                       CASE WHEN i < size(steps) THEN '/' ELSE '' END)),
        array(concat(address.host, address.rest))))""")


def validity(events: DataFrame) -> DataFrame:
    """Intervals (entry, since, until) from dated events (entry, action, listed_at).

    An entry holds from an ``add`` until its next event; ``until`` is null while it lasts. Of events
    at one time, a removal counts last. Events without entry or time are passed over.
    """
    events = events.where("listed_at IS NOT NULL").select(_address("entry").alias("a"), "action", "listed_at")
    events = events.select(F.concat("a.host", "a.rest").alias("entry"), "action", "listed_at").where("entry <> ''").distinct()
    by_time = Window.partitionBy("entry").orderBy("listed_at", "action")
    return (events.withColumn("until", F.lead("listed_at").over(by_time)).where("action = 'add'")
            .select("entry", F.col("listed_at").alias("since"), "until").where("until IS NULL OR since < until"))


def blocked_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Judge every capture (page_id, url, fetched_at) by the entries active at its fetch time.

    Returns page_id, url, fetched_at, blocked, n_entries and entry, the longest one that matched. A
    capture without URL or time matches nothing. Rows that repeat are returned each.
    """
    intervals = staged(validity(events).groupBy("entry").agg(
        F.collect_list(F.struct("since", "until")).alias("times")), "list-intervals")
    visits = captures.select("url", "fetched_at").where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    visits = visits.withColumn("address", _address("url")).where("address.host <> ''")
    visits = visits.select("url", "fetched_at", "address", F.split("address.host", r"\.").alias("labels"),
                           F.split(F.regexp_extract("address.rest", r"^[^?]*", 0), "/").alias("steps"))
    looked_up = visits.select("url", "fetched_at", F.explode(lookup_keys()).alias("entry"))
    # Judged inside the aggregate: as a filter, Spark moves this into the join condition, and a broadcast
    # join then fails to bind a lambda that reads both sides.
    holds = F.expr("exists(times, t -> t.since <= fetched_at AND (t.until IS NULL OR fetched_at < t.until))")
    active = (looked_up.join(intervals, "entry").groupBy("url", "fetched_at")
              .agg(F.count_if(holds).alias("n"), F.max(F.when(holds, F.struct(F.length("entry"), "entry"))).alias("top"))
              .where("n > 0"))
    active = staged(active.select(F.col("url").alias("u"), F.col("fetched_at").alias("t"), "n", F.col("top.entry").alias("entry")), "listed")
    return captures.alias("c").join(active.alias("a"), F.expr("c.url = a.u AND c.fetched_at = a.t"), "left").select(
        "c.page_id", "c.url", "c.fetched_at", F.col("a.n").isNotNull().alias("blocked"),
        F.coalesce("a.n", F.lit(0)).alias("n_entries"), "a.entry")
