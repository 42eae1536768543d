"""URL filters: each capture is judged by the list entries that were active when it was fetched.

Lists of domains change over time. The dated entries of a domain become validity intervals,
each up to the next entry, and a capture is joined to the interval of its host or of the
closest parent domain that holds its time of fetching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refaudit.operators.joins import broadcast_if_small


def validity_intervals(entries: DataFrame) -> DataFrame:
    """domain, listed, valid_from and valid_to (null: still valid) of (domain, dated_at, listed).

    Of entries of a domain with one date, a listing wins over a removal. Entries with a null
    are ignored; domains are compared in lower case.
    """
    dated = entries.select(F.lower("domain").alias("domain"), F.col("dated_at").alias("valid_from"), "listed").dropna()
    dated = dated.groupBy("domain", "valid_from").agg(F.max("listed").alias("listed"))
    return dated.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from")))


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """page_id, host, blocked, by_domain and listed_since for each row (page_id, url, fetched_at).

    The closest domain with an active entry decides: ``a.example.com`` before
    ``example.com``. A null or hostless url and a null time are not blocked. Rows that repeat
    a page_id with the same url and time are judged once; other columns are ignored.

    Captures are reduced to distinct (host, time) pairs before the join, and hosts to their
    parent domains, so a busy host costs no more rows than it has times.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    pages = captures.select("page_id", host.alias("host"), "fetched_at").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.struct(i.alias("depth"), F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("domain")))
    asked = pages.where("host != '' and fetched_at is not null").select("host", "fetched_at").distinct()
    asked = asked.select("host", "fetched_at", F.explode(parents).alias("p")).select("host", "fetched_at", "p.*")
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = asked.join(broadcast_if_small(validity_intervals(entries)), "domain").where(active)
    closest = found.groupBy("host", "fetched_at").agg(F.min(F.struct("depth", "domain", "valid_from", "listed")).alias("e"))
    judged = pages.join(closest, ["host", "fetched_at"], "left")
    blocked = F.coalesce("e.listed", F.lit(False))
    return judged.select("page_id", "host", "fetched_at", blocked.alias("blocked"), F.when(blocked, F.col("e.domain")).alias("by_domain"), F.when(blocked, F.col("e.valid_from")).alias("listed_since"))
