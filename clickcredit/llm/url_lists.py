"""Judge captured URLs by the block lists that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def host_of(url: Column) -> Column:
    """The lower-cased host of a URL, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    host = F.regexp_replace(host, r"\.+$", "")
    return F.when(host != "", host)


def validity(entries: DataFrame) -> DataFrame:
    """Dated changes (list, domain, dated, listed) -> (domain, periods): when which list had it.

    An entry holds from the time of a change that lists it to the time of the next change, or
    on. Of several changes at one time, a removal wins. Rows without a domain or date are
    left out. Changes of one domain are few, and become one array.
    """
    changes = (
        entries.select("list", F.regexp_replace(F.lower(F.trim("domain")), r"^\.+|\.+$", "").alias("domain"), F.col("dated").cast("timestamp"), "listed")
        .where("domain != '' and dated is not null")
        .groupBy("list", "domain", "dated")
        .agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
    )
    following = F.lead("dated").over(Window.partitionBy("list", "domain").orderBy("dated"))
    return (
        changes.withColumn("until", following)
        .where("listed")
        .groupBy("domain")
        .agg(F.collect_list(F.struct("list", F.col("dated").alias("since"), "until")).alias("periods"))
    )


def judge_captures(captures: DataFrame, entries: DataFrame, salts: int = 32) -> DataFrame:
    """One row per capture (page_id, url, fetched_at): page_id, url, fetched_at, host, lists, blocked.

    `lists` names, in order, the lists that had the host or a domain above it at the time of
    the fetch. A capture without a host or fetch time is on no list. Repeated captures are
    judged one by one. Other columns are ignored, and an empty table gives an empty result.

    Captures of one host can be a large share of all, so domains are looked up under `salts`
    copies of each list entry, and each distinct host and time of a salt is looked up once.
    """
    host = F.col("host")
    seen = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    seen = seen.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(salts)).cast("int"))
    above = F.expr("transform(sequence(1, size(split(host, '[.]'))), k -> substring_index(host, '.', -k))")
    lookups = seen.where("host is not null and fetched_at is not null").select("host", "fetched_at", "salt").distinct()
    listed = validity(entries).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    holds = lambda p: (p["since"] <= F.col("fetched_at")) & (p["until"].isNull() | (p["until"] > F.col("fetched_at")))
    hits = (
        lookups.withColumn("domain", F.explode(above))
        .join(listed, ["domain", "salt"])
        .select("host", "fetched_at", "salt", F.explode(F.filter("periods", holds)["list"]).alias("list"))
        .groupBy("host", "fetched_at", "salt")
        .agg(F.sort_array(F.collect_set("list")).alias("lists"))
    )
    return seen.join(hits, ["host", "fetched_at", "salt"], "left").select(
        "page_id",
        "url",
        "fetched_at",
        "host",
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
        F.col("lists").isNotNull().alias("blocked"),
    )
