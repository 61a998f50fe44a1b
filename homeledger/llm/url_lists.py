"""Captures judged by the URL lists that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^(?i)\s*(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def url_host(url: Column) -> Column:
    """The lower-case host of a URL without a final dot, or '' if it has none."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST, 1))
    return F.regexp_replace(host, r"\.+$", "")


def host_suffixes(host: Column) -> Column:
    """The host and every domain above it: a.b.c gives a.b.c, b.c and c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def host_timelines(hosts: DataFrame, changes: DataFrame) -> DataFrame:
    """Validity intervals per host: ``host, valid_from, valid_to, n_block, n_allow``.

    A change applies to its domain and every host below it.  An entry is the pair of domain and
    list; adding it twice or removing what is not listed changes nothing.
    """
    entry = Window.partitionBy("domain", "list_name", "kind").orderBy("changed_at", "step")
    steps = (changes.where("changed_at is not null and domain is not null")
             .select(F.lower(F.trim("domain")).alias("domain"),
                     F.coalesce("list_name", F.lit("")).alias("list_name"),
                     F.when(F.col("kind") == "allow", "allow").otherwise("block").alias("kind"),
                     "changed_at", F.when(F.col("change") == "remove", 0).otherwise(1).alias("step"))
             .groupBy("domain", "list_name", "kind", "changed_at").agg(F.max("step").alias("step"))
             .withColumn("step", F.col("step") - F.coalesce(F.lag("step").over(entry), F.lit(0)))
             .where("step <> 0")
             .groupBy("domain", "changed_at").agg(
                 F.sum(F.expr("if(kind = 'block', step, 0)")).alias("block_step"),
                 F.sum(F.expr("if(kind = 'allow', step, 0)")).alias("allow_step")))
    at_host = (hosts.withColumn("domain", F.explode(host_suffixes(F.col("host"))))
               .join(steps, "domain").groupBy("host", "changed_at")
               .agg(F.sum("block_step").alias("block_step"), F.sum("allow_step").alias("allow_step")))
    in_order = Window.partitionBy("host").orderBy("changed_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_host.select("host", F.col("changed_at").alias("valid_from"),
                          F.lead("changed_at").over(in_order).alias("valid_to"),
                          F.sum("block_step").over(so_far).alias("n_block"),
                          F.sum("allow_step").over(so_far).alias("n_allow"))


def judge_captures(captures: DataFrame, changes: DataFrame, span_days: int = 30) -> DataFrame:
    """Judge every capture by the entries in force when it was fetched.

    ``captures`` has ``page_id, url, fetched_at``; ``changes`` has ``domain, list_name, kind``
    (``block`` or ``allow``), ``change`` (``add`` or ``remove``) and ``changed_at``.  An entry holds
    from the moment it is added until it is removed, the latter excluded.

    Returns one row per capture: ``page_id, url, fetched_at, host, n_block, n_allow, blocked``.  A
    capture is blocked when a block entry and no allow entry holds.  A capture without host or
    fetch time meets no entry.  Further columns are ignored, and repeated rows are each judged.

    Each interval is written once for every span of days that it touches, so the as-of join is an
    equality join on host and span: a busy host is split by time, and by adaptive execution.
    """
    day = 86_400 * span_days
    seen = captures.select("page_id", "url", "fetched_at", url_host(F.col("url")).alias("host"))
    seen = seen.withColumn("span", F.floor(F.unix_timestamp("fetched_at") / day))
    per_host = seen.groupBy("host").agg(F.max("span").alias("last_span"))
    spans = (host_timelines(per_host.select("host"), changes).join(per_host, "host")
             .withColumn("first", F.floor(F.unix_timestamp("valid_from") / day))
             .withColumn("last", F.least("last_span", F.coalesce(
                 F.floor(F.unix_timestamp("valid_to") / day), F.col("last_span"))))
             .where("first <= last and (n_block > 0 or n_allow > 0)")
             .select("host", "valid_from", "valid_to", "n_block", "n_allow",
                     F.explode(F.sequence("first", "last")).alias("span")))
    left, right = seen.alias("c"), spans.alias("i")
    holds = ((F.col("c.host") == F.col("i.host")) & (F.col("c.span") == F.col("i.span"))
             & (F.col("c.fetched_at") >= F.col("i.valid_from"))
             & (F.col("i.valid_to").isNull() | (F.col("c.fetched_at") < F.col("i.valid_to"))))
    n_block, n_allow = (F.coalesce(F.col(f"i.{x}"), F.lit(0)) for x in ("n_block", "n_allow"))
    return left.join(right, holds, "left").select(
        "c.page_id", "c.url", "c.fetched_at", "c.host", n_block.alias("n_block"),
        n_allow.alias("n_allow"), ((n_block > 0) & (n_allow == 0)).alias("blocked"))
