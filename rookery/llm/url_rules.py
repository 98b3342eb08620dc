"""Allow and block rules for URLs, matched by a sorted sweep.

A rule holds for a host, all its subdomains, and paths that start with the rule's. Hosts are
written in reverse (``www.example.com`` as ``com.example.www.``) with the path behind, so
all that a rule covers on its own host is one interval of sorted keys. A URL takes part
once for each of its parent domains. Rules and URLs are range-partitioned and sorted
together; the sweep carries the stack of rules nested around the last rule seen, and a URL's
rules are those of the stack that its key starts with. The longest one decides.

A popular host spans many partitions, since equal keys are spread by path; what is open
where a partition starts is taken over from the partitions before it.

Defined results: a null URL, or one without ``://``, has an empty host and path. URLs that no
rule covers get the default verdict. Repeated rows are each judged. With no rules or no URLs
the result is all default verdicts, or empty. All steps are built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.session import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with the rules nested around it, itself included, shortest first."""
    named = rules.select(
        F.concat(F.array_join(_reversed_labels(F.col("host")), "."), F.lit("."), "path").alias("key"),
        F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("entry")).distinct()
    prefixes = named.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n")).distinct()
    around = named.select(F.col("key").alias("outer"), F.struct(F.col("key").alias("key"), "entry").alias("entry"))
    return (prefixes.withColumn("outer", F.expr("left(key, n)")).join(around, "outer")
            .groupBy("key").agg(F.sort_array(F.collect_list("entry")).alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``rules``: ``host, path, verdict``. Of the rules that fit, the one with the longest host
    and path together wins, then the one with the longer host.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = _reversed_labels(F.col("host"))
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit("."), "path"))
    probes = urls.select("host", "path").distinct().select("host", "path", F.explode(parents).alias("key"))
    stacks = _rule_stacks(rules)
    both = probes.withColumn("stack", F.lit(None).cast(stacks.schema["stack"].dataType)).unionByName(
        stacks.select(F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"), "key", "stack"))
    swept = written(both.repartitionByRange("key", "host", "path").withColumn("part", F.spark_partition_id()), "url_sweep")

    last_of_part = swept.groupBy("part").agg(
        F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("last"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_part.select("part", F.last("last", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("part").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = swept.join(carried, "part").withColumn(
        "open", F.coalesce(F.last("stack", ignorenulls=True).over(so_far), "carried"))
    fitting = F.filter("open", lambda r: F.col("key").startswith(r["key"]))
    best = (seen.filter("host IS NOT NULL").select("host", "path", F.explode(fitting).alias("fit"))
            .groupBy("host", "path").agg(F.max("fit.entry").alias("best")))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
