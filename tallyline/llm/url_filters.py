"""Judging web addresses by lists of allowed and blocked hosts and paths.

A rule names a host and the beginning of a path; it fits that host and all its
subdomains, and the longest fitting rule decides.  With the labels of hosts in
reverse order (``org.example.www.``) a rule covers one interval of the sorted keys,
and intervals either nest or lie apart.  A sweep over rules and addresses in sorted
order therefore needs only a stack of the rules that are open at each point.

The stack is kept by counting: an interval that opens or closes changes the depth
by one, and the rule on level d of the stack is the last one that opened at depth d.
Keys are dealt out by range, so that a host with most of the addresses is spread
over many tasks; each range starts with the stack that the ranges before it left.

There are two sweeps: one finds the rule hosts above each host, the other the longest
rule path of each of these hosts.  No Python runs on the rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.joins import checked_broadcast, materialised

ALLOW, BLOCK = "allow", "block"

_OPENS, _POINT, _CLOSES = 0, 1, 2


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each with a dot: the key of a subdomain begins with its parent's."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def open_prefixes(points: DataFrame, prefixes: DataFrame, deepest: bool = False) -> DataFrame:
    """``points`` with ``prefix``: a row for each prefix that ``key`` begins with, or
    for the longest only if ``deepest``; keys without any are left out.

    ``points`` has a text column ``key`` and others, and no repeated rows;
    ``prefixes`` has distinct texts in its column ``prefix``.
    """
    extra = [c for c in points.columns if c != "key"]
    nothing = [F.lit(None).cast(t).alias(c) for c, t in points.drop("key").dtypes]
    at = F.col("prefix").cast("binary")
    # No byte of UTF-8 is as great, so a prefix with this one follows all that it begins.
    last = F.unhex(F.lit("FF"))
    events = (prefixes.select(at.alias("at"), F.lit(_OPENS).alias("kind"), *nothing)
              .union(prefixes.select(F.concat(at, last), F.lit(_CLOSES), *nothing))
              .union(points.select(F.col("key").cast("binary"), F.lit(_POINT), *extra)))
    ranges = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = materialised(events.repartitionByRange(ranges, "at", "kind", *extra)
                          .withColumn("part", F.spark_partition_id()))

    change = F.when(F.col("kind") == _OPENS, 1).when(F.col("kind") == _CLOSES, -1).otherwise(0)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    left_open = events.groupBy("part").agg(F.sum(change).alias("change")).select(
        "part", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    left_open = F.broadcast(materialised(left_open))
    so_far = Window.partitionBy("part").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)

    def with_depth(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("inside", F.sum(change).over(so_far)).join(left_open, "part")
                .withColumn("depth", F.col("before") + F.col("inside")))

    # The last prefix that opened on each level of a range, handed on to later ranges.
    opened = (with_depth(events.where(F.col("kind") != _POINT)).where(F.col("kind") == _OPENS)
              .groupBy("part", F.col("depth").alias("level")).agg(F.max("at").alias("top")))
    starts = left_open.where("before > 0").select("part", F.explode(F.sequence(F.lit(1), "before")).alias("level"))
    handed = Window.partitionBy("level").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (opened.join(starts, ["part", "level"], "full_outer")
                 .select("part", "level", F.last("top", ignorenulls=True).over(handed).alias("inherited"))
                 .where("inherited is not null"))

    levels = (F.when((F.col("kind") == _OPENS) | F.lit(deepest), F.array("depth"))
              .otherwise(F.sequence(F.lit(1).cast("bigint"), "depth")))
    on_level = Window.partitionBy("part", "level").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    opening = F.when(F.col("kind") == _OPENS, F.col("at"))
    return (with_depth(events).where((F.col("kind") != _CLOSES) & (F.col("depth") > 0))
            .withColumn("level", F.explode(levels))
            .withColumn("top", F.last(opening, ignorenulls=True).over(on_level))
            .where(F.col("kind") == _POINT)
            .join(checked_broadcast(inherited), ["part", "level"], "left")
            .select(F.col("at").cast("string").alias("key"), *extra,
                    F.coalesce("top", "inherited").cast("string").alias("prefix")))


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of the distinct ``addresses`` that a rule fits."""
    # A path is empty or begins with a slash, and so does every rule that can fit one.
    usable = (rules.where("host is not null and (path = '' or path like '/%') and verdict is not null")
              .withColumn("host", F.translate("host", string.ascii_uppercase, string.ascii_lowercase))
              .withColumn("above", host_key(F.col("host")))
              .groupBy("host", "path", "above").agg(F.max("verdict").alias("verdict"))
              .select("above", F.concat("above", "path").alias("prefix"), F.concat("host", "path").alias("rule"), "verdict"))
    usable = materialised(usable)
    keyed = addresses.withColumn("key", host_key(F.col("host")))
    above = open_prefixes(keyed.select("key").distinct(), usable.select(F.col("above").alias("prefix")).distinct())
    points = (keyed.join(checked_broadcast(above), "key")
              .select(F.concat("prefix", "path").alias("key"), "host", "path"))
    found = open_prefixes(points, usable.select("prefix"), deepest=True)
    longest = F.max(F.struct(F.char_length("rule").alias("length"), "rule", "verdict")).alias("best")
    return (found.join(checked_broadcast(usable.select("prefix", "rule", "verdict")), "prefix")
            .groupBy("host", "path").agg(longest).select("host", "path", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW,
               keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``).  A rule fits an address if the host is the rule's or a subdomain of
    it and the path begins with the rule's; an empty host fits every host.  ``rule``
    is the longest that fits, host and path written together (of equally long ones the
    last in order of text); of rules for the same host and path that differ, ``block``
    counts.  Without a fitting rule ``rule`` is NULL and the verdict is ``default``.

    A NULL address, or one without ``://``, has an empty host and path.  Repeated rows
    are all returned; an empty table gives an empty one, and without rules all rows
    get the default.  Rules that hold a NULL are passed over.  Columns named like the
    new ones are replaced; ``keep`` names the columns to return (all by default).
    """
    made = ("host", "path", "rule", "verdict")
    kept = [c for c in (pages.columns if keep is None else keep) if c not in made]
    parts = [host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path")]
    rows = pages.select(*kept, *parts)
    fitting = fitting_rules(pages.select(*parts).distinct(), rules)
    return (rows.join(fitting, ["host", "path"], "left")
            .select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
