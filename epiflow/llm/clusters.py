"""Groups of linked nodes from buckets of candidates, without all pairs of a bucket.

``link_buckets`` first compares the members of a bucket with one of them.  Members that are
linked, directly or through others, needn't be compared again, so a bucket of near copies is
settled by this.  Where different groups are left, tasks search the buckets for close pairs by
their sketches: first as many as connect the groups, then all that are left between groups.  No
link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epiflow.llm.common import write_and_read
from epiflow.llm.sketches import close_pairs, likely_pairs


def shared_keys(rows: DataFrame) -> DataFrame:
    """The distinct rows (``key``, ``node``) whose key has several nodes."""
    before = F.lag("node").over(W.partitionBy("key").orderBy("node"))
    return (rows.select("key", "node", before.alias("before")).where("before <> node")
            .select("key", F.explode(F.array("before", "node")).alias("node")).distinct())


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its smallest node) for all nodes of the links ``a``, ``b``.

    Each round hangs every node below its smallest neighbour and replaces it by the top
    of its chain, so the links left shrink fast whatever the shape of the groups.
    """
    edges = write_and_read(links.select("a", "b").where("a <> b").distinct(), "links")
    groups = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("group", F.col("node"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up")) \
                 .withColumn("up", F.least("node", "up"))
        top = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
        up = write_and_read(up.join(top, "up").select("node", F.col("top").alias("up")), "parents")
        groups = write_and_read(groups.join(up.withColumnRenamed("node", "group"), "group", "left").select(
            "node", F.coalesce("up", "group").alias("group")), "groups")
        edges = write_and_read(
            edges.join(up.select(F.col("node").alias("a"), F.col("up").alias("x")), "a")
            .join(up.select(F.col("node").alias("b"), F.col("up").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return groups


def join_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after ``links`` between their nodes or new ones.  Only links between
    different groups are followed, so late rounds with few links stay small."""
    of = lambda end: groups.select(F.col("node").alias(end), F.col("group").alias(f"group_{end}"))
    between = links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b"))
    tops = connected_groups(between)
    moved = groups.join(tops.select(F.col("node").alias("group"), F.col("group").alias("top")), "group", "left") \
                  .select("node", F.coalesce("top", "group").alias("group"))
    return write_and_read(moved.unionByName(tops.join(groups, "node", "left_anti")), "groups")


def open_buckets(members: DataFrame) -> DataFrame:
    """``members`` (``key``, ``node``, ``group``) of keys with several groups, with ``total``, the
    members of the key, and ``first``, its smallest node."""
    several = members.groupBy("key").agg(
        F.count("*").alias("total"), F.min("node").alias("first"), F.min("group").alias("low"),
        F.max("group").alias("high")).where("low < high").select("key", "total", "first")
    return members.join(several, "key")


def link_buckets(buckets: DataFrame, sketches: DataFrame, threshold: float,
                 linked: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``group`` of all nodes that have a link.

    ``buckets`` has rows ``key``, ``node``; ``sketches`` has ``node``, ``n`` and ``sketch`` for each of
    their nodes (see ``sketches``); ``linked`` gets distinct pairs ``a`` < ``b`` and returns those
    that reach the Jaccard ``threshold``.
    """
    members = write_and_read(open_buckets(buckets.withColumn("group", F.col("node"))), "buckets")
    pairs = members.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    pairs = write_and_read(likely_pairs(pairs, sketches, threshold), "pairs")
    groups = connected_groups(write_and_read(linked(pairs), "linked"))
    for every in (False, True):
        grouped = members.select("key", "node").join(groups, "node", "left") \
                         .select("key", "node", F.coalesce("group", "node").alias("group"))
        members = write_and_read(open_buckets(grouped), "buckets")
        pairs = close_pairs(members.join(sketches, "node"), threshold, every=every)
        new = write_and_read(linked(write_and_read(pairs, "pairs")), "linked")
        if not new.isEmpty():
            groups = join_groups(groups, new)
    return groups
