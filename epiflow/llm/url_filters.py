"""URL filters with history: each capture is judged by the list entries that were
active when it was fetched.

A list is a log of dated entries.  An entry blocks or allows a pattern, or removes
what the list said about it: a domain with its subdomains (``example.org``), a folder
(``example.org/en/``) or a page (``example.org/en/1.html``).  Each entry holds until
the next one for the same list and pattern, which makes the log a table of validity
intervals.  A capture is joined by equality with the patterns that cover its url, so
its work grows with the parts of the url and not with the length of the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epiflow.llm.common import bounded, write_and_read

PERIOD_SECONDS = 30 * 86_400


def _period(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / PERIOD_SECONDS)


def url_patterns(url: Column) -> Column:
    """The patterns that cover a url: its page, the folders above it (they end in
    a slash), its host and the domains above.  Scheme, port, user, query, fragment, a leading ``www.`` and the
    host's case don't count.  Empty for a null url or one without host."""
    bare = F.regexp_replace(F.regexp_replace(url, "^[A-Za-z][A-Za-z0-9+.-]*://", ""), "[?#].*$", "")
    host = F.lower(F.regexp_replace(F.substring_index(bare, "/", 1), "^.*@|:[0-9]*$", ""))
    host = F.regexp_replace(host, "^www\\.|\\.$", "")
    path = F.filter(F.split(F.regexp_extract(bare, "^[^/]*/(.*)$", 1), "/"), lambda p: p != "")
    labels = F.split(host, "\\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.transform(F.sequence(F.lit(1), F.size(path)),
                        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(path, 1, i), "/")))
    folder = bare.endswith("/")
    paths = F.when(F.size(path) > 0, F.transform(steps, lambda s, i: F.when(
        folder | (i < F.size(path) - 1), F.concat(s, F.lit("/"))).otherwise(s))) \
        .otherwise(F.array().cast("array<string>"))
    return F.when(F.coalesce(host, F.lit("")) != "", F.array_distinct(F.concat(domains, paths))) \
            .otherwise(F.array().cast("array<string>"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``pattern``, ``verdict``, ``valid_from`` and ``valid_to`` (null: open)
    of a log with the columns ``list``, ``pattern``, ``verdict`` (block, allow or
    remove) and ``listed_at``.

    Of entries for the same moment, allow wins over block and block over remove.
    Entries with a null pattern, verdict or date are no entries; a null list is a
    list of its own.
    """
    rank = F.when(F.col("verdict") == "allow", 2).when(F.col("verdict") == "block", 1).otherwise(0)
    log = (entries.where("pattern IS NOT NULL AND verdict IS NOT NULL AND listed_at IS NOT NULL")
           .groupBy("list", "pattern", F.col("listed_at").alias("valid_from"))
           .agg(F.max(rank).alias("rank")))
    turn = W.partitionBy("list", "pattern").orderBy("valid_from")
    return (log.withColumn("valid_to", F.lead("valid_from").over(turn)).where("rank > 0")
            .select("list", "pattern", F.when(F.col("rank") == 2, "allow").otherwise("block").alias("verdict"),
                    "valid_from", "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``verdict`` (block, allow, or null where no entry applies)
    and the ``pattern`` and ``list`` that decided; columns of these names are replaced.

    ``captures`` has ``url`` and ``fetched_at``.  The longest pattern decides; of
    equal ones, allow wins.  A null url or fetch time matches nothing.
    """
    captures = captures.drop("verdict", "pattern", "list")
    asked = (captures.select("url", "fetched_at").where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
             .withColumn("period", _period(F.col("fetched_at"))))
    # Intervals are cut into the periods that have captures, so that a pattern with a long
    # history is compared with the captures of the same weeks only.
    periods = asked.agg(F.collect_set("period").alias("periods"))
    first, last = _period(F.col("valid_from")), _period(F.col("valid_to"))
    cut = (validity_intervals(entries).join(F.broadcast(periods))
           .withColumn("period", F.explode(F.filter("periods", lambda p: (p >= first) & (last.isNull() | (p <= last)))))
           .drop("periods"))
    cut = bounded(write_and_read(cut, "list-intervals"), 100_000)
    active = ((F.col("fetched_at") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    best = F.max(F.struct(F.length("pattern").alias("n"), (F.col("verdict") == "allow").alias("allow"),
                          "pattern", "list"))
    decided = (asked.withColumn("pattern", F.explode(url_patterns(F.col("url"))))
               .join(cut, ["pattern", "period"]).where(active)
               .groupBy("url", "fetched_at").agg(best.alias("best"))
               .select("url", "fetched_at", F.when(F.col("best.allow"), "allow").otherwise("block").alias("verdict"),
                       "best.pattern", "best.list"))
    return captures.join(decided, ["url", "fetched_at"], "left").select(
        *[captures[f"`{c}`"] for c in captures.columns], "verdict", "pattern", "list")
