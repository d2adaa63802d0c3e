"""Personal data in texts, and the words that give it away.

Patterns find the protected entities: e-mail addresses, IP addresses, card numbers and
phone numbers.  Masking them isn't enough if the words around them name the same person.
How much a word tells about an entity is estimated from the whole corpus: the pointwise
mutual information of the two, as a share of the information that the entity itself
carries.  Words that disclose ``threshold`` of an entity or more, and share at least
``support`` different texts with it, are reported wherever they occur, as kind ``term``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epiflow.llm.common import bounded, read_table, running_totals, write_and_read

# A match may start where the last one ended or where no earlier start is possible.
# That, and quantifiers that never give back, keep long runs of characters linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
WORD = r"[\p{L}\p{M}]++"
SPAN = "array<struct<kind:string,start:bigint,stop:bigint>>"


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern that never matches the empty string: ``value`` and its
    place, ``start`` to ``stop`` in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rest = F.split(text, pattern, -1)
    ends = running_totals(F.zip_with(found, F.slice(rest, 1, F.size(found)),
                                     lambda m, r: (F.length(m) + F.length(r)).cast("bigint")))
    return F.zip_with(found, ends, lambda m, end: F.struct(
        m.alias("value"), (end - F.length(m)).alias("start"), end.alias("stop")))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^({part}\.){{3}}{part}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _kept(matches: Column, kind: str) -> Column:
    return F.filter(matches, lambda m: _valid(kind, m["value"]))


def _labelled(matches: Column | str, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["stop"].alias("stop")))


def _entities(kind: str) -> Column:
    return F.transform(kind, lambda m: F.struct(
        F.concat(F.lit(f"{kind}:"), F.lower(m["value"])).alias("entity"), m["start"].alias("start"),
        m["stop"].alias("stop")))


def add_entities(docs: DataFrame) -> DataFrame:
    """``docs`` with an array column for each kind of entity; a null text has none.

    Most texts have no match, so a plain search decides whether a text is taken apart."""
    text, none = F.coalesce("text", F.lit("")), F.array().cast("array<struct<value:string,start:bigint,stop:bigint>>")
    for kind, pattern in PATTERNS.items():
        docs = docs.withColumn(kind, F.when(text.rlike(pattern), _kept(located(text, pattern), kind)).otherwise(none))
    return docs


def _terms() -> Column:
    """The distinct words of a text in lower case, without those inside e-mail addresses; the
    other entities have no letters."""
    text = F.coalesce("text", F.lit(""))
    plain = F.when(F.size("email") > 0, F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.transform(F.regexp_extract_all(plain, F.lit(WORD), F.lit(0)), F.lower))


def disclosing_terms(entities: DataFrame, *, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """All places of words that disclose an entity: ``id``, ``hash`` and ``term``, an array of
    ``start`` and ``stop`` in order.

    ``entities`` holds all texts with the columns of ``add_entities`` and with ``id``
    and ``hash`` of each row.  Copies of a text count once for ``support``.
    """
    total = float(max(entities.count(), 1))
    every = F.array_distinct(F.transform(F.concat(*map(_entities, PATTERNS)), lambda e: e["entity"]))
    holders = entities.where(" OR ".join(f"size({k}) > 0" for k in PATTERNS))
    # Equal texts have equal entities and words, so each text counts with its number of rows.
    texts = holders.groupBy("hash").agg(F.count_distinct("id").alias("rows"))
    found = holders.select("hash", F.explode(every).alias("entity")).distinct()
    with_entity = write_and_read(
        found.join(texts, "hash").groupBy("entity").agg(F.sum("rows").alias("n_entity"), F.count("*").alias("texts"))
        .where((F.col("texts") >= support) & (F.col("n_entity") < total)).drop("texts"), "frequent-entities")
    # A word in more texts than this can't disclose enough of any entity.
    most = with_entity.agg(F.max(F.col("n_entity") * F.pow(total / F.col("n_entity"), F.lit(1 - threshold)))).first()[0] or 0
    with_term = write_and_read(
        entities.select(F.explode(_terms()).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
        .where(F.col("n_term").between(support, most * (1 + 1e-9))), "rare-terms")

    kept = write_and_read(found.join(bounded(with_entity.select("entity")), "entity").join(texts, "hash"), "entity-texts")
    words = (holders.join(bounded(kept.select("hash").distinct()), "hash", "left_semi").dropDuplicates(["hash"])
             .select("hash", F.explode(_terms()).alias("term")).join(bounded(with_term.select("term")), "term", "left_semi"))
    together = (words.join(kept, "hash").groupBy("entity", "term").agg(F.sum("rows").alias("n_both"), F.count("*").alias("texts"))
                .where(F.col("texts") >= support))
    information = F.log(F.lit(total) / F.col("n_entity"))
    shared = F.log(F.col("n_both") * F.lit(total) / (F.col("n_entity") * F.col("n_term")))
    strong = write_and_read(together.join(with_term, "term").join(with_entity, "entity")
                            .where(shared >= threshold * information).select("term").distinct(), "disclosing-terms")

    held = write_and_read(entities.select("id", "hash", F.explode(_terms()).alias("term")).join(bounded(strong), "term")
                          .distinct(), "texts-with-terms")
    # Long texts have thousands of words, so their places are summed up over rows.
    text = F.coalesce("text", F.lit(""))
    pieces = F.arrays_zip(F.split(text, WORD, -1).alias("gap"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("word"))
    stop = F.sum(F.length("piece.gap") + F.length("piece.word")).over(W.partitionBy("id", "hash").orderBy("at"))
    return (entities.select("id", "hash", "text").join(bounded(held.select("id", "hash").distinct()), ["id", "hash"], "left_semi")
            .dropDuplicates(["id", "hash"]).select("id", "hash", F.posexplode(pieces).alias("at", "piece"))
            .where("piece.word IS NOT NULL")
            .select("id", "hash", F.lower("piece.word").alias("term"), F.length("piece.word").alias("size"), stop.alias("stop"))
            .join(held, ["id", "hash", "term"]).groupBy("id", "hash").agg(F.sort_array(F.collect_list(F.struct(
                (F.col("stop") - F.col("size")).alias("start"), "stop"))).alias("term")))


def find_personal_data(docs: DataFrame, *, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """``doc_id``, ``text`` and ``spans`` of each row: ``kind``, ``start`` and ``stop``,
    by kind (email, ip, card, phone, term) and then by start.

    A null text counts as empty.  Repeated rows get equal results each.
    """
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
                        F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    entities = write_and_read(add_entities(keyed), "entities")
    terms = disclosing_terms(entities, threshold=threshold, support=support)
    apart = lambda m: ~F.exists("email", lambda e: (e["start"] < m["stop"]) & (m["start"] < e["stop"]))
    term = F.filter(F.coalesce("term", F.array().cast("array<struct<start:bigint,stop:bigint>>")), apart)
    every = F.concat(*[_labelled(term if kind == "term" else kind, kind) for kind in KINDS])
    return entities.join(terms, ["id", "hash"], "left").select("doc_id", "text", every.cast(SPAN).alias("spans"))


def sanitised(found: DataFrame) -> DataFrame:
    """``found`` with column ``clean``: entities become their kind in brackets and
    disclosing terms are removed.  Where spans overlap, the first one counts."""
    text, none = F.coalesce("text", F.lit("")), F.array().cast(SPAN)
    in_order = F.array_sort("spans", lambda a, b: (F.signum(a["start"] - b["start"])).cast("int"))
    end = lambda spans: F.coalesce(F.try_element_at(spans, F.lit(-1))["stop"], F.lit(0))
    apart = F.aggregate(in_order, none, lambda kept, s: F.when(s["start"] < end(kept), kept).otherwise(
        F.concat(kept, F.array(s))))
    mark = lambda s: F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
    since = lambda i: F.coalesce(F.get("_apart", i - 1)["stop"], F.lit(0))
    parts = F.transform("_apart", lambda s, i: F.concat(
        F.substring(text, (since(i) + 1).cast("int"), (s["start"] - since(i)).cast("int")), mark(s)))
    rest = F.substring(text, (end(F.col("_apart")) + 1).cast("int"), F.length(text))
    return (found.withColumn("_apart", apart)
            .withColumn("clean", F.when(F.size("spans") > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(text))
            .drop("_apart"))


def spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data of every document, and its text without them."""
    found = sanitised(find_personal_data(read_table(spark, root, "documents")))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *[of(kind) for kind in KINDS[:4]], F.sha2(spans_text(base), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"), "clean")
