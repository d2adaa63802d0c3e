"""Benchmark questions inside documents, also with other names, numbers and some other words.

Texts become templates: names, numbers and units turn into typed placeholders, and of names
in a row only the last one counts.  A second template has all words in lower case and no
names, for copies in other capitals.  Windows of three template words, joined by hash, find
the places that can hold an item: each changed, added or missing word costs three windows at
most, so enough of them are left.  At each place the words are then aligned one by one.  A
document contains an item if one place has ``coverage`` of the item's words and fills its
slots consistently: where the item repeats a name or number, so does that place.  Placeholders
alone say little, as any table row matches a row of numbers, so where few ordinary words match,
names, numbers and units count only if they are the item's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.common import bounded, read_table, write_and_read

WINDOW = 3
LEAST = 5                        # words of an item that is looked for inside texts
TOKEN = r"[\p{L}\p{M}0-9]++(?:[.,][0-9]++)*+"
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "hz", "w", "kw", "v", "a", "j", "n", "pa",
         "mph", "ft", "lb", "oz", "mile", "miles", "hours", "minutes", "seconds", "days", "dollars", "euros")
BROADCAST_ROWS = 200_000
VIEWS = ("names", "letters")
SLOTS = ("<number>", "<unit>", "<name>")
ORDINARY = 3                     # matching ordinary words, and a quarter of the item, that make a template telling


def _is_name(token: Column) -> Column:
    """Every capitalised word counts as a name, at the start of sentences too."""
    first = F.substring(token, 1, 1)
    return first != F.lower(first)


def _template(token: Column) -> Column:
    """A lower-case word as it is; a placeholder for a number, unit or name."""
    return F.when(F.substring(token, 1, 1).between("0", "9"), "<number>").when(token.isin(*UNITS), "<unit>") \
            .when(_is_name(token), "<name>").otherwise(token)


def _windows(template: str) -> Column:
    """The hashes of all runs of three template words, and of the whole text if it is short."""
    size, none = F.size(template), F.array().cast("array<bigint>")
    runs = F.transform(F.sequence(F.lit(0), size - WINDOW),
                       lambda i: F.xxhash64(*[F.get(template, i + j) for j in range(WINDOW)]))
    whole = F.array(F.xxhash64(template, F.lit("whole")))
    return F.concat(F.when(size >= WINDOW, runs).otherwise(none), F.when(size.between(1, LEAST - 1), whole).otherwise(none))


def add_windows(df: DataFrame) -> DataFrame:
    """``df`` with the words, template and windows of column ``text`` for both views."""
    follows = lambda i: F.coalesce(_is_name(F.get("letters_words", i + 1)), F.lit(False))
    return (df.withColumn("letters_words", F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(TOKEN), F.lit(0)))
            .withColumn("names_words", F.filter("letters_words", lambda t, i: ~(_is_name(t) & follows(i))))
            .withColumn("names_template", F.transform("names_words", _template))
            .withColumn("letters_template", F.transform("letters_words", lambda t: _template(F.lower(t))))
            .withColumns({f"{view}_windows": _windows(f"{view}_template") for view in VIEWS}))


def _by_view(df: DataFrame, key: str) -> DataFrame:
    """One row per text and view: ``words``, ``template`` and ``windows``."""
    return add_windows(df).select(key, F.explode(F.array(*[F.struct(
        F.lit(view).alias("view"), *[F.col(f"{view}_{c}").alias(c) for c in ("words", "template", "windows")])
        for view in VIEWS])).alias("v")).select(key, "v.*")


def _aligned() -> Column:
    """For each word of an item the word of the document at its place.  The offset of the
    nearest common window tells the place; of equally near ones, that with most windows."""
    def far(i: Column, windows: Column) -> Column:
        return F.array_min(F.transform(windows, lambda w: F.greatest(w - i, i - w - (WINDOW - 1), F.lit(0))))

    def place(i: Column) -> Column:
        return i + F.array_min(F.transform("offsets", lambda o: F.struct(
            far(i, o["windows"]).alias("far"), (-o["n"]).alias("n"), o["offset"].alias("offset"))))["offset"]

    places = F.transform(F.sequence(F.lit(0), F.size("template") - 1), lambda i: F.struct(i.alias("i"), place(i).alias("p")))
    return F.transform(places, lambda x: F.struct(
        x["p"].alias("p"), F.get("words", x["i"]).alias("slot"), F.lower(F.get("their_words", x["p"])).alias("value"),
        F.get("template", x["i"]).alias("template"),
        F.coalesce(F.get("template", x["i"]) == F.get("their_template", x["p"]), F.lit(False)).alias("same")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, coverage: float = 0.8,
                       consistency: float = 0.8) -> DataFrame:
    """Pairs of documents (``doc_id``, ``text``) and benchmark items (``item_id``,
    ``text``) that they contain, with the share of the item's words (``coverage``) and of
    slots filled consistently (``consistency``, 1 for an item without slots) at the best place.

    Null or empty texts match nothing.  An item with fewer than five words matches only a
    text of just these words, and one of five words needs three in a row.  Rows with equal
    id and text count as one document.
    """
    edits = F.floor((1 - coverage) * F.size("template") + 1e-9).cast("int")
    small = benchmark.select("item_id", "text").distinct().withColumn("item", F.xxhash64("item_id", "text"))
    items = write_and_read(_by_view(small, "item").where(F.size("template") > 0).dropDuplicates(["item", "view"]).select(
        "*", edits.alias("edits"),
        F.greatest(F.lit(1), F.size(F.array_distinct("windows")) - WINDOW * edits).alias("least")), "benchmark-items")
    seeds = write_and_read(items.select("item", "view", "edits", "least", F.posexplode("windows").alias("at", "window")),
                           "benchmark-windows")
    side = F.broadcast if seeds.count() <= BROADCAST_ROWS else (lambda df: df)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    every = F.explode(F.array_distinct(F.concat(*[f"{view}_windows" for view in VIEWS]))).alias("window")
    found = (add_windows(keyed).select("hash", every)
             .join(side(seeds.select("item", "view", "least", "window").distinct()), "window")
             .groupBy("hash", "item", "view", "least").agg(F.count("*").alias("n")).where("n >= least")
             .select("hash", "item", "view"))
    found = write_and_read(found, "candidate-items")

    # An item's windows at one place have nearly equal offsets, so they share one of two
    # overlapping ranges of offsets.
    suspects = keyed.join(bounded(found.select("hash").distinct()), "hash", "left_semi").dropDuplicates(["hash"])
    theirs = write_and_read(_by_view(suspects, "hash"), "candidate-texts")
    part = F.floor(F.col("offset") / (F.col("edits") + 1))
    keys = ["hash", "item", "view", "part"]
    places = (theirs.select("hash", "view", F.posexplode("windows").alias("p", "window")).join(side(seeds), ["view", "window"])
              .join(bounded(found), ["hash", "item", "view"], "left_semi").withColumn("offset", F.col("p") - F.col("at"))
              .select("hash", "item", "view", "least", "at", "offset", F.explode(F.array(part, part - 1)).alias("part"))
              .groupBy(*keys, "least", "offset").agg(F.count("*").alias("n"), F.collect_list("at").alias("windows"))
              .groupBy(*keys, "least").agg(F.sum("n").alias("all"), F.collect_list(F.struct("n", "offset", "windows")).alias("offsets"))
              .where("all >= least").drop("least", "all"))
    aligned = (places.join(side(items.select("item", "view", "words", "template")), ["item", "view"])
               .join(theirs.select("hash", "view", F.col("words").alias("their_words"),
                                   F.col("template").alias("their_template")), ["hash", "view"])
               .select(*keys, F.size("template").alias("size"), _aligned().alias("aligned")))
    matching = lambda kept: F.size(F.array_distinct(F.transform(
        F.filter("aligned", lambda x: x["same"] & kept(x)), lambda x: x["p"])))
    ordinary = matching(lambda x: ~x["template"].isin(*SLOTS))
    same = F.when((ordinary >= ORDINARY) & (4 * ordinary >= F.col("size")), matching(lambda x: F.lit(True))) \
            .otherwise(matching(lambda x: F.lower(x["slot"]) == x["value"]))
    # Without regard to capitals a name is an ordinary word, but it still has to be used consistently.
    slots = F.filter("aligned", lambda x: (x["same"] & x["template"].isin(*SLOTS))
                     | ((F.col("view") == "letters") & _is_name(x["slot"])))
    covered = write_and_read(aligned.select(*keys, (same / F.col("size")).alias("coverage"), slots.alias("slots"))
                             .where(F.col("coverage") >= coverage - 1e-9), "covered-items")
    filled = (covered.select(*keys, F.explode("slots").alias("s")).groupBy(*keys, "s.slot", "s.value").agg(F.count("*").alias("n"))
              .groupBy(*keys, "slot").agg(F.max("n").alias("most"), F.sum("n").alias("n"))
              .groupBy(*keys).agg((F.sum("most") / F.sum("n")).alias("consistency")))
    best = (covered.drop("slots").join(filled, keys, "left").withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
            .where(F.col("consistency") >= consistency)
            .groupBy("hash", "item").agg(F.max(F.struct("coverage", "consistency")).alias("best"))
            .join(small.select("item", "item_id"), "item").select("hash", "item_id", "best.*"))
    best = write_and_read(best, "contained-items")
    return keyed.select("doc_id", "hash").join(bounded(best), "hash").distinct().select(
        "doc_id", "item_id", "coverage", "consistency")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).select(
        "doc_id", "item_id", "coverage", "consistency")
