"""Order MinHash fingerprints of texts.

The k-mers of a text are its runs of ``k`` words.  Equal k-mers are told apart by
their occurrence number, so repeats count.  A hash deals the numbered k-mers into 64
bins.  Each bin keeps the two k-mers with the smallest hashes, puts them back in text
order and hashes them as one tuple.  Two texts agree in a bin if they share these
k-mers in the same order, so the share of agreeing bins falls with the edit distance
and not only with the words in common.  One hash per k-mer serves all bins.

All steps run on arrays inside one row.  Numbers are packed into single longs, which
Spark sorts as primitives: the hash in the upper bits, the text position below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epiflow.llm.common import WHITESPACE, read_table

POSITION_BITS = 28
BIN_SHIFT = 58                   # the upper 6 bits number the 64 bins
FIRST_ID = -(1 << 63)            # stands for a null id


def _position(code: Column) -> Column:
    return code.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def _pack(code: Column, position: Column) -> Column:
    return code.bitwiseAND(F.lit(-(1 << POSITION_BITS))).bitwiseOR(position.cast("bigint"))


def _upto(n: Column) -> Column:
    """0, 1, ..., n - 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def add_signature(df: DataFrame, text: str, name: str, *, k: int = 5) -> DataFrame:
    """``df`` with the signature of column ``text``: one number per filled bin.

    Equal texts have equal signatures.  A text with fewer than ``k`` words is one
    k-mer; a null text, or one without words, has an empty signature.
    """
    w, codes, firsts, again, kept = (f"_{name}_{i}" for i in range(5))
    n = F.size(w)
    hash_of = lambda code: F.shiftright(code, POSITION_BITS)
    known = lambda i: (i > 0) & (hash_of(F.get(codes, i)) == hash_of(F.get(codes, i - 1)))
    none = F.array().cast("array<bigint>")

    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(WHITESPACE))
    df = df.withColumn(w, F.split(trimmed, "[ \\t-\\r]+"))
    df = df.withColumn(codes, F.sort_array(
        F.when(n >= k, F.transform(_upto(n - (k - 1)), lambda i: _pack(
            F.xxhash64(*[F.get(w, i + j) for j in range(k)]), i)))
        .when(F.get(w, F.lit(0)) != "", F.array(_pack(F.xxhash64(w), F.lit(0)))).otherwise(none)))
    df = df.withColumn(firsts, F.filter(codes, lambda code, i: ~known(i)))
    # The second and later occurrences of k-mers: few, but for texts that repeat themselves.
    df = df.withColumn(again, F.when(F.size(firsts) < F.size(codes), F.filter(codes, lambda code, i: known(i)))
                       .otherwise(none))
    runs = F.filter(_upto(F.size(again)), lambda i: (i == 0) | (
        hash_of(F.get(again, i)) != hash_of(F.get(again, i - 1))))
    ends = F.concat(F.slice(runs, 2, 1 << 30), F.array(F.size(again)))
    counted = F.flatten(F.zip_with(runs, ends, lambda start, end: F.transform(
        F.slice(again, start + 1, end - start),
        lambda code, nth: _pack(F.xxhash64(hash_of(code), nth), _position(code)))))
    numbered = F.when(F.size(again) == 0, F.col(firsts)).otherwise(F.sort_array(F.concat(firsts, counted)))
    df = df.withColumn(codes, numbered)
    bin_of = lambda code: F.shiftright(code, BIN_SHIFT)
    df = df.withColumn(kept, F.filter(codes, lambda code, i: (i < 2) | (bin_of(F.get(codes, i - 2)) != bin_of(code))))

    def signature(code: Column, i: Column) -> Column:
        after = F.get(kept, i + 1)
        in_order = _position(code) < _position(after)
        value = F.when(F.coalesce(bin_of(after) == bin_of(code), F.lit(False)), F.xxhash64(
            hash_of(F.when(in_order, code).otherwise(after)), hash_of(F.when(in_order, after).otherwise(code)))) \
            .otherwise(F.xxhash64(hash_of(code)))
        first = (i == 0) | (bin_of(F.get(kept, i - 1)) != bin_of(code))
        return F.when(first, (bin_of(code) + 32) * 65536 + F.pmod(value, F.lit(65536)))

    df = df.withColumn(name, F.array_compact(F.transform(kept, signature)))
    return df.drop(w, codes, firsts, again, kept)


def as_text(signature: str) -> Column:
    """A signature as a string: two hexadecimal digits for the bin and four for its
    hash, for every filled bin."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 6, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Agreeing bins as a share of the bins that either text fills; 1 for two
    texts without words."""
    bins = lambda s: F.transform(s, lambda x: F.shiftright(x, 16))
    filled = F.size(F.array_union(bins(a), bins(b)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def _bucket(key: str, ends: list[int], width: int = 64) -> Column:
    """How many of the ascending ``ends`` lie below the key, found in two steps."""
    if not ends:
        return F.lit(0)
    parts = [ends[i:i + width] for i in range(0, len(ends), width)]
    below = lambda values: F.size(F.filter(values, lambda x: x < F.col(key)))
    coarse = below(F.lit([p[-1] for p in parts]).cast("array<bigint>"))
    table = F.array(*[F.lit(p).cast("array<bigint>") for p in parts])
    return coarse * width + F.coalesce(below(F.get(table, coarse)), F.lit(0))


def with_next(df: DataFrame, key: str, columns: list[str], ties: str, *, rows: int = 1000,
              most: int = 4096) -> DataFrame:
    """``df`` with ``next_<column>``: the value in the row that follows by descending
    ``key``; after the last row comes the first.

    ``key`` is a bigint without nulls; rows with equal keys follow each other by
    column ``ties``.  The rows are cut into key ranges of about ``rows`` rows, ``most`` at
    most, and the first row of each range is also sent to the range before it.  So no
    task orders the whole table.
    """
    parts = max(1, min(most, df.count() // rows))
    cuts = df.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)], 20 * parts)).first()[0] \
        if parts > 1 else []
    bucket = _bucket(key, sorted(set(cuts)))
    tops = {r[0]: r[1] for r in df.groupBy(bucket.alias("b")).agg(F.max(key)).collect()}
    order = sorted(tops)
    copies = [F.struct(F.lit(order[(i + 1) % len(order)]).alias("range"), F.lit(tops[b]).cast("bigint").alias("top"))
              for i, b in enumerate(order)]
    own = F.array(F.struct(bucket.alias("range"), F.lit(False).alias("copy")))
    to = F.array(*copies) if copies else F.array().cast("array<struct<range:int,top:bigint>>")
    placed = df.withColumn("_to", F.explode(F.concat(own, F.transform(
        F.filter(to, lambda c: c["top"] == F.col(key)), lambda c: F.struct(c["range"], F.lit(True).alias("copy"))))))
    turn = W.partitionBy("_to.range").orderBy("_to.copy", F.desc(key), ties)
    following = [F.lead(c).over(turn).alias(f"next_{c}") for c in columns]
    return placed.select(*df.columns, *following, F.col("_to.copy").alias("_copy")).where("NOT _copy").drop("_copy")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents (``doc_id``, ``text``) and of an edited version, whose
    last third is taken from the start of the next document.

    A null text counts as empty and a null id as the lowest.  Rows with equal ids
    follow each other by text.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(FIRST_ID)).alias("key"))
    n, cut = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    signed = add_signature(keyed, "text", "own")
    pairs = with_next(signed, "key", ["text", "own"], "text").withColumn("edited", edited)
    pairs = add_signature(pairs, "edited", "changed")
    return pairs.select(
        "doc_id", n.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next_own").alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return edited_fingerprints(read_table(spark, root, "documents"))
