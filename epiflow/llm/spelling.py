"""Spelling variants: words one edit apart, and the common form each rare one stands for.

The vocabulary's acceptor is composed with a one-edit transducer and the acceptor again (see
``acceptors``), which accepts exactly the pairs of near words.  The work is dealt by initial
state.  Two words one edit apart agree in their first half or in their last; the words with the
same half are those that pass one state of the acceptor, read forwards or backwards.  Each such
part of the vocabulary is composed on its own, in whatever task holds it.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.llm.acceptors import Acceptors
from epiflow.llm.common import write_and_read

RUN = re.compile("[A-Za-zÀ-ÿ]+")
HELD = 500_000                   # words that a task counts before it passes them on


def count_words(docs: DataFrame, *, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word`` and ``n`` of the words of at least ``shortest`` letters that occur ``fewest``
    times or more in all texts.  Words are compared without the case of A-Z."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                counts.update(RUN.findall(text.encode("utf-8", "replace").lower().decode("utf-8")))
                if len(counts) > HELD:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    found = docs.select("text").mapInPandas(rows, "word string, n bigint")
    return found.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def halves(words: DataFrame) -> DataFrame:
    """Each word with the parts of the vocabulary it belongs to: ``size``, the letters of the
    shorter word of a pair; ``half``, the letters that both share; ``front``, whether these come
    first."""
    size, half = F.col("size"), F.floor(F.col("size") / 2).cast("int")
    return (words.withColumn("size", F.explode(F.array(F.length("word"), F.length("word") - 1)))
            .withColumn("part", F.explode(F.array(
                F.struct(F.lit(True).alias("front"), F.substring("word", F.lit(1), half).alias("half")),
                F.struct(F.lit(False).alias("front"), F.right("word", size - half).alias("half")))))
            .select("size", "part.front", "part.half", "word", "n"))


def near_in_part(size: int, front: bool, words: list[str]) -> Iterator[tuple[int, int]]:
    """Positions of the near pairs among sorted words of one part, whose edit lies outside the shared half."""
    shared = size // 2 if front else size - size // 2
    rest = [w[shared:] if front else w[:-shared] for w in words]
    short = [i for i, w in enumerate(words) if len(w) == size]
    long = [i for i, w in enumerate(words) if len(w) > size]
    if not short:
        return
    acceptors = Acceptors()
    start = acceptors.add([rest[i] for i in short])
    for i, j in acceptors.replaced(start):
        yield short[i], short[j]
    if long:
        for i, j in acceptors.inserted(start, acceptors.add([rest[i] for i in long])):
            # Pairs that also share their first half are found there.
            if front or not rest[long[j]].startswith(rest[short[i]]):
                yield short[i], long[j]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of ``words`` (``word``, ``n``; distinct, of
    two letters or more) that differ by one inserted, deleted or replaced letter, both ways round."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        all_rows = itertools.chain.from_iterable(zip(*(b[c] for c in b.columns), strict=True) for b in batches)
        out = []
        for (size, front, _), part in itertools.groupby(all_rows, key=itemgetter(0, 1, 2)):
            found = [row[3:] for row in part]
            if len(found) > 1:
                for i, j in near_in_part(size, front, [word for word, _ in found]):
                    out += (found[i][0], *found[j]), (found[j][0], *found[i])
                    if len(out) >= 50_000:
                        yield pd.DataFrame(out, columns=["word", "near", "near_n"])
                        out = []
        yield pd.DataFrame(out, columns=["word", "near", "near_n"])

    parts = halves(words).repartition("size", "front", "half").sortWithinPartitions("size", "front", "half", "word")
    return parts.mapInPandas(rows, "word string, near string, near_n bigint")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for ``forms`` (``word``, ``form``).
    Each round doubles the steps taken; chains are short, as counts at least double with each step."""
    roots = write_and_read(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = write_and_read(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, *, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word of ``docs`` (``text``).

    A word's ``form`` is its most frequent near word (ties: the first in code-point order) if
    that is at least twice as frequent, else null; ``root`` is where forms lead to in the end.
    Null, empty and wordless texts add nothing; repeated rows count each time.
    """
    words = write_and_read(count_words(docs, shortest=shortest, fewest=fewest), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    taken = -F.col("best.less") >= 2 * F.col("n")
    found = write_and_read(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, F.col("best.near")).alias("form"), F.when(taken, -F.col("best.less")).alias("form_n")), "near-words")
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
