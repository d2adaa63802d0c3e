"""Token counts of texts for a byte-level BPE vocabulary, without moving words between tasks.

A text's tokens are the tokens of its pre-tokens (words with the space before them, numbers,
punctuation, white space), and most pre-tokens of a corpus are among a few thousand.  Their
lengths are looked up in two tiers: a small table of the corpus's frequent words that every
task gets by broadcast, then a cache in each Python worker that encodes what it has not seen.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import unicodedata
import uuid
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epiflow.llm.common import read_table

# The split rule of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
FREQUENT = 10_000                # pre-tokens in the table, at most
TRACKED = 50_000                 # words that a summary of the corpus keeps count of
SUMMARIES = 64                   # partial summaries, merged into one
CACHED = 1_000_000               # pre-tokens that a worker remembers
AT_ONCE = 200_000                # pre-tokens of a text that are held in memory


def frequent_words(docs: DataFrame) -> list[str]:
    """The most frequent words of all texts, with the space before them.

    Each task keeps a summary of fixed size, so the whole corpus is counted and only the
    summaries are shuffled.  Counts of rare words are approximate.
    """
    found = docs.select((F.spark_partition_id() % SUMMARIES).alias("part"),
                        F.explode(F.regexp_extract_all("text", F.lit(r" ?\p{L}+"), F.lit(0))).alias("word"))
    # A very long word would be stored whole in the summary, and is never frequent.
    parts = found.where(F.length("word") <= 40).groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate(word, {TRACKED})").alias("summary"))
    # Summaries of nothing can't be merged; a group without rows has none.
    merged = parts.groupBy(F.lit(1)).agg(F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary"))
    top = merged.select(F.expr(f"inline(approx_top_k_estimate(summary, {FREQUENT}))"))
    return [row["item"] for row in top.collect()]


def load_tokenizer(vocabulary: str) -> Tokenizer:
    """The tokenizer of a vocabulary file's content, without truncation and padding."""
    rules = json.loads(vocabulary)
    splits = rules.get("pre_tokenizer") or {}
    if (splits.get("type"), splits.get("use_regex", True), splits.get("add_prefix_space"), rules.get("normalizer")) \
            != ("ByteLevel", True, False, None):
        raise ValueError("the vocabulary must split texts by the byte-level rule and not change them before")
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encoded_lengths(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    return [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@functools.cache
def recent_letters() -> frozenset[str]:
    """Letters and digits that Unicode gained lately.  Libraries disagree whether they are
    letters, and so about the pre-tokens around them."""
    recent = (chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn")
    return frozenset(regex.findall(r"[\p{L}\p{N}]", "".join(recent)))


class TokenCounter:
    """Counts the tokens of texts.  One lives in each worker and keeps its cache from task to task."""

    def __init__(self, vocabulary: str, frequent: dict[str, int]) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"       # Spark fills the cores
        self.tokenizer = load_tokenizer(vocabulary)
        self.frequent, self.seen = frequent, dict(frequent)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def pre_tokens(self, text: str) -> Iterator[list[str]]:
        if len(text) <= AT_ONCE:
            yield PRE_TOKEN.findall(text)
            return
        found = PRE_TOKEN.finditer(text)
        while part := [m.group() for m in itertools.islice(found, AT_ONCE)]:
            yield part

    def __call__(self, text: str) -> int:
        if any(t in text for t in self.added) or not (text.isascii() or recent_letters().isdisjoint(text)):
            return encoded_lengths(self.tokenizer, [text])[0]
        total, seen = 0, self.seen
        for part in self.pre_tokens(text):
            if new := list(set(part).difference(seen)):
                if len(seen) + len(new) > CACHED:
                    seen.clear()
                    seen.update(self.frequent)
                    new = list(set(part).difference(seen))
                seen.update(zip(new, encoded_lengths(self.tokenizer, new), strict=True))
            total += sum(map(seen.__getitem__, part))
            for word in new:
                if len(word) > 100:                          # rare and large
                    del seen[word]
        return total


_counters: dict[str, TokenCounter] = {}


def _counter(table: Broadcast, key: str) -> TokenCounter:
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(*table.value)
    return _counters[key]


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of ``text``, which replace columns of these names.

    ``vocabulary_path`` is a byte-level BPE file of the tokenizers library; only the driver
    reads it.  Counts are those of that library without the tokens that it puts around a
    text; a special token's string inside a text is one token.  Null and empty texts have none.
    """
    vocabulary = Path(vocabulary_path).read_text(encoding="utf-8")
    tokenizer, words = load_tokenizer(vocabulary), frequent_words(docs)
    frequent = dict(zip(words, encoded_lengths(tokenizer, words), strict=True))
    table, key = docs.sparkSession.sparkContext.broadcast((vocabulary, frequent)), uuid.uuid4().hex

    @F.pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _counter(table, key)
        for texts in batches:
            yield pd.Series([count(text) for text in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(text).cast("bigint"), "n_tokens": tokens(text)})


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 1,024 tokens.  The
    vocabulary lies in the folder that ``TOKENIZER_DIR`` names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, root, "documents").select("doc_id", "text"), path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))
