"""Token counts, spelling variants and whitening against plain versions of the same results.
All texts and vectors are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epiflow.llm import acceptors, spelling, token_counts, whitening

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "\n\n  word  \r\n", "It's they'll 'S 12 34,5 %%%!", "naïve cafés — 東京で 123 ١٢٣", "a<|endoftext|> b",
         "՘ new \U000323b0letters \U00011db0", "x" * 3000, "    mixed　spaces \x1c\x85", "wörd " * 50_000,
         "🙂🙂 é ‍", "same text", "same text"]


def test_token_counts_are_those_of_the_library(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string") \
                .withColumns({"n_tokens": F.lit("old"), "odd.name": F.lit(1)})
    counted = {r["doc_id"]: r for r in token_counts.count_tokens(docs, VOCABULARY).collect()}
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(TEXTS):
        assert counted[i]["n_tokens"] == len(tokenizer.encode(text or "", add_special_tokens=False).ids), text[:40]
        assert counted[i]["n_bytes"] == len((text or "").encode())
    assert token_counts.count_tokens(docs.limit(0), VOCABULARY).count() == 0
    assert " wörd" in token_counts.frequent_words(docs)
    # A worker whose cache overflows still counts right, also within one text.
    monkeypatch.setattr(token_counts, "CACHED", 3)
    monkeypatch.setattr(token_counts, "AT_ONCE", 5)
    counter = token_counts.TokenCounter(token_counts.Path(VOCABULARY).read_text(), {" the": 1})
    for text in TEXTS[3:6]:
        assert counter(text) == len(tokenizer.encode(text).ids)


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        token_counts.load_tokenizer(token_counts.Path(VOCABULARY).with_name("word_bpe_49k.json").read_text())


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_acceptors_share_endings():
    found = acceptors.Acceptors()
    found.add(["abcd", "xbcd", "zbcd"])
    assert len(found.edges) == 5      # one state for each place in a word, as all end alike


def variants_by_hand(texts):
    n = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.encode().lower().decode()))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    letters = "aabÉé"
    texts = [" ".join("".join(rng.choices(letters, k=rng.choice([4, 5, 5, 6, 7]))) for _ in range(400)) for _ in range(20)]
    texts += [None, "", "12 34", "Zebra ZEBRA zebra zebras zebras zebras", "q" * 5000 + " " + "q" * 4999,
              *["q" * 5000 + "," + "q" * 4999] * 3]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = spelling.spelling_variants(docs)
    assert {tuple(r) for r in found.collect()} == variants_by_hand(texts)
    assert found.count() == len(variants_by_hand(texts)) > 500
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def by_eigenvectors(x, wanted=4):
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return values[::-1][:wanted], vectors[:, ::-1][:, :wanted].T


@pytest.mark.parametrize("shape", ["close", "few directions", "equal deviations"])
def test_components_equal_those_of_the_covariance(spark, shape):
    rng = np.random.default_rng(2)
    x = np.floor(rng.standard_normal((300, 12)) * 50)
    if shape == "few directions":
        x = x[:, :2] @ np.floor(rng.standard_normal((2, 12)) * 5)
    if shape == "equal deviations":
        x = np.array(list(itertools.product([-1.0, 1.0], repeat=6)))
    model = whitening.fit_whitening(spark.createDataFrame([(r.tolist(),) for r in x], "vector array<double>"))
    values, vectors = by_eigenvectors(x)
    known = values > 1e-9
    assert np.allclose(model.variances, values[known], rtol=1e-12)
    if shape != "equal deviations":
        assert np.allclose(np.abs(np.sum(model.components * vectors[known], axis=1)), 1, atol=1e-12)
    assert model.identity_error < 1e-9


def test_embeddings_are_whitened_row_by_row(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(6).tolist(), i) for i in range(100)]
    odd = [(100, None, 1), (101, [1.0, None, 0.0], 1), (102, [float("nan")] * 6, 1), (103, [float("inf")] * 6, 1),
           (104, [], 1), (105, [1.0], 1), (106, rows[0][1], 1), (None, rows[1][1], None)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, component int")
    table.write.parquet(str(tmp_path / "a/embeddings.parquet"))
    found = whitening.whitened_embeddings(spark, str(tmp_path / "a")).collect()
    fixed = {i: np.floor(np.float32(v).astype(float) * 256) for i, v, _ in rows}
    x = np.array(list(fixed.values()))
    values, vectors = by_eigenvectors(x)
    assert len(found) == 4 * 102 and {r["n"] for r in found} == {100}
    sign = {}
    for r in found:
        k = r["component"] - 1
        vector = fixed[{106: 0, None: 1}.get(r["vec_id"], r["vec_id"])]
        expected = (vector - x.mean(axis=0)) @ vectors[k] / np.sqrt(values[k])
        sign.setdefault(k, np.sign(expected * r["whitened"]))
        assert r["whitened"] == pytest.approx(sign[k] * expected, abs=1e-10)
        assert r["deviation"] == int(((100 * vector - x.sum(axis=0)) ** 2).sum())
        assert r["explained"] == pytest.approx(values[k] / x.var(axis=0).sum()) and r["identity_error"] < 1e-9
    table.limit(0).write.parquet(str(tmp_path / "b/embeddings.parquet"))
    assert whitening.whitened_embeddings(spark, str(tmp_path / "b")).count() == 0
    table.where("vec_id = 1").write.parquet(str(tmp_path / "c/embeddings.parquet"))
    assert whitening.whitened_embeddings(spark, str(tmp_path / "c")).count() == 0


def test_counts_and_sums_of_vectors_are_exact(spark):
    # Seven tasks of unequal size, whose means don't add up to whole numbers.
    vectors = spark.range(0, 9973, 1, 7).select(F.array("id", F.col("id") * F.col("id") % 1009, -F.col("id")).alias("vector"))
    assert whitening.fit_whitening(vectors).count == 9973
    sums = [sum(range(9973)), sum(i * i % 1009 for i in range(9973)), -sum(range(9973))]
    assert whitening.exact_sums(vectors) == (9973, sums)
