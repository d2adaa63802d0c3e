"""Corpus operators on small rows, odd ones included, against brute force, exact round trips
and held-out labels.  All texts, addresses, numbers and credentials are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import random
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiflow.llm import (archive, clusters, contamination, fingerprints, line_dedup, mixing, near_duplicates,
                         personal_data, quality, secrets, sketches, url_filters)

DOCS = "doc_id bigint, text string, source string, n bigint"
ODD = [(1, None, None, 1), (2, "", "a", 1), (3, " \n\t ", "a", None), (None, "one two", None, 2),
       (4, "same words here again and again", "b", 3), (4, "same words here again and again", "b", 3),
       (5, "word " * 30_000, "b", 4)]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_is_learned_and_scores_every_row(spark, odd, empty):
    rng = random.Random(1)
    rows = [(sentence(rng, 30) if good else sentence(rng, 30).replace(" ", " ## "), int(good), i % 5 == 0)
            for i, good in enumerate(rng.random() < 0.5 for _ in range(300))]
    model = quality.fit_quality(spark.createDataFrame(rows, "text string, label int, calibrate boolean"), tasks=2)
    fresh = [sentence(rng, 30), sentence(rng, 30).replace(" ", " ## ")]
    good, bad = model.probabilities(fresh)
    assert good > 0.7 > 0.3 > bad
    scores = [r["score"] for r in quality.score_quality(odd, model).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert quality.score_quality(empty, model).count() == 0
    assert {r["score"] for r in quality.score_quality(odd, None).collect()} == {0.5}


def test_quality_fit_holds_few_objects_for_each_row(spark, monkeypatch):
    held, fit = [], quality.fit_network

    def counted(x, y):
        held.append(sys.getallocatedblocks())
        return fit(x, y, steps=1)

    monkeypatch.setattr(quality, "fit_network", counted)
    rows = spark.range(2000).selectExpr("concat('text ', id) AS text", "int(id % 2) AS label", "false AS calibrate")
    before = sys.getallocatedblocks()
    quality.fit_quality(rows, tasks=2)
    assert held[0] - before < 20 * 2000


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/\r\nX: y", long), (2, "http://b", long), (3, None, "short"), (4, "http://c", "short"),
            (5, "http://d", None), (None, "http://e", long)]
    archive.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "w"))
    assert spark.read.parquet(str(tmp_path / "w/payloads")).count() == 3
    read = archive.read_archive(spark, str(tmp_path / "w"))
    got = {r["page_id"]: r for r in read.collect()}
    for page_id, _, html in rows:
        body = (html or "").encode()
        assert bytes(got[page_id]["payload"]) == body
        assert got[page_id]["payload_digest"] == hashlib.sha1(body).hexdigest()
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None),
        5: ("response", None), None: ("revisit", 2)}
    archive.export_warc(read, str(tmp_path / "files"))
    text = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "files").glob("*.gz"))
    assert text.count(b"WARC/1.1\r\n") == 6 and text.count(long.encode()) == 1


def test_urls_are_judged_by_the_entries_of_their_time(spark):
    entries = spark.createDataFrame(
        [("l", "example.org", "block", "2022-01-01"), ("l", "example.org", "remove", "2022-03-01"),
         ("l", "example.org/ok/", "allow", "2022-01-01"), ("l", None, "block", "2022-01-01")],
        "list string, pattern string, verdict string, listed_at string").withColumn(
        "listed_at", F.to_timestamp("listed_at"))
    captures = spark.createDataFrame(
        [("http://www.example.org/x?q", "2021-12-31"), ("http://sub.Example.org/x", "2022-02-01"),
         ("https://example.org/ok/page", "2022-02-01"), ("http://example.org/", "2022-03-01"), (None, "2022-02-01"),
         ("http://other.org/", None)], "url string, fetched_at string").withColumn(
        "fetched_at", F.to_timestamp("fetched_at"))
    got = {(r["url"], str(r["fetched_at"])[:10]): r["verdict"] for r in
           url_filters.judge_captures(captures, entries).collect()}
    assert [got[(u, str(t))] for u, t in [
        ("http://www.example.org/x?q", "2021-12-31"), ("http://sub.Example.org/x", "2022-02-01"),
        ("https://example.org/ok/page", "2022-02-01"), ("http://example.org/", "2022-03-01")]] == [
        None, "block", "allow", None]
    assert len(got) == 6


def test_fingerprints_follow_order_and_edits(spark, odd, empty):
    rng = random.Random(2)
    texts = {i: sentence(rng, 120) for i in range(30)}
    rows = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(
        spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    for i, text in texts.items():
        cut = len(text) // 3
        edited = text[:len(text) - cut] + texts[(i - 1) % 30][:cut]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["near_edited"] > rows[i]["near_next"]
    assert fingerprints.edited_fingerprints(odd).count() == len(ODD)
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_next_row_across_ranges(spark):
    rows = spark.createDataFrame([(i * i, str(i)) for i in range(50)], "k bigint, v string")
    got = {r["v"]: r["next_v"] for r in fingerprints.with_next(rows, "k", ["v"], "v", rows=7).collect()}
    assert got == {str(i): str((i - 1) % 50) for i in range(50)}


def test_personal_data_and_disclosing_terms(spark, odd, empty):
    text = "é mail ann@mail.example.com or 10.0.0.255, 10.0.0.256; card 4111 1111 1111 1111, call +49 (30) 123456"
    rows = [(i, f"{text} zanzibar {i}") for i in range(4)] + [(i, f"plain words number {i}") for i in range(4, 60)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"))
    clean = {r["doc_id"]: r for r in personal_data.sanitised(found).collect()}
    at = [(s["kind"], rows[0][1][s["start"]:s["stop"]]) for s in clean[0]["spans"]]
    assert [x for x in at if x[0] != "term"] == [
        ("email", "ann@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (30) 123456")]
    assert ("term", "zanzibar") in at and "zanzibar" not in clean[0]["clean"]
    assert clean[5]["clean"] == rows[5][1]
    assert personal_data.find_personal_data(odd).count() == len(ODD)
    assert personal_data.find_personal_data(empty).count() == 0


def test_disclosing_terms_are_found_anywhere(spark):
    """The name and the address are made up."""
    filler = [" ".join(f"{'abcdefghij'[i]}{'abcdefghij'[j]}word" for j in range(10)) * 3 for i in range(6)]
    rows = [(i, f"Zanzibar {filler[i]} write to ann@mail.example.com") for i in range(5)]
    rows += [(5, "Only zanzibar here")] + [(i, f"plain words number {i}") for i in range(6, 90)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"))
    terms = {r["doc_id"]: [r["text"][s["start"]:s["stop"]].lower() for s in r["spans"] if s["kind"] == "term"]
             for r in found.collect()}
    assert all("zanzibar" in terms[i] for i in range(6))
    assert not any("example" in t or "plain" in t for t in terms.values())


def test_mixture_meets_budget_and_limits(spark, odd, empty):
    rows = [(i, "w " * 10, "big" if i % 10 else "small", 0) for i in range(2000)]
    drawn = mixing.mix_sources(spark.createDataFrame(rows, DOCS), entropy=1.0, max_repeats=3.0).cache()
    words = {r["source"]: r["w"] for r in drawn.groupBy("source").agg(F.sum("mix_tokens").alias("w")).collect()}
    copies = drawn.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    assert abs(words["small"] - 6000) <= 20 and copies == 3
    assert abs(words["big"] + words["small"] - 20_000) <= 40
    assert mixing.mix_sources(empty).count() == 0
    assert {1, 2, 3} <= {r["doc_id"] for r in mixing.mix_sources(odd).collect()}


def test_secrets_in_layers(odd):
    secret = b"password = hunter2222"
    inner = base64.b64encode(gzip.compress(secret)).decode()
    text = f"x {inner} token%3Dabcdefgh1 Token: abcdef secret=ab"
    plain, nested = secrets.find_secrets(text)
    assert [text[a:b] for _, a, b in plain] == ["Token: abcdef"]
    assert [text[a:b] for _, a, b in nested] == [inner, "token%3Dabcdefgh1"]
    twice = base64.b64encode(b"see " + base64.b64encode(secret)).decode()
    assert secrets.find_secrets(twice)[1]
    assert secrets.find_secrets(None) == ([], [])
    assert secrets.scan_documents(odd).count() == len(ODD)


def test_secrets_in_layers_of_other_letters_lines_and_escapes():
    """The credentials are made up."""
    def nested(text):
        return [text[a:b] for _, a, b in secrets.find_secrets(text)[1]]

    accents = base64.b64encode("é, ü: password = hunter2222 für é".encode()).decode()
    assert nested(f"see {accents} there") == [accents[8 * 4 // 3:29 * 4 // 3 + 1]]

    rng = random.Random(5)
    long = f"{sentence(rng, 7)} token={'k' * 40} {sentence(rng, 9)}"
    wrapped = base64.encodebytes(long.encode()).decode()
    found = nested(f"key:\n{wrapped}Thanks")
    assert len(found) == 1 and "\n" in found[0]
    packed = base64.encodebytes(gzip.compress(f"{sentence(rng, 40)} token=abcdefgh1".encode())).decode()
    assert nested(f"data\n{packed}end of it") == [packed.strip()]

    escaped = "".join(f"\\u{ord(c):04x}" for c in "hunter2")
    assert nested(f"my password: {escaped} is old") == [f"password: {escaped}"]


def test_secrets_below_many_escapes_and_after_separators(monkeypatch):
    """The credentials are made up."""
    def nested(text):
        return [text[a:b] for _, a, b in secrets.find_secrets(text)[1]]

    deep = "token%" + "25" * 3000 + "3Dabcdefgh1"
    assert nested(f"{deep} {deep}") == [deep, deep]
    mixed = "token%" + "5Cx25" * 3000 + "3Dabcdefgh1"
    assert nested(mixed) == [mixed]
    assert nested("%" * 5000 + "25" * 5000 + "\\u005c" * 3000) == []
    hidden = base64.b64encode(b"password = hunter2222 and so on").decode()
    for before in ("path/", "key-", "id_", "a/b/c-", "x+"):
        for after in ("", " .", "/rest"):
            assert [x in hidden and len(x) > 20 for x in nested(before + hidden + after)] == [True], (before, after)
        packed = base64.b64encode(gzip.compress(b"password = hunter2222")).decode()
        assert len(nested(before + packed)) == 1
    # A layer that crosses the border between two pieces of decompressed data.
    monkeypatch.setattr(secrets, "PIECE", 1000)
    monkeypatch.setattr(secrets, "OVERLAP", 50)
    for size in (100, 600, 900, 990):
        inner = base64.b64encode(b"x" * 900 + b" password = hunter2222 " + b"y" * 900).decode()
        text = base64.b64encode(gzip.compress(("z. " * (size // 3) + inner + " .").encode())).decode()
        assert nested(text) == [text]


def test_repeated_lines_go_once(spark, odd, empty):
    rng = random.Random(3)
    line, other = sentence(rng, 20), sentence(rng, 20)
    near = line.rsplit(" ", 1)[0] + " changed"
    rows = [(1, f"{line}\n{other}"), (2, f"short line\n{line}"), (3, near), (4, "short line")]
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: f"{line}\n{other}", 2: "short line", 3: "", 4: ""}
    assert line_dedup.remove_repeated_lines(odd).count() == len(ODD)
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_keys_that_only_one_node_repeats_are_not_shared(spark):
    rows = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (2, 6), (2, 6), (2, 7), (3, 8)], "key bigint, node bigint")
    assert sorted(map(tuple, clusters.shared_keys(rows).collect())) == [(2, 5), (2, 6), (2, 7)]


def test_lines_that_differ_late_in_a_long_word_stay(spark):
    rows = [(i, f"See https://example.org/{page} for the full text") for i, page in enumerate(
        ["a/first-story", "b/other-page"])]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == dict(rows)


def test_short_lines_and_text_without_spaces_take_part(spark):
    chinese = "".join(chr(0x4E00 + 37 * i) for i in range(60))
    rows = [(1, f"Share this article\n\n{chinese}"), (2, f"Share this article\n\n{chinese[:-1]}。\nown"), (3, "Share")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {1: rows[0][1], 2: "\nown", 3: "Share"}


def test_shingles_begin_at_every_character():
    lines = ["abcdefghijk", "ab \t cd", "x", "one  two three"]
    found = line_dedup._shingles(lines)
    sizes = [sum(1 for s in found.tolist() if s >> 32 == i) for i in range(len(lines))]
    assert sizes == [3, 1, 1, 5]


def test_near_duplicates_match_brute_force(spark, odd, empty):
    rng = random.Random(4)
    texts = []
    for words in (5, 8, 12, 30, 80, 200):
        base = sentence(rng, words).split()
        for edits in (0, 0, 1, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(words)] = sentence(rng, 1)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "ONE", None, "two words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    for size, threshold in ((5, 0.8), (4, 0.85)):
        words = [(t or "").lower().split() for t in texts]
        sets = [{tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for w in words]
        group = list(range(len(texts)))
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
        found = near_duplicates.near_duplicate_groups(docs, size=size, threshold=threshold).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))
        assert {r["doc_id"]: r["n_shingles"] for r in found} == dict(enumerate(map(len, sets)))
    assert near_duplicates.near_duplicate_groups(odd).count() == len(ODD)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_close_pairs_of_large_buckets(spark, monkeypatch):
    """Buckets cut into chunks give the same pairs as all pairs of their sketches."""
    rng = np.random.default_rng(6)
    base = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    sets = [np.unique(np.r_[base[rng.random(200) > rng.choice([0, 0.05, 0.1])], rng.integers(0, 1 << 63, 5, dtype=np.uint64)])
            for _ in range(60)]
    rows = [(k, 60, i, i % 7, len(s), sketches.bit_sketch(s)) for k in (1, 2) for i, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "key long, total long, node long, group long, n long, sketch binary")
    expected = {(a, b) for a, b in itertools.combinations(range(60), 2) if a % 7 != b % 7 and
                len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b]))}
    assert 100 < len(expected) < 1500
    for chunk in (1024, 16):
        monkeypatch.setattr(sketches, "CHUNK", chunk)
        found = {tuple(r) for r in sketches.close_pairs(members, 0.8, every=True).collect()}
        assert expected <= found and len(found - expected) < len(expected) / 5
        few = {tuple(r) for r in sketches.close_pairs(members, 0.8, every=False).collect()}
        assert few <= found and {g for pair in few for g in (pair[0] % 7, pair[1] % 7)} == set(range(7))
    assert len(few) < len(found) / 2


def test_benchmark_items_with_other_numbers(spark, odd, empty):
    item = "If Ann buys 12 apples and Ann eats 5 of them how many apples does she have left today"
    other = item.replace("Ann", "Bob").replace("12", "31").replace("5", "7")
    loose = item.replace("Ann", "Bob", 1).replace("12", "31")
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, other), (3, "nothing of the kind is in here"),
                                  (4, loose)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["consistency"] for r in contamination.find_contamination(
        docs, benchmark, consistency=0.95).collect()}
    assert got == {1: 1.0, 2: 1.0}
    assert contamination.find_contamination(odd, benchmark).count() == 0
    assert contamination.find_contamination(empty, benchmark).count() == 0


ITEM = "If Ann buys 12 apples and Ann eats 5 of them how many apples does she have left today"


def contained(spark, texts, item=ITEM):
    found = contamination.find_contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
                                             spark.createDataFrame([(7, item)], "item_id bigint, text string"))
    return {r["doc_id"]: (r["coverage"], r["consistency"]) for r in found.collect()}


def test_rows_of_numbers_match_only_with_the_same_numbers(spark):
    item = "2 4 8 16 32 64 128 256 what follows"
    table = " ".join(str(n) for n in range(301, 313))
    assert set(contained(spark, [table, f"see {item} then", f"{table} what follows", "2 4 8 16 32 64 128 256 and 9"], item)) == {1, 3}


def test_short_names_disclose_an_address(spark):
    """Names and addresses are made up."""
    rows = [(i, f"Kim {w} wrote from k.lee@example.org on {w}") for i, w in enumerate("monday tuesday friday sunday".split())]
    rows += [(9, "Ask Kim."), *[(i, f"nobody wrote {i} words here") for i in range(10, 60)], (99, None)]
    found = personal_data.sanitised(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")))
    clean = {r["doc_id"]: r["clean"] for r in found.collect()}
    assert not any("Kim" in clean[i] for i in (0, 1, 2, 3, 9)) and "[email]" in clean[3] and clean[12] == "nobody wrote 12 words here" and clean[99] == ""


def test_each_place_of_a_benchmark_item_is_judged_alone(spark):
    others = [ITEM.replace("Ann", name).replace("12", str(n)).replace("5", str(n - 9))
              for n, name in enumerate(["Bob", "Eve", "Joe"], 31)]
    twice = "Ann has 3 red apples and Bob has 4 red apples and Eve has 5 red apples so who has most"
    assert contained(spark, [" so ".join([ITEM, *others])]) == {0: (1.0, 1.0)}
    assert contained(spark, [f"first {twice} then"], twice) == {0: (1.0, 1.0)}


def test_benchmark_items_with_changed_words_and_capitals(spark):
    texts = [ITEM.replace("many", "few"), ITEM.replace("Ann", "Mary Ann"), ITEM.lower(), ITEM.upper(),
             ITEM.replace("eats", "quickly eats").replace("today", "now"),
             "If Ann buys a car and Bob sells 5 of them how come nobody does the dishes today"]
    assert set(contained(spark, texts)) == {0, 1, 2, 3, 4}
