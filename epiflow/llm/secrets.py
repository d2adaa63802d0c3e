"""Secrets in texts, also below layers of encoding.

A text is scanned for assignments of credentials, access keys and long hexadecimal
strings.  What looks encoded is unwrapped: percent and Unicode escapes in the text as a
whole, so that a keyword stays beside its value, and base64, also over several lines, with
text or gzip or zlib data inside.  Each new layer goes through the same steps until nothing
is left to unwrap.  A layer that was seen before isn't unwrapped again.  Each layer knows
which part of the original text encodes each of its characters, so what is found in it is
reported there, with the kind's name after ``nested_``.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.common import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

# An escape begins with a percent sign or a backslash, which may itself be escaped.
ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
CODE = {"%": re.compile(r"([0-9A-Fa-f]{2})"), "\\": re.compile(r"u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2})")}
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
NEXT_LINE = re.compile(r"[\x20\t]*\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2})(?=[^\w\n]*(?:\n|\Z))")
COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
LEAST = 12                       # bytes that 16 letters of base64 hold
PIECE, OVERLAP = 1 << 22, 1 << 12     # decompressed data is scanned in overlapping pieces
BREAK = re.compile(r"[^A-Za-z0-9+/_=%\\\s-]")          # never inside an encoded part

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Layer:
    """A text, and for each character where its original begins and ends."""
    text: str
    begins: np.ndarray
    ends: np.ndarray

    def span(self, kind: str, start: int, end: int) -> Span:
        return f"nested_{kind}", int(self.begins[start]), int(self.ends[end - 1])


def scan(text: str) -> list[Span]:
    """The secrets that stand in a text as they are: kind, start and end."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", m.start(), m.end()) for m in HEX.finditer(text)]


def _unescaped(outer: Layer) -> Layer:
    """A layer without its escapes.  Escapes of escapes are followed in the same pass, however deep."""
    text, out, begins, ends, last = outer.text, [], [], [], 0
    for m in ESCAPE.finditer(text):
        if m.start() < last:
            continue
        sign, at = text[m.start()], m.start() + 1
        while sign in CODE and (code := CODE[sign].match(text, at)):
            sign, at = chr(int(code[1] or code[2], 16)), code.end()
        out += [text[last:m.start()], sign]
        begins += [outer.begins[last:m.start() + 1]]
        ends += [outer.ends[last:m.start()], outer.ends[at - 1:at]]
        last = at
    return Layer("".join([*out, text[last:]]), np.concatenate([*begins, outer.begins[last:]]),
                 np.concatenate([*ends, outer.ends[last:]]))


def _inflated(data: bytes) -> Iterator[str]:
    """Decompressed data in pieces; nothing if it is damaged.  A piece ends where no encoded part goes on."""
    engine, held = zlib.decompressobj(47), ""
    try:
        while data and not engine.eof:
            held += engine.decompress(data, PIECE).decode("latin-1")
            data = engine.unconsumed_tail
            if data and (cut := BREAK.search(held[::-1])):
                yield held
                held = held[max(0, len(held) - cut.start() - OVERLAP):]
    except zlib.error:
        return
    yield held


def _wrapped(text: str, first: re.Match[str]) -> list[tuple[int, int]]:
    """The places of the lines of base64 that begins with a match: lines of equal width, of
    which the last may be shorter, and the first too if other text stands before it."""
    lines, last, width = [first.span()], len(first[0]), len(first[0])
    while last == width and text[lines[-1][1] - 1] != "=" and (more := NEXT_LINE.match(text, lines[-1][1])):
        last = len(more[1])
        if last > width:
            if len(lines) > 1 or not text[text.rfind("\n", 0, first.start()) + 1:first.start()].strip():
                break
            width = last
        lines.append(more.span(1))
    return lines


def _texts(data: bytes) -> Iterator[tuple[str, int]]:
    """The parts of some bytes that are UTF-8 text, with their first byte."""
    at = 0
    for part in re.split("[\udc80-\udcff]", data.decode("utf-8", "surrogateescape")):
        size = len(part.encode())
        if size >= LEAST:
            yield part, at
        at += size + 1


def _decoded(outer: Layer, lines: list[tuple[int, int]]) -> Iterator[Layer]:
    """What the base64 in these places holds: texts, and what is compressed.

    A separator such as a slash may be the last letter before the data, and is a letter of
    base64 too.  So all four letters are tried as the first of a group.
    """
    places = np.concatenate([np.arange(a, b) for a, b in lines])
    body = "".join(outer.text[a:b] for a, b in lines).rstrip("=").replace("-", "+").replace("_", "/")
    for skip in range(4):
        part = body[skip:len(body) - ((len(body) - skip) % 4 == 1)]
        data, read = base64.b64decode(part + "=" * (-len(part) % 4)), 0
        letter = lambda byte: outer.begins[places[skip + byte * 4 // 3]]
        last = lambda byte: outer.ends[places[skip + -(-(byte + 1) * 4 // 3) - 1]]
        for m in COMPRESSED.finditer(data):
            for piece in _inflated(data[m.start():]):
                if piece:
                    read = len(data)
                    yield Layer(piece, np.broadcast_to(letter(m.start()), len(piece)),
                                np.broadcast_to(outer.ends[lines[-1][1] - 1], len(piece)))
            if read:
                break
        for text, at in () if read else _texts(data):
            sizes = np.ones(len(text), np.int64) if text.isascii() else np.array([len(c.encode()) for c in text])
            stops = at + np.cumsum(sizes)
            read += len(text)
            yield Layer(text, letter(stops - sizes), last(stops - 1))
        if 2 * read > len(data):
            return


def layers(outer: Layer) -> Iterator[Layer]:
    """The encoded parts of a text, unwrapped once."""
    if ESCAPE.search(outer.text):
        yield _unescaped(outer)
    done = 0
    for m in BASE64.finditer(outer.text):
        if m.start() < done:
            continue
        lines = _wrapped(outer.text, m)
        done = lines[-1][1]
        # The last line may be a word that follows the data.  Lines that hold nothing
        # together are unwrapped one by one.
        for parts in ([lines], [lines[:-1], lines[-1:]], [[line] for line in lines]):
            found = False
            for part in parts:
                for layer in _decoded(outer, part) if part else ():
                    found = True
                    yield layer
            if found or len(lines) == 1:
                break


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """The secrets of a text: those in plain sight, and those in its layers.  Of nested spans of
    one kind that lie within each other, the longest is reported."""
    text = text or ""
    order = lambda spans: sorted(spans, key=lambda s: (s[1], KINDS.index(s[0].removeprefix("nested_")), s))
    plain, nested, seen = scan(text), set(), set()
    work = []
    if ESCAPE.search(text) or BASE64.search(text):
        work.append(Layer(text, np.arange(len(text)), np.arange(1, len(text) + 1)))
    while work:
        outer = work.pop()
        for inner in layers(outer):
            mark = hashlib.sha256(f"{inner.begins[0]} {inner.text}".encode("utf-8", "replace")).digest()
            if inner.text == outer.text or mark in seen:
                continue
            seen.add(mark)
            nested.update(inner.span(*found) for found in scan(inner.text))
            work.append(inner)
    known, longest, ends = set(plain), [], {}
    for kind, start, end in sorted(nested, key=lambda s: (s[1], -s[2])):
        if end > ends.get(kind, -1):
            ends[kind] = end
            if (kind.removeprefix("nested_"), start, end) not in known:
                longest.append((kind, start, end))
    return order(plain), order(longest)


def scan_documents(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets`` and ``nested_secrets``: arrays of ``kind``, ``start`` and
    ``stop`` (code points, end exclusive), by start and then kind.  A null or empty text
    has none.  Columns of these names are replaced."""
    span = "array<struct<kind:string,start:bigint,stop:bigint>>"

    @F.pandas_udf(f"secrets {span}, nested_secrets {span}")
    def secrets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        keys = ("kind", "start", "stop")
        for batch in batches:
            rows = [[[dict(zip(keys, s, strict=True)) for s in part] for part in find_secrets(t)] for t in batch]
            yield pd.DataFrame(rows, columns=["secrets", "nested_secrets"])

    found = docs.drop("secrets", "nested_secrets").withColumn("_found", secrets(F.col(text)))
    return found.select(*[c for c in found.columns if c != "_found"], "_found.secrets", "_found.nested_secrets")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    found = scan_documents(read_table(spark, root, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    rank = lambda s: F.when(s["kind"].endswith("assign"), 0).when(s["kind"].endswith("access"), 1).otherwise(2)
    keyed = F.transform(F.concat("secrets", "nested_secrets"), lambda s: F.struct(
        s["start"].alias("start"), rank(s).alias("rank"), s["kind"].alias("kind"), s["stop"].alias("stop")))
    return found.select("doc_id", *[of(kind) for kind in KINDS], F.sha2(joined("secrets"), 256).alias("base_sha256"),
                        joined(F.sort_array(keyed)).alias("spans"))
