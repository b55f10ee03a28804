"""Personal data in texts, and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their
form. They are the protected entities. A term may reveal them even when they are
removed. How strongly is measured on the whole corpus: the pointwise mutual
information of a term and a kind of entity in one text, as a share of the
information that the kind carries. It is 1 when the term never occurs without
such an entity. Values are mostly seen once or twice, so they are estimated by
their kind. Terms at or above ``DISCLOSURE``, seen with an entity in ``SUPPORT``
texts at least that are not all the same, are marked wherever they stand.

``redact`` replaces entities by their kind and revealing terms by ``[term]``.
Positions count code points; ends are exclusive. Null and empty texts hold
nothing, repeated rows get the same spans, and an empty table gives an empty one.
"""

from __future__ import annotations

import math
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from wareflow.session import work_root
from wareflow.sources.tables import read_table

#: Kinds in the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone", "term"]
SUPPORT = 3
DISCLOSURE = 0.8
#: Size of the filter that finds the few words of a text to look up, in bits.
FILTER_BITS = 1 << 24

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str):
    """Walks back from each ``@``, so that long runs without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def entities(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of all entities, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


_SPANS = ArrayType(StructType([StructField(n, IntegerType()) for n in ("start", "kind", "end")]))
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))


@F.arrow_udf(_SPANS)
def _find(texts: pa.Array) -> pa.Array:
    found = [[{"start": a, "kind": k, "end": b} for a, k, b in entities(t.as_py() or "")] for t in texts]
    return pa.array(found, _SPAN_TYPE)


def revealing_terms(texts: DataFrame) -> DataFrame:
    """``(term)`` of the terms that give entities away, from ``texts(text_id, text,
    found)``. Texts are counted once per word before anything is joined or
    shuffled; the count of the empty word is that of all texts."""
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.filter(
        F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.char_length(w) >= 3)))
    held = {f"k{k}": F.array_contains("found.kind", k).cast("int") for k in range(len(KINDS) - 1)}
    holder = F.when(F.size("found") > 0, F.col("text_id"))
    counts = (texts.where("text IS NOT NULL").select(holder.alias("holder"), *[c.alias(n) for n, c in held.items()],
                                                      F.explode(words).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("n"), *[F.sum(n).alias(n) for n in held],
                                   (F.min("holder") != F.max("holder")).alias("differ"))
              .where(F.greatest(*held) >= SUPPORT)).checkpoint()
    total = counts.where("term = ''").first()
    reveals = F.lit(False)
    for name in held:
        if total and 0 < total[name] < total.n:
            carried = math.log(total.n / total[name])
            told = F.log(F.col(name) * total.n / (F.col("n") * total[name]))
            reveals = reveals | ((F.col(name) >= SUPPORT) & (told >= DISCLOSURE * carried))
    return counts.where(reveals & F.col("differ") & (F.col("term") != "")).select("term")


def _candidates(terms: DataFrame) -> Callable[[Column, Column], Column]:
    """Finds the words of a text outside its entities that may be in ``terms``: all
    that are, and a few others. What it sends to the tasks has a fixed size."""
    place = F.crc32(F.encode("term", "UTF-8")) % FILTER_BITS
    rows = terms.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    shared = terms.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("array<struct<start:int,end:int,term:string>>")
    def find(texts: pa.Array, spans: pa.Array) -> pa.Array:
        held = shared.value

        def may_be(word: str) -> bool:
            at = zlib.crc32(word.encode()) % FILTER_BITS
            return bool(held[at >> 6] >> (at & 63) & 1)

        out = []
        for text, found in zip(texts, spans):
            text = text.as_py() or ""
            known = {w for w in set(_TERM.findall(text)) if may_be(w.lower())}
            entity_spans = [(s["start"], s["end"]) for s in found.as_py() or ()] if known else []
            starts = [a for a, _ in entity_spans]
            # Spans of different kinds may overlap, so the furthest end so far counts.
            ends = list(accumulate((b for _, b in entity_spans), max))
            places = []
            for m in _TERM.finditer(text) if known else ():
                before = bisect_left(starts, m.end())
                if m[0] in known and not (before and ends[before - 1] > m.start()):
                    places.append({"start": m.start(), "end": m.end(), "term": m[0].lower()})
            out.append(places)
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("term", pa.string())])))
    return find


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal``: an array of (start, kind number, end), sorted.
    A column of that name is replaced."""
    work_root(docs.sparkSession)
    docs = docs.drop("personal")
    texts = docs.select(F.xxhash64("text").alias("text_id"), "text", _find(F.col("text")).alias("found"))
    terms = revealing_terms(texts)
    if terms.isEmpty():
        return docs.withColumn("personal", _find(F.col("text")))
    told = (texts.select("text_id", F.inline(_candidates(terms)(F.col("text"), F.col("found"))))
            .join(terms, "term", "left_semi").groupBy("text_id")
            .agg(F.collect_set(F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")).alias("told")))
    # A name of its own, so that no column of the documents can clash with it.
    key = f"text_{uuid.uuid4().hex}"
    told = told.withColumnsRenamed({"text_id": key, "told": f"{key}_told"})
    marks = F.coalesce(F.col(f"{key}_told"), F.array().cast(_SPANS))
    return (docs.withColumns({"personal": _find(F.col("text")), key: F.xxhash64("text")}).join(told, key, "left")
            .withColumn("personal", F.array_sort(F.concat("personal", marks))).drop(key, f"{key}_told"))


@F.arrow_udf(StringType())
def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        parts, at = [], 0
        for s in found or ():
            if text is not None and s["start"] >= at:
                parts += [text[at:s["start"]], f"[{KINDS[s['kind']]}]"]
            at = max(at, s["end"])
        out.append(None if text is None else "".join([*parts, text[at:]]))
    return pa.array(out, pa.string())


def redact(text: Column, personal: Column) -> Column:
    """The text with each span replaced by its kind in brackets."""
    return _redact(text, personal)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of the ``documents``: counts by kind, a digest of the spans
    of the entities, and all spans as ``kind:start:end``."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("personal", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{KINDS[k]}")
    return found.select("doc_id", *[count(k) for k in range(4)],
                        F.sha2(_listed(F.filter("personal", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
                        _listed(F.col("personal")).alias("spans"))
