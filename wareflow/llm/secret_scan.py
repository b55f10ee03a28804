"""Secrets in texts: known forms, and strings of high entropy.

Known forms are assignments to names such as ``password``, access key ids, and
long runs of hexadecimal digits. Beyond them, every string of 20 or more key
characters is a candidate. A window of 20 characters slides over it; counts of the characters are updated by the one that
enters and the one that leaves, and with them the Shannon entropy. The highest
entropy of any window decides, by a threshold for the class of characters the
string is made of. Forms on the allow list (UUIDs, dates with times, words and
short numbers joined by signs or capitals) are never reported.

Everything is built from Spark's column functions. Positions count code points;
``end`` is exclusive. Null and empty texts have no secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.sources.tables import read_table

#: Kinds in the order in which spans that start together are listed.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
_DATE = (r"(?:19|20)[0-9]{2}-?(?:0[1-9]|1[0-2])-?(?:0[1-9]|[12][0-9]|3[01])"
         r"(?:[T_-]?(?:[01][0-9]|2[0-3])-?[0-5][0-9](?:-?[0-5][0-9](?:-?[0-9]{1,9})?)?Z?)?")
_JOINED = r"(?:[A-Za-z][a-z]{0,23}(?:[A-Z][a-z]{2,18})*|[A-Z]{1,24}|[0-9]{1,4})(?![A-Za-z0-9])"
ALLOWED = [
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    rf"^(?:{_DATE}(?:[/_=+-]++|$))++$",
    rf"^[/_=+-]*+{_JOINED}(?:[/_=+-]++{_JOINED})++[/_=+-]*+$",
    r"^[/_=+-]*+[A-Za-z][a-z]{1,18}(?:[A-Z][a-z]{2,18})++[/_=+-]*+$",
]
WINDOW = 20
#: Bits a character: at most 3.32 for ten digits, 4 for hexadecimal digits and
#: 4.32 for twenty different characters. Of random strings of 20 digits, over 95 %
#: reach 2.6. Long words of one case stay below 3.6.
THRESHOLDS = {r"^[0-9/_=+-]+$": 2.6, r"^[0-9a-fA-F]+$": 3.0, r"^([A-Za-z][a-z]+|[A-Z]+)$": 3.6, r"": 3.7}

SPAN = "struct<start: int, rank: int, kind: string, end: int>"


def _spans(text: Column, pattern: str, kind: str, rank: int, keep=None) -> Column:
    """Matches of ``pattern`` for which ``keep(match number)`` holds. A match
    starts behind all text between matches and all matches before it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.struct(
        F.char_length(g).alias("gap"), F.char_length(m).alias("long")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    located = F.aggregate(steps, start, lambda s, x: F.struct(
        (s["at"] + x["gap"] + x["long"]).alias("at"),
        F.array_append(s["spans"], F.struct(
            (s["at"] + x["gap"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            (s["at"] + x["gap"] + x["long"]).alias("end"))).alias("spans")))["spans"]
    if keep is not None:
        located = F.filter(located, keep)
    # Most texts hold none; one search spares them the rest.
    return F.when(text.rlike(pattern), located).otherwise(F.array().cast(f"array<{SPAN}>"))


def highest_entropy(string: Column) -> Column:
    """Highest Shannon entropy, in bits a character, of any ``WINDOW``
    neighbouring characters of an ASCII string; of all if it is shorter."""
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c))
    gone = F.slice(F.concat(F.array_repeat(F.lit(-1), WINDOW), codes), 1, F.size(codes))
    # Paired once, so that no step has to take the string apart again.
    steps = F.zip_with(codes, gone, lambda c, g: F.struct(c.alias("enters"), g.alias("leaves")))
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0).alias("size"),
                     F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    bits = lambda total, size: F.log2(size.cast("double")) - total / size

    def slide(s: Column, x: Column) -> Column:
        enters, leaves = x["enters"], x["leaves"]
        more = F.get(s["counts"], enters)
        less = F.when(leaves >= 0, F.get(s["counts"], leaves)).otherwise(0)
        total = F.when(enters == leaves, s["sum"]).otherwise(
            s["sum"] + weight(more + 1) - weight(more) + weight(less - 1) - weight(less))
        size = F.least(s["size"] + 1, F.lit(WINDOW))
        counts = F.transform(s["counts"], lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"))
        return F.struct(counts.alias("counts"), size.alias("size"), total.alias("sum"),
                        F.when(size == WINDOW, F.greatest(s["best"], bits(total, size))).otherwise(0.0).alias("best"))

    return F.aggregate(steps, start, slide, lambda s: F.when(s["size"] < WINDOW, bits(s["sum"], s["size"])).otherwise(s["best"]))


def _is_random(string: Column) -> Column:
    limit = F.lit(None)
    for pattern, bits in reversed(THRESHOLDS.items()):
        limit = F.when(string.rlike(pattern), bits).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed |= string.rlike(pattern)
    return ~allowed & (highest_entropy(string) >= limit)


def secret_spans(text: Column) -> Column:
    """All secrets of a text column as an array of ``(start, rank, kind, end)``
    in order of start and rank."""
    text = F.coalesce(text, F.lit(""))
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    known = F.concat(
        _spans(text, ASSIGN, "assign", 0, lambda s, i: F.char_length(F.get(values, i)) >= 6),
        _spans(text, ACCESS, "access", 1), _spans(text, HEX, "hex", 2))
    random = _spans(text, CANDIDATE, "entropy", 3,
                    lambda s: _is_random(F.substring(text, s["start"] + 1, s["end"] - s["start"])))
    return F.array_sort(F.concat(known, random))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets``, which replaces one of that name."""
    return docs.withColumn("secrets", secret_spans(F.col("text")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the ``documents`` table: counts of the known kinds, a digest of
    their spans, and all spans as ``kind:start:end``."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(F.filter("secrets", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
