"""SimHash fingerprints of texts, and a search for near ones.

The terms of a text are its words and its pairs of neighbouring words. Each
distinct term votes with the square root of its count on the 128 bits of its
hash; a bit of the fingerprint is set where the votes for 1 win. Texts that
share most terms differ in few bits.

The search cuts fingerprints into eight blocks of 16 bits. Two fingerprints that
differ in at most six bits agree in two whole blocks at least, so one table per
pair of blocks, keyed by those 32 bits, finds every near one by an equi-join.

Null and empty texts, and texts of white space, have the fingerprint of zeros.
Equal texts have equal fingerprints. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wareflow.llm import textbytes

BITS = 128
BLOCKS = 8
MAX_RADIUS = BLOCKS - 2
_TERMS_AT_ONCE = 1 << 14


def _fingerprint(terms: np.ndarray) -> str:
    if not len(terms):
        return "0" * (BITS // 4)
    distinct, counts = np.unique(terms, return_counts=True)
    weights = np.sqrt(counts).astype(np.float32)
    votes = np.zeros(BITS)
    for at in range(0, len(distinct), _TERMS_AT_ONCE):
        part = distinct[at:at + _TERMS_AT_ONCE]
        both = np.stack([part, textbytes.mix(part + np.uint64(1))], axis=1)
        bits = np.unpackbits(both.view(np.uint8), axis=1).astype(np.float32)
        votes += weights[at:at + _TERMS_AT_ONCE] @ bits
    return np.packbits(votes > weights.sum(dtype=np.float64) / 2).tobytes().hex()


@F.arrow_udf(StringType())
def _simhash(texts: pa.Array) -> pa.Array:
    out = []
    for found in textbytes.words(texts):
        pairs = textbytes.shingles(found, 2)
        for a, b, pair in zip(found.bounds[:-1], found.bounds[1:], pairs):
            out.append(_fingerprint(np.concatenate([found.hashes[a:b], pair])))
    return pa.array(out, pa.string())


def simhash(text: Column) -> Column:
    """Fingerprint of a text column: 32 hexadecimal digits."""
    return _simhash(text)


def _half(fingerprint: Column, half: int) -> Column:
    """64 of the bits as a long. ``conv`` reads 16 digits as an unsigned number."""
    digits = F.substring(fingerprint, 1 + 16 * half, 16)
    high = F.conv(F.substring(digits, 1, 8), 16, 10).cast("bigint")
    return F.shiftleft(high, 32).bitwiseOR(F.conv(F.substring(digits, 9, 8), 16, 10).cast("bigint"))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum(F.bit_count(_half(a, k).bitwiseXOR(_half(b, k))) for k in (0, 1))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def search(queries: DataFrame, fingerprints: DataFrame, radius: int = 4) -> DataFrame:
    """All fingerprints within ``radius`` bits of each query fingerprint.

    Both inputs have a column ``fingerprint``; the result has one row
    ``(query, fingerprint, distance)`` for each pair of distinct values, the
    query itself included if it is there. Repeated and null values count once
    and not at all, so copies of a text don't multiply the work.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {MAX_RADIUS}")

    def tables(df: DataFrame, name: str) -> DataFrame:
        blocks = [F.substring(name, 1 + 4 * k, 4) for k in range(BLOCKS)]
        keys = [F.concat(F.lit(f"{i}{j}"), blocks[i], blocks[j])
                for i, j in combinations(range(BLOCKS), 2)]
        return (df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
                .select(name, F.explode(F.array(*keys)).alias("block_key")))

    bits = distance(F.col("query"), F.col("fingerprint"))
    return (tables(queries, "query").join(tables(fingerprints, "fingerprint"), "block_key")
            .where(bits <= radius).select("query", "fingerprint", bits.alias("distance")).distinct())
