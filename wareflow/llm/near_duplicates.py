"""Near-duplicate documents by b-bit MinHash, confirmed on the full sets.

The set of a document is its distinct runs of five words (``textbytes``); a
document of fewer words has its whole sequence as one element, one without words
has none and is linked with nothing. Two documents are linked when their
Jaccard similarity is at least 0.75. A component is what links connect.

1. One pass over the texts takes ``BANDS * ROWS`` minima per document. Bands of
   four minima give candidate keys; the low four bits of every minimum are packed
   into a signature of 80 bytes. Documents with equal sets form a class that one
   member stands for, so exact copies cost nothing later.
2. Documents that share a band key are candidates. The share of equal 4-bit
   values, corrected for chance collisions, estimates their similarity; only
   pairs clearly below the threshold are dropped by it.
3. Each class first meets one well-connected candidate of its own (a hub), and
   confirmed links merge them. Only pairs that are still in different components
   are then compared in full, so a group of thousands of near copies doesn't
   expand into all of its pairs, while no link between components is skipped.
   Documents that only share a long passage crowd into the same bands as well;
   those in bands of more than ``CROWD`` are paired by their rarest shingles
   instead, which finds every similar pair and no others to speak of.
4. Links are confirmed by exact set intersection over the whole texts.

At similarity 0.75 a pair shares no band with probability 3e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from wareflow.llm import textbytes
from wareflow.llm.storage import stored
from wareflow.operators.graphs import connected_components
from wareflow.session import work_root
from wareflow.sources.tables import read_table

WORDS = 5
ROWS, BANDS = 4, 40
LOW_BITS = 4
PERCENT = 75
#: Five standard deviations of the estimate at the threshold.
MARGIN = 0.19
CROWD = 4
PARITY = 1024

_SEEDS = textbytes.mix(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64)) | np.uint64(1)
_SIGNATURES = ("doc_id long, n_shingles long, set_hash binary, bands array<long>, "
               "signature array<long>")


def _minima(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Minimum of each hash function over each run of ``sets``."""
    out = np.empty((len(starts), len(_SEEDS)), dtype=np.uint64)
    for k, seed in enumerate(_SEEDS):
        scrambled = sets * seed
        scrambled ^= scrambled >> np.uint64(32)
        scrambled *= seed
        out[:, k] = np.minimum.reduceat(scrambled, starts)
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for found in textbytes.words(batch.column(1)):
            sets = [np.unique(s) for s in textbytes.shingles(found, WORDS)]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            full = np.flatnonzero(sizes)
            bands = np.zeros((len(sets), BANDS), dtype=np.uint64)
            packed = np.zeros((len(sets), ROWS * BANDS * LOW_BITS // 64), dtype=np.uint64)
            digests = [None] * len(sets)
            if len(full):
                joined = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[full]
                minima = textbytes.mix(_minima(joined, starts))
                keys = minima.reshape(len(full), BANDS, ROWS)
                band = np.zeros((len(full), BANDS), dtype=np.uint64)
                for r in range(ROWS):
                    band = textbytes.mix(band + keys[:, :, r])
                bands[full] = textbytes.mix(band + np.arange(BANDS, dtype=np.uint64))
                low = (minima & np.uint64((1 << LOW_BITS) - 1)).reshape(len(full), -1, 64 // LOW_BITS)
                shifts = np.arange(0, 64, LOW_BITS, dtype=np.uint64)
                packed[full] = (low << shifts).sum(axis=2, dtype=np.uint64)
                sums = np.stack([np.add.reduceat(joined, starts),
                                 np.add.reduceat(textbytes.mix(joined), starts)], axis=1)
                for row, digest in zip(full, sums):
                    digests[row] = digest.tobytes()
            yield pa.RecordBatch.from_arrays([
                ids.slice(found.first, len(sets)), pa.array(sizes), pa.array(digests, pa.binary()),
                _lists(bands), _lists(packed)],
                ["doc_id", "n_shingles", "set_hash", "bands", "signature"])


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1).view(np.int64)))


def signatures(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with set size, set digest, band keys and b-bit
    signature per document."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _sign, _SIGNATURES)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two b-bit signatures. Unequal minima
    agree in their low bits by chance once in ``2 ** LOW_BITS``; the estimate
    takes that share out."""
    def unequal(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for step in (2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    differ = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda s, x: s + x)
    chance = 2.0 ** -LOW_BITS
    return (1 - differ / F.lit(ROWS * BANDS) - F.lit(chance)) / F.lit(1 - chance)


@F.arrow_udf(ArrayType(LongType()))
def _shingle_set(texts: pa.Array) -> pa.Array:
    sets = [np.unique(s).view(np.int64) for found in textbytes.words(texts)
            for s in textbytes.shingles(found, WORDS)]
    return pa.array(sets, pa.list_(pa.int64()))


@F.arrow_udf(ArrayType(LongType()))
def _parity(texts: pa.Array) -> pa.Array:
    """Parity of the number of set elements in each of ``PARITY`` places."""
    out = []
    for found in textbytes.words(texts):
        for s in textbytes.shingles(found, WORDS):
            odd = np.bincount((np.unique(s) % np.uint64(PARITY)).astype(np.int64), minlength=PARITY) & 1
            out.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
    return pa.array(out, pa.list_(pa.int64()))


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs(src, dst)`` whose full sets are similar enough. Texts
    travel, not sets: they compress, and hashing them again is cheap."""
    wanted = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    sets = texts.select("doc_id", _shingle_set(F.col("text")).alias("set"))
    both = (pairs.join(sets.toDF("dst", "dst_set"), "dst").join(sets.toDF("src", "src_set"), "src"))
    shared = F.size(F.array_intersect("src_set", "dst_set"))
    union = F.size("src_set") + F.size("dst_set") - shared
    return both.where(100 * shared >= PERCENT * union).select("src", "dst")


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Those of ``pairs(src, dst)`` that sizes and signatures leave possible."""
    side = lambda name: classes.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"{name}_n"),
                                       F.col("signature").alias(f"{name}_signature"))
    enough = (F.least("src_n", "dst_n") * 100 >= F.greatest("src_n", "dst_n") * PERCENT) & (
        estimated_similarity(F.col("src_signature"), F.col("dst_signature")) >= PERCENT / 100 - MARGIN)
    return pairs.join(side("dst"), "dst").join(side("src"), "src").where(enough).select("src", "dst")


def _pair(a: str, b: str) -> Column:
    return F.struct(F.least(f"{a}.doc_id", f"{b}.doc_id").alias("src"),
                    F.greatest(f"{a}.doc_id", f"{b}.doc_id").alias("dst"))


def _mixed(placed: DataFrame, key: str) -> DataFrame:
    """The keys whose documents are in several components, with the number of
    ``members`` and the ``main`` component, which has the most of them."""
    return (placed.groupBy(key, "component").agg(F.count("*").alias("n"))
            .groupBy(key).agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("parts"),
                              F.sum("n").alias("members"))
            .where("parts > 1").select(key, F.col("most.component").alias("main"), "members"))


def _rare_pairs(crowded: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs of ``crowded(doc_id, component)`` documents of different components
    that share one of their rarest shingles.

    In one order of all shingles by rarity, the smaller of two similar sets has
    a common element among its first ``n - ceil(6/7 n) + 1`` and the larger
    among its first ``n - ceil(3/4 n) + 1``, at a similarity of 3/4."""
    sets = (docs.join(crowded, "doc_id").select("doc_id", "component", _shingle_set(F.col("text")).alias("set"))
            .select("doc_id", "component", F.size("set").alias("size"), F.explode("set").alias("shingle")).checkpoint())
    common = sets.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    order = Window.partitionBy("doc_id").orderBy(F.coalesce("n", F.lit(1)), "shingle")
    first = lambda share: F.col("at") <= F.col("size") - F.ceil(F.col("size") * share) + 1
    ranked = (sets.join(common, "shingle", "left").withColumn("at", F.row_number().over(order))
              .where(F.col("n").isNotNull() & first(F.lit(PERCENT) / 100)))
    parities = docs.join(crowded, "doc_id").select("doc_id", _parity(F.col("text")).alias("parity"))
    ranked = (ranked.join(_mixed(ranked.select("shingle", "component"), "shingle"), "shingle")
              .join(parities, "doc_id").checkpoint())
    short = ranked.where(first(F.lit(2 * PERCENT) / (100 + PERCENT) - 1e-9))
    apart = F.col("component") != F.col("main")
    # Sets that differ in k elements differ in k parities at most.
    differ = sum(F.bit_count(F.get("a.parity", F.lit(k)).bitwiseXOR(F.get("b.parity", F.lit(k))))
                 for k in range(PARITY // 64))
    close = differ * (100 + PERCENT) <= (F.col("a.size") + F.col("b.size")) * (100 - PERCENT)
    found = [a.alias("a").join(b.alias("b"), "shingle")
             .where("a.component <> b.component AND a.size <= b.size").where(close).select(_pair("a", "b").alias("pair"))
             for a, b in ((short.where(apart), ranked), (short, ranked.where(apart)))]
    return found[0].unionByName(found[1])


def links(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Confirmed links ``(src, dst)`` that connect all similar ``classes``."""
    keys = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    with stored(keys.join(shared, "band"), "band_keys") as keys:
        texts = docs.join(keys.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
        with stored(texts, "candidate_texts") as docs:
            return _connecting(keys, classes, docs).checkpoint()


def _connecting(keys: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links among the documents of ``keys(band, doc_id, n)``, ``n`` to a band."""
    weight = keys.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    rank = F.struct("weight", -F.col("doc_id"))
    hubs = keys.join(weight, "doc_id").groupBy("band").agg(F.max(rank).alias("hub"))
    nearest = (keys.join(hubs, "band").groupBy("doc_id").agg(F.max("hub").alias("hub"))
               .select((-F.col("hub.col2")).alias("src"), F.col("doc_id").alias("dst")).where("src <> dst"))
    first = _confirmed(_likely(nearest, classes), docs).checkpoint()

    linked = first.select(F.explode(F.array("src", "dst")).alias("id"))
    parts = connected_components(linked, first).withColumnRenamed("id", "doc_id")
    placed = (keys.select("band", "doc_id").join(parts, "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    split = placed.join(_mixed(placed, "band"), "band").checkpoint()
    few = split.where(F.col("members") <= CROWD)
    pairs = (few.where("component <> main").alias("a").join(few.alias("b"), "band")
             .where("a.component <> b.component").select(_pair("a", "b").alias("pair")))
    crowded = split.where(F.col("members") > CROWD).select("doc_id", "component").distinct()
    pairs = pairs.unionByName(_rare_pairs(crowded, docs)).distinct().select("pair.*")
    return first.unionByName(_confirmed(_likely(pairs, classes).checkpoint(), docs))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of each document of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id that
    links reach, its own included) and ``kept`` (it is that document). Rows with
    a null doc_id are left out; rows that repeat a doc_id give one row each, and
    one of their texts stands for the id. Other columns are ignored.
    """
    work_root(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    signed = signatures(docs).checkpoint()
    groups = signed.where("set_hash IS NOT NULL").groupBy("set_hash").agg(F.min("doc_id").alias("class_id"))
    member = signed.select("doc_id", "n_shingles", "set_hash").join(groups, "set_hash", "left")
    classes = (signed.join(groups, "set_hash").where("doc_id = class_id").drop("class_id")
               .dropDuplicates(["doc_id"]))
    found = links(classes, docs)
    linked = found.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    parts = connected_components(linked, found)
    component = F.coalesce("component", "class_id", "doc_id")
    return (member.join(parts, member.class_id == parts.id, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (F.col("doc_id") == component).alias("kept")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
