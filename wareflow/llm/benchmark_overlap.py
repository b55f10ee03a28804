"""Documents that hold passages of benchmark items, found by spaced seeds.

A seed is the hash of some words of a window of eight; a mask says which ones.
A changed word leaves the seeds alone whose mask skips it. All seeds of the
benchmark are joined with all seeds of the documents. Each hit says that a
document and an item may line up at some distance; there the words are compared
one by one, and the best stretch is taken: one word more for each that agrees,
one less for each that doesn't, so words that agree by chance elsewhere in a long
item don't count. The document is reported when at least ``MATCHES`` words agree
in that stretch, or ``SHARE`` of the item's words if it is short.

An item of fewer than eight words has one seed, the hash of all its words, which
is joined with the document's windows of that length: it is found word for word.
Items of fewer than ``LEAST`` words are too general to tell anything.

Words are split at white space and compared in lower case. Only Spark's own
functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.session import work_root
from wareflow.sources.tables import read_table

SPAN = 8
MASKS = [(0, 1, 3, 4, 6), (0, 2, 3, 5, 7)]
MATCHES = 13
SHARE = 0.6
LEAST = 4
#: Up to so many places of seeds in items, of 40 bytes each, are sent to every task.
SENT_SEEDS = 500_000


def _words(text: Column) -> Column:
    """Hashes of the words of a text."""
    found = F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != "")
    return F.transform(found, lambda w: F.xxhash64(w))


def _seeds(df: DataFrame, lengths: list[int]) -> DataFrame:
    """``df`` with ``at`` and ``seed`` instead of ``words``: a row for each window
    and mask, and for each window of the ``lengths``, whose words all count. A
    length of ``SPAN`` stands for the masks."""
    spans = [(m, mask, SPAN) for m, mask in enumerate(MASKS) if SPAN in lengths]
    spans += [(-n, range(n), n) for n in lengths if n < SPAN]
    least, size = min(lengths), F.size("words")

    def seeds(i: Column) -> Column:
        hashed = [(F.xxhash64(F.lit(m), *[F.get("words", i + k) for k in mask]), n) for m, mask, n in spans]
        return F.array(*[h if n == least else F.when(i + n <= size, h) for h, n in hashed])

    windows = F.transform(F.sequence(F.lit(0), size - least), seeds)
    kept = [c for c in df.columns if c != "words"]
    found = (df.where(size >= least).select(*kept, F.posexplode(windows).alias("at", "seeds"))
             .select(*kept, "at", F.explode("seeds").alias("seed")))
    return found if least == max(lengths) else found.where("seed IS NOT NULL")


def _best_stretch(item: Column, words: Column) -> Column:
    """Words that agree in the stretch where most do, place by place."""
    start = F.struct(F.lit(0).alias("score"), F.lit(0).alias("agree"), F.lit(0).alias("best"))

    def step(s: Column, same: Column) -> Column:
        agree = F.when(same, s["agree"] + 1).when(s["score"] > 1, s["agree"]).otherwise(0)
        score = F.when(same, s["score"] + 1).otherwise(F.greatest(s["score"] - 1, F.lit(0)))
        return F.struct(score.alias("score"), agree.alias("agree"), F.greatest(s["best"], agree).alias("best"))
    return F.aggregate(F.zip_with(item, words, lambda a, b: F.coalesce(a == b, F.lit(False))), start, step, lambda s: s["best"])


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, matches, item_words)`` for each document of
    ``docs(doc_id, text)`` and item of ``benchmark(item_id, text)`` that share a
    passage; ``matches`` is the number of words that agree in the best stretch.
    Rows without text or id share nothing; repeated rows count once. Without
    documents or items the result is empty."""
    work_root(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    words = _words(F.col("text")).alias("words")
    items = (benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
             .select("item_id", words).distinct().checkpoint())
    lengths = sorted(r[0] for r in items.select(F.size("words")).distinct().where(
        F.size("words").between(LEAST, SPAN - 1)).collect())
    sized = items.select("item_id", F.size("words").alias("n"), "words")
    wanted = reduce(DataFrame.union, [_seeds(sized.where(F.col("n") == k), [k]) for k in lengths],
                    _seeds(sized.where(F.col("n") >= SPAN), [SPAN]))
    wanted = wanted.withColumnRenamed("at", "item_at").distinct().checkpoint()
    if wanted.count() <= SENT_SEEDS:
        wanted = F.broadcast(wanted)
    hits = (_seeds(docs.select("doc_id", words), [*lengths, SPAN]).join(wanted, "seed")
            .select("doc_id", "item_id", "n", (F.col("at") - F.col("item_at")).alias("shift")).distinct().checkpoint())
    # Of each side, only the words that lie beside the other's go on.
    doc_part = F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.col("n") + F.least("shift", F.lit(0)))
    item_part = F.slice("item", F.greatest(-F.col("shift"), F.lit(0)) + 1, F.size("item"))
    beside = (docs.join(hits.select("doc_id").distinct(), "doc_id", "left_semi")
              .select("doc_id", words).join(hits, "doc_id")
              .select("doc_id", "item_id", "shift", "n", doc_part.alias("words")))
    return (beside.join(items.withColumnRenamed("words", "item"), "item_id").where(F.size("item") == F.col("n"))
            .select("doc_id", "item_id", _best_stretch(item_part, F.col("words")).alias("matches"), F.col("n").alias("item_words"))
            .groupBy("doc_id", "item_id").agg(F.max("matches").alias("matches"), F.max("item_words").alias("item_words"))
            .where((F.col("matches") >= MATCHES) | (F.col("matches") >= SHARE * F.col("item_words"))))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    return docs.join(overlaps(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(
        [f"`{c}`" for c in docs.columns])


def document_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that the ``documents`` table gives away."""
    return overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
