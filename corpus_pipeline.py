"""Documents made ready for training, in five stages.

Each stage gets what the one before it kept, written as Parquet and read again,
so a lost executor costs one stage at most. All but the last return the columns
of the documents.

1. quality: documents that the rule ensemble scores below its threshold go;
2. lines: lines that repeat or nearly repeat an earlier line go, and with them
   documents of which nothing is left;
3. near duplicates: one document of each group of near copies stays;
4. benchmark: documents that hold benchmark passages go;
5. pieces: what is left is encoded, and decoded as a proof.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.llm import benchmark_overlap, near_duplicates, piece_encoding, quality_rules, similar_lines
from wareflow.session import run_folder
from wareflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = quality_rules.fit(quality_rules.labelled_sample(docs, read_table(spark, sf_dir, "labels")))
    return quality_rules.with_score(docs, *model).where(F.col("score") >= quality_rules.THRESHOLD).drop("score")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    cut = similar_lines.drop_similar_lines(docs)
    left = (F.col("n_removed") == 0) | (F.trim(F.translate("text", "\n\r\t", "")) != "")
    return cut.where(left).withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return benchmark_overlap.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return piece_encoding.encode_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("lines", drop_lines),
    ("near duplicates", keep_one_copy),
    ("benchmark", drop_benchmark),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the encoded documents."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
