"""A corpus for language-model training, from raw documents to packed sequences.

Each stage takes the documents that the one before it kept, and is written as a table before the
next one reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.decontamination import benchmark_hits, contaminated
from gaugeflow.llm.near_duplicates import near_duplicates
from gaugeflow.llm.packing import pack_pieces, token_pieces
from gaugeflow.llm.repeated_lines import without_repeated_lines
from gaugeflow.llm.storage import saved
from gaugeflow.llm.toxicity import fit_toxicity, labelled_documents, toxicity_scores
from gaugeflow.llm.vocabulary import default_vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model finds clean."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_toxicity(labelled_documents(docs, labels))
    return toxicity_scores(docs, model).where("score < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur earlier. Those with nothing else left go."""
    found = without_repeated_lines(docs)
    left = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    found = found.where((F.col("n_removed") == 0) | left)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast("long"))
    return found.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, one with the smallest id."""
    # Ids may be missing or repeated, so the text is part of a row's key. Missing ids come last.
    key = F.struct(F.col("doc_id").isNull().alias("missing"),
                   F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    kept = near_duplicates(keyed.select("key", "row.text"), doc_id="key").where("kept")
    one = keyed.join(kept.select(F.col("doc_id").alias("key")), "key", "left_semi").dropDuplicates(["key"])
    return one.select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, very short ones aside."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = benchmark_hits(docs, benchmark, keep=tuple(docs.columns))
    return found.where(~contaminated()).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048."""
    return pack_pieces(token_pieces(docs, default_vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
