"""Turn raw documents into a training corpus: filter, remove repetition, decontaminate and mix.

Each stage takes what the one before it kept, with the columns of ``documents``; the last adds the
order of the mixed corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.decontamination import find_benchmark_items
from seatwise.llm.line_chunks import remove_repeated_chunks
from seatwise.llm.mixing import mix_sources
from seatwise.llm.set_join import linked_documents
from seatwise.llm.toxicity import drop_toxic, train_toxicity
from seatwise.session import materialize


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, does not reject."""
    return drop_toxic(docs, train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of lines that an earlier one has; those with nothing left go."""
    cut = remove_repeated_chunks(docs).where(r"n_removed = 0 or text rlike r'\S'")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                             .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-copies."""
    others = linked_documents(docs, width=5, percent=80).where("doc_id <> component_id")
    return docs.join(materialize(others.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(materialize(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order in which their sources are mixed to their weights."""
    return (mix_sources(docs).repartitionByRange("slot", "slot_place", "doc_id")
            .sortWithinPartitions("slot", "slot_place", "doc_id"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
