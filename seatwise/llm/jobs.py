"""Named jobs over a folder of Parquet tables: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.centroid_clusters import cluster_vectors
from seatwise.llm.collocations import collocations
from seatwise.llm.copied_windows import remove_copied_words
from seatwise.llm.decontamination import find_benchmark_items
from seatwise.llm.language_model import score_documents, train_language_model
from seatwise.llm.line_chunks import remove_repeated_chunks
from seatwise.llm.mixing import mix_sources
from seatwise.llm.page_text import extract_pages
from seatwise.llm.personal_data import personal_data_digest
from seatwise.llm.repeated_passages import remove_repeated_passages
from seatwise.llm.set_join import linked_documents
from seatwise.llm.toxicity import score_toxicity, train_toxicity
from seatwise.llm.vector_search import nearest_vectors


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = _table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data_digest(_table(spark, base_dir, "documents"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well a model of all documents predicts the words of each."""
    documents = _table(spark, base_dir, "documents")
    return score_documents(documents, train_language_model(documents))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return linked_documents(_table(spark, base_dir, "documents"), width=3, percent=90)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_pages(_table(spark, base_dir, "pages"))


def _held_out(doc_id: str | Column) -> Column:
    """A fifth of the documents, on which the labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; labels of held-out documents are not used."""
    documents, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = train_toxicity(documents, labels.where(~_held_out("doc_id")))
    return score_toxicity(documents, model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def unrepeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one has."""
    return (remove_repeated_chunks(_table(spark, base_dir, "documents"))
            .select("doc_id", "text", "n_lines", "n_removed"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, literally or with other values."""
    return find_benchmark_items(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in a corpus whose sources are mixed to their weights."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "source", F.length("text").alias("n_chars"))
    return mix_sources(documents, chars=F.col("n_chars"))


def unrepeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier in the corpus."""
    return remove_repeated_passages(_table(spark, base_dir, "documents"), with_bytes=False).drop("kept")


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, base_dir, "documents"))


def uncopied_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without sequences of 35 words that occur more than once."""
    return remove_copied_words(_table(spark, base_dir, "documents"), with_text=False).drop("kept")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding, its distance from the centroid, and how tight the clusters are."""
    return cluster_vectors(_table(spark, base_dir, "embeddings"))
