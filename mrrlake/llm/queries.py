"""The operators applied to the tables of a data folder, one row per document, vector or link."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrlake.llm import personal_data, secrets, spans
from mrrlake.llm.contamination import contained_items
from mrrlake.llm.main_text import main_texts
from mrrlake.llm.mixture import mix_sources
from mrrlake.llm.near_duplicates import near_duplicate_classes
from mrrlake.llm.quality import LEAST_SCORE, quality_scores
from mrrlake.llm.repeated_passages import repeated_passages
from mrrlake.llm.token_index import read_documents, write_token_index
from mrrlake.llm.toxicity import toxicity_scores
from mrrlake.llm.vector_search import nearest_vectors
from mrrlake.sources.storage import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words."""
    found = contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 5, 2 and 1 takes."""
    mixed = mix_sources(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("document.doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids to a new index and report what it holds of each."""
    path = new_work_dir(spark, "token-index")
    write_token_index(_table(spark, data_dir, "documents"), path, tokenizer_file())
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; those under the least score are predicted to be of low quality."""
    scores = quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; those from 0.5 up are predicted to be toxic."""
    scores = toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _span_report(found: DataFrame, kinds: tuple[str, ...], by_kind: bool) -> DataFrame:
    """Counts per kind and a digest of the strict spans, and the text of all spans."""
    counts = [spans.count_kind(F.col("strict"), k).alias(f"n_{k}") for k in kinds]
    strict, every = (spans.as_text(spans.ordered(F.col(c), kinds, by_kind)) for c in ("strict", "spans"))
    return found.select("doc_id", *counts, F.sha2(strict, 256).alias("base_sha256"), every.alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    found = personal_data.personal_data(_table(spark, data_dir, "documents"))
    return _span_report(found, personal_data.KINDS, by_kind=True)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, access keys and other credentials."""
    return _span_report(secrets.secrets(_table(spark, data_dir, "documents")), secrets.KINDS, by_kind=False)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that each document shares with an earlier one."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what stands around it, and its length."""
    return main_texts(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
