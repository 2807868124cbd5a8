"""From raw documents to token files: drop junk and near copies, keep benchmarks out, mix sources, encode.

Each stage takes (spark, documents, data folder) and returns the documents it
keeps, with their columns; the last returns what the token files hold. Every
stage works on what the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrlake.llm.contamination import without_benchmark
from mrrlake.llm.mixture import mixed_documents
from mrrlake.llm.near_duplicates import without_near_duplicates
from mrrlake.llm.quality import good_documents
from mrrlake.llm.queries import tokenizer_file
from mrrlake.llm.token_index import read_documents, write_token_index
from mrrlake.sources.storage import materialize, new_work_dir


def drop_low_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier does not reject."""
    return good_documents(documents, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return without_near_duplicates(documents)


def drop_benchmark_text(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that repeat no passage of the benchmark."""
    return without_benchmark(documents, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their weights."""
    return mixed_documents(documents)


def write_tokens(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Write the token index and return what it holds: doc_id, start, n_tokens and ids."""
    path = new_work_dir(spark, "token-index")
    write_token_index(documents, path, tokenizer_file())
    return read_documents(spark, path)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("token index", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        documents = materialize(stage(spark, documents, data_dir), "corpus")
    return STAGES[-1][1](spark, documents, data_dir)
